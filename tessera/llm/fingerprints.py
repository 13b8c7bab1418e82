"""Short fingerprints that tell how alike two texts are.

A text is its set of word shingles.  One hash function deals them to bins, and each bin
keeps its smallest hash; an empty bin takes the value of a full one that a hash of its own
number picks (optimal densification).  Of every bin the fingerprint stores four bits.
Those of unlike texts agree by chance in one case of sixteen, which :func:`likeness`
corrects for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.near_dedup import shingles, signatures

#: Words of a shingle, and bins of a fingerprint.
WORDS, BINS = 5, 512


def packed_bits(sets: list[np.ndarray], bins: int = BINS) -> list[bytes]:
    """The fingerprints of non-empty hash sets.

    Bins that share a value through densification would also share its low bits, so each
    value is spread by an odd factor of its bin's own before the bits are taken.
    """
    factors = np.arange(1, 2 * bins, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    bits = ((signatures(sets, bins) * factors) >> np.uint64(60)).astype(np.uint8)
    return [row.tobytes() for row in bits[:, ::2] << 4 | bits[:, 1::2]]


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text; empty for texts without words, and for null."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), b"", object)
        for start in range(0, len(texts), 256):
            sets = {i: s for i, t in enumerate(texts.iloc[start : start + 256], start) if len(s := shingles(t, WORDS))}
            if sets:
                for i, found in zip(sets, packed_bits(list(sets.values())), strict=True):
                    out[i] = found
        return pd.Series(out)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """An estimate, 0 to 1, of the shingles that two texts share among all that they have.

    Two texts without words are alike (1), one without words is like no other (0).
    """

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        def share(x: bytes, y: bytes) -> float:
            if not x or not y:
                return float(x == y)
            apart = np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)
            same = (np.mean(apart < 16) + np.mean(apart & 15 == 0)) / 2
            return max(0.0, (same - 1 / 16) / (1 - 1 / 16))

        return pd.Series([share(x or b"", y or b"") for x, y in zip(left, right, strict=True)], dtype="float64")

    return of(a, b)
