"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram is its letters' vectors,
permuted (rotated) by position and bound by multiplication; a text is the bundle
(sum) of its n-grams' vectors, and a language the bundle of its texts.  A document
gets the language whose prototype has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, sampled, stored, table

DIMENSIONS = 1024
NGRAM = 3
UNDETERMINED = "und"

#: N-grams whose vectors are held at once.
SLICE = 4_096

#: About how many labelled documents of each language its prototype is bundled from.
TRAINING_ROWS = 20_000

#: How many labelled documents at least are compared as texts of one length, the most such
#: groups, and the share of each that may score too low.
GROUP_ROWS, GROUPS, LOST_SHARE = 1_000, 20, 0.001

_GAPS = regex.compile(r"\P{L}+")


@lru_cache(maxsize=4096)
def letter_vector(letter: str) -> np.ndarray:
    """The +1/-1 vector of a letter, the same in every process."""
    return np.random.default_rng(ord(letter)).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


@lru_cache(maxsize=50_000)
def ngram_vector(ngram: str) -> np.ndarray:
    bound = np.ones(DIMENSIONS, dtype=np.int8)
    for place, letter in enumerate(ngram):
        bound = bound * np.roll(letter_vector(letter), place)
    return bound


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text's letters and their counts; words are parted by one space."""
    letters = f" {_GAPS.sub(' ', text).strip().lower()} "
    codes = np.frombuffer(letters.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    packed = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    return np.unique(packed, return_counts=True)


def text_vectors(texts: list[str]) -> np.ndarray:
    """One bundled vector per text; zero where a text has no letter."""
    counted = [_ngram_counts(t) if t and not t.isspace() else (np.empty(0, np.int64),) * 2 for t in texts]
    found, column = np.unique(np.concatenate([c[0] for c in counted]), return_inverse=True)
    mask = (1 << 21) - 1
    spell = lambda p: "".join(chr(p >> shift & mask) for shift in (42, 21, 0))
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    columns = np.split(column, np.cumsum([len(c[0]) for c in counted])[:-1])
    for start in range(0, len(found), SLICE):
        table = np.array([ngram_vector(spell(int(p))) for p in found[start : start + SLICE]], dtype=np.float32)
        for i, (own, (_, counts)) in enumerate(zip(columns, counted, strict=True)):
            part = slice(*np.searchsorted(own, (start, start + SLICE)))
            vectors[i] += counts[part].astype(np.float32) @ table[own[part] - start]
    return vectors


def _normed(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


def _labelled_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """All labelled documents of each language, or about ``max_rows`` where it has more."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = labelled.groupBy("lang").agg((max_rows / F.greatest(F.lit(max_rows), F.count("*"))).alias("share"))
    return labelled.join(F.broadcast(shares), "lang").where(sampled(F.col("doc_id"), F.col("share")))


def learn_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """A prototype for each language in ``docs`` (doc_id, text, lang).

    Of a language with more than ``max_rows`` documents about that many are used, chosen
    by a hash of doc_id, and of any other language all.  Rows without language or text
    teach nothing.
    """
    sample = _labelled_sample(docs, max_rows)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                for lang, vector in zip(part["lang"], _normed(text_vectors(list(part["text"]))), strict=True):
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.astype(float) for v in sums.values()]})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": part["lang"][:1], "vector": [np.sum(list(part["vector"]), axis=0)]})

    schema = "lang string, vector array<double>"
    bundles = sample.select("lang", "text").mapInPandas(bundle, schema).groupBy("lang").applyInPandas(merge, schema)
    return {r["lang"]: _normed(np.array(r["vector"])) for r in bundles.collect()}  # one row for each language


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of lang_pred and score (the cosine with that language's prototype, from 0 to 1).

    A null text, one without letters, and every text when there are no prototypes get
    ``und`` and 0; ties go to the name that sorts first.
    """
    names = sorted(prototypes)
    known = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = []
        for start in range(0, len(texts), 64):
            vectors = text_vectors(["" if t is None else t for t in texts.iloc[start : start + 64]])
            cosines = _normed(vectors) @ known.T if names else np.zeros((len(vectors), 1))
            best = cosines.argmax(axis=1)
            for row, i in enumerate(best):
                empty = not names or not vectors[row].any()
                out.append((UNDETERMINED, 0.0) if empty else (names[i], float(min(1, max(0, cosines[row, i])))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return identify(text)


def least_score(docs: DataFrame, text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The score that a text of this length needs to count as one in a learned language.

    Short texts score low in any language, so all labelled documents are scored and grouped
    by length, at least about ``GROUP_ROWS`` to a group.  All but ``LOST_SHARE`` of a group
    reach its least score.
    """
    labelled = docs.where("lang is not null and length(text) > 0")
    found = labelled.select(F.length("text").alias("length"), language_of(F.col("text"), prototypes)["score"].alias("score"))
    # stored before it is filtered: a filter on the score would score every text a second time
    scored = stored(found, "language-scores").where("score > 0")
    groups = min(GROUPS, max(1, scored.count() // GROUP_ROWS))
    shares = [i / groups for i in range(1, groups)]
    cuts = scored.agg(F.percentile_approx("length", shares, 100_000)).first()[0] if shares else []
    group = sum(((F.col("length") > cut).cast("int") for cut in cuts), F.lit(0))
    borders = scored.groupBy(group.alias("group")).agg(F.min("length").alias("length"), F.percentile_approx("score", LOST_SHARE, 100_000).alias("score"))
    least = F.lit(0.0)
    for row in borders.orderBy("length").collect():  # at most GROUPS rows
        least = F.when(F.length(text) >= row["length"], row["score"]).otherwise(least)
    return F.greatest(least, F.lit(1e-9))  # a text without letters has 0


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    prototypes = learn_languages(docs.where(~held_out))
    found = language_of(F.col("text"), prototypes).alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), found).select("doc_id", "held_out", "found.*")
