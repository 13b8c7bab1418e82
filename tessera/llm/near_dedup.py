"""Near-duplicate groups by MinHash with one permutation.

A document is its set of word shingles, each a 64-bit hash.  One hash function
serves all bins of the signature: a shingle's top bits choose the bin and the
smallest hash in a bin is its value.  Empty bins borrow from a full one chosen by
a hash of the bin's own number (optimal densification), so documents of any length
keep the collision rate that MinHash promises.  Bands of the signature are bucket
keys.

Documents with equal shingle sets are joined first and go on as one.  Within a
bucket, candidates form a star: every member is compared with the bucket's centre
only, on full sets.  That joins most groups.  Pairs inside a component cannot change
the result and are never made; members of one bucket that are still in different
components are compared too, unless the shingles that no other candidate has already
rule the link out.  So edited copies of one text cost one comparison each, and no link
is lost to the choice of a centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import may_hold, stored, table
from tessera.llm.components import connected_components

BINS = 120
BAND_ROWS = 5

#: Documents whose shingle sets a task holds at once.
PART_ROWS = 256

#: 64-bit words of a parity map, see :func:`parity_map`.
MAP_WORDS = 32


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending; A-Z count as lower case.

    With fewer than ``width`` words the whole sequence is one shingle; without
    words, or for null, the set is empty.
    """
    # of bytes, lower() and split() know ASCII letters and ASCII white space only
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    found = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for i in range(width):
        found = _mix(found * np.uint64(0x9E3779B97F4A7C15) ^ hashes[i : i + len(found)])
    return np.unique(found)


def signatures(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One-permutation signatures (sets x bins) of non-empty hash sets."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    values = np.concatenate(sets)
    cell = np.repeat(np.arange(len(sets)), sizes) * bins + ((values >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    empty = np.uint64(2**64 - 1)
    least = np.full(len(sets) * bins, empty)
    np.minimum.at(least, cell, values)
    least = least.reshape(len(sets), bins)
    rows, cols = np.nonzero(least == empty)
    result, attempt = least.copy(), 0
    while len(rows):
        attempt += 1
        source = (_mix(cols.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        lent = least[rows, source]
        full = lent != empty
        result[rows[full], cols[full]] = lent[full]
        rows, cols = rows[~full], cols[~full]
    return result


def bucket_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The bucket of each band (columns) of each non-empty hash set (rows)."""
    bands = signatures(sets).reshape(len(sets), -1, BAND_ROWS)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) ^ bands[:, :, i])
    return key.view(np.int64)


def parity_map(found: np.ndarray) -> np.ndarray:
    """A set of hashes as a short bit map: each bit tells whether an odd number of them falls there.

    Two maps differ in at most as many bits as the sets differ in members, so the maps
    give a bound on the overlap that no pair exceeds.
    """
    odd = np.bincount((found % np.uint64(64 * MAP_WORDS)).astype(np.int64), minlength=64 * MAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, at most ``PART_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), PART_ROWS):
            yield batch.iloc[start : start + PART_ROWS]


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its shingle set, a digest of the set, and its buckets."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            sets = [shingles(t, width) for t in part["text"]]
            buckets: list = [None] * len(sets)
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                for i, keys in zip(full, bucket_keys([sets[i] for i in full]), strict=True):
                    buckets[i] = keys
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets], "set_hash": digests, "buckets": buckets})

    return docs.select("doc_id", "text").mapInPandas(summarise, "doc_id long, n_shingles long, set_hash binary, buckets array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(id, shingles, map) of the documents whose id is in ``wanted``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            sets = [shingles(t, width) for t in part["text"]]
            yield pd.DataFrame({"id": part["doc_id"], "shingles": [s.view(np.int64) for s in sets], "map": [parity_map(s) for s in sets]})

    likely = docs.select("doc_id", "text").where(may_hold(wanted, F.col("doc_id")))
    return likely.mapInPandas(read, "id long, shingles array<long>, map array<long>").join(wanted, "id", "left_semi")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full shingle sets are at least ``percent`` similar."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        shared = (len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True))
        found = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(shared, a, b, strict=True)]
        return pd.Series(found, dtype="bool")

    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("of_a", "of_b")).select("a", "b")


def _candidates(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add size and common to ``rows`` (bucket, id), without documents that can have no partner.

    ``common`` counts the shingles that some other candidate has as well; partners
    of a document can only overlap there.
    """
    alone = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("alone"))
    )
    facts = sets.select("id", F.size("shingles").alias("size")).join(alone, "id", "left").select(
        "id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common")
    )
    return rows.join(facts.where(F.col("common") * 100 >= F.col("size") * percent), "id")


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether the overlap that two candidates can have at most is enough for a link."""
    most = F.least(F.col(f"{x}.common"), F.col(f"{y}.common"))
    return most * (100 + percent) >= (F.col(f"{x}.size") + F.col(f"{y}.size")) * percent


def _maps_allow(x: str, y: str, percent: int) -> Column:
    """Whether the parity maps of two candidates leave room for enough overlap."""
    word = lambda name, i: F.col(f"{name}.map")[i]
    apart = sum((F.bit_count(word(x, i).bitwiseXOR(word(y, i))) for i in range(1, MAP_WORDS)), F.bit_count(word(x, 0).bitwiseXOR(word(y, 0))))
    both = F.col(f"{x}.size") + F.col(f"{y}.size")
    return (both - apart) * (100 + percent) >= both * 2 * percent


def similar_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a bucket.

    ``rows`` has (bucket, id), ``sets`` the (id, shingles, map) of the same documents,
    all different and not empty.  The links join every two documents that chains of
    similar pairs join; they are not all similar pairs.
    """
    rows = stored(_candidates(rows, sets, percent), "candidates")
    # the centre is the member with the fewest shingles of its own: most like a common original
    centre = F.min_by(F.struct("id", "size", "common"), F.struct((F.col("size") - F.col("common")) / F.col("size"), F.col("id")))
    centres = rows.groupBy("bucket").agg(centre.alias("c")).select("bucket", "c.*")
    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
    stars = (
        rows.alias("x")
        .join(centres.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.id") != F.col("y.id")) & _may_link("x", "y", percent))
        .select(*pair)
        .distinct()
    )
    links = stored(_confirmed(stars, sets, percent), "star-links")

    known = connected_components(links)
    placed = rows.join(known, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    split = (
        placed.groupBy("bucket")
        .agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.mode("component_id", True).alias("main"))
        .where("low != high")
    )
    placed = placed.join(split.select("bucket", "main"), "bucket").join(sets.select("id", "map"), "id")
    placed = stored(placed, "unsettled")
    across = (
        placed.where("component_id != main").alias("x")
        .join(placed.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component_id") != F.col("y.component_id")) & _may_link("x", "y", percent) & _maps_allow("x", "y", percent))
        .select(*pair)
        .distinct()
    )
    return links.unionByName(_confirmed(across.join(stars, ["a", "b"], "left_anti"), sets, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by chains of similar texts.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links, its own included) and kept (whether it bears the
    component's name).  Documents without words are linked with nothing, rows
    repeated under one doc_id are one document, and a null doc_id stays alone.
    Other columns are ignored; an empty table gives no rows.
    """
    every = stored(_summaries(docs, width), "summaries")
    full = every.where("n_shingles > 0 and doc_id is not null")
    # one document stands for all with the same set
    leaders = full.groupBy("set_hash").agg(F.min(F.struct("doc_id", "buckets")).alias("first"))
    same_set = full.select("doc_id", "set_hash").join(leaders.select("set_hash", F.col("first.doc_id").alias("b")), "set_hash")

    rows = stored(leaders.select(F.col("first.doc_id").alias("id"), F.explode("first.buckets").alias("bucket")), "bands")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    rows = stored(rows.join(shared, "bucket"), "buckets")
    sets = stored(_full_sets(docs, rows.select("id").distinct(), width), "shingle-sets")
    links = similar_pairs(rows, sets, percent).unionByName(same_set.select(F.col("doc_id").alias("a"), "b"))
    found = connected_components(links).withColumnRenamed("id", "doc_id")
    component = F.coalesce("component_id", "doc_id")
    return every.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on three-word shingles at 85 percent."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=3, percent=85)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
