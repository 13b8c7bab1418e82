"""Hard negatives for contrastive training, searched through segment summaries.

Every vector is cut into segments, and each segment's mean and deviation are stored
beside it.  For two vectors the products of their means, plus or minus the products of
their deviations, bound the inner product from both sides.  An anchor is compared with a
block of rows on few segments first, then on more, and only the anchors and rows that
may still meet its limits are multiplied in full.

Anchors are packed in groups and rows in blocks; Spark joins each group with each run of
blocks, and a task keeps the best rows of every search as it goes through a run.  So a
task's memory depends on the sizes below alone, and what it hands on is a few rows for
each search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: Segments of the summaries, coarse to fine.
SEGMENTS = (4, 16)

#: Rows of a block, anchors of a group, and the most blocks that one run joins.
BLOCK_ROWS, GROUP_ROWS, RUN_BLOCKS = 4096, 2048, 16

#: Vectors keep their components as whole numbers, this many to a unit.
SCALE = 256

SEARCHES = "searches array<struct<tag: long, low: double, high: double>>"
PACKED = "width int, part int, ids binary, labels binary, vectors binary, summaries binary"
FOUND = "anchor_id long, tag long, vec_id long, score long"


def summarise(vectors: np.ndarray) -> np.ndarray:
    """Means and deviations of each vector's segments, for all of ``SEGMENTS``, in one row.

    Both are multiplied by the root of the segment's length, so that their products need
    no weights.  A last deviation, a thousandth of the vector's length, covers rounding.
    """
    width, columns = vectors.shape[1], []
    for count in SEGMENTS:
        starts = np.unique(np.linspace(0, width, count, endpoint=False).astype(np.int64))
        sizes = np.diff([*starts, width])
        sums, squares = np.add.reduceat(vectors, starts, axis=1), np.add.reduceat(vectors**2, starts, axis=1)
        pad = np.zeros((len(vectors), count - len(starts)))
        deviations = np.sqrt(np.maximum(squares - sums**2 / sizes, 0))
        columns += [sums / np.sqrt(sizes), pad, deviations, pad, 1e-3 * np.sqrt(squares.sum(axis=1, keepdims=True))]
    return np.hstack(columns).astype(np.float32)


class Pack:
    """A block or group of vectors, as read from its row."""

    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, summaries: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors, np.int32).reshape(len(self.ids), -1).astype(np.float64)
        self.summaries = np.frombuffer(summaries, np.float32).reshape(len(self.ids), -1)

    def level(self, rows: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The means and deviations of some rows at one of the levels of ``SEGMENTS``."""
        start = sum(2 * count + 1 for count in SEGMENTS[:number])
        middle, end = start + SEGMENTS[number], start + 2 * SEGMENTS[number] + 1
        return self.summaries[rows, start:middle], self.summaries[rows, middle:end]


def within_limits(
    asked: Pack, rows: Pack, a: np.ndarray, r: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Of anchors ``a`` and rows ``r``, those with a partner whose score may lie from ``low`` to ``high``."""
    for number in range(len(SEGMENTS)):
        if not len(a) or not len(r):
            break
        (mean_a, deviation_a), (mean_r, deviation_r) = asked.level(a, number), rows.level(r, number)
        middle, spread = mean_a @ mean_r.T, deviation_a @ deviation_r.T
        open_ = (middle + spread >= low[a, None]) & (middle - spread <= high[a, None])
        a, r = a[open_.any(axis=1)], r[open_.any(axis=0)]
    return a, r


class Best:
    """The first ``k`` rows of several searches so far: highest scores, ties by smaller id."""

    def __init__(self, searches: int, k: int):
        self.scores = np.full((searches, k), -np.inf)
        self.ids = np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last, k = self.scores[at, -1], self.scores.shape[1]
        new = (scores > last) | (scores == last) & (ids < self.ids[at, -1])
        known = np.unique(at[new])
        at = np.concatenate([at[new], np.repeat(known, k)])
        scores = np.concatenate([scores[new], self.scores[known].ravel()])
        ids = np.concatenate([ids[new], self.ids[known].ravel()])
        order = np.lexsort((ids, -scores, at))
        at, scores, ids = at[order], scores[order], ids[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        first = place < k
        self.scores[at[first], place[first]], self.ids[at[first], place[first]] = scores[first], ids[first]


class Group:
    """A group of anchors and what their searches have found; ``of`` names the anchor of each search."""

    def __init__(self, pack: Pack, counts: bytes, tags: bytes, low: bytes, high: bytes, k: int):
        self.anchors, self.counts = pack, np.frombuffer(counts, np.int64)
        self.of = np.repeat(np.arange(len(self.counts)), self.counts)
        self.tags, self.low, self.high = np.frombuffer(tags, np.int64), np.frombuffer(low), np.frombuffer(high)
        self.best = Best(len(self.of), k)

    def compare(self, rows: Pack, same: bool) -> None:
        """Search a block: rows with the anchor's label if ``same``, else those with another."""
        low = np.full(len(self.counts), np.inf)
        np.minimum.at(low, self.of, np.maximum(self.low, self.best.scores[:, -1]))
        high = np.full(len(self.counts), -np.inf)
        np.maximum.at(high, self.of, self.high)
        labels = self.anchors.labels
        borders = np.flatnonzero(np.diff(labels)) + 1 if same else []
        for own in np.split(np.arange(len(labels)), borders):  # both sides are in order of their labels
            span = np.searchsorted(rows.labels, labels[own[0]], "left"), np.searchsorted(rows.labels, labels[own[0]], "right")
            others = np.arange(*span) if same else np.arange(len(rows.ids))
            for start in range(0, len(own), 256):
                a, r = within_limits(self.anchors, rows, own[start : start + 256], others, low, high)
                if not len(a) or not len(r):
                    continue
                scores = self.anchors.vectors[a] @ rows.vectors[r].T
                fits = (scores >= low[a, None]) & (scores <= high[a, None])
                fits &= (labels[a, None] == rows.labels[r]) == same
                fits &= self.anchors.ids[a, None] != rows.ids[r]
                i, j = np.nonzero(fits)
                self._add(a[i], scores[i, j], rows.ids[r[j]])

    def _add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer each pair to all searches of its anchor."""
        first = np.cumsum(self.counts) - self.counts
        for number in range(self.counts.max(initial=0)):
            has = self.counts[anchors] > number
            at, score, found = first[anchors[has]] + number, scores[has], ids[has]
            fits = (score >= self.low[at]) & (score <= self.high[at])
            self.best.add(at[fits], score[fits], found[fits])

    def found(self) -> pd.DataFrame:
        search, place = np.nonzero(np.isfinite(self.best.scores))
        return pd.DataFrame({
            "anchor_id": self.anchors.ids[self.of[search]],
            "tag": self.tags[search],
            "vec_id": self.best.ids[search, place],
            "score": self.best.scores[search, place].astype(np.int64),
        })


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` (vec_id, label, vector and maybe searches) in packs of about ``most``, each in order of label and id."""
    searches = "searches" in rows.columns

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["label", "vec_id"])
        vectors = np.stack(list(part["vector"])).astype(np.int32)
        columns = {
            "width": part["width"].iloc[:1],
            "part": part["part"].iloc[:1],
            "ids": part["vec_id"].to_numpy(np.int64).tobytes(),
            "labels": part["label"].to_numpy(np.int64).tobytes(),
            "vectors": vectors.tobytes(),
            "summaries": summarise(vectors.astype(np.float64)).tobytes(),
        }
        if searches:
            every = [s for own in part["searches"] for s in own]
            columns["counts"] = np.array([len(own) for own in part["searches"]], np.int64).tobytes()
            columns["tags"] = np.array([s["tag"] for s in every], np.int64).tobytes()
            columns |= {side: np.array([s[side] for s in every], np.float64).tobytes() for side in ("low", "high")}
        return pd.DataFrame(columns)

    parts = max(1, -(-rows.count() // most))
    dealt = rows.withColumns({"width": F.size("vector"), "part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")})
    schema = PACKED + (", counts binary, tags binary, low binary, high binary" if searches else "")
    return dealt.groupBy("width", "part").applyInPandas(pack, schema)


def search(rows: DataFrame, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """For each search of ``asked`` its first ``k`` rows in each run of blocks: (anchor_id, tag, vec_id, score).

    ``rows`` are packed; ``asked`` has vec_id, label, vector and searches, each with a tag
    and the lowest and highest score that it admits.
    """
    groups = stored(_packed(asked, GROUP_ROWS), "anchor-groups")
    blocks, n_groups = (df.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0] + 1 for df in (rows, groups))
    runs = min(blocks, max(-(-blocks // RUN_BLOCKS), rows.sparkSession.sparkContext.defaultParallelism))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, group = None, None
        for batch in batches:
            for x in batch.itertuples():
                if key != (x.width, x.group, x.run):
                    if group:
                        yield group.found()
                    key = (x.width, x.group, x.run)
                    anchors = Pack(x.a_ids, x.a_labels, x.a_vectors, x.a_summaries)
                    group = Group(anchors, x.counts, x.tags, x.low, x.high, k)
                group.compare(Pack(x.ids, x.labels, x.vectors, x.summaries), same)
        if group:
            yield group.found()

    left = rows.withColumn("run", F.col("part") % runs).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    right = groups.withColumnsRenamed({c: f"a_{c}" for c in ("ids", "labels", "vectors", "summaries")}).withColumnRenamed("part", "group")
    right = right.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    keys = ["width", "group", "run"]
    return left.repartition(n_groups * runs, *keys).join(right, keys).mapInPandas(compare, FOUND)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Usable rows as (vec_id, label, vector), each component x as floor(``SCALE`` * x).

    Rows without an id or label, and vectors that are null, empty or hold null or
    non-finite components, are left out.  Of several rows under one vec_id the smallest
    (label, vector) stays.  Components beyond 32 bits become the nearest number within.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(2**31 - 1)), F.lit(-(2**31))).cast("int")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", bad))
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", whole).alias("vector"))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Negatives that look almost as near to an anchor as its positives.

    ``vectors`` has vec_id, label and embedding.  A score is the inner product of two
    :func:`whole_vectors`; higher ones come first, ties by smaller vec_id.  The positives
    of an anchor are its first other rows of the same label.  For each of them the first
    rows of other labels are returned whose score is ``least`` to ``most`` percent of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.

    Where fewer rows qualify, all are returned; an anchor without positives has none.  Only
    vectors of equal length are compared.  Other columns are ignored.
    """
    rows = stored(whole_vectors(vectors), "whole-vectors")
    blocks = stored(_packed(rows, BLOCK_ROWS), "vector-blocks")
    anchors = rows.where(is_anchor)
    no_limit = F.array(F.struct(F.col("vec_id").alias("tag"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = search(blocks, anchors.withColumn("searches", no_limit), same=True, k=positives)
    near = stored(_first(near.drop("tag"), ["anchor_id"], positives), "positives")

    limit = lambda percent: F.col("score") * percent / 100
    band = F.struct(F.col("vec_id").alias("tag"), F.ceil(limit(least)).cast("double").alias("low"), F.floor(limit(most)).cast("double").alias("high"))
    bands = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(band).alias("searches"))
    far = search(blocks, anchors.join(bands, "vec_id"), same=False, k=negatives)
    far = _first(far, ["anchor_id", "tag"], negatives)

    pair = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = far.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(pair, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
