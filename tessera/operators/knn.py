"""Exact k-nearest-neighbour classification of vote vectors.

Ballots are compared through their vote codes.  With yes/no indicator
coding ('y' -> yes bit, 'n' -> no bit, '?' -> neither) the indicators of a
ballot form a bit mask, two bits per vote with the first vote in the
highest bits, and the squared Euclidean distance between two ballots is the
number of differing bits: ``bit_count(a ^ b)``.  Per vote that is 0 for
equal votes, 1 when exactly one is '?' and 2 for 'y' against 'n'.

Neighbours are all training ballots within the k-th smallest distance, so
ties at that distance all vote.  The majority label wins; equal weights go
to the label that sorts first.

How neighbours are found
------------------------
Equal ballots are summed first, so the work depends on the distinct vote codes.  Query
codes are dealt to a fixed number of parts by their upper half, training codes to parts of
bounded size, and every part of the one meets every part of the other in a task of its own.

A task takes its queries one upper half at a time and looks for neighbours ring by ring:
those at distance 0, then 1, and so on.  Training codes whose upper half alone is farther
away than the ring are not looked at yet, and a query leaves once it has enough
neighbours.  A part may find more than its share of neighbours but never misses one, so
the sums over all parts are exact up to the k-th distance.

Many models (folds, repeats, bootstrap resamples) are searched at once: they differ only in
how many ballots of a code each of them trains on, which is kept as numbers beside the code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

BITS_PER_VOTE = 2

#: Leading votes by which codes are grouped inside a task.
DEFAULT_BLOCK = 8

#: The most parts of the query codes, and the fewest codes worth a part.
QUERY_PARTS, QUERY_ROWS = 32, 250

#: The most training codes in a part, and the most numbers that stand beside them.
TRAIN_ROWS, TRAIN_CELLS = 400_000, 50_000_000

#: Queries that one step looks at together, and neighbours that it sums together.
STEP_QUERIES, STEP_PAIRS = 256, 100_000


def vote_code(votes: Sequence[Column]) -> Column:
    """Indicator bit mask of a ballot: 'y' -> 0b10, 'n' -> 0b01, '?' -> 0b00 per vote."""
    width = len(votes)
    code = F.lit(0).cast("bigint")
    for i, v in enumerate(votes):
        shift = BITS_PER_VOTE * (width - 1 - i)
        bits = F.when(v == "y", F.lit(2)).when(v == "n", F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        code = code + F.shiftleft(bits, shift)
    return code


def code_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two indicator masks."""
    return F.bit_count(a.bitwiseXOR(b)).cast("int")


class Near:
    """Training codes in one task, found ring by ring around a few queries."""

    def __init__(self, codes: np.ndarray, low: int):
        """``codes`` are sorted; they are grouped by what is left above their ``low`` lowest bits."""
        self.codes, self.low = codes, low
        self.tops, starts = np.unique(codes >> low, return_index=True)
        self.starts, self.sizes = starts, np.diff(np.append(starts, len(codes)))

    def _at(self, tops: np.ndarray) -> np.ndarray:
        """The places of all codes in some groups."""
        sizes = self.sizes[tops]
        return np.repeat(self.starts[tops] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def rings(self, asked: np.ndarray, farthest: int) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
        """(distance, [(queries, training codes), ...]) by places, for each distance in turn.

        All ``asked`` agree above the ``low`` lowest bits.  Send a mask of the queries that go on.
        """
        top, here, seen = np.bitwise_count(self.tops ^ (asked[0] >> self.low)), np.arange(len(asked)), []
        for distance in range(farthest + 1):
            new = self._at(np.flatnonzero(top == distance))
            if len(new):
                seen.append((new, np.bitwise_count(asked[here, None] ^ self.codes[new])))
            found = []
            for columns, away in seen:
                row, column = np.nonzero(away == distance)
                if len(row):
                    found.append((here[row], columns[column]))
            wanted = (yield distance, found)[here]
            if not wanted.all():
                here, seen = here[wanted], [(columns, away[wanted]) for columns, away in seen]
                if not len(here):
                    return


def _alike(codes: np.ndarray, low: int) -> Iterator[slice]:
    """Slices of sorted codes that agree above their ``low`` lowest bits, of at most STEP_QUERIES codes."""
    borders = np.append(np.unique(codes >> low, return_index=True)[1], len(codes))
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        yield from (slice(at, min(at + STEP_QUERIES, end)) for at in range(start, end, STEP_QUERIES))


def _meet(train: DataFrame, queries: DataFrame, low: int, cells: int, compare: Callable, longs: Sequence[str], ints: Sequence[str]) -> DataFrame:
    """``compare(train part, query part)`` for every two parts; both tables have one row for each ``code``.

    ``compare`` yields blocks of rows, each as its columns: those in ``longs``, then those in ``ints``.
    """
    n_train, n_queries = train.count(), queries.count()
    most = max(1, min(TRAIN_ROWS, TRAIN_CELLS // cells))
    train_parts, query_parts = max(1, -(-n_train // most)), max(1, min(QUERY_PARTS, n_queries // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda code, n: F.pmod(F.xxhash64(code), F.lit(n)).cast("int")
    left = train.withColumn("_held", dealt(F.col("code"), train_parts)).withColumn("_asked", every(query_parts))
    # both tables can stem from one, and a cogroup tells their columns apart only under new names
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    right = queries.withColumn("_asked", dealt(F.shiftright("code", low), query_parts)).withColumn("_held", every(train_parts))
    keys = ["_held", "_asked"]
    schema = pa.schema([*((name, pa.int64()) for name in longs), *((name, pa.int32()) for name in ints)])

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        nothing = [np.empty(0, np.int64)] * len(schema)
        blocks = [nothing, *compare(left, right)] if len(left) and len(right) else [nothing]
        return pa.table([pa.array(np.concatenate(column), field.type, safe=False) for column, field in zip(zip(*blocks, strict=True), schema, strict=True)], schema)

    kinds = ", ".join([*(f"{name} long" for name in longs), *(f"{name} int" for name in ints)])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compared, kinds)


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists as the row and the value of every element."""
    column = table[name].combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False)), column.flatten().to_numpy(zero_copy_only=False)


def distance_histograms(
    train: DataFrame,
    queries: DataFrame,
    width: int,
    group_cols: Sequence[str] = (),
    block: int = DEFAULT_BLOCK,
    k_max: int | None = None,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Training weight per (group, query code, distance, label).

    ``train``: group columns, ``code``, ``label``, whole-numbered ``weight``.
    ``queries``: group columns, ``code`` (duplicates allowed).
    ``shared``: code, label and weight that every group trains on besides its own rows,
    whose weights may then be negative: ballots that a group leaves out.
    Returns group columns, ``code``, ``dist``, ``label``, ``weight``: one row per distance
    at which some training weight lies, or, with ``k_max``, at least those up to the
    ``k_max``-th neighbour.
    """
    g, spark = list(group_cols), train.sparkSession
    asked = cut_lineage(queries.select(*g, "code").distinct())
    # at most a few hundred models and a few labels
    groups = [tuple(r) for r in asked.select(*g).distinct().orderBy(*g).collect()] if g else [()]
    labelled = train.select("label") if shared is None else train.select("label").union(shared.select("label"))
    labels = sorted(r[0] for r in labelled.distinct().collect())
    n_models, n_labels = len(groups), len(labels)
    kinds = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for c in g for f in [asked.schema[c]]), "model int"])
    numbered = F.broadcast(spark.createDataFrame([(*key, i) for i, key in enumerate(groups)], kinds))
    with_model = lambda df: df.join(numbered, g) if g else df.withColumn("model", F.lit(0))

    # cell 0.. holds what all models train on by label, the next cells what each trains on besides
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("label")).cast("int") - 1
    rows = with_model(train).select("code", ((F.col("model") + 1) * n_labels + place).alias("cell"), "weight")
    if shared is not None:
        rows = rows.union(shared.select("code", place, "weight"))
    summed = rows.groupBy("code", "cell").agg(F.sum("weight").cast("long").alias("weight")).where("weight != 0")
    held = cut_lineage(summed.groupBy("code").agg(F.collect_list(F.struct("cell", "weight")).alias("own")).select("code", "own.cell", "own.weight"))
    wanted = cut_lineage(with_model(asked).groupBy("code").agg(F.collect_list("model").alias("models")))
    low = BITS_PER_VOTE * max(0, width - block)

    def compare(left: pa.Table, right: pa.Table) -> Iterator[list[np.ndarray]]:
        order = np.argsort(left["code"].to_numpy())
        weights = np.zeros((len(order), (n_models + 1) * n_labels), np.int32)
        (at, cell), (_, weight) = _lists(left, "cell"), _lists(left, "weight")
        weights[np.argsort(order)[at], cell] = weight
        near = Near(left["code"].to_numpy()[order], low)
        query_order = np.argsort(right["code"].to_numpy())
        codes, scored = right["code"].to_numpy()[query_order], np.zeros((len(query_order), n_models), bool)
        at, model = _lists(right, "models")
        scored[np.argsort(query_order)[at], model] = True
        for some in _alike(codes, low):
            own, so_far = scored[some], np.zeros((some.stop - some.start, n_models), np.int64)
            rings = near.rings(codes[some], BITS_PER_VOTE * width)
            try:
                distance, found = next(rings)
                while True:
                    ring = np.zeros((len(own), weights.shape[1]), np.int64)
                    for row, column in found:
                        for start in range(0, len(row), STEP_PAIRS):
                            r, c = row[start : start + STEP_PAIRS], column[start : start + STEP_PAIRS]
                            first = np.flatnonzero(np.diff(r, prepend=-1))
                            ring[r[first]] += np.add.reduceat(weights[c], first, axis=0)
                    each = ring[:, n_labels:].reshape(-1, n_models, n_labels) + ring[:, None, :n_labels]
                    i, m, c = np.nonzero((each > 0) & own[:, :, None])
                    yield [codes[some][i], each[i, m, c], np.full(len(i), distance), m, c]
                    so_far += each.sum(axis=2)
                    distance, found = rings.send(np.ones(len(own), bool) if k_max is None else ((so_far < k_max) & own).any(axis=1))
            except StopIteration:
                pass

    found = _meet(held, wanted, low, (n_models + 1) * max(1, n_labels), compare, ["code", "weight"], ["dist", "model", "place"])
    named = found.join(numbered, "model") if g else found
    label = F.element_at(F.array(*map(F.lit, labels)), F.col("place") + 1) if labels else F.lit(None).cast("string")
    # all later steps work code by code, so the rows move once
    return named.withColumn("label", label).repartition(*g, "code").groupBy(*g, "code", "dist", "label").agg(F.sum("weight").alias("weight"))


def nearest_histograms(
    train: DataFrame, queries: DataFrame, width: int, k_max: int, group_cols: Sequence[str] = (), shared: DataFrame | None = None
) -> DataFrame:
    """Distance histograms with all that k-NN with k <= ``k_max`` needs, kept for several readers."""
    return cut_lineage(distance_histograms(train, queries, width, group_cols, k_max=k_max, shared=shared), keep_layout=True)


def kth_distance(hist: DataFrame, ks: Sequence[int], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, code, k): the k-th smallest distance and the weight within it.

    If the training weight is below k, every training ballot is a
    neighbour.  The window is per code, whose rows are bounded by the
    number of distinct distances.
    """
    g = list(group_cols)
    per_dist = hist.groupBy(*g, "code", "dist").agg(F.sum("weight").alias("w"))
    w = Window.partitionBy(*g, "code").orderBy("dist")
    cum = per_dist.select(
        *g,
        "code",
        "dist",
        F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.max("dist").over(Window.partitionBy(*g, "code")).alias("max_dist"),
    )
    with_k = cum.select("*", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    reached = with_k.where((F.col("cum") >= F.col("k")) | (F.col("dist") == F.col("max_dist")))
    return reached.groupBy(*g, "code", "k").agg(
        F.min("dist").alias("kth_dist"),
        F.min_by("cum", "dist").alias("n_neighbors"),
    )


def knn_votes(
    hist: DataFrame, ks: Sequence[int], group_cols: Sequence[str] = (), positive: str | None = None
) -> DataFrame:
    """Per (group, code, k): predicted label, neighbour weight and positive weight.

    The prediction is the label with the most neighbour weight; equal
    weights go to the label that sorts first.
    """
    g = list(group_cols)
    kth = kth_distance(hist, ks, g)
    inside = hist.join(kth, [*g, "code"], "inner").where(F.col("dist") <= F.col("kth_dist"))
    by_label = inside.groupBy(*g, "code", "k", "label").agg(F.sum("weight").alias("votes"))
    pos = F.lit(positive) if positive is not None else F.lit(None).cast("string")
    return by_label.groupBy(*g, "code", "k").agg(
        F.min_by("label", F.struct((-F.col("votes")).alias("v"), F.col("label").alias("l"))).alias("predicted"),
        F.sum("votes").alias("n_neighbors"),
        F.sum(F.when(F.col("label") == pos, F.col("votes")).otherwise(F.lit(0))).alias("n_positive"),
    )


def neighbour_pairs(train_codes: DataFrame, query_radius: DataFrame, width: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """(query_code, train_code, dist) for every pair within the query's radius.

    ``train_codes`` has ``code``, ``query_radius`` code and ``radius``, the largest distance
    still wanted for that query code.
    """
    held = cut_lineage(train_codes.select("code").distinct())
    asked = cut_lineage(query_radius.groupBy("code").agg(F.max("radius").cast("int").alias("radius")))
    low = BITS_PER_VOTE * max(0, width - block)

    def compare(left: pa.Table, right: pa.Table) -> Iterator[list[np.ndarray]]:
        near = Near(np.sort(left["code"].to_numpy()), low)
        order = np.argsort(right["code"].to_numpy())
        codes, radius = right["code"].to_numpy()[order], right["radius"].to_numpy()[order]
        for some in _alike(codes, low):
            rings = near.rings(codes[some], int(radius[some].max()))
            try:
                distance, found = next(rings)
                while True:
                    for row, column in found:
                        inside = radius[some][row] >= distance
                        yield [codes[some][row[inside]], near.codes[column[inside]], np.full(inside.sum(), distance)]
                    distance, found = rings.send(radius[some] > distance)
            except StopIteration:
                pass

    return _meet(held, asked, low, 1, compare, ["query_code", "train_code"], ["dist"])
