"""Nearest neighbours over shifted space-filling curves.

Every vector is projected to a few dimensions and placed on several Hilbert curves,
each with a projection and shift of its own.  Spark range-partitions the vectors by
their place on each curve.  A query is compared with its own window of the curve and
the windows on both sides; the best of all curves are merged.

Where vectors have few real neighbours, as evenly spread ones do, no curve keeps most
of them together.  The merged result then only gives a lower bound on the score of a
query's last neighbour, and blocks of the first curve that could hold anything better,
by their centre and radius, are compared in full.  So the result is exact, at a cost
that falls with how well the vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored, table

CURVES, DIMENSIONS, BITS = 4, 6, 10

#: Rows of a curve window, and of the larger blocks that are ruled out or compared in full.
WINDOW_ROWS, BLOCK_ROWS, QUERY_ROWS = 1024, 16_384, 4096

FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows), each coordinate below 2**bits.

    Coordinates are turned into the curve's transposed form bit by bit from the top,
    by exchanging or inverting lower bits, then Gray-coded and interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            set_here = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_here, low, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> bit & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Where vectors lie on one of the curves, by direction."""
    random = np.random.default_rng([curve, vectors.shape[1]])
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    spread = vectors @ axes / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(vectors.shape[1])
    place = (1 / (1 + np.exp(-1.7 * spread)) + random.random(axes.shape[1])) / 2
    return hilbert_keys((place * (1 << BITS)).astype(np.int64), BITS)


def _first_of_equals(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """The rows that are among the ``k`` smallest ids of their vector; no query has others among its first ``k``."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    group = np.unique(rows, return_inverse=True)[1]
    order = np.lexsort((ids, group))
    place = np.arange(len(ids)) - np.searchsorted(group[order], group[order])
    return np.sort(order[place < k])


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """Each query's ``k`` largest inner products with other rows, none below ``least``; ties to smaller ids."""
    first = _first_of_equals(ids, vectors, k + 1)
    ids, vectors, out = ids[first], vectors[first], []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        scores = queries[part] @ vectors.T
        scores[query_ids[part, None] == ids[None, :]] = -np.inf
        cut = np.maximum(least[part], np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else -np.inf)
        # products in a matrix differ in their last bits with their place; near ties are summed again alike
        margin = 1e-12 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
        at, row = np.nonzero((scores >= (cut - margin)[:, None]) & np.isfinite(scores))
        exact = (queries[part][at] * vectors[row]).sum(axis=1)
        found = pd.DataFrame({"query_id": query_ids[part][at], "vec_id": ids[row], "score": exact})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(found.groupby("query_id").head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})


def _matrix(packed: pd.Series | list[bytes], kind: str) -> np.ndarray:
    return np.stack([np.frombuffer(v, kind) for v in packed]).astype(np.float64)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding) that have an id and finite, non-zero components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0)
    )


def curve_matches(placed: DataFrame, kind: str, k: int) -> DataFrame:
    """The best matches of each query within neighbouring windows of each curve."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows: list[pd.DataFrame] = []

        def middle(around: list[pd.DataFrame], own: pd.DataFrame) -> pd.DataFrame:
            rows, asked = pd.concat(around), own[own["is_query"]]
            least = np.full(len(asked), -np.inf)
            if not len(asked):
                return asked[["vec_id"]].assign(query_id=0, score=0.0)[["query_id", "vec_id", "score"]]
            return best_matches(asked["vec_id"].to_numpy(), _matrix(asked["vector"], kind), least, rows["vec_id"].to_numpy(), _matrix(rows["vector"], kind), k)

        for batch in batches:
            for _, rows in batch.groupby("curve", sort=False):
                for start in range(0, len(rows), WINDOW_ROWS):
                    if windows and windows[-1]["curve"].iloc[0] != rows["curve"].iloc[0]:
                        yield middle(windows[-2:], windows[-1])
                        windows = []
                    windows = [*windows[-2:], rows.iloc[start : start + WINDOW_ROWS]]
                    if len(windows) > 1:
                        yield middle(windows, windows[-2])
        if windows:
            yield middle(windows[-2:], windows[-1])

    return placed.mapInPandas(compare, FOUND)


def remaining_matches(placed: DataFrame, known: DataFrame, kind: str, k: int) -> DataFrame:
    """Matches at least as good as each query's ``k``-th known one, from all blocks that can hold any."""
    first = placed.where("curve = 0")
    last = known.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    queries = first.where("is_query").join(last, "vec_id", "left")
    parts = max(1, -(-queries.count() // QUERY_ROWS))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        least = rows["least"].fillna(-np.inf).to_numpy(np.float64)
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "query_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "queries": [b"".join(rows["vector"])], "least": [least.tobytes()]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        block = lambda: pd.DataFrame({"ids": [pd.concat(held)["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [b"".join(pd.concat(held)["vector"])]})
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield block()
                held = []
        if held:
            yield block()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples():
                ids, query_ids = np.frombuffer(x.ids, np.int64), np.frombuffer(x.query_ids, np.int64)
                vectors = np.frombuffer(x.vectors, kind).reshape(len(ids), -1).astype(np.float64)
                queries = np.frombuffer(x.queries, kind).reshape(len(query_ids), -1).astype(np.float64)
                least, centre = np.frombuffer(x.least), vectors.mean(axis=0)
                radius = np.linalg.norm(vectors - centre, axis=1).max()
                most = queries @ centre + np.linalg.norm(queries, axis=1) * radius
                open_ = most >= least - 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
                if open_.any():
                    yield best_matches(query_ids[open_], queries[open_], least[open_], ids, vectors, k)

    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).groupBy("part").applyInPandas(
        pack, "part int, query_ids binary, queries binary, least binary"
    )
    packed = first.select("vec_id", "vector").mapInPandas(blocks, "ids binary, vectors binary")
    dealt = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(asked, "part").mapInPandas(compare, FOUND)


def nearest(vectors: DataFrame, every: int, k: int, exact: bool = True) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row whose vec_id ``every`` divides.

    ``vectors`` has vec_id and embedding, all of one length.  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and a query with fewer
    candidates gets them all.  Rows without an id, and vectors that are null, zero or
    hold null or non-finite components, take no part; a vec_id that repeats is a
    candidate once for each different vector.  Other columns are ignored.  Without
    ``exact`` only the curves are searched.
    """
    kind = "<f4" if "float" in dict(vectors.dtypes)["embedding"] else "<f8"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.iloc[start : start + 2048]
                rows = np.stack(list(part["embedding"])).astype(kind)
                for curve in range(CURVES):
                    keys = curve_keys(rows.astype(np.float64), curve)
                    yield pd.DataFrame({"curve": curve, "key": keys, "vec_id": part["vec_id"], "is_query": part["vec_id"] % every == 0, "vector": [r.tobytes() for r in rows]})

    rows = usable(vectors).mapInPandas(place, "curve int, key long, vec_id long, is_query boolean, vector binary")
    placed = stored(rows, "curves").repartitionByRange("curve", "key").sortWithinPartitions("curve", "key")
    known = stored(_best(curve_matches(placed, kind, k), k), "curve-matches")
    if exact:
        known = _best(known.drop("rank").unionByName(remaining_matches(placed, known, kind, k)), k)
    return known.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return nearest(table(spark, tables_dir, "embeddings"), every=20, k=20)
