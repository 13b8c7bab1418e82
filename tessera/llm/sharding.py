"""Even shards by histogram sort.

Rows are ordered by a 64-bit key: a hash of the text above a hash of the doc_id,
so equal texts lie together and a text with very many copies can still be cut.
Splitters between shards are found by counting: every round sums the exact bytes
below a set of candidate keys in all partitions at once, keeps the interval around
each target and probes inside it, until the bytes below a candidate meet the
tolerance.  Only those sums reach the caller.  Rows then move once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored, table

LOWEST, HIGHEST = -(2**63), 2**63 - 1

#: Candidate keys that a round counts inside each open interval.
PROBES = 32


def text_key(text: Column, doc_id: Column) -> Column:
    """The sorting key: 32 bits of the text's hash, then 32 bits of the id's."""
    high = F.call_function("shiftleft", F.hash(text).cast("long"), F.lit(32))
    return high.bitwiseOR(F.hash(doc_id).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def bytes_below(rows: DataFrame, probes: Sequence[int]) -> np.ndarray:
    """The exact sum of ``size`` over the rows whose key is below each probe (ascending)."""
    edges = np.asarray(probes, dtype=np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(edges) + 1, dtype=np.int64)
        for batch in batches:
            np.add.at(total, np.searchsorted(edges, batch["key"].to_numpy(), side="right"), batch["size"].to_numpy())
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bin": filled, "bytes": total[filled]})

    sums = rows.select("key", "size").mapInPandas(count, "bin long, bytes long").groupBy("bin").agg(F.sum("bytes").alias("bytes"))
    total = np.zeros(len(edges) + 1, dtype=np.int64)
    for row in sums.collect():  # one row for each probe at most
        total[row["bin"]] = row["bytes"]
    return np.cumsum(total)


def splitters(rows: DataFrame, parts: int, tolerance: float) -> list[int]:
    """``parts - 1`` ascending keys that part the bytes of ``rows`` evenly.

    A splitter's error is at most ``tolerance`` times a part, or half of the row
    that the ideal cut goes through.  Where the tolerance allows, a cut moves to
    the border between two texts.
    """
    total = int(bytes_below(rows, [LOWEST])[-1])
    targets = [total * i / parts for i in range(1, parts)]
    allowed = tolerance * total / parts
    low, high = [(LOWEST, 0)] * len(targets), [(HIGHEST, total)] * len(targets)
    found: dict[int, int] = {}
    while len(found) < len(targets):
        spans = {(low[i][0], high[i][0]) for i in range(len(targets)) if i not in found}
        probes = sorted({a + (b - a) * j // (PROBES + 1) for a, b in spans for j in range(PROBES + 2)})
        below = bytes_below(rows, probes)
        for i in range(len(targets)):
            if i in found:
                continue
            after = int(np.searchsorted(below[:-1], targets[i], side="right"))
            if after:
                low[i] = (probes[after - 1], int(below[after - 1]))
            if after < len(probes):
                high[i] = (probes[after], int(below[after]))
            nearest = min(low[i], high[i], key=lambda x: abs(x[1] - targets[i]))
            if abs(nearest[1] - targets[i]) <= allowed or high[i][0] - low[i][0] <= 1:
                found[i] = nearest[0]
    cuts = [found[i] for i in range(len(targets))]
    borders = sorted({b for c in cuts for b in (c >> 32 << 32, min((c >> 32) + 1 << 32, HIGHEST))})
    at_border = dict(zip(borders, bytes_below(rows, borders).tolist(), strict=False)) if borders else {}
    for i, cut in enumerate(cuts):
        near = min((cut >> 32 << 32, min((cut >> 32) + 1 << 32, HIGHEST)), key=lambda b: abs(at_border[b] - targets[i]))
        if abs(at_border[near] - targets[i]) <= allowed:
            cuts[i] = near
    return sorted(cuts)


def shard(rows: DataFrame, shards: int = 16, tolerance: float = 0.005, ranges_per_shard: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` has key (see :func:`text_key`), size and doc_id, and any further
    columns, which travel along.  Each shard is dealt out as ``ranges_per_shard``
    key ranges, so that no task gets a whole shard.  ``rows`` is read several
    times: pass a stored table.  An empty table gives no rows; rows that agree in
    key and doc_id get neighbouring slots in either order.
    """
    edges = np.asarray(splitters(rows, shards * ranges_per_shard, tolerance * ranges_per_shard), dtype=np.int64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key.to_numpy(), side="right").astype("int32"))

    ranged = rows.withColumn("_range", range_of("key"))
    counts = [0] * (len(edges) + 1)
    for row in ranged.groupBy("_range").count().collect():  # one row for each range
        counts[row["_range"]] = row["count"]
    starts = [sum(counts[i // ranges_per_shard * ranges_per_shard : i]) for i in range(len(counts))]
    place = F.row_number().over(Window.partitionBy("_range").orderBy("key", "doc_id"))
    start = F.element_at(F.lit(np.asarray(starts, dtype=np.int64)), F.col("_range") + 1)
    return (
        ranged.withColumn("slot", (place - 1 + start).cast("long"))
        .withColumn("shard", F.floor(F.col("_range") / ranges_per_shard).cast("int"))
        .drop("_range")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` with all their columns as ``path``/shard=0..N-1, in slot order within each file.

    Columns of ``docs`` named shard or slot give way to the new ones.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row")
    rows = docs.select("doc_id", row, text_key(text, F.col("doc_id")).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"))
    shard(stored(rows, "sharding-rows"), shards).select("row.*", "slot", "shard").write.partitionBy("shard").parquet(path)


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes, described by size and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_key(text, F.col("doc_id")).alias("key"),
    )
    return shard(stored(rows, "sharding-rows")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
