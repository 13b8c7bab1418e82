"""Row positions in a global order without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Here rows are range-partitioned on the ordering key, each range
is numbered locally, and each range's start offset comes from a small table
of per-range counts (one row per range and group), the same idea as
``zipWithIndex`` expressed with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def ordered_position(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    ``order_cols`` must order the rows of a group totally (ties would make
    positions depend on execution).  Groups may be few and large: a group
    spread over many ranges is numbered by all of them in parallel.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample of the input, and the order of rows
    # arriving from a shuffle varies between runs, so the range assignment
    # is materialised once; the counts and the local numbers below then
    # read the same assignment, also after a lost executor.
    ranged = cut_lineage(
        df.repartitionByRange(n_parts, *[F.col(c) for c in group_cols + order_cols]).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    counts = ranged.groupBy(*group_cols, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(local) - 1)
    return (
        numbered.join(offsets, [*group_cols, "_range"], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def running_total(df: DataFrame, order_cols: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come before in ``order_cols``.

    Like :func:`ordered_position`, with amounts in place of single rows.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order_cols).withColumn("_range", F.spark_partition_id()))
    preceding = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(preceding(Window.orderBy("_range"))), F.lit(0)).alias("_offset"))
    local = F.coalesce(F.sum(value).over(preceding(Window.partitionBy("_range").orderBy(*order_cols))), F.lit(0))
    return ranged.withColumn(name, local).join(offsets, "_range").withColumn(name, F.col(name) + F.col("_offset")).drop("_range", "_offset")
