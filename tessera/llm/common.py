"""Small helpers that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The written table cuts the lineage: later steps survive lost executors
    without repeating the work behind it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


#: Bits of the map that :func:`may_hold` reads.
FILTER_BITS = 1 << 24


def may_hold(keys: DataFrame, key: Column) -> Column:
    """A condition that is true for every key in ``keys`` (one column) and for few others.

    It keeps rows without a partner out of a join's shuffle.  The bit map behind it
    has a fixed size, whatever the number of keys; when it fills up, more rows pass
    and are sorted out by the join.
    """
    slot = lambda k: F.pmod(F.xxhash64(k), F.lit(FILTER_BITS))
    word = lambda k: F.shiftright(slot(k), 5)
    bit = lambda k: F.pmod(slot(k), F.lit(32)).cast("int")
    own = F.col(keys.columns[0])
    marks = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(own))).alias("bits")
    marked = keys.groupBy(word(own).alias("id")).agg(marks)
    words = keys.sparkSession.range(FILTER_BITS >> 5).join(marked, "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    bits = words.agg(in_order.getField("bits")).scalar()
    return F.call_function("getbit", F.element_at(bits, (word(key) + 1).cast("int")), bit(key)) == 1


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row's key falls in one of ``folds`` hash folds (crc32 of the key as text)."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def sampled(key: Column, share: float | Column, salt: str = "") -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1_000_000)) < share * 1_000_000
