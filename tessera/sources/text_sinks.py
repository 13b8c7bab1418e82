"""Headerless delimited text outputs, written without quoting.

``DataFrameWriter.csv`` would quote fields holding separators, so lines are
built with ``concat_ws`` and written with the text writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: Column, df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one text line per row of ``df`` to ``path`` (overwriting it)."""
    out = df.select(lines.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Read headerless delimited lines back into typed columns."""
    parts = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(
        *[parts.getItem(i).cast(t).alias(n) for i, (n, t) in enumerate(schema)]
    )
