"""Tagged bibliography dumps: raw chunks in, one row per tagged record out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import tagged
from tessera.sources.text_files import read_records

BIB_RECORDS_SCHEMA = "rec_id bigint, source string, harvested_at timestamp, value string"


def read_bib_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a bib_records parquet table (rec_id, source, harvested_at, value)."""
    return spark.read.parquet(path)


def split_records(chunks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each chunk's ``value`` at every ``#*`` into tagged records.

    ``piece_no`` counts the delimiters before a piece, so text ahead of the
    first ``#*`` is piece 0.  Zero-length pieces are dropped; white-space-only
    pieces stay.  The piece is kept byte for byte as ``record``.  Splitting is
    a per-row generator, so it pipelines with the scan and never shuffles.
    """
    pieces = chunks.select(
        "rec_id",
        *keep,
        F.posexplode(F.split("value", tagged.RECORD_DELIMITER_REGEX, -1)).alias("piece_no", "record"),
    )
    return pieces.where(F.length("record") > 0).select(
        "rec_id", F.col("piece_no").cast("int").alias("piece_no"), "record", *keep
    )


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """The tagged records of raw dump files: file_name, start and record.

    A record is the text between two ``#*``, or between one and an end of the file, kept
    byte for byte; ``start`` is the position of its first byte.  Empty records are dropped.
    """
    records = read_records(spark, path, tagged.RECORD_DELIMITER)
    return records.where(F.length("record") > 0).select("file_name", "start", "record")


# DuckDB rendition of the scan, used as an independent check of split_records.
TAGGED_RECORD_SCAN_SQL = """
SELECT rec_id, CAST(piece_no AS INTEGER) AS piece_no, record
FROM (
  SELECT rec_id, unnest(string_split(value, '#*')) AS record,
         generate_subscripts(string_split(value, '#*'), 1) - 1 AS piece_no
  FROM bib_records
)
WHERE length(record) > 0
"""
