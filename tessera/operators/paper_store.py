"""A paper table with one current version per paper id, maintained by upserts.

Re-harvested and corrected records carry the same paper id.  The current
version is the record harvested last (a missing harvest time counts as
earliest); ties go to the larger rec_id, then the larger piece_no.  Choosing
the maximum of a total order is associative and commutative, so merging
batches in any split, in any order, or merging one batch twice gives the
same table.

The table lies in parts by paper id (see ``snapshots``): a merge rewrites the
parts that its papers belong to, and readers see complete merges only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import citations
from tessera.operators.snapshots import Snapshots

PAPER_COLUMNS = ("paper_id", "title", "refs", "rec_id", "piece_no", "harvested_at")
PAPERS = "paper_id string, title string, refs array<string>, rec_id bigint, piece_no int, harvested_at timestamp"
# Stand-in for a missing harvest time: earlier than any real one.
EARLIEST = "0001-01-01 00:00:00"


def version_order() -> Column:
    """What decides between two records of a paper: the later harvest, then the larger place in the dump."""
    return F.struct(
        F.coalesce(F.col("harvested_at"), F.to_timestamp(F.lit(EARLIEST))).alias("t"),
        F.col("rec_id").alias("r"),
        F.col("piece_no").alias("p"),
    )


def latest_versions(papers: DataFrame, columns: tuple[str, ...] = PAPER_COLUMNS) -> DataFrame:
    """One row per paper_id: ``columns`` of the record with the latest (harvested_at, rec_id, piece_no).

    ``max_by`` is a partial aggregate, so a paper re-harvested many times is
    reduced map-side before the shuffle.
    """
    usable = papers.where(F.col("paper_id").isNotNull() & (F.col("paper_id") != ""))
    row = F.struct(*[F.col(c) for c in columns])
    best = usable.groupBy("paper_id").agg(F.max_by(row, version_order()).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in columns])


def batch_papers(chunks: DataFrame) -> DataFrame:
    """Parse raw chunks into paper rows carrying their chunk's harvest time."""
    return citations.papers_from_chunks(chunks, keep=("harvested_at",)).select(*PAPER_COLUMNS)


def _store(spark: SparkSession, folder: str) -> Snapshots:
    return Snapshots(spark, folder, {"papers": PAPERS})


def read_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The current paper table."""
    return _store(spark, folder).read("papers")


def merge_batch(spark: SparkSession, folder: str, chunks: DataFrame) -> None:
    """Upsert one batch of raw chunks into the table."""
    store, incoming = _store(spark, folder), latest_versions(batch_papers(chunks))
    parts = store.touched(incoming)
    store.write({"papers": (latest_versions(store.read("papers", parts).unionByName(incoming)), parts)})
