"""A citation graph that is kept current while harvests arrive.

Only the latest version of each paper counts.  A batch is compared with the stored papers:
every paper that it brings a later version of adds the references of the new version and
takes back those of the old one.  These signed changes are summed for each paper id and
added to its stored degrees, so a batch costs what it changes and the whole graph is never
counted again.

Papers, degrees and unusable records are tables of one store and change together.  A record
that is already stored changes nothing, so batches may be split, ordered and repeated in any
way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import citations
from tessera.operators.paper_store import PAPER_COLUMNS, PAPERS, batch_papers, latest_versions, version_order
from tessera.operators.snapshots import Snapshots
from tessera.session import cut_lineage

TABLES = {
    "papers": PAPERS,
    "degrees": "paper_id string, has_record boolean, in_degree bigint, out_degree bigint",
    "quarantine": "rec_id bigint, piece_no int, reason string, record string, source string, harvested_at timestamp",
}


def store(spark: SparkSession, folder: str) -> Snapshots:
    return Snapshots(spark, folder, TABLES)


def degree_changes(papers: DataFrame, sign: int) -> DataFrame:
    """(paper_id, records, ins, outs) that paper versions add to the graph (``sign`` 1) or take back (-1)."""
    used = papers.select("paper_id", F.filter("refs", lambda ref: ref != "").alias("refs"))
    amount, none = F.lit(sign).cast("long"), F.lit(0).cast("long")
    own = used.select("paper_id", amount.alias("records"), none.alias("ins"), (amount * F.size("refs")).alias("outs"))
    cited = used.select(F.explode("refs").alias("paper_id"), none.alias("records"), amount.alias("ins"), none.alias("outs"))
    return own.union(cited)


def merge_batch(spark: SparkSession, folder: str, chunks: DataFrame) -> None:
    """Bring the stored graph up to date with one batch of raw chunks."""
    tables = store(spark, folder)
    incoming = cut_lineage(latest_versions(batch_papers(chunks)))
    stored = tables.read("papers", tables.touched(incoming))
    held = stored.select("paper_id", F.col("refs").alias("old_refs"), version_order().alias("old_version"))
    later = F.col("old_version").isNull() | (version_order() > F.col("old_version"))
    news = cut_lineage(incoming.join(held, "paper_id", "left").where(later))

    changes: dict = {}
    if parts := tables.touched(news):
        kept = tables.read("papers", parts).join(news, "paper_id", "left_anti")
        changes["papers"] = kept.unionByName(news.select(*PAPER_COLUMNS)), parts

        old = news.where(F.col("old_version").isNotNull()).select("paper_id", F.col("old_refs").alias("refs"))
        sums = [F.sum(c).alias(c) for c in ("records", "ins", "outs")]
        signed = cut_lineage(degree_changes(news, 1).union(degree_changes(old, -1)).groupBy("paper_id").agg(*sums))
        parts = tables.touched(signed)
        before = tables.read("degrees", parts).select("paper_id", F.col("has_record").cast("long"), "in_degree", "out_degree")
        after = before.union(signed).toDF("paper_id", "records", "ins", "outs").groupBy("paper_id").agg(*sums)
        after = after.where("records > 0 or ins > 0")
        changes["degrees"] = after.select("paper_id", F.col("records") > 0, "ins", "outs").toDF("paper_id", "has_record", "in_degree", "out_degree"), parts

    refused = cut_lineage(citations.records_without_id(chunks))
    if parts := tables.touched(refused):
        changes["quarantine"] = tables.read("quarantine", parts).unionByName(refused).dropDuplicates(["rec_id", "piece_no"]), parts
    tables.write(changes)


def read_graph(spark: SparkSession, folder: str) -> DataFrame:
    """(paper_id, has_record, in_degree, out_degree) of every paper that has a current version or is cited by one."""
    return store(spark, folder).read("degrees")
