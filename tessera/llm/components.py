"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def _stars(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Tie the neighbours of every vertex to the smallest vertex around it.

    With ``keep_larger`` only larger neighbours move (a large star), else the
    smaller ones (a small star).  Each vertex needs one minimum, which combines
    before the shuffle, and the new edges come from a join, so a vertex with very
    many neighbours is never gathered in one place.
    """
    around = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if keep_larger else edges
    least = around.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    joined = around.join(least, "src")
    moved = joined.where("dst > src" if keep_larger else "dst <= src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    if not keep_larger:
        moved = moved.unionByName(least.select("src", F.col("low").alias("dst")))
    return moved.where("src != dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every vertex of ``links`` (a, b); the component's smallest id names it.

    Repeated links, both directions of a link and links of a vertex with itself are
    fine; vertices that only link to themselves are left out.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).where("src != dst").distinct(),
        "links",
    )
    before = None
    while True:
        edges = stored(_stars(_stars(edges, keep_larger=True), keep_larger=False), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component_id")).unionByName(
        edges.select(F.col("dst").alias("id"), F.col("dst").alias("component_id")).distinct()
    )
