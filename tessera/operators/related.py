"""Related papers by co-citation: papers that the same papers cite.

Every citing paper pairs all papers in its reference list.  A long list makes very many
pairs, so it is cut into slices and the pairs of slices go to different tasks.  A pair is
made once, in one order, and counted where it is made before it moves.  Papers are numbered
in the order of their ids, so that a pair is a single number until the end.  A paper that is
cited with nearly all others has a row for each of them; each task keeps its first few
before the rows of one paper meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.citations import EDGES_SQL
from tessera.operators.positions import ordered_position
from tessera.session import cut_lineage

#: References in one slice of a list.
SLICE = 256


def reference_pairs(edges: DataFrame) -> DataFrame:
    """(a, b), a < b, once for each paper that cites both; ``edges`` has src and dst."""
    lists = edges.groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("refs")).where(F.size("refs") > 1).select("refs")
    short = lists.where(F.size("refs") <= SLICE).select(F.col("refs").alias("left"), F.col("refs").alias("right"))
    starts = F.sequence(F.lit(1), F.size("refs"), F.lit(SLICE))
    slices = lists.where(F.size("refs") > SLICE).withColumn("i", F.explode(starts))
    slices = slices.withColumn("j", F.explode(F.filter(starts, lambda start: start >= F.col("i"))))
    own = lambda start: F.slice("refs", F.col(start), SLICE)
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long = slices.select(own("i").alias("left"), own("j").alias("right")).repartition(parts)
    return short.union(long).select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")


def related_papers(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each cited paper the ``k`` papers most often cited together with it.

    Returns paper_id, position (from 1), related_id and n_citing, the number of papers that
    cite both.  Ties go to the smaller related_id.  Repeated references count once.
    """
    names = cut_lineage(ordered_position(edges.select("dst").distinct().dropna(), ["dst"], name="number"))
    numbered = edges.join(names, "dst").select("src", F.col("number").alias("dst"))
    # a number takes 32 bits: there are fewer than two billion cited papers
    pair = F.shiftleft("a", 32).bitwiseOR(F.col("b"))
    counts = reference_pairs(numbered).select(pair.alias("pair")).groupBy("pair").agg(F.count("*").alias("n_citing"))
    a, b = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    ways = F.array(F.struct(a.alias("paper"), b.alias("related")), F.struct(b.alias("paper"), a.alias("related")))
    both = counts.select(F.explode(ways).alias("way"), "n_citing").select("way.*", "n_citing")
    # a limit on row numbers is applied in every task before the shuffle, too
    order = Window.partitionBy("paper").orderBy(F.desc("n_citing"), "related")
    first = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    named = lambda number, name: names.select(F.col("number").alias(number), F.col("dst").alias(name))
    return first.join(named("paper", "paper_id"), "paper").join(named("related", "related_id"), "related").select(
        "paper_id", "position", "related_id", "n_citing"
    )


# DuckDB rendition used as an independent check (view: bib_records).
RELATED_PAPERS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({EDGES_SQL})),
c AS (SELECT x.dst AS paper_id, y.dst AS related_id, count(*) AS n_citing
      FROM e x JOIN e y ON x.src = y.src AND x.dst <> y.dst GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY n_citing DESC, related_id COLLATE "binary") AS position FROM c)
SELECT paper_id, CAST(position AS INTEGER) AS position, related_id, n_citing FROM r WHERE position <= 10
"""
