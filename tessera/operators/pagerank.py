"""Weighted PageRank over the citation edge table.

Definition (Xing and Ghorbani weighting, teleport term divided by N):

    E'      edges (u, v) whose cited paper v cites something itself
    w(u,v)  I(v)/SI(u) * O(v)/SO(u)          (see citations.edge_weights)
    r0(u)   1/N for every source u of E'
    r'(v)   d * sum(w(u,v) * r(u)) + (1 - d)/N over E' edges with a ranked u

A vertex that receives nothing in a step has no rank afterwards, so only the
ends of long enough walks survive and shallow acyclic graphs end up empty.
There is no convergence test; the step count is a parameter.

Plan shape: the weights are partitioned and sorted by ``src`` once and written
to the shared checkpoint folder with that layout.  A step joins them where
they lie; only the ranks move, as per-``dst`` sums that are combined before
their shuffle and arrive where the next step needs them.  Ranks are checkpointed every few steps so a
lost executor replays at most that many steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import citations
from tessera.session import cut_lineage

DAMPING = 0.85
STEPS = 10
TOP_K = 10
# Ranks are compared after rounding to this many decimals, so that sums
# taken in a different order cannot reorder near-equal ranks.
RANK_ORDER_DECIMALS = 15


def vertex_total(edges: DataFrame) -> int:
    """N, the number of distinct edge ends (one small aggregate action)."""
    return int(citations.vertex_count(edges).first()["n_vertices"])


def rank_weights(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """(src, dst, weight) for every kept edge, partitioned and sorted by src and made durable."""
    weights = citations.edge_weights(edges).select("src", "dst", "weight")
    spark = edges.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(weights.repartition(n_parts, "src").sortWithinPartitions("src"), keep_layout=True)


def initial_ranks(weights: DataFrame, n: int) -> DataFrame:
    """rank 1/N for every source of a kept edge."""
    return weights.select(F.col("src").alias("paper_id")).distinct().withColumn("rank", F.lit(1.0 / n))


def rank_step(weights: DataFrame, ranks: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """One step: push rank * weight along kept edges, sum per cited id, damp."""
    sent = weights.join(ranks, weights["src"] == ranks["paper_id"], "inner").select(
        "dst", (F.col("weight") * F.col("rank")).alias("share")
    )
    return sent.groupBy(F.col("dst").alias("paper_id")).agg(
        (F.lit(damping) * F.sum("share") + F.lit((1.0 - damping) / n)).alias("rank")
    )


def weighted_pagerank(
    edges: DataFrame,
    steps: int = STEPS,
    damping: float = DAMPING,
    checkpoint_every: int = 5,
) -> DataFrame:
    """(paper_id, rank) after ``steps`` steps; vertices receiving nothing drop out."""
    n = vertex_total(edges)
    if n == 0:
        return edges.sparkSession.createDataFrame([], "paper_id string, rank double")
    weights = rank_weights(edges)
    ranks = initial_ranks(weights, n)
    for step in range(1, steps + 1):
        ranks = rank_step(weights, ranks, n, damping)
        if checkpoint_every and step % checkpoint_every == 0 and step < steps:
            ranks = cut_lineage(ranks)
    return ranks


def top_k_ranks(ranks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest ranks with 1-based position; ties broken by paper_id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps k rows, so nothing large moves.
    """
    order = [F.round("rank", RANK_ORDER_DECIMALS).desc(), F.col("paper_id").asc()]
    top = ranks.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "paper_id",
        "rank",
    )


def top_papers_report(top: DataFrame, papers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add title and in-link count to the top papers.

    One row per top id and record carrying that id, so a paper harvested
    twice appears twice.  The top list has at most k rows and is broadcast;
    records and in-degrees are filtered to those ids before any shuffle.
    """
    small = F.broadcast(top)
    carriers = papers.select("paper_id", "title").join(small.select("paper_id"), "paper_id", "left_semi")
    links = (
        edges.select(F.col("dst").alias("paper_id"))
        .join(small.select("paper_id"), "paper_id", "left_semi")
        .groupBy("paper_id")
        .agg(F.count("*").alias("in_links"))
    )
    return (
        small.join(carriers, "paper_id", "inner")
        .join(links, "paper_id", "left")
        .select(
            "position",
            "paper_id",
            "title",
            F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
            "rank",
        )
    )


# --------------------------------------------------------------------------
# DuckDB renditions used as independent checks (views: bib_records)
# --------------------------------------------------------------------------


def _pagerank_sql(steps: int, damping: float = DAMPING) -> str:
    """Build the rank recursion as ``steps`` chained CTEs over the edge SQL."""
    parts = [
        f"e AS ({citations.EDGES_SQL})",
        "n AS (SELECT count(*) AS n FROM (SELECT src FROM e UNION SELECT dst FROM e))",
        "i AS (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst)",
        "o AS (SELECT src AS id, count(*) AS c FROM e GROUP BY src)",
        "t AS (SELECT e.src, e.dst, i.c AS ic, o.c AS oc FROM e JOIN i ON e.dst = i.id JOIN o ON e.dst = o.id)",
        "s AS (SELECT src, sum(ic) AS si, sum(oc) AS so FROM t GROUP BY src)",
        "w AS (SELECT t.src, t.dst, (t.ic / s.si) * (t.oc / s.so) AS weight FROM t JOIN s USING (src))",
        "r0 AS (SELECT DISTINCT src AS paper_id, 1.0 / (SELECT n FROM n) AS rank FROM w)",
    ]
    for k in range(1, steps + 1):
        parts.append(
            f"r{k} AS (SELECT w.dst AS paper_id, {damping} * sum(w.weight * r.rank) "
            f"+ {1.0 - damping} / (SELECT n FROM n) AS rank "
            f"FROM w JOIN r{k - 1} r ON w.src = r.paper_id GROUP BY w.dst)"
        )
    return "WITH " + ",\n".join(parts)


RANK_INIT_SQL = _pagerank_sql(0) + "\nSELECT paper_id, rank FROM r0"
RANK_STEP_SQL = _pagerank_sql(1) + "\nSELECT paper_id, rank FROM r1"
WEIGHTED_PAGERANK_SQL = _pagerank_sql(STEPS) + f"\nSELECT paper_id, rank FROM r{STEPS}"
TOP_K_RANKS_SQL = (
    _pagerank_sql(STEPS)
    + f""",
top AS (
  SELECT paper_id, rank,
         row_number() OVER (ORDER BY round(rank, {RANK_ORDER_DECIMALS}) DESC, paper_id) AS position
  FROM r{STEPS}
)
SELECT CAST(position AS INTEGER) AS position, paper_id, rank FROM top WHERE position <= {TOP_K}"""
)
TOP_PAPERS_REPORT_SQL = f"""
WITH top AS ({TOP_K_RANKS_SQL}),
p AS ({citations.PAPERS_SQL}),
e AS ({citations.EDGES_SQL}),
l AS (SELECT dst AS paper_id, count(*) AS in_links FROM e GROUP BY dst)
SELECT top.position, top.paper_id, p.title, coalesce(l.in_links, 0) AS in_links, top.rank
FROM top JOIN p ON p.paper_id = top.paper_id LEFT JOIN l ON l.paper_id = top.paper_id
"""
