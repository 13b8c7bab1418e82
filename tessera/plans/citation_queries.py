"""Citation queries over a folder of tables: each takes (spark, tables_dir).

``tables_dir`` holds ``bib_records.parquet``.  Queries that write files take
an optional output folder; without one they write below the shared
checkpoint folder named by the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import citations, closeness, graph_store, impact, loops, numeric_trees, pagerank, paper_store, related
from tessera.operators.positions import ordered_position
from tessera.plans import citation_job
from tessera.session import cut_lineage, scratch_path
from tessera.sources.ballots import holdout_cut
from tessera.sources.bibliography import read_bib_records, split_records


def bib_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/bib_records.parquet"


def _chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bib_records(spark, bib_path(tables_dir))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.edges_from_chunks(_chunks(spark, tables_dir))


def tagged_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_records(_chunks(spark, tables_dir))


def paper_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.papers_from_chunks(_chunks(spark, tables_dir))


def malformed_record_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the records without a usable paper id to a table of their own, and return it."""
    refused = citations.records_without_id(_chunks(spark, tables_dir))
    out = out or scratch_path(spark, "malformed_records")
    refused.write.parquet(out)
    return spark.read.schema(refused.schema).parquet(out)


def citing_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.citing_papers_sql(paper_table(spark, tables_dir), "papersView")


def citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edges(spark, tables_dir)


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.graph_vertices(_edges(spark, tables_dir))


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.vertex_count(_edges(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.in_degree(_edges(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.out_degree(_edges(spark, tables_dir))


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.in_degree_histogram(_edges(spark, tables_dir))


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.in_degree_distribution(_edges(spark, tables_dir))


def source_degree_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.source_degree_totals(citations.edge_target_degrees(_edges(spark, tables_dir)))


def edge_target_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.edge_target_degrees(_edges(spark, tables_dir))


def edge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.edge_weights(_edges(spark, tables_dir))


def weighted_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.weighted_adjacency(citations.edge_weights(_edges(spark, tables_dir)))


def vertex_id_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.vertex_id_encoding(_edges(spark, tables_dir))


def rank_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = cut_lineage(_edges(spark, tables_dir))
    n = pagerank.vertex_total(edges)
    weights = citations.edge_weights(edges)
    return pagerank.initial_ranks(weights, max(n, 1))


def rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank.weighted_pagerank(cut_lineage(_edges(spark, tables_dir)), steps=1)


def weighted_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank.weighted_pagerank(cut_lineage(_edges(spark, tables_dir)))


def top_k_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank.top_k_ranks(weighted_pagerank(spark, tables_dir))


def top_papers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    papers = cut_lineage(paper_table(spark, tables_dir))  # the dump is parsed once
    edges = citations.citation_edges(papers)
    top = pagerank.top_k_ranks(pagerank.weighted_pagerank(edges))
    return pagerank.top_papers_report(top, papers, edges)


def citation_links_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "citation_links_export")
    citation_job.write_links(_edges(spark, tables_dir), out)
    return citation_job.read_links(spark, out)


def degree_distribution_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "degree_distribution_export")
    citation_job.write_degree_distribution(citations.in_degree_distribution(_edges(spark, tables_dir)), out)
    return citation_job.read_degree_distribution(spark, out)


def top_papers_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "top_papers_export")
    citation_job.write_top_papers(top_papers_report(spark, tables_dir), out)
    return citation_job.read_top_papers(spark, out)


def citation_network_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "citation_network_report")
    return citation_job.run(spark, bib_path(tables_dir), out)


def approx_vertex_count(spark: SparkSession, tables_dir: str, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of N (standard error ``relative_sd``) and the exact edge count.

    Both come from one pass over the edge ends; each task keeps a fixed-size
    sketch, so memory does not grow with the graph.
    """
    edges = _edges(spark, tables_dir)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("paper_id"))
    return ends.agg(
        F.approx_count_distinct("paper_id", relative_sd).cast("double").alias("n_vertices_estimate"),
        (F.count("*") / 2).cast("bigint").alias("n_edges"),
    )


QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch of in-degree; rank error about 1/accuracy."""
    degrees = citations.in_degree(_edges(spark, tables_dir))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    q = degrees.agg(F.percentile_approx("in_degree", probs, accuracy).alias("q"))
    return q.select(
        F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("in_degree"))).alias("z")
    ).select(F.col("z.p").cast("double").alias("p"), F.col("z.in_degree").cast("bigint").alias("in_degree"))


def paper_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the dump into a paper table, merge it again (a no-op), return the table."""
    table = table or scratch_path(spark, "paper_upsert")
    chunks = _chunks(spark, tables_dir)
    paper_store.merge_batch(spark, table, chunks)
    paper_store.merge_batch(spark, table, chunks)
    return paper_store.read_papers(spark, table)


def citation_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of papers that cite one another in a circle."""
    return loops.citation_loops(_edges(spark, tables_dir))


def citation_closeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near each cited paper stands to all papers that build on it, directly or through others."""
    return closeness.citation_closeness(_edges(spark, tables_dir))


def related_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cited paper the ten papers most often cited together with it."""
    return related.related_papers(_edges(spark, tables_dir))


def citation_graph_refresh(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Keep a stored citation graph current: the earlier half of the harvest arrives first, then the whole dump."""
    folder = folder or scratch_path(spark, "citation_graph")
    chunks = _chunks(spark, tables_dir)
    half = chunks.agg(F.percentile_approx("harvested_at", 0.5)).first()[0]
    graph_store.merge_batch(spark, folder, chunks.where(F.col("harvested_at") <= F.lit(half)))
    graph_store.merge_batch(spark, folder, chunks)
    return graph_store.read_graph(spark, folder)


def author_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers, citations and h-index of every author."""
    return impact.author_impact(cut_lineage(impact.current_papers(_chunks(spark, tables_dir))))


def venue_impact_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-year impact factor of every journal and conference, year by year."""
    return impact.venue_impact(cut_lineage(impact.current_papers(_chunks(spark, tables_dir))))


def highly_cited_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from year, reference count and author count which papers are cited more than the median one."""
    papers = cut_lineage(impact.current_papers(_chunks(spark, tables_dir)))
    cited = papers.join(impact.citation_counts(papers), "paper_id", "left").select(
        "paper_id",
        "year",
        F.size("refs").cast("bigint").alias("n_references"),
        F.coalesce(F.size("authors"), F.lit(0)).cast("bigint").alias("n_authors"),
        F.coalesce("citations", F.lit(0)).alias("citations"),
        F.md5("paper_id").alias("digest"),
    )
    placed = cut_lineage(ordered_position(cited, ["digest"]))
    n = placed.count()
    # one row for each number of citations: at most the root of twice all references
    so_far = F.sum("count").over(Window.orderBy("citations"))
    upper_half = placed.groupBy("citations").count().withColumn("so_far", so_far).where(F.col("so_far") * 2 >= n)
    median = upper_half.agg(F.min("citations")).first()[0]
    rows = placed.withColumn("actual", F.col("citations") > F.lit(median))
    cut, columns = holdout_cut(n), ["year", "n_references", "n_authors"]
    tree = numeric_trees.fit_tree(rows.where(F.col("position") < cut), columns, "actual")
    test = rows.where(F.col("position") >= cut)
    return test.select("paper_id", *columns, "actual", numeric_trees.predicted(tree).alias("predicted"))


def streaming_links_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the dump's chunks into <out>/links, restart once, and read the lines back."""
    from tessera.streaming import citations as streaming

    out = out or scratch_path(spark, "streaming_links_export")
    checkpoint = f"{out}/_checkpoint"
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        streaming.start_links_export(
            streaming.read_chunk_stream(spark, bib_path(tables_dir), files_per_batch=1000), out, checkpoint
        ).awaitTermination()
    return streaming.read_links(spark, out)


def streaming_in_degree(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the dump's chunks into running in-degree counts, restart once, read them."""
    from tessera.streaming import citations as streaming

    out = out or scratch_path(spark, "streaming_in_degree")
    checkpoint = f"{out}/_checkpoint"
    for _ in range(2):
        streaming.start_in_degree(
            streaming.read_chunk_stream(spark, bib_path(tables_dir), files_per_batch=1000), out, checkpoint
        ).awaitTermination()
    return streaming.read_in_degree(spark, out)
