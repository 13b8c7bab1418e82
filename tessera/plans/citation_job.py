"""The whole citation job: dump -> edges -> distribution -> PageRank -> top ten.

Side outputs are headerless UTF-8 text without quoting:

* ``<out>/links``         one ``src<TAB>dst`` line per edge, repeats kept
* ``<out>/indegreeDist``  one ``in_degree,fraction`` line per in-degree
* ``<out>/topten``        one ``title<TAB>in_links<TAB>rank`` line per report row,
                          in rank order, in a single file

The papers feed the links file, the distribution, the weights and the report,
so they are written once to the shared checkpoint folder and every consumer
reads that copy instead of re-parsing the dump.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tagged import clean_text_field
from tessera.operators import citations, pagerank
from tessera.session import cut_lineage
from tessera.sources.bibliography import read_bib_records
from tessera.sources.text_sinks import read_delimited, write_lines

USAGE = "usage: citation_job <bib_records input path> <output folder>"


def write_links(edges: DataFrame, out: str) -> str:
    path = f"{out}/links"
    write_lines(F.concat_ws("\t", "src", "dst"), edges, path)
    return path


def write_degree_distribution(distribution: DataFrame, out: str) -> str:
    """``d,fraction`` lines; a double's string form reads back to the same double."""
    path = f"{out}/indegreeDist"
    write_lines(
        F.concat_ws(",", F.col("in_degree").cast("string"), F.col("fraction").cast("string")),
        distribution,
        path,
    )
    return path


def write_top_papers(report: DataFrame, out: str) -> str:
    """One file in position order; tabs and line breaks in titles become spaces."""
    path = f"{out}/topten"
    ordered = report.coalesce(1).sortWithinPartitions("position", "paper_id")
    write_lines(
        F.concat_ws(
            "\t",
            clean_text_field(F.col("title")),
            F.col("in_links").cast("string"),
            F.col("rank").cast("string"),
        ),
        ordered,
        path,
        single_file=True,
    )
    return path


def read_links(spark: SparkSession, out: str) -> DataFrame:
    return read_delimited(spark, f"{out}/links", "\t", [("src", "string"), ("dst", "string")])


def read_degree_distribution(spark: SparkSession, out: str) -> DataFrame:
    return read_delimited(
        spark, f"{out}/indegreeDist", ",", [("in_degree", "bigint"), ("fraction", "double")]
    )


def read_top_papers(spark: SparkSession, out: str) -> DataFrame:
    return read_delimited(
        spark,
        f"{out}/topten",
        "\t",
        [("title", "string"), ("in_links", "bigint"), ("rank", "double")],
    )


def run(
    spark: SparkSession,
    input_path: str | None,
    out: str | None,
    steps: int = pagerank.STEPS,
    damping: float = pagerank.DAMPING,
    k: int = pagerank.TOP_K,
) -> DataFrame:
    """Run the whole job and return the top-ten report rows.

    Stops with a usage message, writing nothing, unless both an input and an
    output location are given.
    """
    if not input_path or not out:
        raise SystemExit(USAGE)
    chunks = read_bib_records(spark, input_path)
    papers = cut_lineage(citations.papers_from_chunks(chunks))
    edges = citations.citation_edges(papers)
    write_links(edges, out)
    write_degree_distribution(citations.in_degree_distribution(edges), out)
    ranks = pagerank.weighted_pagerank(edges, steps=steps, damping=damping)
    top = pagerank.top_k_ranks(ranks, k)
    report = cut_lineage(pagerank.top_papers_report(top, papers, edges))
    write_top_papers(report, out)
    return report.select("paper_id", "title", "in_links", "rank")


def main(argv: list[str]) -> None:
    spark = SparkSession.builder.appName("citation_job").getOrCreate()
    args = argv[1:]
    run(spark, args[0] if len(args) > 0 else None, args[1] if len(args) > 1 else None)


if __name__ == "__main__":
    main(sys.argv)
