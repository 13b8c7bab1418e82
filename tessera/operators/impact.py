"""Who and what is cited: reports over the current version of every paper."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import tagged
from tessera.operators.citations import PAPERS_SQL
from tessera.operators.paper_store import latest_versions
from tessera.sources.bibliography import split_records


def current_papers(chunks: DataFrame) -> DataFrame:
    """(paper_id, refs, authors, year, venue) of each paper's current version; refs are without empty ones."""
    record = F.col("record")
    parsed = split_records(chunks, keep=("harvested_at",)).select(
        "rec_id",
        "piece_no",
        "harvested_at",
        tagged.paper_id(record).alias("paper_id"),
        F.filter(tagged.references(record), lambda ref: ref != "").alias("refs"),
        tagged.authors(record).alias("authors"),
        tagged.year(record).alias("year"),
        tagged.venue(record).alias("venue"),
    )
    return latest_versions(parsed, ("paper_id", "refs", "authors", "year", "venue"))


def citation_counts(papers: DataFrame) -> DataFrame:
    """(paper_id, citations): the references to each cited id, repeats and self-citations included."""
    return papers.select(F.explode("refs").alias("paper_id")).groupBy("paper_id").agg(F.count("*").alias("citations"))


def author_impact(papers: DataFrame) -> DataFrame:
    """Papers, citations and h-index of every author of ``papers`` (:func:`current_papers`).

    Papers are first counted by author and number of citations.  The h-index comes from
    these counts, of which even an author with very many papers has few: an author has h if
    h papers are cited h times or more.
    """
    cited = papers.select("paper_id", "authors").join(citation_counts(papers), "paper_id", "left")
    by_count = cited.select(F.explode("authors").alias("author"), F.coalesce("citations", F.lit(0)).alias("citations")).groupBy("author", "citations").agg(F.count("*").alias("papers"))
    at_least = F.sum("papers").over(Window.partitionBy("author").orderBy(F.desc("citations")))
    return by_count.withColumn("h", F.least("citations", at_least)).groupBy("author").agg(
        F.sum("papers").alias("n_papers"), F.sum(F.col("papers") * F.col("citations")).alias("n_citations"), F.max("h").alias("h_index")
    )


def venue_impact(papers: DataFrame) -> DataFrame:
    """The two-year impact factor of every venue: citations in a year to its papers of the two years before.

    Only years in which any paper at all appeared have rows.  Uncited venues stay, with 0.
    """
    dated = papers.where("year is not null")
    placed = dated.where("venue != ''").select("paper_id", "venue", F.col("year").alias("published"))
    years = dated.select("year").distinct()  # four digits, so 10,000 rows at most
    counted = lambda year: F.explode(F.array(year + 1, year + 2)).alias("year")
    papers_of = placed.select("venue", counted(F.col("published"))).groupBy("venue", "year").agg(F.count("*").alias("n_papers"))
    references = dated.select("year", F.explode("refs").alias("paper_id")).groupBy("year", "paper_id").agg(F.count("*").alias("n"))
    cited = references.join(placed, "paper_id").where((F.col("year") - F.col("published")).isin(1, 2))
    cited = cited.groupBy("venue", "year").agg(F.sum("n").alias("n_citations"))
    n_citations = F.coalesce("n_citations", F.lit(0))
    return papers_of.join(F.broadcast(years), "year").join(cited, ["venue", "year"], "left").select(
        "venue", "year", "n_papers", n_citations.alias("n_citations"), (n_citations / F.col("n_papers")).alias("impact_factor")
    )


# --------------------------------------------------------------------------
# DuckDB renditions used as independent checks (views: bib_records)
# --------------------------------------------------------------------------

CURRENT_PAPERS_SQL = f"""
WITH p AS ({PAPERS_SQL}),
latest AS (
  SELECT * FROM p WHERE paper_id <> ''
  QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY harvested_at DESC NULLS LAST, rec_id DESC, piece_no DESC) = 1
)
SELECT paper_id, list_filter(refs, lambda x: x <> '') AS refs,
       CASE WHEN strpos(record, '#@') > 0 THEN regexp_extract(record, '#@([^\\n\\r]*)', 1) END AS authors,
       TRY_CAST(regexp_extract(substr(record, nullif(strpos(record, '#t'), 0) + 2, 4), '^[0-9]{{4}}$') AS INTEGER) AS year,
       CASE WHEN strpos(record, '#c') > 0
            THEN regexp_replace(regexp_extract(record, '#c([^\\n\\r]*)', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END AS venue
FROM latest
"""

CITATION_GRAPH_SQL = f"""
WITH p AS ({CURRENT_PAPERS_SQL}),
i AS (SELECT id, count(*) AS n FROM (SELECT unnest(refs) AS id FROM p) GROUP BY id)
SELECT coalesce(paper_id, id) AS paper_id, paper_id IS NOT NULL AS has_record,
       coalesce(n, 0) AS in_degree, coalesce(len(refs), 0) AS out_degree
FROM p FULL JOIN i ON paper_id = id
"""

AUTHOR_IMPACT_SQL = f"""
WITH p AS ({CURRENT_PAPERS_SQL}),
i AS (SELECT id, count(*) AS n FROM (SELECT unnest(refs) AS id FROM p) GROUP BY id),
a AS (
  SELECT DISTINCT paper_id, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS author
  FROM (SELECT paper_id, unnest(string_split(authors, ',')) AS name FROM p)
),
c AS (
  SELECT author, coalesce(n, 0) AS n, row_number() OVER (PARTITION BY author ORDER BY coalesce(n, 0) DESC) AS place
  FROM a LEFT JOIN i ON paper_id = id WHERE author <> ''
)
SELECT author, count(*) AS n_papers, CAST(sum(n) AS BIGINT) AS n_citations, count(*) FILTER (WHERE n >= place) AS h_index
FROM c GROUP BY author
"""

VENUE_IMPACT_SQL = f"""
WITH p AS (SELECT * FROM ({CURRENT_PAPERS_SQL}) WHERE year IS NOT NULL),
y AS (SELECT DISTINCT year FROM p),
r AS (SELECT year AS citing, unnest(refs) AS id FROM p),
v AS (SELECT paper_id, venue, year AS published FROM p WHERE venue <> ''),
n AS (SELECT venue, y.year, count(*) AS n_papers FROM v JOIN y ON y.year - published IN (1, 2) GROUP BY ALL),
c AS (SELECT venue, citing AS year, count(*) AS n_citations FROM v JOIN r ON id = paper_id AND citing - published IN (1, 2) GROUP BY ALL)
SELECT venue, year, n_papers, coalesce(n_citations, 0) AS n_citations, coalesce(n_citations, 0) / n_papers AS impact_factor
FROM n LEFT JOIN c USING (venue, year)
"""
