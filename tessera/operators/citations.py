"""Citation graph operators: papers, edges, degrees and edge weights.

The graph is never materialised as an object: the edge DataFrame *is* the
graph, and vertices, degrees and weights are aggregations over it.  Every
aggregation is a ``groupBy`` (partial aggregation before the shuffle), so a
paper that draws a large share of all citations costs one pre-aggregated row
per map task instead of a hot reducer.  Joins of edges against per-vertex
tables are plain equi-joins; adaptive execution splits a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import tagged
from tessera.sources.bibliography import split_records

# --------------------------------------------------------------------------
# Records -> papers -> edges
# --------------------------------------------------------------------------


def parse_papers(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One paper row per tagged record: paper_id, title and ordered refs."""
    rec = F.col("record")
    return records.select(
        "rec_id",
        "piece_no",
        tagged.paper_id(rec).alias("paper_id"),
        tagged.title(rec).alias("title"),
        tagged.references(rec).alias("refs"),
        *keep,
    )


def papers_from_chunks(chunks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split raw chunks into records and parse each one into a paper row."""
    return parse_papers(split_records(chunks, keep=keep), keep=keep)


def citation_edges(papers: DataFrame) -> DataFrame:
    """Unnest reference lists into (rec_id, piece_no, pos, src, dst) edges.

    ``pos`` is the 1-based position of the ``#%`` tag in its record.  Edges
    with a NULL or empty citing id, or an empty cited id, are dropped;
    repeats, self-citations and re-harvested copies are all kept.
    """
    usable = papers.where(F.col("paper_id").isNotNull() & (F.col("paper_id") != ""))
    exploded = usable.select(
        "rec_id",
        "piece_no",
        F.col("paper_id").alias("src"),
        F.posexplode("refs").alias("pos0", "dst"),
    )
    return exploded.where(F.col("dst") != "").select(
        "rec_id",
        "piece_no",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "src",
        "dst",
    )


def edges_from_chunks(chunks: DataFrame) -> DataFrame:
    """Citation edges straight from raw chunks; only id and refs are parsed."""
    rec = F.col("record")
    records = split_records(chunks)
    papers = records.select(
        "rec_id",
        "piece_no",
        tagged.paper_id(rec).alias("paper_id"),
        tagged.references(rec).alias("refs"),
    )
    return citation_edges(papers)


# --------------------------------------------------------------------------
# Vertices and degrees
# --------------------------------------------------------------------------


def vertex_in_degrees(edges: DataFrame) -> DataFrame:
    """Every vertex with its in-degree, 0 included, in one aggregation.

    Each edge contributes its citing end with weight 0 and its cited end
    with weight 1; summing per id gives the in-degree of every distinct edge
    end, so the vertex set and the in-degrees come from a single shuffle.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("paper_id"), F.lit(0).alias("hit")),
                F.struct(F.col("dst").alias("paper_id"), F.lit(1).alias("hit")),
            )
        ).alias("end")
    )
    return ends.groupBy(F.col("end.paper_id").alias("paper_id")).agg(
        F.sum("end.hit").cast("bigint").alias("in_degree")
    )


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids among all edge ends (cited ids need no record)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("paper_id"))
    return ends.distinct()


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: n_vertices (distinct ends) and n_edges (repeats counted)."""
    per_vertex = vertex_in_degrees(edges)
    return per_vertex.agg(
        F.count("*").alias("n_vertices"),
        F.coalesce(F.sum("in_degree"), F.lit(0)).cast("bigint").alias("n_edges"),
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """Edges pointing at each cited id."""
    return edges.groupBy(F.col("dst").alias("paper_id")).agg(F.count("*").alias("in_degree"))


def out_degree(edges: DataFrame) -> DataFrame:
    """Edges leaving each citing id."""
    return edges.groupBy(F.col("src").alias("paper_id")).agg(F.count("*").alias("out_degree"))


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """Number of vertices at each in-degree (in-degree 0 has no row)."""
    return in_degree(edges).groupBy("in_degree").agg(F.count("*").alias("n_vertices"))


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """Share of all N vertices holding each in-degree d >= 1.

    N counts every edge end, so vertices with in-degree 0 dilute the
    fractions and they sum to at most 1.  The histogram is built over all
    vertices, degree 0 included, and N is its total.  The total is a window
    over the histogram, whose row count is the number of distinct degree
    values: at most sqrt(2 * edges), so it stays small at any scale.
    """
    hist = vertex_in_degrees(edges).groupBy("in_degree").agg(F.count("*").alias("n_vertices"))
    everything = Window.partitionBy()
    return (
        hist.withColumn("n", F.sum("n_vertices").over(everything))
        .where(F.col("in_degree") >= 1)
        .select("in_degree", "n_vertices", (F.col("n_vertices") / F.col("n")).alias("fraction"))
    )


# --------------------------------------------------------------------------
# Edge weights (weighted PageRank)
# --------------------------------------------------------------------------


def edge_target_degrees(edges: DataFrame) -> DataFrame:
    """Attach I(dst) and O(dst) to each edge whose cited paper cites something.

    The inner join with out-degrees drops edges to papers that cite nothing
    (O(v) = 0).  Degrees are counted over all edges.
    """
    ind = in_degree(edges).withColumnRenamed("paper_id", "dst").withColumnRenamed("in_degree", "dst_in_degree")
    outd = out_degree(edges).withColumnRenamed("paper_id", "dst").withColumnRenamed("out_degree", "dst_out_degree")
    degrees = outd.join(ind, "dst", "inner")
    return edges.join(degrees, "dst", "inner").select(
        "rec_id", "piece_no", "pos", "src", "dst", "dst_in_degree", "dst_out_degree"
    )


def source_degree_totals(target_degrees: DataFrame) -> DataFrame:
    """Per citing id, sums of I and O over its kept edges (the weight denominators)."""
    return target_degrees.groupBy("src").agg(
        F.sum("dst_in_degree").alias("sum_in_degree"),
        F.sum("dst_out_degree").alias("sum_out_degree"),
    )


def edge_weights(edges: DataFrame) -> DataFrame:
    """w(u, v) = I(v)/SI(u) * O(v)/SO(u) on every kept edge.

    The per-source denominators come from a ``groupBy`` joined back on
    ``src`` rather than a window: a window would put all edges of one source
    into one task, while the aggregate combines map-side and the join lets
    adaptive execution split a heavy source.
    """
    td = edge_target_degrees(edges)
    totals = source_degree_totals(td)
    return td.join(totals, "src", "inner").select(
        "rec_id",
        "piece_no",
        "pos",
        "src",
        "dst",
        (
            (F.col("dst_in_degree") / F.col("sum_in_degree"))
            * (F.col("dst_out_degree") / F.col("sum_out_degree"))
        ).alias("weight"),
    )


def weighted_adjacency(weights: DataFrame) -> DataFrame:
    """One adjacency list per citing id: (dst, weight) structs sorted by dst, weight.

    This groups a source's edges into one row, which is what the output is;
    the rank iteration itself runs on the flat edge table instead.
    """
    return weights.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("links")
    )


def vertex_id_encoding(edges: DataFrame) -> DataFrame:
    """Give each vertex a 64-bit integer id that is stable across runs.

    The id is ``xxhash64`` of the paper id, so it does not depend on the
    other rows of the input.  A collision would merge two papers, so the
    encoding verifies that every hash is held by one paper id and fails the
    job otherwise (``raise_error`` inside the plan, no driver round trip).
    """
    vertices = graph_vertices(edges).withColumn("vid", F.xxhash64("paper_id"))
    per_hash = vertices.groupBy("vid").agg(F.count("*").alias("ids_per_vid"))
    checked = vertices.join(per_hash, "vid", "inner")
    return checked.select(
        "paper_id",
        F.when(F.col("ids_per_vid") == 1, F.col("vid"))
        .otherwise(F.raise_error(F.concat(F.lit("vertex id collision for "), F.col("paper_id"))))
        .cast("bigint")
        .alias("vid"),
    )


def records_without_id(chunks: DataFrame) -> DataFrame:
    """Records that cannot enter the graph: no ``#index`` (no_id) or an empty id.

    Keeps the raw record and its chunk's source and harvest time so they can
    be repaired apart from the paper data.
    """
    records = split_records(chunks, keep=("source", "harvested_at"))
    pid = tagged.paper_id(F.col("record"))
    return (
        records.select("rec_id", "piece_no", "record", "source", "harvested_at", pid.alias("paper_id"))
        .where(F.col("paper_id").isNull() | (F.col("paper_id") == ""))
        .select(
            "rec_id",
            "piece_no",
            F.when(F.col("paper_id").isNull(), F.lit("no_id")).otherwise(F.lit("empty_id")).alias("reason"),
            "record",
            "source",
            "harvested_at",
        )
    )


def citing_papers_sql(spark_papers: DataFrame, view_name: str = "papersView") -> DataFrame:
    """Register papers as a SQL view and select the records citing something."""
    spark_papers.createOrReplaceTempView(view_name)
    return spark_papers.sparkSession.sql(
        f"SELECT rec_id, piece_no, paper_id, refs FROM {view_name} WHERE size(refs) > 0"
    )


# --------------------------------------------------------------------------
# DuckDB renditions used as independent checks (views: bib_records)
# --------------------------------------------------------------------------

# Records and papers parsed with DuckDB string functions.
PAPERS_SQL = """
WITH pieces AS (
  SELECT rec_id, source, harvested_at,
         unnest(string_split(value, '#*')) AS record,
         generate_subscripts(string_split(value, '#*'), 1) - 1 AS piece_no
  FROM bib_records
), records AS (
  SELECT * FROM pieces WHERE length(record) > 0
)
SELECT rec_id, CAST(piece_no AS INTEGER) AS piece_no, source, harvested_at, record,
       CASE WHEN strpos(record, '#index') > 0
            THEN regexp_extract(record, '#index([A-Za-z0-9]*)', 1) END AS paper_id,
       regexp_replace(split_part(record, '#', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS title,
       regexp_extract_all(record, '#%([A-Za-z0-9]*)', 1) AS refs
FROM records
"""

EDGES_SQL = f"""
WITH papers AS ({PAPERS_SQL}),
ex AS (
  SELECT rec_id, piece_no, paper_id AS src,
         unnest(refs) AS dst, generate_subscripts(refs, 1) AS pos
  FROM papers WHERE paper_id IS NOT NULL AND paper_id <> '' AND len(refs) > 0
)
SELECT rec_id, piece_no, CAST(pos AS INTEGER) AS pos, src, dst FROM ex WHERE dst <> ''
"""

PAPER_TABLE_SQL = f"""
SELECT rec_id, piece_no, paper_id, title, refs FROM ({PAPERS_SQL})
"""

CITING_PAPERS_SQL = f"""
SELECT rec_id, piece_no, paper_id, refs FROM ({PAPERS_SQL}) WHERE len(refs) > 0
"""

MALFORMED_RECORD_QUARANTINE_SQL = f"""
SELECT rec_id, piece_no,
       CASE WHEN paper_id IS NULL THEN 'no_id' ELSE 'empty_id' END AS reason,
       record, source, harvested_at
FROM ({PAPERS_SQL}) WHERE paper_id IS NULL OR paper_id = ''
"""

CITATION_EDGES_SQL = EDGES_SQL

GRAPH_VERTICES_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT src AS paper_id FROM e UNION SELECT dst FROM e
"""

VERTEX_COUNT_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS n_vertices,
       (SELECT count(*) FROM e) AS n_edges
"""

IN_DEGREE_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT dst AS paper_id, count(*) AS in_degree FROM e GROUP BY dst
"""

OUT_DEGREE_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT src AS paper_id, count(*) AS out_degree FROM e GROUP BY src
"""

IN_DEGREE_HISTOGRAM_SQL = f"""
WITH e AS ({EDGES_SQL}), d AS (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst)
SELECT in_degree, count(*) AS n_vertices FROM d GROUP BY in_degree
"""

IN_DEGREE_DISTRIBUTION_SQL = f"""
WITH e AS ({EDGES_SQL}),
d AS (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst),
n AS (SELECT count(*) AS n FROM (SELECT src FROM e UNION SELECT dst FROM e))
SELECT in_degree, count(*) AS n_vertices, count(*) / max(n.n) AS fraction
FROM d, n GROUP BY in_degree
"""

EDGE_TARGET_DEGREES_SQL = f"""
WITH e AS ({EDGES_SQL}),
i AS (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*) AS c FROM e GROUP BY src)
SELECT e.rec_id, e.piece_no, e.pos, e.src, e.dst, i.c AS dst_in_degree, o.c AS dst_out_degree
FROM e JOIN i ON e.dst = i.id JOIN o ON e.dst = o.id
"""

SOURCE_DEGREE_TOTALS_SQL = f"""
WITH t AS ({EDGE_TARGET_DEGREES_SQL})
SELECT src, sum(dst_in_degree)::BIGINT AS sum_in_degree, sum(dst_out_degree)::BIGINT AS sum_out_degree
FROM t GROUP BY src
"""

EDGE_WEIGHTS_SQL = f"""
WITH t AS ({EDGE_TARGET_DEGREES_SQL}),
s AS (SELECT src, sum(dst_in_degree) AS si, sum(dst_out_degree) AS so FROM t GROUP BY src)
SELECT t.rec_id, t.piece_no, t.pos, t.src, t.dst,
       (t.dst_in_degree / s.si) * (t.dst_out_degree / s.so) AS weight
FROM t JOIN s USING (src)
"""

PAPER_UPSERT_SQL = f"""
WITH p AS ({PAPERS_SQL}),
u AS (SELECT * FROM p WHERE paper_id IS NOT NULL AND paper_id <> '')
SELECT paper_id,
       arg_max(title, (coalesce(harvested_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), rec_id, piece_no)) AS title,
       arg_max(refs, (coalesce(harvested_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), rec_id, piece_no)) AS refs,
       arg_max(rec_id, (coalesce(harvested_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), rec_id, piece_no)) AS rec_id,
       arg_max(piece_no, (coalesce(harvested_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), rec_id, piece_no)) AS piece_no,
       arg_max(harvested_at, (coalesce(harvested_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), rec_id, piece_no)) AS harvested_at
FROM u GROUP BY paper_id
"""

STREAMING_IN_DEGREE_SQL = IN_DEGREE_SQL
STREAMING_LINKS_EXPORT_SQL = f"SELECT src, dst FROM ({EDGES_SQL})"
CITATION_LINKS_EXPORT_SQL = STREAMING_LINKS_EXPORT_SQL
