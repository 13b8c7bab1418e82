import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import citations, pagerank
from tessera.plans import citation_job, citation_queries as cq
from tessera.sources.bibliography import TAGGED_RECORD_SCAN_SQL, split_records
from tests.oracle import assert_same

# A small made-up dump: a normal record, a title with '#', two records
# glued together without ids, an empty record and a bare '#index'.
MALFORMED = "#*Alpha\n#indexA\n#%B\n#%C\n\n#*C# Beta\n#indexB\n#%C\n\n#*#*NoId\n#%A\n#*Bare\n#index 7\n#%\n"


def chunks(spark, values):
    rows = [(i + 1, "src", None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "rec_id bigint, source string, harvested_at timestamp, value string")


def edges_df(spark, pairs):
    rows = [(1, 0, i + 1, s, d) for i, (s, d) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rec_id bigint, piece_no int, pos int, src string, dst string")


def test_malformed_records_parse(spark):
    recs = split_records(chunks(spark, [MALFORMED]))
    assert recs.count() == 4  # two empty pieces are dropped
    papers = {r.piece_no: r for r in citations.parse_papers(recs).collect()}
    assert sorted(papers) == [1, 2, 4, 5]
    assert papers[1].paper_id == "A" and papers[1].refs == ["B", "C"] and papers[1].title == "Alpha"
    assert papers[2].paper_id == "B" and papers[2].title == "C"
    assert papers[4].paper_id is None and papers[4].refs == ["A"] and papers[4].title == "NoId"
    assert papers[5].paper_id == "" and papers[5].refs == [""] and papers[5].title == "Bare"
    edges = citations.edges_from_chunks(chunks(spark, [MALFORMED]))
    assert sorted((r.src, r.dst) for r in edges.collect()) == [("A", "B"), ("A", "C"), ("B", "C")]


def test_split_round_trip(spark):
    values = ["a#*#*b#*", "", "#*x\r\n#index1\n", "  \n", "no delimiter"]
    pieces = chunks(spark, values).select("rec_id", F.split("value", r"#\*", -1).alias("p"))
    rebuilt = {r.rec_id: "#*".join(r.p) for r in pieces.collect()}
    assert [rebuilt[i + 1] for i in range(len(values))] == values
    kept = split_records(chunks(spark, values)).collect()
    assert all(len(r.record) > 0 for r in kept)
    assert any(r.record == "  \n" for r in kept)  # white space only stays


FIVE = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "E"), ("D", "C")]


def test_five_vertex_distribution_and_weights(spark):
    edges = edges_df(spark, FIVE)
    dist = {r.in_degree: r.fraction for r in citations.in_degree_distribution(edges).collect()}
    assert dist == pytest.approx({1: 0.6, 3: 0.2})
    weights = {(r.src, r.dst): r.weight for r in citations.edge_weights(edges).collect()}
    assert weights == pytest.approx({("A", "B"): 1 / 12, ("A", "C"): 0.5, ("B", "C"): 1.0, ("C", "A"): 1.0, ("D", "C"): 1.0})


def test_five_vertex_ranks(spark):
    edges = edges_df(spark, FIVE)
    one = {r.paper_id: r.rank for r in pagerank.weighted_pagerank(edges, steps=1).collect()}
    assert one == pytest.approx({"A": 0.2, "B": 0.044166667, "C": 0.455})
    ten = {r.paper_id: r.rank for r in pagerank.weighted_pagerank(edges, steps=10).collect()}
    assert ten == pytest.approx({"A": 0.137758298, "B": 0.039817694, "C": 0.123260003}, abs=1e-9)


def test_chains_go_empty(spark):
    chain11 = [(str(i), str(i + 1)) for i in range(10)]
    assert pagerank.weighted_pagerank(edges_df(spark, chain11)).count() == 0
    chain12 = [(str(i), str(i + 1)) for i in range(11)]
    rows = pagerank.weighted_pagerank(edges_df(spark, chain12)).collect()
    assert [(r.paper_id, round(r.rank, 12)) for r in rows] == [("10", round(1 / 12, 12))]


def test_degree_laws(spark, data_dir):
    edges = cq.citation_edges(spark, os.path.join(data_dir, "sf0.01"))
    n = edges.count()
    assert citations.in_degree(edges).agg(F.sum("in_degree")).first()[0] == n
    assert citations.out_degree(edges).agg(F.sum("out_degree")).first()[0] == n
    w = citations.edge_weights(edges).agg(F.min("weight"), F.max("weight")).first()
    assert 0 < w[0] and w[1] <= 1


def test_vertex_ids_unique_and_stable(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    a = cq.vertex_id_encoding(spark, d)
    assert a.select("vid").distinct().count() == a.count()
    edges = edges_df(spark, FIVE)
    small = {r.paper_id: r.vid for r in citations.vertex_id_encoding(edges).collect()}
    big = {r.paper_id: r.vid for r in a.collect()}
    assert all(big[k] == v for k, v in small.items() if k in big)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("tagged_record_scan", TAGGED_RECORD_SCAN_SQL),
        ("paper_table", citations.PAPER_TABLE_SQL),
        ("malformed_record_quarantine", citations.MALFORMED_RECORD_QUARANTINE_SQL),
        ("citing_papers", citations.CITING_PAPERS_SQL),
        ("citation_edges", citations.CITATION_EDGES_SQL),
        ("graph_vertices", citations.GRAPH_VERTICES_SQL),
        ("vertex_count", citations.VERTEX_COUNT_SQL),
        ("in_degree", citations.IN_DEGREE_SQL),
        ("out_degree", citations.OUT_DEGREE_SQL),
        ("in_degree_histogram", citations.IN_DEGREE_HISTOGRAM_SQL),
        ("in_degree_distribution", citations.IN_DEGREE_DISTRIBUTION_SQL),
        ("source_degree_totals", citations.SOURCE_DEGREE_TOTALS_SQL),
        ("edge_target_degrees", citations.EDGE_TARGET_DEGREES_SQL),
        ("edge_weights", citations.EDGE_WEIGHTS_SQL),
        ("rank_init", pagerank.RANK_INIT_SQL),
        ("rank_step", pagerank.RANK_STEP_SQL),
        ("weighted_pagerank", pagerank.WEIGHTED_PAGERANK_SQL),
        ("top_k_ranks", pagerank.TOP_K_RANKS_SQL),
        ("top_papers_report", pagerank.TOP_PAPERS_REPORT_SQL),
        ("paper_upsert", citations.PAPER_UPSERT_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_duckdb(spark, data_dir, name, sql, scale):
    d = os.path.join(data_dir, scale)
    assert_same(getattr(cq, name)(spark, d), d, sql)


def test_exports_round_trip(spark, data_dir, out_dir):
    d = os.path.join(data_dir, "sf0.01")
    report = citation_job.run(spark, cq.bib_path(d), out_dir)
    links = citation_job.read_links(spark, out_dir)
    assert links.count() == cq.citation_edges(spark, d).count()
    dist = {r.in_degree: r.fraction for r in citation_job.read_degree_distribution(spark, out_dir).collect()}
    expected = {r.in_degree: r.fraction for r in cq.in_degree_distribution(spark, d).collect()}
    assert dist == expected  # doubles read back exactly
    top = citation_job.read_top_papers(spark, out_dir).collect()
    assert len(top) == report.count()
    ranks = [r.rank for r in top]
    assert ranks == sorted(ranks, reverse=True)


def test_job_requires_locations(spark):
    with pytest.raises(SystemExit):
        citation_job.run(spark, None, None)


def test_approximations(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    exact = cq.vertex_count(spark, d).first()
    est = cq.approx_vertex_count(spark, d).first()
    assert abs(est.n_vertices_estimate - exact.n_vertices) <= 0.02 * exact.n_vertices
    assert est.n_edges == exact.n_edges
    degrees = sorted(r.in_degree for r in cq.in_degree(spark, d).collect())
    m = len(degrees)
    for r in cq.approx_in_degree_quantiles(spark, d).collect():
        below = sum(1 for x in degrees if x < r.in_degree)
        at_most = sum(1 for x in degrees if x <= r.in_degree)
        assert below <= (r.p + 0.01) * m and at_most >= (r.p - 0.01) * m


def test_title_keeps_a_space_before_a_trailing_line_separator(spark):
    from tessera.functions import tagged

    df = spark.createDataFrame([("abc \u0085",), (" \tabc \n",)], "record string")
    assert [r[0] for r in df.select(tagged.title(F.col("record"))).collect()] == ["abc \u0085", "abc"]


def test_a_rank_step_moves_ranks_only(spark):
    pairs = [(str(i), str(j)) for i in range(40) for j in range(40) if i != j and (i * j) % 7 < 2]
    weights = pagerank.rank_weights(edges_df(spark, pairs))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for ranks of a large graph
    try:
        ranks = pagerank.initial_ranks(weights, 40)
        for _ in range(2):
            ranks = pagerank.rank_step(weights, ranks, 40)
        plan = ranks._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # one for the sums of each step; the weights stay where they are
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 2 and all("dst" in line for line in exchanges), plan
