"""Stored graphs, related papers and impact reports."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph_store, impact, paper_store, related
from tessera.plans import citation_queries as cq
from tests.oracle import assert_same

CHUNKS = "rec_id bigint, source string, harvested_at timestamp, value string"


@pytest.mark.parametrize(
    "query, sql",
    [
        (cq.citation_graph_refresh, impact.CITATION_GRAPH_SQL),
        (cq.author_impact_report, impact.AUTHOR_IMPACT_SQL),
        (cq.venue_impact_factors, impact.VENUE_IMPACT_SQL),
        (cq.related_papers, related.RELATED_PAPERS_SQL),
    ],
)
def test_reports_equal_their_sql(spark, data_dir, query, sql):
    tables = f"{data_dir}/odd"
    assert_same(query(spark, tables), tables, sql)


def harvest(n, seed):
    """Made-up records of 12 papers in many versions, some without an id or harvest time."""
    rng, rows = random.Random(seed), []
    for rec_id in range(n):
        refs = "".join(f"#%p{rng.randrange(15)}\n" for _ in range(rng.randrange(4))) + "#%\n"
        index = rng.choice(["#index\n", "", *[f"#indexp{i}\n" for i in range(12)]])
        rows.append((rec_id, "s", rng.choice([None, f"2026-01-0{rng.randrange(1, 4)} 00:00:00"]), f"#*Title {rec_id}\n{index}{refs}"))
    return rows


def test_any_split_order_and_repetition_of_batches_gives_the_same_graph(spark, out_dir):
    chunks = spark.createDataFrame(harvest(60, 1), CHUNKS.replace("timestamp", "string")).withColumn("harvested_at", F.to_timestamp("harvested_at"))
    at_once, in_parts = f"{out_dir}/once", f"{out_dir}/parts"
    graph_store.merge_batch(spark, at_once, chunks)
    for batch in ("rec_id >= 35", "rec_id < 12", "rec_id between 5 and 40", "rec_id >= 35"):
        graph_store.merge_batch(spark, in_parts, chunks.where(batch))
    both = [graph_store.store(spark, folder) for folder in (at_once, in_parts)]
    for table in graph_store.TABLES:
        one, other = (sorted(map(str, s.read(table).collect())) for s in both)
        assert one == other and one
    sums = graph_store.read_graph(spark, in_parts).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    assert sums[0] == sums[1] > 0


def test_readers_never_see_an_unfinished_merge(spark, out_dir, monkeypatch):
    first = spark.createDataFrame([(1, "s", None, "#*One\n#indexa\n"), (2, "s", None, "#*Two\n#indexb\n")], CHUNKS)
    second = spark.createDataFrame([(3, "s", None, "#*One again\n#indexa\n")], CHUNKS)
    paper_store.merge_batch(spark, out_dir, first)
    files = lambda: {f"{d}/{f}" for d, _, names in os.walk(f"{out_dir}/data") for f in names}
    before = files()
    # the merge dies after its data is written and before it is named
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            paper_store.merge_batch(spark, out_dir, second)
    assert files() > before
    titles = lambda: sorted(r.title for r in paper_store.read_papers(spark, out_dir).collect())
    assert titles() == ["One", "Two"]
    before = files()
    paper_store.merge_batch(spark, out_dir, second)
    assert titles() == ["One again", "Two"]
    # only the part that holds the changed paper was written again
    assert len({f.rsplit("/", 2)[1] for f in files() - before if f.endswith(".parquet")}) == 1


def test_a_very_long_reference_list_counts_in_full(spark):
    refs = [f"r{i:04}" for i in range(1500)]
    pairs = [("long", r) for r in refs] + [("x", refs[0]), ("x", refs[1499]), ("x", refs[0]), ("y", refs[7])]
    found = related.related_papers(spark.createDataFrame(pairs, "src string, dst string"), k=3)
    rows = {(r.paper_id, r.position): (r.related_id, r.n_citing) for r in found.collect()}
    assert len(rows) == 3 * 1500
    assert [rows[refs[0], i] for i in (1, 2, 3)] == [(refs[1499], 2), (refs[1], 1), (refs[2], 1)]
    assert rows[refs[7], 1] == (refs[0], 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("WindowGroupLimit") :]  # rows are limited before they move


def test_h_index_with_ties_and_uncited_authors(spark):
    papers = [("a", ["b", "b", "c", "c", "d", "d"], ["Ann"]), ("b", [], ["Bo", "Ann"]), ("c", [], ["Bo"]), ("d", [], ["Bo"]), ("e", ["zz"], None)]
    df = spark.createDataFrame(papers, "paper_id string, refs array<string>, authors array<string>")
    found = {tuple(r) for r in impact.author_impact(df).collect()}
    assert found == {("Ann", 2, 2, 1), ("Bo", 3, 6, 2)}


def test_pairs_of_papers_are_counted_as_numbers(spark):
    pairs = [("u", "b"), ("u", "B"), ("u", "é"), ("v", "b"), ("v", "é"), ("v", "b")]
    found = related.related_papers(spark.createDataFrame(pairs, "src string, dst string"))
    assert "hashpartitioning(pair" in found._jdf.queryExecution().executedPlan().toString()
    rows = {(r.paper_id, r.position): (r.related_id, r.n_citing) for r in found.collect()}
    assert rows == {("b", 1): ("é", 2), ("b", 2): ("B", 1), ("é", 1): ("b", 2), ("é", 2): ("B", 1), ("B", 1): ("b", 1), ("B", 2): ("é", 1)}
