import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import knn, metrics, resampling
from tessera.plans import vote_queries as vq
from tessera.sources import ballots as bal
from tests.oracle import assert_same

PARTIES = ("democrat", "republican")


def made_up_ballots(spark):
    """Made-up vote rows: case and space noise, a copy, bad party, null and odd votes."""
    good = ["y"] * 16
    rows = [
        ("f1.csv", 1, "democrat", *good),
        ("f1.csv", 2, " Republican", *(["n"] * 15 + ["? "])),
        ("f1.csv", 2, " Republican", *(["n"] * 15 + ["? "])),  # an exact copy
        ("f1.csv", 3, "independent", *good),
        ("f1.csv", 4, "democrat", *(["y"] * 3 + [None] + ["y"] * 12)),
        ("f2.csv", 1, None, *good),
        ("f2.csv", 2, "republican", *(["Y"] * 5 + ["yes"] + ["y"] * 10)),
        ("f2.csv", 3, "DEMOCRAT", *(["?"] * 16)),
    ]
    schema = "file_name string, line_no bigint, party string, " + ", ".join(f"{c} string" for c in bal.VOTE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_ingest_and_quarantine(spark):
    raw = made_up_ballots(spark)
    valid = bal.valid_ballots(raw).orderBy("row_id").collect()
    assert [(r.row_id, r.file_name, r.line_no, r.party) for r in valid] == [
        (1, "f1.csv", 1, "democrat"),
        (2, "f1.csv", 2, "republican"),
        (3, "f2.csv", 3, "democrat"),
    ]
    assert valid[1].eaasa == "?"
    bad = {(r.file_name, r.line_no): (r.reason, r.first_bad_issue) for r in bal.quarantined_ballots(raw).collect()}
    assert bad == {
        ("f1.csv", 3): ("bad_party", None),
        ("f1.csv", 4): ("bad_vote", 4),
        ("f2.csv", 1): ("bad_party", None),
        ("f2.csv", 2): ("bad_vote", 6),
    }


def test_row_ids_ignore_partitioning(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "ballots.parquet"))
    a = {(r.file_name, r.line_no): r.row_id for r in bal.valid_ballots(raw).collect()}
    b = {(r.file_name, r.line_no): r.row_id for r in bal.valid_ballots(raw.repartition(13)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_fold_and_bootstrap_laws(spark, data_dir):
    data = vq.VoteData(spark, os.path.join(data_dir, "sf0.01"))
    folds = resampling.stratified_folds(data.valid)
    sizes = folds.groupBy("party", "fold").count().groupBy("party").agg(F.max("count") - F.min("count")).collect()
    assert all(r[1] <= 1 for r in sizes)
    boot = resampling.bootstrap_resamples(data.valid, data.n)
    sums = {r.resample_id: r.s for r in boot.groupBy("resample_id").agg(F.sum("weight").alias("s")).collect()}
    assert len(sums) == 25 and set(sums.values()) == {data.n}


def test_seeded_hash_value(spark):
    v = spark.range(1).select(resampling.seeded_hash(F.lit(12), F.lit(1))).first()[0]
    assert v == 882023377


def _one_vote_problem(spark, train_votes, query_vote):
    votes = {"y": 2, "n": 1, "?": 0}
    train = spark.createDataFrame(
        [(votes[v], lab, 1) for v, lab in train_votes], "code bigint, label string, weight int"
    )
    queries = spark.createDataFrame([(votes[query_vote],)], "code bigint")
    return train, queries


def test_knn_ties(spark):
    train, queries = _one_vote_problem(spark, [("y", "b"), ("?", "a"), ("?", "a"), ("n", "b")], "y")
    hist = knn.nearest_histograms(train, queries, 1, 4)
    got = {r.k: (r.predicted, r.n_neighbors) for r in knn.knn_votes(hist, [1, 2, 4]).collect()}
    assert got == {1: ("b", 1), 2: ("a", 3), 4: ("a", 4)}


def test_sweep_matches_brute_force(spark, data_dir):
    data = vq.VoteData(spark, os.path.join(data_dir, "odd"))
    codes = data.codes()
    train = codes.where(F.col("row_id") % 3 != 0).select("code", F.col("party").alias("label"), F.lit(1).alias("weight"))
    queries = codes.where(F.col("row_id") % 3 == 0).select("code")
    swept = knn.distance_histograms(train, queries, data.width, block=3)
    got = sorted((r.code, r.dist, r.label, r.weight) for r in swept.collect())
    q = queries.distinct().withColumnRenamed("code", "q")
    t = train.withColumnRenamed("code", "t")
    brute = (
        q.join(t, how="cross")
        .groupBy("q", knn.code_distance(F.col("q"), F.col("t")).alias("dist"), "label")
        .agg(F.sum("weight").alias("w"))
    )
    expected = sorted((r.q, r.dist, r.label, r.w) for r in brute.collect())
    assert got == expected


def test_confusion_worked_example(spark):
    rows = (
        [("republican", "republican")] * 38
        + [("republican", "democrat")] * 3
        + [("democrat", "republican")] * 7
        + [("democrat", "democrat")] * 52
    )
    preds = spark.createDataFrame(rows, "actual string, predicted string")
    m = metrics.confusion_metrics(preds, "republican").first()
    assert (m.tp, m.fn, m.fp, m.tn) == (38, 3, 7, 52)
    assert m.accuracy == pytest.approx(0.9)
    assert m.kappa == pytest.approx(0.796334, abs=1e-6)
    assert m.sensitivity == pytest.approx(0.926829, abs=1e-6)
    assert m.specificity == pytest.approx(0.881356, abs=1e-6)
    assert m.f1 == pytest.approx(0.883721, abs=1e-6)
    assert m.balanced_accuracy == pytest.approx(0.904093, abs=1e-6)
    t = metrics.accuracy_tests(preds, "republican").first()
    assert t.accuracy_lower == pytest.approx(0.823777, abs=1e-6)
    assert t.accuracy_upper == pytest.approx(0.950995, abs=1e-6)
    assert t.p_accuracy_gt_nir == pytest.approx(6.546e-12, rel=1e-3)
    assert t.mcnemar_statistic == pytest.approx(0.9)
    assert t.mcnemar_p == pytest.approx(0.342782, abs=1e-6)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("ballot_ingest", bal.VALID_BALLOTS_SQL),
        ("ballot_quarantine", bal.BALLOT_QUARANTINE_SQL),
        ("factor_levels", bal.FACTOR_LEVELS_SQL),
        ("vote_indicators", bal.VOTE_INDICATORS_SQL),
        ("holdout_split", bal.HOLDOUT_SPLIT_SQL),
        ("vote_vector_profile", bal.VOTE_VECTOR_PROFILE_SQL),
        ("stratified_folds", vq.STRATIFIED_FOLDS_SQL),
        ("repeated_folds", vq.REPEATED_FOLDS_SQL),
        ("bootstrap_resamples", vq.BOOTSTRAP_RESAMPLES_SQL),
        ("knn_neighbors", vq.KNN_NEIGHBORS_SQL),
        ("knn_holdout_predictions", vq.KNN_HOLDOUT_PREDICTIONS_SQL),
        ("knn_accuracy_by_k", vq.KNN_ACCURACY_BY_K_SQL),
        ("knn_holdout_contingency", vq.KNN_HOLDOUT_CONTINGENCY_SQL),
        ("knn_holdout_cross_table", vq.KNN_HOLDOUT_CROSS_TABLE_SQL),
        ("knn_holdout_confusion_metrics", vq.KNN_HOLDOUT_CONFUSION_METRICS_SQL),
        ("cv_knn", vq.CV_KNN_SQL),
        ("cv_knn_summary", vq.CV_KNN_SUMMARY_SQL),
        ("tune_knn_bootstrap", vq.TUNE_KNN_BOOTSTRAP_SQL),
    ],
)
def test_matches_duckdb(spark, data_dir, name, sql):
    d = os.path.join(data_dir, "odd")
    assert_same(getattr(vq, name)(spark, d), d, sql)


@pytest.mark.parametrize("name", ["tune_knn_repeated_cv", "resubstitution_knn"])
def test_tuned_models_equal_their_sql(spark, data_dir, name):
    d = os.path.join(data_dir, "sf0.001")
    assert_same(getattr(vq, name)(spark, d), d, getattr(vq, f"{name.upper()}_SQL"))


def test_neighbours_are_complete_when_tables_are_dealt_to_many_tasks(spark, monkeypatch):
    # Made-up codes of six votes, two groups that train on different rows.
    votes = [sum((i * 7919 >> 3 * v & 7) % 3 << 2 * v for v in range(6)) for i in range(400)]
    train = spark.createDataFrame([(g, c, "ab"[i % 3 % 2], 1 + i % 2) for i, c in enumerate(votes[:300]) for g in (1, 2) if i % (g + 1)], "g int, code long, label string, weight int")
    asked = spark.createDataFrame([(1 + i % 2, c) for i, c in enumerate(votes[200:])], "g int, code long")

    def found():
        votes = knn.knn_votes(knn.nearest_histograms(train, asked, 6, 7, ["g"]), [3, 7], ["g"], positive="b")
        pairs = knn.neighbour_pairs(train, asked.select("code", F.lit(3).alias("radius")), 6, block=2)
        return sorted(votes.collect()), sorted(pairs.collect())

    whole = found()
    monkeypatch.setattr(knn, "TRAIN_ROWS", 40)
    monkeypatch.setattr(knn, "QUERY_ROWS", 10)
    monkeypatch.setattr(knn, "STEP_PAIRS", 50)
    assert found() == whole
    codes, queries = ({r[0] for r in df.select("code").collect()} for df in (train, asked))
    assert whole[1] == sorted((q, t, (q ^ t).bit_count()) for q in queries for t in codes if (q ^ t).bit_count() <= 3)


def test_votes_are_checked_one_by_one(spark):
    """Odd votes, made up for this test: only white space and case are forgiven."""
    good = [("Y ", "y"), ("\tn\r\n", "n"), (" ? ", "?"), ("N", "n")]
    bad = [None, "", " ", "yn", "y,n", "y,", "1", "0", "y y", " y", "yes"]
    rows = [("f", i, " Democrat\n", vote, *["n"] * 14, "y") for i, vote in enumerate([v for v, _ in good] + bad)]
    columns = ", ".join(f"{c} string" for c in ("party", *bal.VOTE_COLUMNS))
    raw = spark.createDataFrame(rows, f"file_name string, line_no long, {columns}")
    found = bal.valid_ballots(raw).orderBy("row_id").collect()
    assert [(r.row_id, r.line_no, r.party, r.hi, r.wpcs, r.eaasa) for r in found] == [(i + 1, i, "democrat", v, "n", "y") for i, (_, v) in enumerate(good)]
    codes = bal.coded_ballots(raw).join(bal.valid_ballots(raw).select("row_id", *bal.VOTE_COLUMNS), "row_id")
    assert codes.where(F.col("code") == knn.vote_code([F.col(c) for c in bal.VOTE_COLUMNS])).count() == len(good)
    assert bal.quarantined_ballots(raw).count() == len(bad)


def test_resamples_of_equal_rows_are_sums(spark):
    rows = spark.range(1, 301).select(F.col("id").alias("row_id"), (F.col("id") % 7).alias("code"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("label"))
    found = resampling.bootstrap_patterns(rows, 300, ["code", "label"], resamples=4)
    each = resampling.bootstrap_resamples(rows, 300, resamples=4).join(rows, "row_id")
    wanted = each.groupBy("resample_id", "code", "label").agg(F.sum("weight").alias("weight"), F.count_if(F.col("weight") == 0).alias("n"))
    assert sorted(found.collect()) == sorted(wanted.collect())


def test_votes_of_neighbours_are_counted_where_they_lie(spark):
    train = spark.range(200).select((F.col("id") % 64).alias("code"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("label"), F.lit(1).alias("weight"))
    votes = knn.knn_votes(knn.nearest_histograms(train, train, 3, 5), [3, 5])
    assert "Exchange hashpartitioning" not in votes._jdf.queryExecution().executedPlan().toString()
    assert votes.count() == 2 * 64
