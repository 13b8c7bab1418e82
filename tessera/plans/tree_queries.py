"""Decision-tree queries over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import metrics, resampling, rules, trees
from tessera.plans.vote_queries import VoteData
from tessera.session import cut_lineage
from tessera.sources import ballots as bal

BOOSTING_TRIALS = 10


def feature_names(votes: Sequence[str]) -> list[str]:
    """Indicator names in feature order: a yes and a no indicator per vote."""
    return [f"{c}_{side}" for c in votes for side in ("yes", "no")]


def feature_name_table(spark: SparkSession, votes: Sequence[str]) -> DataFrame:
    """(feature, feature_name): the indicator names, a fixed 2 * votes row table."""
    names = feature_names(votes)
    return spark.createDataFrame(list(enumerate(names)), "feature int, feature_name string")


def _rows(data: VoteData, where=None, group_cols: Sequence[str] = ()) -> DataFrame:
    codes = data.codes()
    if where is not None:
        codes = codes.where(where)
    return codes.select(*group_cols, "row_id", "code", F.col("party").alias("label"), F.lit(1.0).alias("weight"))


def _n_features(data: VoteData) -> int:
    return 2 * data.width


def root_split_gain_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain and gain ratio of every indicator as the root split on the holdout training ballots."""
    data = VoteData(spark, tables_dir)
    cut = bal.holdout_cut(data.n)
    nf = _n_features(data)
    rows = _rows(data, F.col("row_id") <= cut).withColumn("node", F.lit(1).cast("bigint"))
    stats = trees.node_statistics(rows, [], nf)
    scores = trees.split_scores(stats, [], nf)
    names = feature_name_table(spark, data.votes)
    return scores.join(F.broadcast(names), "feature", "inner").select(
        F.col("feature_name").alias("feature"),
        F.col("n_one").cast("bigint").alias("n_one"),
        "gain",
        "split_info",
        "gain_ratio",
    )


def _named_tree(nodes: DataFrame, spark: SparkSession, votes: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    names = feature_name_table(spark, votes)
    return nodes.join(F.broadcast(names), "feature", "left").select(
        *group_cols,
        "node",
        "depth",
        F.col("feature_name").alias("split_feature"),
        F.col("feature").isNull().alias("is_leaf"),
        F.col("label").alias("majority_party"),
        F.col("n").alias("n_ballots"),
        F.col("errors").alias("n_errors"),
    )


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pruned gain-ratio tree on all valid ballots, as a node table.

    Node ids number a binary heap: the children of node v are 2v (feature
    0) and 2v + 1 (feature 1).
    """
    data = VoteData(spark, tables_dir)
    nodes = trees.fit_trees(_rows(data), _n_features(data))
    return _named_tree(nodes, spark, data.votes)


def boosted_holdout_predictions(data: VoteData, trials: int = BOOSTING_TRIALS) -> DataFrame:
    cut = bal.holdout_cut(data.n)
    nf = _n_features(data)
    ensemble = trees.boost_trees(_rows(data, F.col("row_id") <= cut), nf, trials, bal.PARTIES)
    test = _rows(data, F.col("row_id") > cut)
    pred = trees.predict_boosted(ensemble, test, nf)
    return test.join(pred, "row_id", "inner").select("row_id", F.col("label").alias("actual"), "predicted")


def boosted_trees_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (up to ten trials) fit on the holdout training ballots, scored on the test ballots."""
    return boosted_holdout_predictions(VoteData(spark, tables_dir))


def tree_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid ballot with the boosted model fit on the holdout training ballots."""
    data = VoteData(spark, tables_dir)
    cut = bal.holdout_cut(data.n)
    nf = _n_features(data)
    ensemble = trees.boost_trees(_rows(data, F.col("row_id") <= cut), nf, BOOSTING_TRIALS, bal.PARTIES)
    everyone = _rows(data)
    pred = trees.predict_boosted(ensemble, everyone, nf)
    return everyone.join(pred, "row_id", "inner").select(
        "row_id",
        F.col("label").alias("actual"),
        "predicted",
        F.when(F.col("row_id") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def cv_tree_predictions(
    data: VoteData, folds: DataFrame, group_cols: Sequence[str], n_folds: int = resampling.FOLDS
) -> DataFrame:
    """Single-tree predictions for each held-out fold from a tree fit on the other folds.

    Returns the group columns, actual, predicted and ``n``, the number of such ballots.
    """
    g = list(group_cols)
    nf = _n_features(data)
    rows = cut_lineage(_rows(data).join(folds.select("row_id", *g), "row_id", "inner"))
    # A row trains the model of every fold but its own: n_folds - 1 copies.
    others = F.filter(F.sequence(F.lit(1), F.lit(n_folds)), lambda f: f != F.col("fold"))
    train = rows.select(*[c for c in g if c != "fold"], F.explode(others).alias("fold"), "row_id", "code", "label", "weight")
    nodes = trees.fit_trees(train, nf, g)
    counted = rows.groupBy(*g, "code", F.col("label").alias("actual")).agg(F.count("*").alias("n"))
    return trees.predict_trees(nodes, counted, nf, g, ["actual", "n"]).select(*g, "actual", "predicted", "n")


def cv_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    folds = resampling.stratified_folds(data.valid)
    preds = cv_tree_predictions(data, folds, ["fold"])
    scored = metrics.kappa_by_group(preds, bal.PARTIES, ["fold"], "n")
    return scored.select("fold", F.col("n_total").alias("n_ballots"), "accuracy", "kappa")


def _feature_sql(votes: Sequence[str]) -> str:
    parts = []
    for c in votes:
        parts.append(f"SELECT '{c}_yes' AS feature, CAST({c} = 'y' AS DOUBLE) AS f, party FROM t")
        parts.append(f"SELECT '{c}_no' AS feature, CAST({c} = 'n' AS DOUBLE) AS f, party FROM t")
    return " UNION ALL ".join(parts)


# DuckDB rendition of the root split scores (views: ballots).
ROOT_SPLIT_GAIN_RATIO_SQL = f"""
WITH v AS ({bal.VALID_BALLOTS_SQL}),
t AS (SELECT * FROM v WHERE row_id <= (SELECT count(*) * {bal.HOLDOUT_TRAIN_NUMERATOR} // {bal.HOLDOUT_TRAIN_DENOMINATOR} FROM v)),
long AS ({_feature_sql(bal.VOTE_COLUMNS)}),
c AS (SELECT feature, party, count(*) AS n, sum(f) AS s FROM long GROUP BY ALL),
h AS (
  SELECT feature, sum(n) AS nn, sum(s) AS n1,
         sum(CASE WHEN n > 0 THEN n * log2(n) ELSE 0 END) AS a,
         sum(CASE WHEN s > 0 THEN s * log2(s) ELSE 0 END) AS b,
         sum(CASE WHEN n - s > 0 THEN (n - s) * log2(n - s) ELSE 0 END) AS cc
  FROM c GROUP BY feature
),
e AS (
  SELECT feature, nn, n1, nn - n1 AS n0,
         log2(nn) - a / nn AS hs,
         CASE WHEN n1 > 0 THEN log2(n1) - b / n1 ELSE 0 END AS h1,
         CASE WHEN nn - n1 > 0 THEN log2(nn - n1) - cc / (nn - n1) ELSE 0 END AS h0
  FROM h
),
g AS (
  SELECT feature, n1, hs - n1 / nn * h1 - n0 / nn * h0 AS gain,
         -(CASE WHEN n1 > 0 THEN n1 / nn * log2(n1 / nn) ELSE 0 END)
         -(CASE WHEN n0 > 0 THEN n0 / nn * log2(n0 / nn) ELSE 0 END) AS split_info
  FROM e
)
SELECT feature, CAST(n1 AS BIGINT) AS n_one, gain, split_info,
       CASE WHEN split_info > 1e-12 THEN gain / split_info END AS gain_ratio
FROM g
"""


# --------------------------------------------------------------------------
# Rule sets, winnowing and tuning
# --------------------------------------------------------------------------


def rule_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule set from the holdout training ballots' tree, scored on the test ballots.

    Returns one row per test ballot: row_id, actual, predicted.
    """
    data = VoteData(spark, tables_dir)
    cut = bal.holdout_cut(data.n)
    nf = _n_features(data)
    found = rules.boost_rules(_rows(data, F.col("row_id") <= cut), nf, 1, bal.PARTIES)
    test = _rows(data, F.col("row_id") > cut)
    pred = trees.predict_prefixes(found, test, nf, [], [1], classify=rules.rule_labels)
    return test.join(pred, "row_id", "inner").select("row_id", F.col("label").alias("actual"), "predicted")


def winnowed(rows: DataFrame, n_features: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """What winnowing finds on ``rows``, split in two halves by a seeded hash of row_id."""
    half = resampling.seeded_hash(F.lit(WINNOW_SEED), F.col("row_id")) % 2
    return rules.winnow(rows.withColumn("half", half), n_features, group_cols)


def winnow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which indicators a tree needs, judged on the holdout training ballots.

    Trees are fit on a seeded half of these ballots and scored on the other half.
    """
    data = VoteData(spark, tables_dir)
    result = winnowed(_rows(data, F.col("row_id") <= bal.holdout_cut(data.n)), _n_features(data))
    names = feature_name_table(spark, data.votes)
    return result.join(F.broadcast(names), "feature", "inner").select(
        F.col("feature_name").alias("feature"), "used", "baseline_error", "error_without", "kept"
    )


WINNOW_SEED = 12
TREE_BOOTSTRAP_TRIALS = (1, 10, 20)
BOOSTING_CV_TRIALS = (5, 10, 15, 20)
#: How each kind of model is boosted, and how its table is read.
LEARNERS = {"tree": (trees.boost_trees, trees.tree_labels), "rules": (rules.boost_rules, rules.rule_labels)}


def _boosted_scores(
    data: VoteData,
    train: DataFrame,
    scored: DataFrame,
    group_cols: Sequence[str],
    trial_grid: Sequence[int],
    allowed: DataFrame | None = None,
    model: str = "tree",
) -> DataFrame:
    """Accuracy and kappa per (group, trials) from one boosting run per group.

    Boosting runs once to the largest trial count; each candidate trial
    count is scored from the vote of that many leading trees.
    """
    g = list(group_cols)
    nf = _n_features(data)
    fit, classify = LEARNERS[model]
    ensemble = fit(train, nf, max(trial_grid), bal.PARTIES, g, allowed=allowed)
    # equal ballots of a group are scored alike
    counted = cut_lineage(scored.groupBy(*g, "code", F.col("label").alias("actual")).agg(F.count("*").alias("n")))
    preds = trees.predict_prefixes(cut_lineage(ensemble), counted, nf, g, trial_grid, ["actual", "n"], classify)
    return metrics.kappa_by_group(preds, bal.PARTIES, [*g, "trials"], "n")


def tune_boosting_repeated_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees over 5, 10, 15 and 20 trials by kappa under 10 x 10-fold cross-validation.

    All 100 resamples are fit in one job, keyed by (repeat, fold).
    """
    data = VoteData(spark, tables_dir)
    folds = resampling.repeated_folds(data.valid)
    rows = cut_lineage(_rows(data).join(folds.select("row_id", "repeat", "fold"), "row_id", "inner"))
    others = F.filter(F.sequence(F.lit(1), F.lit(resampling.FOLDS)), lambda f: f != F.col("fold"))
    train = rows.select("repeat", F.explode(others).alias("fold"), "row_id", "code", "label", "weight")
    scores = _boosted_scores(data, train, rows, ["repeat", "fold"], BOOSTING_CV_TRIALS)
    summary = metrics.summarise_scores(scores, ["trials"])
    return _pick_best_trials(summary, "kappa_mean")


def _pick_best_trials(summary: DataFrame, metric: str) -> DataFrame:
    # One row per candidate; ties go to the fewer trials (the simpler model).
    order = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("trials").asc())
    return summary.withColumn("is_best", F.row_number().over(order) == 1).select(
        F.col("trials").cast("int").alias("trials"),
        "accuracy_mean",
        "accuracy_sd",
        "kappa_mean",
        "kappa_sd",
        "is_best",
    )


def tune_tree_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials 1, 10 and 20, trees or rule sets, winnowing off or on, by out-of-bag accuracy.

    25 seeded bootstrap resamples; each candidate is scored on the ballots its
    resample did not draw.  Winnowing judges each resample by itself.  Equal
    accuracies go to fewer trials, then trees, then winnowed features.
    """
    data = VoteData(spark, tables_dir)
    nf = _n_features(data)
    boot = resampling.bootstrap_resamples(data.valid, data.n)
    rows = cut_lineage(
        boot.join(data.codes(), "row_id", "inner").select(
            "resample_id", "row_id", "code", F.col("party").alias("label"), F.col("weight").cast("double").alias("weight")
        )
    )
    train, scored = rows.where("weight > 0"), rows.where("weight = 0")
    judged = winnowed(train, nf, ["resample_id"])
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("winnow")
    allowed = cut_lineage(judged.select("resample_id", "feature", "kept", both).where("kept or not winnow").drop("kept"))
    groups = ["resample_id", "winnow"]
    scores = [
        _boosted_scores(data, train.select(both, "*"), scored.select(both, "*"), groups, TREE_BOOTSTRAP_TRIALS, allowed, model)
        .withColumn("model", F.lit(model))
        for model in LEARNERS
    ]
    summary = metrics.summarise_scores(scores[0].unionByName(scores[1]), ["trials", "model", "winnow"])
    # Twelve rows: one per candidate.
    order = Window.orderBy(F.desc_nulls_last("accuracy_mean"), "trials", F.desc("model"), F.desc("winnow"))
    return summary.withColumn("is_best", F.row_number().over(order) == 1).select(
        F.col("trials").cast("int").alias("trials"),
        "model",
        "winnow",
        "accuracy_mean",
        "accuracy_sd",
        "kappa_mean",
        "kappa_sd",
        "is_best",
    )


def resubstitution_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit boosted trees with the repeated-CV-chosen trial count on all ballots and tabulate.

    Scored on the same ballots it was fit on: resubstitution, not an
    estimate of accuracy on new ballots.
    """
    data = VoteData(spark, tables_dir)
    best = tune_boosting_repeated_cv(spark, tables_dir).where("is_best").first()
    trials = int(best["trials"]) if best else BOOSTING_TRIALS
    nf = _n_features(data)
    rows = _rows(data)
    ensemble = trees.boost_trees(rows, nf, trials, bal.PARTIES)
    pred = trees.predict_boosted(ensemble, rows, nf)
    preds = rows.join(pred, "row_id", "inner").select(F.col("label").alias("actual"), "predicted")
    return metrics.contingency(preds, bal.PARTIES).select(F.lit(trials).alias("trials"), "predicted", "actual", "n")
