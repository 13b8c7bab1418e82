"""Ballot and kNN queries over a folder of tables: each takes (spark, tables_dir).

``tables_dir`` holds ``ballots.parquet`` and ``vote_issues.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import knn, metrics, resampling
from tessera.operators.ideal_points import ideal_points
from tessera.session import cut_lineage, scratch_path
from tessera.sources import ballots as bal

KNN_K = 10
KNN_K_RANGE = tuple(range(1, 26))
KNN_BOOTSTRAP_GRID = (5, 7, 9)
KNN_REPEATED_CV_GRID = tuple(range(2, 9))


class VoteData:
    """Valid ballots of one tables folder, numbered once and kept durable."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        root = tables_dir.rstrip("/")
        self.spark = spark
        self.raw = bal.read_ballots(spark, f"{root}/ballots.parquet")
        self.votes = bal.vote_columns(spark, f"{root}/vote_issues.parquet")
        self._coded: DataFrame | None = None
        self._n: int | None = None

    @property
    def coded(self) -> DataFrame:
        """The valid ballots with all votes in one vote code."""
        if self._coded is None:
            self._coded = cut_lineage(bal.coded_ballots(self.raw, self.votes))
        return self._coded

    @property
    def valid(self) -> DataFrame:
        return bal.decoded_ballots(self.coded, self.votes)

    @property
    def n(self) -> int:
        if self._n is None:
            self._n = self.coded.count()
        return self._n

    @property
    def width(self) -> int:
        return len(self.votes)

    def patterns(self) -> DataFrame:
        """(row_id, party, pattern) of every valid ballot."""
        return self.valid.select("row_id", "party", bal.vote_pattern(self.votes).alias("pattern"))

    def codes(self) -> DataFrame:
        """(row_id, party, code): the indicator bit mask of every valid ballot."""
        return self.coded.select("row_id", "party", "code")


# --------------------------------------------------------------------------
# Ingest and coding
# --------------------------------------------------------------------------


def ballot_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Valid ballots, numbered in file order; invalid ones are written to a quarantine table."""
    data = VoteData(spark, tables_dir)
    bal.quarantined_ballots(data.raw, data.votes).write.parquet(out or scratch_path(spark, "ballot_quarantine"))
    return data.valid


def vote_file_load(spark: SparkSession, files: str, out: str | None = None) -> DataFrame:
    """The ballots of a folder of raw vote files; lines without 17 fields are written to a table of their own."""
    loaded, rejected = bal.load_vote_files(spark, files)
    rejected.write.parquet(out or scratch_path(spark, "rejected_vote_lines"))
    return loaded


def ballot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    return bal.quarantined_ballots(data.raw, data.votes)


def factor_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted levels of the label and each vote column with 1-based codes and counts."""
    from pyspark.sql import Window

    data = VoteData(spark, tables_dir)
    cols = ("party", *data.votes)
    long = data.valid.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])
        ).alias("cell")
    ).select("cell.column_name", "cell.level")
    counts = long.groupBy("column_name", "level").agg(F.count("*").alias("n_ballots"))
    # A column has at most a few levels, so the per-column window is small.
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
    return counts.select("column_name", "level", code.cast("int").alias("code"), "n_ballots")


def vote_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    return indicator_table(data.valid, data.votes)


def indicator_table(valid: DataFrame, votes: Sequence[str]) -> DataFrame:
    """row_id, party and a yes and a no indicator per vote ('?' gives 0, 0)."""
    cols = []
    for c in votes:
        cols.append((F.col(c) == "y").cast("int").alias(f"{c}_yes"))
        cols.append((F.col(c) == "n").cast("int").alias(f"{c}_no"))
    return valid.select("row_id", "party", *cols)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    return bal.holdout_split(data.valid, data.n)


def vote_vector_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    return data.patterns().groupBy("pattern").agg(
        F.count_if(F.col("party") == "democrat").cast("bigint").alias("n_democrat"),
        F.count_if(F.col("party") == "republican").cast("bigint").alias("n_republican"),
    )


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resampling.stratified_folds(VoteData(spark, tables_dir).valid)


def repeated_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resampling.repeated_folds(VoteData(spark, tables_dir).valid)


def bootstrap_resamples(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    return resampling.bootstrap_resamples(data.valid, data.n)


# --------------------------------------------------------------------------
# kNN on the file-order holdout
# --------------------------------------------------------------------------


def _training(rows: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Training side of a kNN problem: group columns, code, label and weight."""
    w = F.col(weight) if weight else F.lit(1)
    return rows.select(*group_cols, "code", F.col("party").alias("label"), w.alias("weight"))


def holdout_knn(data: VoteData, ks: Sequence[int]) -> DataFrame:
    """(k, row_id, actual, predicted, n_neighbors, n_republican) for every test ballot."""
    cut = bal.holdout_cut(data.n)
    codes = data.codes()
    train = _training(codes.where(F.col("row_id") <= cut))
    test = codes.where(F.col("row_id") > cut)
    hist = knn.nearest_histograms(train, test, data.width, max(ks))
    votes = knn.knn_votes(hist, ks, positive=bal.POSITIVE_PARTY)
    return test.join(votes, "code", "inner").select(
        F.col("k").cast("int").alias("k"),
        "row_id",
        F.col("party").alias("actual"),
        "predicted",
        F.col("n_neighbors").cast("bigint").alias("n_neighbors"),
        F.col("n_positive").cast("bigint").alias("n_republican"),
    )


def _holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_knn(VoteData(spark, tables_dir), [KNN_K]).drop("k")


def knn_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _holdout_predictions(spark, tables_dir)


def knn_accuracy_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = holdout_knn(VoteData(spark, tables_dir), KNN_K_RANGE)
    scored = metrics.kappa_by_group(preds, bal.PARTIES, ["k"])
    return scored.select(
        "k",
        F.col("n_total").alias("n_test"),
        "n_correct",
        "accuracy",
        "kappa",
    )


def knn_holdout_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.contingency(_holdout_predictions(spark, tables_dir), bal.PARTIES)


def knn_holdout_cross_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cross_table(_holdout_predictions(spark, tables_dir), bal.PARTIES)


def knn_holdout_confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_metrics(_holdout_predictions(spark, tables_dir), bal.POSITIVE_PARTY)


def knn_holdout_accuracy_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy_tests(_holdout_predictions(spark, tables_dir), bal.POSITIVE_PARTY)


def knn_neighbors(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    """Every (test, training) ballot pair within the test ballot's k-th distance."""
    data = VoteData(spark, tables_dir)
    cut = bal.holdout_cut(data.n)
    codes = data.codes()
    train = codes.where(F.col("row_id") <= cut)
    test = codes.where(F.col("row_id") > cut)
    hist = knn.nearest_histograms(_training(train), test, data.width, k)
    radius = knn.kth_distance(hist, [k]).select("code", F.col("kth_dist").alias("radius"))
    pairs = knn.neighbour_pairs(train, radius, data.width)
    return (
        pairs.join(test.select(F.col("row_id").alias("test_row_id"), F.col("code").alias("query_code")), "query_code")
        .join(
            train.select(
                F.col("row_id").alias("train_row_id"),
                F.col("code").alias("train_code"),
                F.col("party").alias("train_party"),
            ),
            "train_code",
        )
        .select("test_row_id", "train_row_id", F.col("dist").cast("int").alias("distance"), "train_party")
    )


def ballot_ideal_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ballot's place on the one line that best explains the voting, republicans on the upper side."""
    data = VoteData(spark, tables_dir)
    return ideal_points(data.valid, data.votes, bal.POSITIVE_PARTY)


def unlabelled_ballot_parties(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    """The party of every ballot with good votes and no readable label, by its nearest labelled ballots."""
    data = VoteData(spark, tables_dir)
    norm = bal.normalised_ballots(data.raw, data.votes).where("first_bad_issue is null")
    code = knn.vote_code([F.col(c) for c in data.votes]).alias("code")
    coded = cut_lineage(norm.select("file_name", "line_no", "raw_party", "party", "party_ok", code))
    asked = coded.where("not party_ok")
    hist = knn.nearest_histograms(_training(coded.where("party_ok")), asked, data.width, k)
    votes = knn.knn_votes(hist, [k], positive=bal.POSITIVE_PARTY)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return asked.join(votes, "code", "left").select(
        "file_name",
        "line_no",
        "raw_party",
        F.coalesce("predicted", F.lit(bal.PARTIES[0])).alias("predicted"),
        count("n_neighbors").alias("n_neighbors"),
        count("n_positive").alias("n_republican"),
    )


# --------------------------------------------------------------------------
# Cross-validation and tuning of kNN
# --------------------------------------------------------------------------


def cv_predictions(data: VoteData, folds: DataFrame, group_cols: Sequence[str], ks: Sequence[int]) -> DataFrame:
    """kNN predictions for the ballots of each fold from the model trained on the other folds.

    Returns the group columns, k, actual, predicted and ``n``, the number of such ballots.
    """
    g = list(group_cols)
    labelled = folds.join(data.codes().select("row_id", "code"), "row_id", "inner")
    # equal ballots of a fold are scored alike
    scored = cut_lineage(labelled.groupBy(*g, "code", F.col("party").alias("label")).agg(F.count("*").alias("n")))
    left_out = scored.select(*g, "code", "label", (-F.col("n")).alias("weight"))
    hist = knn.nearest_histograms(left_out, scored, data.width, max(ks), g, shared=_training(data.codes()))
    return _scored_votes(hist, scored, ks, g)


def _scored_votes(hist: DataFrame, scored: DataFrame, ks: Sequence[int], group_cols: Sequence[str]) -> DataFrame:
    """Predictions for ``scored`` (group columns, code, label, n): the group columns, k, actual, predicted, n."""
    g = list(group_cols)
    votes = knn.knn_votes(hist, ks, g, positive=bal.POSITIVE_PARTY)
    return scored.join(votes, [*g, "code"], "inner").select(*g, "k", F.col("label").alias("actual"), "predicted", "n")


def cv_knn(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    data = VoteData(spark, tables_dir)
    folds = resampling.stratified_folds(data.valid)
    preds = cv_predictions(data, folds, ["fold"], [k])
    scored = metrics.kappa_by_group(preds, bal.PARTIES, ["fold"], "n")
    return scored.select(
        "fold", F.col("n_total").alias("n_ballots"), "accuracy", "kappa"
    )


def cv_knn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_fold = cv_knn(spark, tables_dir)
    return per_fold.where(F.col("kappa").isNotNull()).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("kappa").alias("mean_kappa"),
        F.min("kappa").alias("min_kappa"),
        F.max("kappa").alias("max_kappa"),
    )


def _pick_best(summary: DataFrame, metric: str, param: str = "k") -> DataFrame:
    """Mark the candidate with the highest ``metric``; ties go to the larger parameter."""
    from pyspark.sql import Window

    # One row per candidate: the ranking window is over a handful of rows.
    order = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(param).desc())
    return summary.withColumn("is_best", F.row_number().over(order) == 1)


def bootstrap_knn_scores(data: VoteData, ks: Sequence[int]) -> DataFrame:
    """Accuracy and kappa per (resample, k), scored on each resample's out-of-bag ballots."""
    # equal ballots of a resample train, and are scored, alike
    rows = cut_lineage(resampling.bootstrap_patterns(data.codes().withColumnRenamed("party", "label"), data.n, ["code", "label"]))
    train, scored = rows.where("weight > 0").drop("n"), rows.where("n > 0").drop("weight")
    hist = knn.nearest_histograms(train, scored, data.width, max(ks), ["resample_id"])
    preds = _scored_votes(hist, scored, ks, ["resample_id"])
    return metrics.kappa_by_group(preds, bal.PARTIES, ["resample_id", "k"], "n")


def tune_knn_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    summary = metrics.summarise_scores(bootstrap_knn_scores(data, KNN_BOOTSTRAP_GRID), ["k"])
    return _pick_best(summary, "accuracy_mean").select(
        F.col("k").cast("int").alias("k"), "accuracy_mean", "accuracy_sd", "kappa_mean", "kappa_sd", "is_best"
    )


def tune_knn_repeated_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = VoteData(spark, tables_dir)
    folds = resampling.repeated_folds(data.valid)
    preds = cv_predictions(data, folds, ["repeat", "fold"], KNN_REPEATED_CV_GRID)
    per_resample = metrics.kappa_by_group(preds, bal.PARTIES, ["repeat", "fold", "k"], "n")
    summary = metrics.summarise_scores(per_resample, ["k"])
    return _pick_best(summary, "kappa_mean").select(
        F.col("k").cast("int").alias("k"), "accuracy_mean", "accuracy_sd", "kappa_mean", "kappa_sd", "is_best"
    )


def resubstitution_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit with the bootstrap-chosen k on all ballots and predict those same ballots."""
    data = VoteData(spark, tables_dir)
    best = tune_knn_bootstrap(spark, tables_dir).where("is_best").select("k")
    ballots = cut_lineage(_training(data.codes()).groupBy("code", "label").agg(F.count("*").alias("n")))
    hist = knn.nearest_histograms(ballots.withColumnRenamed("n", "weight"), ballots, data.width, max(KNN_BOOTSTRAP_GRID))
    preds = _scored_votes(hist, ballots, KNN_BOOTSTRAP_GRID, []).join(best, "k", "left_semi")
    cells = metrics.contingency(preds, bal.PARTIES, ["k"], "n")
    return cells.select(F.col("k").cast("int").alias("k"), "predicted", "actual", "n")


# --------------------------------------------------------------------------
# DuckDB renditions used as independent checks (views: ballots).  They pair
# every query with every training ballot, which is fine for a check on
# small tables and is exactly what the Spark plans above avoid.
# --------------------------------------------------------------------------

_V = bal.VALID_BALLOTS_SQL
_DIST_SQL = " + ".join(
    f"(CASE WHEN a.{c} = b.{c} THEN 0 WHEN a.{c} = '?' OR b.{c} = '?' THEN 1 ELSE 2 END)"
    for c in bal.VOTE_COLUMNS
)
_CUT_SQL = f"(SELECT count(*) * {bal.HOLDOUT_TRAIN_NUMERATOR} // {bal.HOLDOUT_TRAIN_DENOMINATOR} FROM v)"


def _md5_int_sql(text: str) -> str:
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


STRATIFIED_FOLDS_SQL = f"""
WITH v AS ({_V})
SELECT row_id, party,
       CAST((row_number() OVER (PARTITION BY party ORDER BY {_md5_int_sql("'123:' || row_id")}, row_id) - 1) % 10 + 1 AS INTEGER) AS fold
FROM v
"""

REPEATED_FOLDS_SQL = f"""
WITH v AS ({_V}), r AS (SELECT CAST(range AS INTEGER) AS repeat FROM range(1, 11))
SELECT repeat, row_id, party,
       CAST((row_number() OVER (PARTITION BY repeat, party
             ORDER BY {_md5_int_sql("'350:' || repeat || ':' || row_id")}, row_id) - 1) % 10 + 1 AS INTEGER) AS fold
FROM v, r
"""

BOOTSTRAP_RESAMPLES_SQL = f"""
WITH v AS ({_V}), n AS (SELECT count(*) AS n FROM v),
b AS (SELECT CAST(range AS INTEGER) AS resample_id FROM range(1, 26)),
draws AS (
  SELECT b.resample_id,
         1 + {_md5_int_sql("'299:' || b.resample_id || ':' || d.range")} % (SELECT n FROM n) AS row_id
  FROM b, range(0, (SELECT n FROM n)) d
),
w AS (SELECT resample_id, row_id, count(*) AS weight FROM draws GROUP BY ALL)
SELECT b.resample_id, v.row_id, CAST(coalesce(w.weight, 0) AS INTEGER) AS weight
FROM b CROSS JOIN v LEFT JOIN w ON w.resample_id = b.resample_id AND w.row_id = v.row_id
"""

_HOLDOUT_PAIRS_SQL = f"""
v AS ({_V}),
pairs AS (
  SELECT a.row_id AS q, a.party AS actual, b.row_id AS t, b.party AS tp, {_DIST_SQL} AS dist
  FROM v a, v b WHERE a.row_id > {_CUT_SQL} AND b.row_id <= {_CUT_SQL}
),
ranked AS (SELECT *, rank() OVER (PARTITION BY q ORDER BY dist) AS rk FROM pairs)
"""

KNN_NEIGHBORS_SQL = f"""
WITH {_HOLDOUT_PAIRS_SQL}
SELECT q AS test_row_id, t AS train_row_id, CAST(dist AS INTEGER) AS distance, tp AS train_party
FROM ranked WHERE rk <= 10
"""

KNN_HOLDOUT_PREDICTIONS_SQL = f"""
WITH {_HOLDOUT_PAIRS_SQL},
agg AS (
  SELECT q, actual, count(*) AS n, count(*) FILTER (WHERE tp = 'republican') AS nr
  FROM ranked WHERE rk <= 10 GROUP BY q, actual
)
SELECT q AS row_id, actual,
       CASE WHEN nr > n - nr THEN 'republican' ELSE 'democrat' END AS predicted,
       n AS n_neighbors, nr AS n_republican
FROM agg
"""

KNN_ACCURACY_BY_K_SQL = f"""
WITH {_HOLDOUT_PAIRS_SQL},
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 26)),
agg AS (
  SELECT ks.k, q, actual, count(*) AS n, count(*) FILTER (WHERE tp = 'republican') AS nr
  FROM ranked JOIN ks ON ranked.rk <= ks.k GROUP BY ks.k, q, actual
),
p AS (SELECT k, actual, CASE WHEN nr > n - nr THEN 'republican' ELSE 'democrat' END AS predicted FROM agg),
s AS (
  SELECT k, count(*) AS t, count(*) FILTER (WHERE actual = predicted) AS c,
         count(*) FILTER (WHERE actual = 'republican') AS ar,
         count(*) FILTER (WHERE predicted = 'republican') AS pr
  FROM p GROUP BY k
)
SELECT k, t AS n_test, c AS n_correct, c / t AS accuracy,
       CASE WHEN (ar * pr + (t - ar) * (t - pr)) / (t * t) = 1 THEN NULL
            ELSE (c / t - (ar * pr + (t - ar) * (t - pr)) / (t * t)) / (1 - (ar * pr + (t - ar) * (t - pr)) / (t * t)) END AS kappa
FROM s
"""

KNN_HOLDOUT_CONTINGENCY_SQL = f"""
WITH p AS ({KNN_HOLDOUT_PREDICTIONS_SQL}),
l AS (SELECT unnest(['democrat', 'republican']) AS x)
SELECT a.x AS predicted, b.x AS actual,
       (SELECT count(*) FROM p WHERE p.predicted = a.x AND p.actual = b.x) AS n
FROM l a, l b
"""

KNN_HOLDOUT_CROSS_TABLE_SQL = f"""
WITH c AS ({KNN_HOLDOUT_CONTINGENCY_SQL}),
m AS (
  SELECT actual, predicted, n,
         sum(n) OVER (PARTITION BY actual) AS row_total,
         sum(n) OVER (PARTITION BY predicted) AS col_total,
         sum(n) OVER () AS t
  FROM c
)
SELECT actual, predicted, n, CAST(row_total AS BIGINT) AS row_total, CAST(col_total AS BIGINT) AS col_total,
       CASE WHEN row_total > 0 THEN n / row_total END AS row_share,
       CASE WHEN col_total > 0 THEN n / col_total END AS col_share,
       CASE WHEN t > 0 THEN n / t END AS table_share,
       CASE WHEN row_total * col_total > 0 THEN power(n - row_total * col_total / t, 2) / (row_total * col_total / t) END AS chi2
FROM m
"""

KNN_HOLDOUT_CONFUSION_METRICS_SQL = f"""
WITH p AS ({KNN_HOLDOUT_PREDICTIONS_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE actual = 'republican' AND predicted = 'republican') AS tp,
         count(*) FILTER (WHERE actual = 'republican' AND predicted <> 'republican') AS fn,
         count(*) FILTER (WHERE actual <> 'republican' AND predicted = 'republican') AS fp,
         count(*) FILTER (WHERE actual <> 'republican' AND predicted <> 'republican') AS tn
  FROM p
), d AS (
  SELECT *, CAST(tp + fn + fp + tn AS DOUBLE) AS t FROM c
), e AS (
  SELECT *, (tp + tn) / t AS acc, (tp + fn) / t AS prev, (tp + fp) / t AS pp,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sens,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS prec,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv
  FROM d
), f AS (SELECT *, prev * pp + (1 - prev) * (1 - pp) AS pe FROM e)
SELECT tp, fn, fp, tn, acc AS accuracy, greatest(prev, 1 - prev) AS no_information_rate,
       CASE WHEN pe = 1 THEN NULL ELSE (acc - pe) / (1 - pe) END AS kappa,
       sens AS sensitivity, spec AS specificity, prec AS precision, sens AS recall,
       prec AS pos_pred_value, npv AS neg_pred_value,
       CASE WHEN prec + sens > 0 THEN 2 * prec * sens / (prec + sens) END AS f1,
       prev AS prevalence, tp / t AS detection_rate, pp AS detection_prevalence,
       (sens + spec) / 2 AS balanced_accuracy
FROM f
"""


def _kappa_select_sql(group: str) -> str:
    """Accuracy and kappa per group from rows (group..., actual, predicted) in p."""
    return f"""
s AS (
  SELECT {group}, count(*) AS t, count(*) FILTER (WHERE actual = predicted) AS c,
         count(*) FILTER (WHERE actual = 'republican') AS ar,
         count(*) FILTER (WHERE predicted = 'republican') AS pr
  FROM p GROUP BY ALL
),
sc AS (
  SELECT {group}, t, c, c / t AS accuracy,
         (ar * pr + (t - ar) * (t - pr)) / (t * t) AS pe FROM s
),
scored AS (
  SELECT {group}, t, c, accuracy,
         CASE WHEN pe = 1 THEN NULL ELSE (accuracy - pe) / (1 - pe) END AS kappa FROM sc
)"""


CV_KNN_SQL = f"""
WITH v AS ({_V}), f AS ({STRATIFIED_FOLDS_SQL}),
vf AS (SELECT v.*, f.fold FROM v JOIN f USING (row_id)),
pairs AS (
  SELECT a.fold, a.row_id AS q, a.party AS actual, b.party AS tp, {_DIST_SQL} AS dist
  FROM vf a, vf b WHERE a.fold <> b.fold
),
ranked AS (SELECT *, rank() OVER (PARTITION BY q ORDER BY dist) AS rk FROM pairs),
agg AS (
  SELECT fold, q, actual, count(*) AS n, count(*) FILTER (WHERE tp = 'republican') AS nr
  FROM ranked WHERE rk <= 10 GROUP BY ALL
),
p AS (SELECT fold, actual, CASE WHEN nr > n - nr THEN 'republican' ELSE 'democrat' END AS predicted FROM agg),
{_kappa_select_sql("fold")}
SELECT fold, t AS n_ballots, accuracy, kappa FROM scored
"""

CV_KNN_SUMMARY_SQL = f"""
WITH per_fold AS ({CV_KNN_SQL})
SELECT CAST(count(*) AS INTEGER) AS n_folds, avg(kappa) AS mean_kappa, min(kappa) AS min_kappa, max(kappa) AS max_kappa
FROM per_fold WHERE kappa IS NOT NULL
"""

TUNE_KNN_REPEATED_CV_SQL = f"""
WITH v AS ({_V}), f AS ({REPEATED_FOLDS_SQL}),
vf AS (SELECT v.*, f.repeat, f.fold FROM v JOIN f USING (row_id)),
pairs AS (
  SELECT a.repeat, a.fold, a.row_id AS q, a.party AS actual, b.party AS tp, {_DIST_SQL} AS dist
  FROM vf a JOIN vf b ON a.repeat = b.repeat AND a.fold <> b.fold
),
ranked AS (SELECT *, rank() OVER (PARTITION BY repeat, q ORDER BY dist) AS rk FROM pairs),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(2, 9)),
agg AS (
  SELECT ks.k, repeat, fold, q, actual, count(*) AS n, count(*) FILTER (WHERE tp = 'republican') AS nr
  FROM ranked JOIN ks ON ranked.rk <= ks.k GROUP BY ALL
),
p AS (SELECT k, repeat, fold, actual, CASE WHEN nr > n - nr THEN 'republican' ELSE 'democrat' END AS predicted FROM agg),
{_kappa_select_sql("k, repeat, fold")},
summary AS (
  SELECT k, avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_sd,
         avg(kappa) AS kappa_mean, stddev_samp(kappa) AS kappa_sd
  FROM scored GROUP BY k
)
SELECT k, accuracy_mean, accuracy_sd, kappa_mean, kappa_sd,
       row_number() OVER (ORDER BY kappa_mean DESC NULLS LAST, k DESC) = 1 AS is_best
FROM summary
"""

TUNE_KNN_BOOTSTRAP_SQL = f"""
WITH v AS ({_V}), w AS ({BOOTSTRAP_RESAMPLES_SQL}),
vw AS (SELECT v.*, w.resample_id, w.weight FROM v JOIN w USING (row_id)),
pairs AS (
  SELECT a.resample_id, a.row_id AS q, a.party AS actual, b.party AS tp, b.weight, {_DIST_SQL} AS dist
  FROM vw a JOIN vw b ON a.resample_id = b.resample_id AND a.weight = 0 AND b.weight > 0
),
per_dist AS (
  SELECT resample_id, q, actual, dist, sum(weight) AS w,
         sum(weight) FILTER (WHERE tp = 'republican') AS wr
  FROM pairs GROUP BY ALL
),
cum AS (
  SELECT *, sum(w) OVER (PARTITION BY resample_id, q ORDER BY dist) AS cw,
         coalesce(sum(wr) OVER (PARTITION BY resample_id, q ORDER BY dist), 0) AS cwr,
         max(dist) OVER (PARTITION BY resample_id, q) AS maxd
  FROM per_dist
),
ks AS (SELECT unnest([5, 7, 9]) AS k),
pick AS (
  SELECT ks.k, resample_id, q, actual, arg_min(cw, dist) AS n, arg_min(cwr, dist) AS nr
  FROM cum JOIN ks ON cum.cw >= ks.k OR cum.dist = cum.maxd GROUP BY ALL
),
p AS (SELECT k, resample_id, actual, CASE WHEN nr > n - nr THEN 'republican' ELSE 'democrat' END AS predicted FROM pick),
{_kappa_select_sql("k, resample_id")},
summary AS (
  SELECT k, avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_sd,
         avg(kappa) AS kappa_mean, stddev_samp(kappa) AS kappa_sd
  FROM scored GROUP BY k
)
SELECT CAST(k AS INTEGER) AS k, accuracy_mean, accuracy_sd, kappa_mean, kappa_sd,
       row_number() OVER (ORDER BY accuracy_mean DESC NULLS LAST, k DESC) = 1 AS is_best
FROM summary
"""

RESUBSTITUTION_KNN_SQL = f"""
WITH best AS (SELECT k FROM ({TUNE_KNN_BOOTSTRAP_SQL}) WHERE is_best),
v AS ({_V}),
pairs AS (SELECT a.row_id AS q, a.party AS actual, b.party AS tp, {_DIST_SQL} AS dist FROM v a, v b),
ranked AS (SELECT *, rank() OVER (PARTITION BY q ORDER BY dist) AS rk FROM pairs),
agg AS (
  SELECT q, actual, count(*) AS n, count(*) FILTER (WHERE tp = 'republican') AS nr
  FROM ranked WHERE rk <= (SELECT k FROM best) GROUP BY ALL
),
p AS (SELECT actual, CASE WHEN nr > n - nr THEN 'republican' ELSE 'democrat' END AS predicted FROM agg),
l AS (SELECT unnest(['democrat', 'republican']) AS x)
SELECT (SELECT k FROM best) AS k, a.x AS predicted, b.x AS actual,
       (SELECT count(*) FROM p WHERE p.predicted = a.x AND p.actual = b.x) AS n
FROM l a, l b
"""

_APART_SQL = " + ".join(
    f"CASE WHEN q.{c} = t.{c} THEN 0 WHEN '?' IN (q.{c}, t.{c}) THEN 1 ELSE 2 END" for c in bal.VOTE_COLUMNS
)

UNLABELLED_BALLOT_PARTIES_SQL = f"""
WITH b AS (SELECT * FROM ({bal.NORMALISED_BALLOTS_SQL}) WHERE first_bad_issue IS NULL),
d AS (SELECT q.file_name, q.line_no, q.raw_party, t.party, {_APART_SQL} AS dist
      FROM (SELECT * FROM b WHERE NOT party_ok) q, (SELECT * FROM b WHERE party_ok) t),
n AS (SELECT *, rank() OVER (PARTITION BY file_name, line_no ORDER BY dist) AS place FROM d)
SELECT file_name, line_no, raw_party,
       CASE WHEN 2 * count(*) FILTER (WHERE party = 'republican') > count(*) THEN 'republican' ELSE 'democrat' END AS predicted,
       count(*) AS n_neighbors, count(*) FILTER (WHERE party = 'republican') AS n_republican
FROM n WHERE place <= {KNN_K} GROUP BY ALL
"""
