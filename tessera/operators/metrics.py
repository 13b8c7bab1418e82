"""Evaluation of predictions: contingency tables, kappa and confusion statistics.

Inputs are prediction tables with ``actual`` and ``predicted`` columns plus
optional group columns (model, fold, resample, k...), so one call evaluates
many models at once.  All statistics are aggregates over the counts; ratios
use ``try_divide`` so a zero denominator gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import stats
from tessera.functions.stats import binomial_upper_tail, chi_square_1df_upper_tail, clopper_pearson
from tessera.session import cut_lineage

# Python workers need not have this package installed: the per-row helpers
# below travel with the task, pickled by value.
cloudpickle.register_pickle_by_value(stats)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contingency(preds: DataFrame, labels: Sequence[str], group_cols: Sequence[str] = (), rows: str | None = None) -> DataFrame:
    """(group, predicted, actual, n) for every pair of labels, empty cells as 0.

    ``rows`` can name a column that says how many equal predictions a row stands for.
    """
    g = list(group_cols)
    counts = preds.groupBy(*g, "predicted", "actual").agg((F.sum(rows) if rows else F.count("*")).alias("n"))
    label_arr = F.array(*[F.lit(x) for x in labels])
    grid = (
        preds.select(*g)
        .distinct()
        .select(*g, F.explode(label_arr).alias("predicted"))
        .select(*g, "predicted", F.explode(label_arr).alias("actual"))
    )
    return grid.join(counts, [*g, "predicted", "actual"], "left").select(
        *g, "predicted", "actual", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def kappa_from_counts(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """(group, n_total, n_correct, accuracy, kappa) from a contingency table.

    kappa = (po - pe) / (1 - pe); po is the diagonal share and pe the sum
    over labels of actual share times predicted share; NULL when pe = 1.
    """
    g = list(group_cols)
    if not g:
        # One table: give it a constant group key so every step is keyed.
        cells = cells.withColumn("_all", F.lit(0))
        return kappa_from_counts(cells, ["_all"]).drop("_all")
    actual_tot = cells.groupBy(*g, F.col("actual").alias("label")).agg(F.sum("n").alias("a"))
    pred_tot = cells.groupBy(*g, F.col("predicted").alias("label")).agg(F.sum("n").alias("p"))
    margins = actual_tot.join(pred_tot, [*g, "label"], "full").select(
        *g, F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("p", F.lit(0)).alias("p")
    )
    agree = cells.groupBy(*g).agg(
        F.sum("n").alias("n_total"),
        F.sum(F.when(F.col("predicted") == F.col("actual"), F.col("n")).otherwise(0)).alias("n_correct"),
    )
    chance = margins.groupBy(*g).agg(F.sum(F.col("a") * F.col("p")).alias("ap"))
    both = agree.join(chance, g, "inner")
    t = F.col("n_total").cast("double")
    po = F.try_divide(F.col("n_correct"), t)
    pe = F.try_divide(F.col("ap").cast("double"), t * t)
    return both.select(
        *g,
        F.col("n_total").cast("bigint").alias("n_total"),
        F.col("n_correct").cast("bigint").alias("n_correct"),
        po.alias("accuracy"),
        F.when(pe == 1.0, F.lit(None).cast("double")).otherwise(F.try_divide(po - pe, 1.0 - pe)).alias("kappa"),
    )


def kappa_by_group(preds: DataFrame, labels: Sequence[str], group_cols: Sequence[str] = (), rows: str | None = None) -> DataFrame:
    return kappa_from_counts(cut_lineage(contingency(preds, labels, group_cols, rows)), group_cols)


def _binary_counts(preds: DataFrame, positive: str, group_cols: Sequence[str]) -> DataFrame:
    g = list(group_cols)
    pos_a = F.col("actual") == positive
    pos_p = F.col("predicted") == positive
    agg = preds.groupBy(*g) if g else preds.groupBy()
    return agg.agg(
        F.count_if(pos_a & pos_p).cast("bigint").alias("tp"),
        F.count_if(pos_a & ~pos_p).cast("bigint").alias("fn"),
        F.count_if(~pos_a & pos_p).cast("bigint").alias("fp"),
        F.count_if(~pos_a & ~pos_p).cast("bigint").alias("tn"),
    )


def confusion_metrics(preds: DataFrame, positive: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Confusion-matrix statistics of a two-class prediction table, one row per group."""
    g = list(group_cols)
    c = _binary_counts(preds, positive, g)
    tp, fn, fp, tn = (F.col(x).cast("double") for x in ("tp", "fn", "fp", "tn"))
    t = tp + fn + fp + tn
    acc = F.try_divide(tp + tn, t)
    prev = F.try_divide(tp + fn, t)
    pred_pos = F.try_divide(tp + fp, t)
    pe = prev * pred_pos + (1 - prev) * (1 - pred_pos)
    kappa = F.when(pe == 1.0, F.lit(None).cast("double")).otherwise(F.try_divide(acc - pe, 1.0 - pe))
    sens = F.try_divide(tp, tp + fn)
    spec = F.try_divide(tn, tn + fp)
    prec = F.try_divide(tp, tp + fp)
    npv = F.try_divide(tn, tn + fn)
    f1 = F.try_divide(2 * prec * sens, prec + sens)
    return c.select(
        *g,
        "tp", "fn", "fp", "tn",
        acc.alias("accuracy"),
        F.greatest(prev, 1 - prev).alias("no_information_rate"),
        kappa.alias("kappa"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        prec.alias("precision"),
        sens.alias("recall"),
        prec.alias("pos_pred_value"),
        npv.alias("neg_pred_value"),
        f1.alias("f1"),
        prev.alias("prevalence"),
        F.try_divide(tp, t).alias("detection_rate"),
        pred_pos.alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
    )


ACCURACY_TESTS_SCHEMA = (
    "accuracy_lower double, accuracy_upper double, p_accuracy_gt_nir double, "
    "mcnemar_statistic double, mcnemar_p double"
)


def _accuracy_tests_batch(batches):
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            tp, fn, fp, tn = int(r.tp), int(r.fn), int(r.fp), int(r.tn)
            n = tp + fn + fp + tn
            x = tp + tn
            lower, upper = clopper_pearson(x, n)
            nir = max(tp + fn, fp + tn) / n if n else None
            p_nir = binomial_upper_tail(x, n, nir) if n else None
            if fp + fn > 0:
                mc = (abs(fp - fn) - 1) ** 2 / (fp + fn)
                mc_p = chi_square_1df_upper_tail(mc)
            else:
                mc, mc_p = None, None
            out.append((lower, upper, p_nir, mc, mc_p))
        yield pd.DataFrame(
            out,
            columns=["accuracy_lower", "accuracy_upper", "p_accuracy_gt_nir", "mcnemar_statistic", "mcnemar_p"],
            dtype="float64",
        )


def accuracy_tests(preds: DataFrame, positive: str) -> DataFrame:
    """Exact 95% interval of accuracy, its test against the no-information rate, McNemar's test.

    The counts are aggregated in Spark; the distribution functions then run
    on the single summary row.
    """
    counts = _binary_counts(preds, positive, [])
    return counts.mapInPandas(_accuracy_tests_batch, ACCURACY_TESTS_SCHEMA)


def cross_table(preds: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Counts with margins, row/column/table shares and chi-square contributions."""
    # The table has len(labels)^2 cells, so its margins are windows over a
    # handful of rows.
    cells = contingency(preds, labels)
    joined = cells.select(
        "*",
        F.sum("n").over(Window.partitionBy("actual")).alias("row_total"),
        F.sum("n").over(Window.partitionBy("predicted")).alias("col_total"),
        F.sum("n").over(Window.partitionBy()).alias("t"),
    )
    expected = F.try_divide(F.col("row_total") * F.col("col_total").cast("double"), F.col("t").cast("double"))
    return joined.select(
        "actual",
        "predicted",
        "n",
        F.col("row_total").cast("bigint").alias("row_total"),
        F.col("col_total").cast("bigint").alias("col_total"),
        F.try_divide(F.col("n").cast("double"), F.col("row_total").cast("double")).alias("row_share"),
        F.try_divide(F.col("n").cast("double"), F.col("col_total").cast("double")).alias("col_share"),
        F.try_divide(F.col("n").cast("double"), F.col("t").cast("double")).alias("table_share"),
        F.try_divide(F.pow(F.col("n") - expected, 2), expected).alias("chi2"),
    )


def summarise_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation of accuracy and kappa per candidate."""
    return scores.groupBy(*by).agg(
        F.avg("accuracy").alias("accuracy_mean"),
        F.stddev_samp("accuracy").alias("accuracy_sd"),
        F.avg("kappa").alias("kappa_mean"),
        F.stddev_samp("kappa").alias("kappa_sd"),
    )
