"""Seeded resampling of numbered rows: stratified folds and bootstrap draws.

Randomness comes from a seeded hash, not a generator: the first eight hex
digits of MD5 over text such as '123:7' (seed, row id), read as an integer.
The value depends only on the seed and the row id, so assignments are the
same however the data is partitioned and whichever engine computes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.positions import ordered_position

CV_SEED = 123
REPEATED_CV_SEED = 350
BOOTSTRAP_SEED = 299
FOLDS = 10
REPEATS = 10
BOOTSTRAP_RESAMPLES = 25


def seeded_hash(*parts: Column) -> Column:
    """First 8 hex digits of MD5 of the parts joined by ':' as a bigint."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def stratified_folds(
    rows: DataFrame, label: str = "party", seed: int = CV_SEED, folds: int = FOLDS
) -> DataFrame:
    """(row_id, label, fold): within each class, hash order dealt round-robin.

    Position within a class is computed by ``ordered_position`` so a class
    holding most rows is still numbered by many tasks.
    """
    keyed = rows.select("row_id", label, seeded_hash(F.lit(seed), F.col("row_id")).alias("_h"))
    pos = ordered_position(keyed, ["_h", "row_id"], group_cols=[label], name="_p")
    return pos.select("row_id", label, ((F.col("_p") % folds) + 1).cast("int").alias("fold"))


def repeated_folds(
    rows: DataFrame,
    label: str = "party",
    seed: int = REPEATED_CV_SEED,
    repeats: int = REPEATS,
    folds: int = FOLDS,
) -> DataFrame:
    """(repeat, row_id, label, fold) for each of ``repeats`` stratified splits."""
    per_repeat = rows.select(
        F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"), "row_id", label
    ).withColumn("_h", seeded_hash(F.lit(seed), F.col("repeat"), F.col("row_id")))
    pos = ordered_position(per_repeat, ["_h", "row_id"], group_cols=["repeat", label], name="_p")
    return pos.select("repeat", "row_id", label, ((F.col("_p") % folds) + 1).cast("int").alias("fold"))


def _draws(rows: DataFrame, n: int, seed: int, resamples: int) -> DataFrame:
    """(resample_id, row_id) of every draw: draw d of resample b picks row 1 + (hash(seed, b, d) mod n)."""
    draws = rows.sparkSession.range(0, resamples * n).select(
        (F.floor(F.col("id") / n) + 1).cast("int").alias("resample_id"),
        (F.col("id") % n).alias("draw"),
    )
    picked = F.lit(1) + F.pmod(seeded_hash(F.lit(seed), F.col("resample_id"), F.col("draw")), F.lit(n))
    return draws.select("resample_id", picked.cast("bigint").alias("row_id"))


def bootstrap_resamples(
    rows: DataFrame, n: int, seed: int = BOOTSTRAP_SEED, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """(resample_id, row_id, weight): draw counts of n draws per resample, 0 included.

    The draws are counted per picked row and left-joined onto every (resample, row)
    pair, so out-of-bag rows carry weight 0.
    """
    counts = _draws(rows, n, seed, resamples).groupBy("resample_id", "row_id").agg(F.count("*").cast("int").alias("weight"))
    every = rows.select(
        F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample_id"), "row_id"
    )
    return every.join(counts, ["resample_id", "row_id"], "left").select(
        "resample_id", "row_id", F.coalesce("weight", F.lit(0)).cast("int").alias("weight")
    )


def bootstrap_patterns(
    rows: DataFrame, n: int, by: Sequence[str], seed: int = BOOTSTRAP_SEED, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """The resamples of :func:`bootstrap_resamples`, summed over rows that are equal in ``by``.

    Returns resample_id, the ``by`` columns, ``weight`` (how often such rows were drawn) and
    ``n`` (how many of them were never drawn).  Only rows that a resample draws are looked
    up; the others are what is left of all.
    """
    by = list(by)
    known = _draws(rows, n, seed, resamples).join(rows.select("row_id", *by), "row_id")
    drawn = known.groupBy("row_id", "resample_id", *by).agg(F.count("*").alias("weight")).select("resample_id", *by, "weight", F.lit(-1).cast("bigint").alias("n"))
    every = F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample_id")
    whole = rows.groupBy(*by).agg(F.count("*").alias("n")).select(every, *by, F.lit(0).cast("bigint").alias("weight"), "n")
    return drawn.union(whole).groupBy("resample_id", *by).agg(F.sum("weight").alias("weight"), F.sum("n").alias("n"))
