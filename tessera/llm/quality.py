"""Text quality from positive and unlabelled examples.

Good texts are known (trusted positives), bad ones are not: the other side of the
training data is unlabelled web text, a mixture of both.  A logistic model over
surface features minimises the non-negative unbiased risk, which subtracts the
positives' expected part from the loss on unlabelled text and keeps the rest from
falling below zero.  The mixture's share of good texts is estimated from the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, sampled, table

#: About how many trusted positives, and how many unlabelled texts, a model learns from.
TRAINING_ROWS = 20_000

_SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def features(text: str) -> np.ndarray:
    """Surface features of a whole text: symbol, case and digit rates, repetition, shape of words and lines."""
    raw = text.encode("utf-8", "replace")
    n = max(1, len(raw))
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = count[65:91].sum(), count[97:123].sum()
    words = text.split()
    lines = [x for x in text.split("\n") if x]
    total = max(1, len(words))
    pairs = set(zip(words, words[1:], strict=False))
    shape = [
        math.log1p(n),
        upper / max(1, upper + lower),
        count[48:58].sum() / n,
        count[_SYMBOLS].sum() / n,
        (count[9:14].sum() + count[32]) / n,
        (upper + lower + count[128:].sum()) / n,
        len(set(words)) / total,
        len(pairs) / max(1, total - 1),
        len(set(lines)) / max(1, len(lines)),
        min(30.0, sum(map(len, words)) / total),
        min(30.0, total / max(1, len(lines))),
    ]
    return np.concatenate([shape, np.sqrt(count[_SYMBOLS] / n)])


FEATURES = len(features(""))


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk, by Adam on the full sample."""
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    w, first, second = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        at_p, at_u = _sigmoid(p @ w), _sigmoid(u @ w)
        # losses of calling a row bad: log(1 + e^z), whose slope is the sigmoid
        bad_risk = -np.log1p(-np.minimum(at_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(at_p, 1 - 1e-12)).mean()
        bad_slope = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
        slope = -bad_slope if bad_risk < 0 else prior * ((at_p - 1) @ p) / len(p) + bad_slope
        slope = slope + 1e-4 * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in unlabelled rows, from both samples' scores.

    In any score range the unlabelled rows hold at least ``prior`` times the
    positives' share.  The range where they hold least, among ranges with a
    twentieth of the positives or more, has the fewest other rows and gives the share.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.5, 11))
    return float(min(1.0, max(0.01, min((unlabelled >= c).mean() / (positive >= c).mean() for c in cuts))))


def _feature_rows(docs: DataFrame, kind: str, max_rows: int) -> DataFrame:
    sample = docs.where(sampled(F.col("doc_id"), max_rows / max(max_rows, docs.count()), kind))
    return sample.select(F.lit(kind).alias("kind"), "text")


def learn_quality(positives: DataFrame, unlabelled: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from two frames of doc_id and text.

    About ``max_rows`` rows of each are used, chosen by a hash of doc_id; null texts
    count as empty.  When either frame has no rows there is nothing to tell good texts by,
    and the model gives every text the same score of a half.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t or "").astype(np.float64).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"kind": batch["kind"], "found": found})

    both = _feature_rows(positives, "positive", max_rows).unionByName(_feature_rows(unlabelled, "unlabelled", max_rows))
    sample = both.mapInPandas(measure, "kind string, found binary").toPandas()  # bounded by max_rows
    p, u = (np.array([np.frombuffer(x) for x in sample["found"][sample["kind"] == k]]).reshape(-1, FEATURES) for k in ("positive", "unlabelled"))
    if not len(p) or not len(u):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0, 0.5)
    mean, scale = u.mean(axis=0), u.std(axis=0) + 1e-6
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (p, u))
    prior = 0.5
    for _ in range(2):  # a first model orders the rows well enough to estimate the share
        weights, bias = _minimise_risk(p, u, prior)
        prior = estimate_prior(p @ weights, u @ weights)
    weights, bias = _minimise_risk(p, u, prior)
    return QualityModel(mean, scale, weights, bias, prior)


def quality_of(text: Column, model: QualityModel) -> Column:
    """A score from 0 to 1 (higher: better) of a whole text; null is scored as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.array([features(t or "") for t in texts])))

    return score(text)


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Good texts by label (doc_id, quality) are the trusted positives, all ``docs`` the unlabelled text."""
    good = labels.where("quality = 1").select("doc_id")
    some = good.where(sampled(F.col("doc_id"), max_rows / max(max_rows, good.count())))
    # about max_rows ids, so every task can hold them and no text moves
    return learn_quality(docs.join(F.broadcast(some), "doc_id", "left_semi"), docs, max_rows)


def predicted_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = learn_from_labels(docs.where(~held_out), table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
