"""Hard negatives against a brute-force search."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import hard_negatives


def brute_force(vectors, labels, anchors, positives=5, negatives=10, least=30, most=90):
    whole, ids, out = np.floor(vectors * 256).astype(np.int64), np.arange(len(vectors)), set()
    for a in anchors:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = lambda i: least * scores[p] <= 100 * scores[i] <= most * scores[p]
            for rank, n in enumerate([i for i in order if labels[i] != labels[a] and fits(i)][:negatives], 1):
                out.add((a, p, rank, n, scores[p], scores[n]))
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 16)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 24))
    vectors = centres[random.integers(0, 12, 700)] + 0.4 * random.normal(size=(700, 24))
    vectors[300:420] = vectors[300]  # many ties
    labels = random.integers(0, 3, 700)
    rows = [(i, v.tolist(), int(l), "x") for i, (v, l) in enumerate(zip(vectors, labels, strict=True))]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1, "x"), (910, [], 1, "x"), (920, [nan] * 24, 1, "x"), (930, [inf] * 24, 1, "x"), (940, [None] * 24, 1, "x"), (950, [9.0] * 24, None, "x"), (None, [9.0] * 24, 1, "x"), (960, [1.0, 2.0], 1, "x")]
    df = spark.createDataFrame([*rows, rows[0], rows[300], *odd], "vec_id long, embedding array<double>, label int, searches string")
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    expected = brute_force(vectors, labels, range(0, 700, 10))
    assert len(got) == len(set(got)) and set(got) == expected
    assert hard_negatives.mine(df.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine(df.where("vec_id < 20"), F.lit(False)).count() == 0


def test_summaries_bound_every_score():
    random = np.random.default_rng(4)
    vectors = random.integers(-300, 300, (200, 10)).astype(float)
    pack = hard_negatives.Pack(np.arange(200).tobytes(), np.zeros(200, np.int64).tobytes(), vectors.astype(np.int32).tobytes(), hard_negatives.summarise(vectors).tobytes())
    scores, every = vectors @ vectors.T, np.arange(200)
    for level in range(len(hard_negatives.SEGMENTS)):
        mean, deviation = pack.level(every, level)
        middle, spread = mean @ mean.T, deviation @ deviation.T
        assert (middle - spread <= scores).all() and (scores <= middle + spread).all()
