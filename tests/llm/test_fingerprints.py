"""Fingerprints against the exact overlap of shingle sets."""

import numpy as np

from tessera.llm import fingerprints
from tessera.llm.near_dedup import shingles


def test_likeness_is_close_to_the_exact_overlap(spark):
    random = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(5000)])
    pairs = []
    for size in (3, 6, 40, 400, 20_000):
        for kept in (0, 0.5, 0.9, 1):
            a = random.choice(words, size)
            b = np.concatenate([a[: int(size * kept)], random.choice(words, size - int(size * kept))])
            pairs.append((" ".join(a), " ".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    prints = df.select("a", "b", fingerprints.fingerprint(df["a"]).alias("x"), fingerprints.fingerprint(df["b"]).alias("y"))
    for r in prints.select("*", fingerprints.likeness(prints["x"], prints["y"]).alias("found")).collect():
        x, y = shingles(r.a, 5), shingles(r.b, 5)
        exact = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
        assert abs(r.found - exact) < 0.12, (len(x), exact, r.found)
        assert r.a != r.b or r.found == 1
        assert len(r.x) == fingerprints.BINS // 2


def test_texts_without_words(spark):
    df = spark.createDataFrame([(None, ""), (" \n", ""), ("", "one"), ("one", "one")], "a string, b string")
    prints = df.select(fingerprints.fingerprint(df["a"]).alias("x"), fingerprints.fingerprint(df["b"]).alias("y"))
    assert [r[0] for r in prints.select(fingerprints.likeness(prints["x"], prints["y"])).collect()] == [1, 1, 0, 1]
    assert df.where("false").select(fingerprints.fingerprint(df["a"])).count() == 0


def test_texts_of_one_shingle_are_told_apart():
    found = fingerprints.packed_bits([np.array([i * 0x9E3779B97F4A7C15 % 2**64], np.uint64) for i in range(1, 200)])
    digits = [np.array(list(f.hex())) for f in found]
    assert max(np.mean(digits[0] == other) for other in digits[1:]) < 0.2
