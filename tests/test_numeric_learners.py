"""Learners on numeric columns against brute force and exact quantiles."""

import numpy as np
import pytest

from tessera.operators import numeric_trees, vector_knn
from tessera.plans import citation_queries as cq
from tessera.plans import vector_queries as vq
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_vector_predictions_equal_their_sql(spark, data_dir, tables):
    assert_same(vq.vector_label_predictions(spark, f"{data_dir}/{tables}"), f"{data_dir}/{tables}", vq.VECTOR_LABEL_PREDICTIONS_SQL)


def brute_force(train, asked, k):
    for id_, vector in asked:
        away = [(float(np.linalg.norm(np.subtract(v, vector))), label) for _, label, v in train if len(v) == len(vector)]
        last = sorted(away)[min(k, len(away)) - 1][0] if away else None
        near = [(d, label) for d, label in away if d <= last * (1 + 1e-9)]
        votes = {label: sum(own == label for _, own in near) for _, label in near}
        best = min(votes, key=lambda label: (-votes[label], label), default=None)
        yield id_, best, len(near), votes.get(best, 0), max((d for d, _ in near), default=None)


def test_neighbours_equal_brute_force_with_ties_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(vector_knn, "SHELL_ROWS", 20)
    monkeypatch.setattr(vector_knn, "VISITOR_ROWS", 15)
    monkeypatch.setattr(vector_knn, "PIVOTS", 5)
    random = np.random.default_rng(1)
    train = [(i, int(random.integers(3)), random.integers(0, 4, 3 if i % 9 else 5).astype(float).tolist()) for i in range(300)] + [(999, 1, [1.0])]
    asked = [(i, random.integers(0, 4, width).astype(float).tolist()) for i, width in enumerate([3] * 40 + [5] * 9 + [1, 2])]
    frames = spark.createDataFrame(train, "id long, label int, vector array<double>"), spark.createDataFrame(asked, "id long, vector array<double>")
    found = {r.id: tuple(r) for r in vector_knn.classify(*frames, 4).collect()}
    assert len(found) == len(asked)
    for expected in brute_force(train, asked, 4):
        assert found[expected[0]] == pytest.approx(expected)
    assert {tuple(r)[1:] for r in vector_knn.classify(frames[0].where("false"), frames[1], 4).collect()} == {(None, 0, 0, None)}


def test_most_shells_are_skipped_when_vectors_cluster():
    random = np.random.default_rng(2)
    centres = 100 * random.normal(size=(8, 6))
    cells = vector_knn.Cells(centres.tolist())
    vectors = np.repeat(centres, 50, axis=0) + random.normal(size=(400, 6))
    away = np.array([cells.distances(v) for v in vectors])
    rows = vector_knn.pd.DataFrame({"cell": away.argmin(axis=1), "away": away.min(axis=1)})
    shells = rows.groupby("cell")["away"].agg(["min", "max", "size"]).reset_index().set_axis(["cell", "inner", "outer", "n"], axis=1)
    cells.shells = {6: shells}
    assert all(list(cells.visits(v, 10)["cell"]) == [i // 50] for i, v in enumerate(vectors))


def test_a_vector_visits_small_shells_as_one_block():
    random = np.random.default_rng(5)
    vectors = random.random((3000, 32))  # spread evenly, so nearly every shell can hold a neighbour
    cells = vector_knn.Cells(vectors[:20].tolist())
    away = cells.distances(vectors)
    rows = vector_knn.pd.DataFrame({"cell": away.argmin(axis=1), "away": away.min(axis=1), "shell": np.arange(3000) % 16})
    shells = rows.groupby(["cell", "shell"])["away"].agg(["min", "max", "size"]).reset_index().set_axis(["cell", "shell", "inner", "outer", "n"], axis=1)
    cells.shells = {32: vector_knn.in_blocks(shells)}
    assert len(cells.visits(vectors[0], 10)) > 100
    row, block = cells.blocks(vectors[:50], 10)
    assert list(row) == list(range(50)) and set(block) == {0}


def test_large_shells_are_dealt_to_blocks_of_their_own(monkeypatch):
    monkeypatch.setattr(vector_knn, "SHELL_ROWS", 10)
    placed = vector_knn.in_blocks(vector_knn.pd.DataFrame({"n": [4, 5, 25, 1, 9, 1, 10, 11]}))
    assert list(placed["block"]) == [0, 0, 1, 4, 4, 5, 6, 7] and list(placed["parts"]) == [1, 1, 3, 1, 1, 1, 1, 2]


def test_nearly_equal_distances_far_from_the_origin_are_told_apart():
    random = np.random.default_rng(6)
    vectors, visitors = 1e6 + random.normal(size=(500, 8)), 1e6 + random.normal(size=(300, 8))
    for visitor, (places, away) in zip(visitors, vector_knn.nearest_in_block(vectors, visitors, 5), strict=True):
        true = np.sqrt(((vectors - visitor) ** 2).sum(axis=1))
        assert sorted(places) == sorted(np.argsort(true)[:5]) and list(away) == list(true[places])


def test_bins_are_quantiles_within_the_rank_error(spark):
    values = np.random.default_rng(3).exponential(size=20_000)
    df = spark.createDataFrame([(float(v), None) for v in values], "x double, y double").repartition(8)
    borders = numeric_trees.bin_borders(df, ["x", "y"])
    assert borders["y"] == [] and len(borders["x"]) == numeric_trees.BINS - 1
    ranks = np.searchsorted(np.sort(values), borders["x"], "right") / len(values)
    assert np.abs(ranks - np.arange(1, numeric_trees.BINS) / numeric_trees.BINS).max() <= 2 / numeric_trees.ACCURACY


def test_a_tree_finds_a_threshold_and_an_interaction(spark):
    random = np.random.default_rng(4)
    x, y = random.integers(0, 100, 4000), random.random(4000)
    rows = [(int(a) if a < 90 else None, float(b), bool((a >= 90 or a <= 40) and b > 0.3)) for a, b in zip(x, y, strict=True)]
    df = spark.createDataFrame(rows, "x int, y double, yes boolean")
    tree = numeric_trees.fit_tree(df, ["x", "y"], "yes")
    right = df.where(numeric_trees.predicted(tree) == df["yes"]).count()
    assert right > 0.98 * len(rows)
    nothing = numeric_trees.fit_tree(df.where("false"), ["x", "y"], "yes")
    assert nothing.column is None and not df.select(numeric_trees.predicted(nothing)).first()[0]


def test_the_forecast_beats_a_guess(spark, data_dir):
    found = cq.highly_cited_forecast(spark, f"{data_dir}/sf0.01").toPandas()
    guess = max(found["actual"].mean(), 1 - found["actual"].mean())
    assert (found["actual"] == found["predicted"]).mean() >= guess
