"""Neighbour search against brute force, and chats read back from their format."""

import numpy as np

from tessera.llm import chat, nearest


def test_neighbours_equal_brute_force_with_odd_rows_and_ties(spark):
    random = np.random.default_rng(5)
    vectors = [random.normal(size=8).round(2).tolist() for _ in range(300)] + [[1.0] * 8] * 60
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1010, [0.0] * 8, "x"), (1020, [float("nan")] * 8, "x"), (1030, [None] * 8, "x"), (None, [1.0] * 8, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, curve string")
    found = nearest.nearest(df, every=10, k=5).toPandas()
    data = np.array(vectors)
    for i in range(0, 360, 10):
        scores = (data * data[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(360), -scores)) if j != i][:5]
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["vec_id"].tolist() == order and np.allclose(own["score"], scores[order])
    assert found["query_id"].nunique() == 36
    assert nearest.nearest(df.where("false"), 10, 5).count() == 0
    assert nearest.nearest(df.where("vec_id in (10, 11)"), 10, 5).count() == 1


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_chats_read_back_as_they_were(spark):
    # made-up turns that imitate control strings
    turns = [
        (1, 0, "user", "<|turn|>a<\\|\\\\|<\\<|"), (1, 1, "assistant", "x<"), (1, 2, "assistant", "\\"),
        (1, 3, "assistant", None), (1, 4, None, "<|more|>"), (2, None, "user", "first"), (2, 0, "user", "second"),
    ]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: r for r in chat.read_chats(chat.format_chats(df)).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert found[1].learned == "x<\\" and found[1].formatted.count(chat.TURN) == 3
    assert [t.text for t in found[2].turns] == ["first", "second"]
    assert chat.describe_chats(df.where("false")).count() == 0
