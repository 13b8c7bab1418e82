"""Citation loops against reachability in plain Python."""

import random

import pytest

from tessera.operators import loops


def brute_force(pairs):
    after = {}
    for s, d in pairs:
        after.setdefault(s, set()).add(d)

    def reach(start):
        seen, todo = set(), [start]
        while todo:
            for n in after.get(todo.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return seen

    to = {v: reach(v) for v in {x for pair in pairs for x in pair}}
    groups = {v: {w for w in to[v] if v in to[w]} for v in to}
    return {(v, min(own), len(own)) for v, own in groups.items() if len(own) > 1}


def circle(names):
    return list(zip(names, [*names[1:], names[0]], strict=True))


@pytest.mark.parametrize("block_nodes, seed", [(6, 2), (20_000, 1), (20_000, 3)])
def test_loops_equal_plain_reachability(spark, monkeypatch, block_nodes, seed):
    """Small blocks make every stage take part; one large block sees the whole graph."""
    monkeypatch.setattr(loops, "BLOCK_NODES", block_nodes)
    rng = random.Random(seed)
    names = [str(rng.randrange(10**6)) for _ in range(60)]
    pairs = [(rng.choice(names[:30]), rng.choice(names[:30])) for _ in range(36)]
    pairs += circle(names[30:45]) + [(names[45], names[46]), (names[46], names[45]), (names[44], names[46]), (names[50], names[50])]
    pairs += list(zip(names[46:], names[47:]))  # a chain without a loop
    found = loops.citation_loops(spark.createDataFrame(pairs * 2, "src string, dst string")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(pairs)


def test_graphs_without_loops(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "a")], "src string, dst string")
    assert loops.citation_loops(edges).count() == 0
    assert loops.citation_loops(edges.where("false")).count() == 0
