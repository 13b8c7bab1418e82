"""The dataset manifest against a tree that plain Python rebuilds for every change."""

import hashlib

from tessera.llm import manifest


def joined(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def reduced(nodes):
    """The root of a list of nodes, and each one's siblings from bottom to top."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            start = a // 16 * 16
            siblings[i] += "".join(n for j, n in enumerate(nodes[start : start + 16], start) if j != a)
        nodes, at = [joined(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [a // 16 for a in at]
    return nodes[0], siblings


def rebuilt(leaves):
    """(root, {(source, place): siblings}) of {source: leaves}; sources sort as UTF-8, null first."""
    names = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: reduced(leaves[s]) for s in names}
    root, above = reduced([trees[s][0] for s in names])
    return root, {(s, i): own + above[n] for n, s in enumerate(names) for i, own in enumerate(trees[s][1])}


def test_proofs_and_versions_equal_a_rebuilt_tree(spark):
    leaf = lambda name: hashlib.sha256(name.encode()).hexdigest()
    sizes = {None: 3, "": 17, "a": 700, "Z": 1, "é": 16} | {f"s{i}": 1 for i in range(14)}
    leaves = {s: [leaf(f"{s}/{i}") for i in range(n)] for s, n in sizes.items()}
    rows = [(i if i or s is not None else None, s, leaves[s][i], leaf("changed") if i % 50 == 2 else None, "x") for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows[::-1], "doc_id long, source string, leaf string, changed string, root string").repartition(3)
    root, siblings = rebuilt(leaves)
    place = {d: key for s, own in leaves.items() for key, d in (((s, i), d) for i, d in enumerate(own))}
    found = manifest.manifest(df).collect()
    assert sorted(r.leaf for r in found) == sorted(place)
    for r in found:
        source, i = place[r.leaf]
        assert r.root == root and r.subroot == reduced(leaves[source])[0]
        assert r.doc_id == (None if source is None and i == 0 else i)
        assert r.siblings == siblings[source, i]
        if i % 50 == 2:
            changed = leaves | {source: [*leaves[source][:i], leaf("changed"), *leaves[source][i + 1 :]]}
            assert r.version[-1] == rebuilt(changed)[0] != root
        else:
            assert r.version[-1] == root
    assert manifest.manifest(df.where("false")).count() == 0


def test_a_single_document_is_its_own_root(spark):
    df = spark.createDataFrame([(5, "a", "f" * 64, "e" * 64)], "doc_id long, source string, leaf string, changed string")
    (r,) = manifest.manifest(df).collect()
    assert (r.root, r.subroot, r.siblings, r.version) == ("f" * 64, "f" * 64, "", ["e" * 64])


def test_equal_rows_are_leaves_of_their_own(spark):
    df = spark.createDataFrame([(5, "a", "f" * 64, None)] * 2, "doc_id long, source string, leaf string, changed string")
    assert [(r.root, r.siblings) for r in manifest.manifest(df).collect()] == [(joined(["f" * 64] * 2), "f" * 64)] * 2


def test_record_digests_tell_nulls_and_field_borders_apart(spark):
    rows = [(None, "é"), ("", "é"), ("-", "é"), ("a", "bc"), ("ab", "c")]
    df = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in df.select(manifest.record_digest(df["a"], df["b"])).collect()]
    text = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert found == [joined(map(text, r)) for r in rows] and len(set(found)) == 5
