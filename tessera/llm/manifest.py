"""A Merkle manifest of a dataset: one root digest, and for every document a proof against it.

The documents of a source, in order of their ids, are the leaves of a tree in which every
run of sixteen nodes has one parent; the roots of the sources are the leaves of one more
tree.  Nodes are digests and never change.  A document with another content starts a new
version of the tree by path copying: it gets ancestors of its own and shares every other
node with the manifest, so a version is as long as the tree is high.

Spark groups aligned blocks of nodes.  Going up, each block leaves its root to the next
tier of blocks.  Coming down, each block is joined with the siblings of its own ancestors,
so the documents in it can be proven, and their versions continued to the root, in the same
task.  No group is larger than a block, however large a source is.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.operators.positions import ordered_position

#: Nodes under one parent, and levels that a block spans.
RUN, BLOCK_LEVELS = 16, 2
BLOCK = RUN**BLOCK_LEVELS

#: The most rows of a table that every task gets whole.
BROADCAST_ROWS = 100_000

NODES = "tree string, position long, digest string, size long"

#: The way from a node to the root: its place in each run, each run's length, and all siblings' digests.
PATH = "tree string, position long, places binary, lengths binary, siblings string, subroot string, root string"


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a record: `-` for a null, else the value's length in bytes, a colon and the value."""
    text = [f.cast("string") for f in fields]
    marked = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]
    return F.sha2(F.concat(*marked), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def layers(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a block and those above them; ``size`` counts the nodes of the whole tier of its tree."""
    found = [nodes]
    for _ in range(BLOCK_LEVELS):
        if size > 1:
            nodes, size = [_joined(nodes[i : i + RUN]) for i in range(0, len(nodes), RUN)], -(-size // RUN)
            found.append(nodes)
    return found


def path_in_block(inner: list[list[str]], place: int) -> tuple[bytes, bytes, str]:
    """A node's way to the root of its block: places, lengths and siblings."""
    places, lengths, siblings = bytearray(), bytearray(), []
    for nodes in inner[:-1]:
        start, own = place // RUN * RUN, place % RUN
        run = nodes[start : start + RUN]
        places.append(own)
        lengths.append(len(run))
        siblings += run[:own] + run[own + 1 :]
        place //= RUN
    return bytes(places), bytes(lengths), "".join(siblings)


def copied_ancestors(leaf: str, places: bytes, lengths: bytes, siblings: str) -> list[str]:
    """The new nodes of a version in which ``leaf`` stands at the end of a path, up to the version's root."""
    found, start = [], 0
    for place, length in zip(places, lengths, strict=True):
        middle, end = start + 64 * place, start + 64 * (length - 1)
        leaf = _joined([siblings[start:middle], leaf, siblings[middle:end]])
        found.append(leaf)
        start = end
    return found


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (see ``NODES``) that begin blocks, tier by tier; the last tier holds the root of each tree."""

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        inner = layers(rows.sort_values("position")["digest"].tolist(), rows["size"].iloc[0])
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "digest": inner[-1], "size": [-(-rows["size"].iloc[0] // BLOCK)]})

    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        block = F.floor(F.col("position") / BLOCK).alias("block")
        own = tiers[-1].select(*[c.split()[0] for c in NODES.split(", ")])
        tiers.append(stored(own.groupBy("tree", block).applyInPandas(top, NODES), "manifest-tier"))
    return tiers


def _paths(nodes: DataFrame, above: DataFrame, make=None, schema: str = PATH) -> DataFrame:
    """The ``PATH`` of every node, from those of the blocks' roots; ``make`` turns paths into other rows."""

    def down(key: tuple, rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        rows, on = rows.sort_values("position"), own.iloc[0]
        inner = layers(rows["digest"].tolist(), rows["size"].iloc[0])
        found = [path_in_block(inner, i) for i in range(len(rows))]
        paths = pd.DataFrame({
            "tree": key[0],
            "position": rows["position"].to_numpy(),
            "places": [p + on["places"] for p, _, _ in found],
            "lengths": [n + on["lengths"] for _, n, _ in found],
            "siblings": [s + on["siblings"] for _, _, s in found],
            "subroot": on["subroot"],
            "root": on["root"],
        })
        return make(rows, paths) if make else paths

    block = F.floor(F.col("position") / BLOCK).alias("block")
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "position")).applyInPandas(down, schema)


def _whole(roots: DataFrame) -> DataFrame:
    """Paths of tree roots that have nothing above them."""
    nothing = F.lit(b"")
    return roots.select("tree", "position", nothing.alias("places"), nothing.alias("lengths"), F.lit("").alias("siblings"), F.lit("").alias("subroot"), F.col("digest").alias("root"))


def manifest(leaves: DataFrame) -> DataFrame:
    """A proof for every leaf, and its version where the document has changed.

    ``leaves`` has doc_id, source, leaf (a :func:`record_digest`) and changed: the leaf of
    the document's present content, or null if it has not changed.  Sources are ordered by
    name, null first; leaves by doc_id, null first, then by digest, so repeated rows are
    leaves of their own.  Returns one row per leaf:

    * doc_id, leaf, the subroot of its source, and the root of the manifest;
    * siblings: the digests that prove the leaf, level by level up to the root, as one string;
    * version: the leaf of the present content and its ancestors, up to the root of its version.

    A document is as the manifest says if its version ends in the manifest's root.  An
    empty table gives no rows; other columns are ignored.
    """
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    own = leaves.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "changed")
    placed = ordered_position(own, ["doc_id", "digest"], ["tree"])
    placed = stored(placed.withColumn("doc_id", F.col("doc_id").cast("string")), "manifest-leaves")  # pandas would make floats of ids beside a null
    sizes = placed.groupBy("tree").agg(F.count("*").alias("size"))
    few = sizes.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    tiers = _tiers(stored(placed.join(F.broadcast(sizes) if few else sizes, "tree"), "manifest-tier"))

    sources = ordered_position(tiers[-1].select(F.col("tree").alias("source_tree"), "digest"), ["source_tree"])
    sources = stored(sources.withColumns({"tree": F.lit(""), "size": F.lit(tiers[-1].count())}), "manifest-sources")
    upper = _tiers(sources)
    above = reduce(lambda paths, nodes: _paths(nodes, paths), reversed(upper[:-1]), _whole(upper[-1]))
    above = sources.select("position", F.col("source_tree").alias("own"), "digest").join(above.drop("tree", "subroot"), "position").select(
        F.col("own").alias("tree"), F.lit(0).cast("long").alias("position"), "places", "lengths", "siblings", F.col("digest").alias("subroot"), "root"
    )
    above = reduce(lambda paths, nodes: _paths(nodes, paths), reversed(tiers[1:-1]), stored(above, "manifest-paths"))

    def proofs(rows: pd.DataFrame, paths: pd.DataFrame) -> pd.DataFrame:
        present = rows["changed"].where(rows["changed"].notna(), rows["digest"])
        ways = zip(present, paths["places"], paths["lengths"], paths["siblings"], strict=True)
        found = paths[["subroot", "root", "siblings"]].assign(version=[[way[0], *copied_ancestors(*way)] for way in ways])
        return found.assign(doc_id=rows["doc_id"].to_numpy(), leaf=rows["digest"].to_numpy())

    schema = "doc_id string, leaf string, subroot string, root string, siblings string, version array<string>"
    return _paths(tiers[0], above, proofs, schema).withColumn("doc_id", F.col("doc_id").cast("long"))
