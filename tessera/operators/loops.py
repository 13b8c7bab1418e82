"""Citation loops: groups of papers that cite one another in a circle.

These are the strongly connected components of the citation graph with more than one
paper.  They are found by making the graph smaller, round by round:

* Papers that cite nothing, or that nothing cites, are in no loop and are trimmed.
* Papers are ordered by id, which mostly follows time, and cut into blocks.  A task finds
  the loops inside its block and each becomes one node.  The chains that lead through the
  graph get shorter with every round, and loops of many blocks close step by step.
* Where blocks no longer help, nodes are coloured by the best-connected node that leads to
  them; those of a colour that lead back to it are its loop.

A task holds the edges inside one block at most, never a whole component.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.positions import ordered_position
from tessera.session import cut_lineage

#: Nodes of a block.
BLOCK_NODES = 20_000

#: Blocks are tried again while they take away at least this share of the nodes.
LEAST_GAIN = 0.2

#: The most passes of a trim before loops are looked for again.
PASSES = 4


def local_loops(edges: pd.DataFrame) -> pd.DataFrame:
    """(node, loop) of the nodes in loops of a small graph (src, dst); a loop bears its smallest node's name.

    Nodes are visited depth first.  ``low`` is the earliest visited node that one can get
    back to; a node that cannot get back before itself closes a loop with all nodes still
    open above it.
    """
    codes, names = pd.factorize(pd.concat([edges["src"], edges["dst"]]))
    after: list[list[int]] = [[] for _ in names]
    for s, d in zip(codes[: len(edges)].tolist(), codes[len(edges) :].tolist(), strict=True):
        after[s].append(d)
    seen, low, open_, is_open, found = [0] * len(names), [0] * len(names), [], [False] * len(names), []
    clock = 0
    for start in range(len(names)):
        trail = [] if seen[start] else [start]
        while trail:
            node = trail[-1]
            if not seen[node]:
                clock += 1
                seen[node] = low[node] = clock
                open_.append(node)
                is_open[node] = True
            if after[node]:
                following = after[node].pop()
                if not seen[following]:
                    trail.append(following)
                elif is_open[following]:
                    low[node] = min(low[node], seen[following])
                continue
            trail.pop()
            if trail:
                low[trail[-1]] = min(low[trail[-1]], low[node])
            if low[node] == seen[node]:
                members = [open_.pop()]
                while members[-1] != node:
                    members.append(open_.pop())
                for m in members:
                    is_open[m] = False
                if len(members) > 1:
                    own = sorted(names[m] for m in members)
                    found += [(name, own[0]) for name in own]
    return pd.DataFrame(found, columns=["node", "loop"], dtype=object)


def _nodes(edges: DataFrame) -> DataFrame:
    """(node, ways): how many pairs of edges lead through each node of ``edges``."""
    ends = F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("node"), F.lit(0).alias("out")))
    out = F.sum("end.out")
    return edges.select(F.explode(ends).alias("end")).groupBy("end.node").agg((out * (F.count("*") - out)).alias("ways"))


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without those at nodes that nothing leads to, or that lead nowhere, as far as a few passes find them."""
    count = edges.count()
    for _ in range(PASSES):
        through = _nodes(edges).where("ways > 0").select("node")
        for name in ("src", "dst"):
            edges = edges.join(through.withColumnRenamed("node", name), name, "left_semi")
        edges, before = cut_lineage(edges.select("src", "dst")), count
        count = edges.count()
        if count == before:
            break
    return edges


def _loops_in_blocks(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, loop) of the loops that lie inside one block of nodes."""
    placed = ordered_position(nodes.withColumn("size", F.length("node")), ["size", "node"])
    blocks = cut_lineage(placed.select("node", F.floor(F.col("position") / BLOCK_NODES).alias("block")))
    end = lambda name: blocks.select(F.col("node").alias(name), "block")
    inside = edges.join(end("src"), "src").join(end("dst"), ["dst", "block"])
    return inside.groupBy("block").applyInPandas(local_loops, "node string, loop string")


def spread_least(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Give every node of ``values`` (node, value) the least value among itself and all nodes that lead to it."""
    total, last = None, values.agg(F.sum("value")).first()[0]
    while total != last:
        total = last
        sent = edges.join(values, edges["src"] == values["node"]).select(F.col("dst").alias("node"), "value")
        values = cut_lineage(values.union(sent).groupBy("node").agg(F.min("value").alias("value")))
        last = values.agg(F.sum("value")).first()[0]
    return values


def _loops_by_colour(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, loop) of at least one loop for each colour, and the edges that other loops can use."""
    order = ordered_position(nodes.withColumn("rank", -F.col("ways")), ["rank", "node"], name="value").select("node", "value")
    order = cut_lineage(order)
    colours = spread_least(edges, order).withColumnRenamed("value", "colour")
    end = lambda name: colours.select(F.col("node").alias(name), "colour")
    inside = cut_lineage(edges.join(end("src"), "src").join(end("dst"), ["dst", "colour"]).select("src", "dst"))
    # a node gets 0 if it leads back to the one that its colour comes from
    roots = order.join(colours, "node").select("node", (F.col("value") != F.col("colour")).cast("long").alias("value"))
    back = spread_least(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots)
    closed = cut_lineage(back.where("value = 0").join(colours, "node").select("node", "colour"))
    names = closed.groupBy("colour").agg(F.min("node").alias("loop"))
    gone = closed.select(F.col("node").alias("src"))
    rest = inside.join(gone, "src", "left_anti").join(gone.withColumnRenamed("src", "dst"), "dst", "left_anti")
    return closed.join(names, "colour").select("node", "loop"), cut_lineage(rest.select("src", "dst"))


def citation_loops(edges: DataFrame) -> DataFrame:
    """(paper_id, loop_id, n_papers) of every paper that shares a loop with another one.

    ``edges`` has src and dst; repeats and self-citations change nothing.  ``loop_id`` is
    the loop's smallest paper id.
    """
    edges = cut_lineage(edges.where("src != dst").select("src", "dst").distinct())
    members = edges.sparkSession.createDataFrame([], "paper_id string, node string")
    by_block, before = True, None
    while not edges.isEmpty():
        edges = _trimmed(edges)
        nodes = cut_lineage(_nodes(edges))
        count = nodes.count()
        by_block = by_block and (before is None or count <= (1 - LEAST_GAIN) * before)
        before = count
        found, rest = (_loops_in_blocks(edges, nodes), edges) if by_block else _loops_by_colour(edges, nodes)
        found = cut_lineage(found)
        # papers that joined a loop before follow its node into the larger one
        joined = found.join(members, "node", "left").select(F.coalesce("paper_id", "node").alias("paper_id"), F.col("loop").alias("node"))
        members = cut_lineage(members.join(found, "node", "left_anti").select("paper_id", "node").union(joined))
        if by_block and count <= BLOCK_NODES:  # one block has seen every edge
            break
        for name in ("src", "dst"):
            loops = found.select(F.col("node").alias(name), "loop")
            rest = rest.join(loops, name, "left").withColumn(name, F.coalesce("loop", name)).drop("loop")
        edges = cut_lineage(rest.where("src != dst").select("src", "dst").distinct())
    sizes = members.groupBy(F.col("node").alias("loop_id")).agg(F.count("*").alias("n_papers")).where("n_papers > 1")
    return members.join(sizes, F.col("node") == F.col("loop_id")).select("paper_id", "loop_id", "n_papers")
