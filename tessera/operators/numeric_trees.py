"""A classification tree on numeric columns.

Each column is cut into bins at its quantiles, which come from sketches that tasks build
apart and Spark merges.  The tree grows level by level: one aggregation counts the rows of
every open node by column and bin, and the best cut of each node is chosen from these counts.
Their number depends on nodes, columns and bins, not on rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of a column, levels of a tree, and rows that a leaf has at least.
BINS, LEVELS, LEAF_ROWS = 64, 6, 10

#: Of the quantile sketches: ranks are off by one in so many at most.
ACCURACY = 10_000


@dataclass
class Node:
    """Rows with a value up to ``most``, or none, go to ``low``, others to ``high``; a leaf has no column."""

    positive: int
    rows: int
    column: str | None = None
    most: float = 0.0
    low: Node | None = None
    high: Node | None = None


def bin_borders(rows: DataFrame, columns: list[str], bins: int = BINS) -> dict[str, list[float]]:
    """The upper borders of each column's bins but the last: approximate quantiles, ascending."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, ACCURACY).alias(c) for c in columns]).first()
    return {c: sorted(set(found[c] or [])) for c in columns}


def _leaf_number(node: Node, leaves: list[Node]) -> Column:
    """Which of ``leaves`` a row comes to; the leaves are added to the list."""
    if node.column is None:
        leaves.append(node)
        return F.lit(len(leaves) - 1)
    is_high = F.coalesce(F.col(node.column) > node.most, F.lit(False))
    low, high = _leaf_number(node.low, leaves), _leaf_number(node.high, leaves)
    return F.when(is_high, high).otherwise(low)


def _entropy(positive: int, rows: int) -> float:
    """The bits, in total, that it takes to tell the labels of some rows."""
    return -sum(n * math.log2(n / rows) for n in (positive, rows - positive) if n)


def _best_cut(node: Node, bins: dict[tuple[str, int], tuple[int, int]], borders: dict[str, list[float]]) -> None:
    """Give ``node`` the cut that tells most about the label, if any does."""
    most_told = 1e-9
    for column, own in borders.items():
        rows = positive = 0
        for number in range(-1, len(own)):  # bin -1 has the rows without a value
            n, p = bins.get((column, number), (0, 0))
            rows, positive = rows + n, positive + p
            if number < 0 or min(rows, node.rows - rows) < LEAF_ROWS:
                continue
            rest = node.rows - rows, node.positive - positive
            told = _entropy(node.positive, node.rows) - _entropy(positive, rows) - _entropy(rest[1], rest[0])
            if told > most_told:
                most_told, node.column, node.most = told, column, own[number]
                node.low, node.high = Node(positive, rows), Node(rest[1], rest[0])


def fit_tree(rows: DataFrame, columns: list[str], label: str, levels: int = LEVELS) -> Node:
    """A tree that tells the boolean ``label`` from numeric ``columns``; nulls count as low values."""
    borders = bin_borders(rows, columns)
    size, positive = rows.agg(F.count("*"), F.coalesce(F.sum(F.col(label).cast("int")), F.lit(0))).first()
    root = Node(positive, size)
    number = lambda c: F.when(F.col(c).isNull(), -1).otherwise(F.size(F.filter(F.lit(borders[c]), lambda b: b < F.col(c))))
    known = [c for c in columns if borders[c]]
    for _ in range(levels if known else 0):
        leaves: list[Node] = []
        place = _leaf_number(root, leaves)
        cells = F.array(*[F.struct(F.lit(c).alias("column"), number(c).alias("bin")) for c in known])
        counts = rows.select(place.alias("leaf"), F.col(label).cast("int").alias("positive"), F.explode(cells).alias("cell"))
        counts = counts.groupBy("leaf", "cell").agg(F.count("*").alias("n"), F.sum("positive").alias("p")).collect()
        bins: list[dict] = [{} for _ in leaves]
        for r in counts:
            bins[r["leaf"]][r["cell"]["column"], r["cell"]["bin"]] = r["n"], r["p"]
        for leaf, own in zip(leaves, bins, strict=True):
            _best_cut(leaf, own, {c: borders[c] for c in known})
        if all(leaf.column is None for leaf in leaves):
            break
    return root


def predicted(tree: Node) -> Column:
    """Whether most training rows of a row's leaf had the label."""
    leaves: list[Node] = []
    place = _leaf_number(tree, leaves)
    return F.element_at(F.lit([2 * leaf.positive > leaf.rows for leaf in leaves]), place + 1)
