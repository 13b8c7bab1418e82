"""Ballots on one line: the first principal component of the votes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vote_number(vote: Column) -> Column:
    """1 for 'y', -1 for 'n', 0 for '?'."""
    return F.when(vote == "y", 1).when(vote == "n", -1).otherwise(0).cast("long")


def ideal_points(ballots: DataFrame, votes: Sequence[str], positive: str) -> DataFrame:
    """(row_id, party, position) of every ballot on the line along which votes differ most.

    ``ballots`` has row_id, party and the ``votes`` columns.  Positions average 0, and
    ``positive`` is the party whose mean is the higher one.  One aggregation gives the sums
    of all votes and of their products, as whole numbers, for each party; the line follows
    from these alone.
    """
    numbers = [vote_number(F.col(c)) for c in votes]
    width, pairs = len(votes), [(i, j) for i in range(len(votes)) for j in range(i, len(votes))]
    sums = [F.sum(x) for x in numbers] + [F.sum(numbers[i] * numbers[j]) for i, j in pairs]
    found = ballots.groupBy("party").agg(F.count("*"), F.array(*sums)).collect()  # one row for each party
    if not found:
        return ballots.select("row_id", "party", F.lit(0.0).alias("position"))
    counts, totals = np.array([r[1] for r in found], float), np.array([r[2] for r in found], float)
    means = totals.sum(axis=0) / counts.sum()
    products = np.zeros((width, width))
    for (i, j), mean in zip(pairs, means[width:], strict=True):
        products[i, j] = products[j, i] = mean
    weights = np.linalg.eigh(products - np.outer(means[:width], means[:width]))[1][:, -1]
    by_party = {r["party"]: own for r, own in zip(found, totals[:, :width] @ weights / counts, strict=True)}
    others = [mean for party, mean in by_party.items() if party != positive]
    if others and by_party.get(positive, np.inf) < max(others):
        weights = -weights
    position = sum(((x - float(m)) * float(w) for x, m, w in zip(numbers, means, weights, strict=False)), F.lit(0.0))
    return ballots.select("row_id", "party", position.alias("position"))
