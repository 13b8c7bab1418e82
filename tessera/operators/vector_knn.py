"""Exact k-nearest-neighbour classification of real-valued vectors.

Some training vectors serve as pivots.  Every training vector belongs to the cell of its
nearest pivot, and a cell is cut into shells by the distance to the pivot.  By the triangle
inequality, a vector that is ``d`` from a pivot is at least ``d - outer`` and ``inner - d``,
and at most ``d + outer``, from anything in a shell from ``inner`` to ``outer``.  So the
sizes and borders of all shells tell how far the k-th neighbour can be at most, and which
shells lie beyond that.  Only the others are searched.

There are as many pivots and shells however large the tables are.  Small shells share a
block and a large one is dealt to several, and so are the vectors that visit a block.  So a
vector moves once for each block, not for each shell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

PIVOTS, SHELLS = 64, 16

#: Training vectors of a block, and visiting vectors, that meet in one group.
SHELL_ROWS, VISITOR_ROWS = 8192, 8192

#: Vectors that are compared with a whole block, or with all shells, at a time.
AT_ONCE = 256

#: Distances that differ by less than this share are equal.
TIE = 1e-9


class Cells:
    """The pivots by the length of their vectors, and the shells around them once they are known."""

    def __init__(self, pivots: list[list[float]]):
        self.pivots: dict[int, np.ndarray] = {}
        for width in {len(p) for p in pivots}:
            self.pivots[width] = np.array([p for p in pivots if len(p) == width], np.float64)
        self.shells: dict[int, pd.DataFrame] = {}

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """From one vector, or each of several of one length, to every pivot of that length; without a pivot, 0."""
        pivots = self.pivots.get(vectors.shape[-1])
        if pivots is None:
            return np.zeros((*vectors.shape[:-1], 1))
        return np.sqrt(((pivots - vectors[..., None, :]) ** 2).sum(axis=-1))

    def reached(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Which shells (columns) can hold any of the ``k`` training vectors nearest to each vector (rows)."""
        shells = self.shells[vectors.shape[1]]
        if vectors.shape[1] not in self.pivots:
            return np.ones((len(vectors), len(shells)), bool)
        away = self.distances(vectors)[:, shells["cell"]]
        inner, outer = shells["inner"].to_numpy(), shells["outer"].to_numpy()
        order = np.argsort(away + outer, axis=1)
        enough = (np.cumsum(shells["n"].to_numpy()[order], axis=1) < k).sum(axis=1)
        farthest = np.take_along_axis(away + outer, order, axis=1)
        most = np.column_stack([farthest, np.full(len(vectors), np.inf)])[np.arange(len(vectors)), enough]
        return np.maximum(away - outer, inner - away) <= most[:, None] * (1 + TIE) + 1e-12

    def visits(self, vector: np.ndarray, k: int) -> pd.DataFrame:
        """The shells that can hold any of the ``k`` training vectors nearest to one vector."""
        return self.shells[len(vector)][self.reached(vector[None, :], k)[0]]

    def blocks(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, block) of every block that a vector has to visit."""
        shells = self.shells[vectors.shape[1]]
        parts = shells["parts"].to_numpy()
        shell = np.repeat(np.arange(len(shells)), parts)
        block = shells["block"].to_numpy()[shell] + np.arange(len(shell)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        return np.nonzero(np.logical_or.reduceat(self.reached(vectors, k)[:, shell], starts, axis=1))


def in_blocks(shells: pd.DataFrame) -> pd.DataFrame:
    """Add block (the first one) and parts (how many) to the shells (n) of vectors of one length."""
    firsts, parts, block, room = [], [], -1, 0
    for n in shells["n"]:
        parts.append(-(-n // SHELL_ROWS))
        if n > room:
            firsts.append(block + 1)
            block, room = block + parts[-1], SHELL_ROWS if parts[-1] == 1 else n
        else:
            firsts.append(block)
        room -= n
    return shells.assign(block=firsts, parts=parts)


def nearest_in_block(vectors: np.ndarray, visitors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each visitor the ``k`` nearest of ``vectors``, ties included, as (places, distances).

    A matrix product gives all squared distances nearly; those that its rounding error
    leaves in question are computed again from the differences.
    """
    squares = (vectors**2).sum(axis=1)
    for start in range(0, len(visitors), AT_ONCE):
        some = visitors[start : start + AT_ONCE]
        own = (some**2).sum(axis=1)
        about = squares + own[:, None] - 2 * (some @ vectors.T)
        error = 8 * (vectors.shape[1] + 4) * np.finfo(float).eps * (squares.max() + own)
        last = np.partition(about, k - 1, axis=1)[:, k - 1] if len(vectors) > k else np.full(len(some), np.inf)
        most = (last + error) * (1 + 3 * TIE) + error
        for vector, row, limit in zip(some, about, most, strict=True):
            places = np.flatnonzero(~(row > limit))
            away = np.sqrt(((vectors[places] - vector) ** 2).sum(axis=1))
            near = away <= (np.partition(away, k - 1)[k - 1] * (1 + TIE) if len(away) > k else np.inf)
            yield places[near], away[near]


def _placed(train: DataFrame, cells: Cells) -> DataFrame:
    """Add width, cell and away (distance to the cell's pivot) to the training vectors."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cells.distances(np.asarray(v)) for v in batch["vector"]]
            yield batch.assign(width=[len(v) for v in batch["vector"]], cell=[int(d.argmin()) for d in found], away=[float(d.min()) for d in found])

    return train.mapInPandas(place, "id long, label int, vector array<double>, width int, cell int, away double")


def neighbour_labels(train: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Training labels near each asked vector: (id, distance, label, n), all of the ``k`` nearest and their ties among them.

    ``train`` has id, label and vector, ``asked`` id and vector; only vectors of equal
    length are compared.
    """
    # so few pivots that every task can hold them
    cells = Cells([r[0] for r in train.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()])
    placed = cut_lineage(_placed(train, cells))
    cuts = placed.groupBy("width", "cell").agg(F.percentile_approx("away", [i / SHELLS for i in range(1, SHELLS)], 1000).alias("cuts"))
    placed = placed.join(F.broadcast(cuts), ["width", "cell"]).withColumn("shell", F.size(F.filter("cuts", lambda cut: cut < F.col("away"))))
    borders = placed.groupBy("width", "cell", "shell").agg(F.min("away").alias("inner"), F.max("away").alias("outer"), F.count("*").alias("n"))
    shells = borders.toPandas()  # at most PIVOTS * SHELLS rows for each length of vectors that has pivots
    cells.shells = {int(width): in_blocks(own.sort_values(["cell", "shell"], ignore_index=True)) for width, own in shells.groupby("width")}
    columns = ["width", "cell", "shell", "block", "parts"]
    places = pd.concat([pd.DataFrame(columns=columns), *cells.shells.values()])[columns].astype(int)
    places = F.broadcast(train.sparkSession.createDataFrame(places, "width int, cell int, shell int, block int, parts int"))
    groups = max(1, -(-asked.count() // VISITOR_ROWS))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, own in batch.groupby(batch["vector"].map(len)):
                for start in range(0, len(own) if width in cells.shells else 0, AT_ONCE):
                    some = own.iloc[start : start + AT_ONCE]
                    row, block = cells.blocks(np.stack(list(some["vector"])), k)
                    yield some.iloc[row].assign(width=width, block=block)

    def compare(key: tuple, rows: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(visitors):
            return pd.DataFrame({"id": [], "distance": [], "label": [], "n": []})
        found = list(nearest_in_block(np.stack(list(rows["vector"])), np.stack(list(visitors["vector"])), k))
        near = {
            "id": visitors["id"].to_numpy().repeat([len(places) for places, _ in found]),
            "distance": np.concatenate([away for _, away in found]),
            "label": rows["label"].to_numpy()[np.concatenate([places for places, _ in found])],
        }
        return pd.DataFrame(near).groupby(["id", "distance", "label"]).size().reset_index(name="n")

    keys = ["width", "block", "visitors"]
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("visitors")
    moved = asked.where("id is not null").select("id", "vector", group).mapInPandas(visit, "id long, vector array<double>, visitors int, width int, block int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = placed.join(places, ["width", "cell", "shell"]).withColumns({"block": F.col("block") + part, "visitors": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    return dealt.select(*keys, "label", "vector").groupBy(*keys).cogroup(moved.groupBy(*keys)).applyInPandas(compare, "id long, distance double, label int, n long")


def classify(train: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The label that most of the ``k`` nearest training vectors have, ties at the last distance included.

    Returns id, predicted (ties to the smallest label), n_neighbors, n_votes (those with
    the predicted label) and radius (the largest neighbour distance).  A vector without
    neighbours has null, 0, 0 and null.
    """
    found = neighbour_labels(train, asked, k)
    # a vector has a few rows from each group that it met
    so_far = F.sum("n").over(Window.partitionBy("id").orderBy("distance"))
    last = F.min(F.when(F.col("so_far") >= k, F.col("distance"))).over(Window.partitionBy("id"))
    near = found.withColumn("so_far", so_far).withColumn("last", last).where("last is null or distance <= last * (1 + %r)" % TIE)
    votes = near.groupBy("id", "label").agg(F.sum("n").alias("votes"), F.max("distance").alias("distance"))
    best = votes.groupBy("id").agg(
        F.max_by(F.struct("label", "votes"), F.struct("votes", -F.col("label"))).alias("best"), F.sum("votes").alias("n_neighbors"), F.max("distance").alias("radius")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return asked.select("id").join(best, "id", "left").select(
        "id", F.col("best.label").alias("predicted"), count("n_neighbors").alias("n_neighbors"), count("best.votes").alias("n_votes"), "radius"
    )
