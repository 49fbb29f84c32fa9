"""Exact nearest neighbours of points in a few dimensions, without comparing all pairs.

A tree of halving cuts, planned on a bounded sample, divides space into cells of similar numbers
of points. Each cell finds the neighbours within itself. A point whose nearest ones so far lie
farther away than a border then visits the cells behind that border, and both lists are merged.
The sample shapes the cells only: every point is compared with all that can be near it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.session import reliable_checkpoint

SAMPLE = 1_000_000
CELL_POINTS = 1_000
_FEWEST_SAMPLED = 16  # sampled points to a cell
_TOGETHER = 256  # points compared with a whole cell in one step


@dataclass(frozen=True)
class Cells:
    """Cuts of a full binary tree: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    axis: np.ndarray
    cut: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point; a point on a cut lies above it."""
        node = np.zeros(len(points), np.int64)
        while len(self.cut) and len(node) and node[0] < len(self.cut):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node - len(self.cut)

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point and cell where the cell reaches into the ball around the point."""
        owner, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        while len(self.cut) and len(node) and node[0] < len(self.cut):
            place, reach, cut = points[owner, self.axis[node]], radius[owner], self.cut[node]
            low, high = place - reach < cut, place + reach >= cut
            owner, node = np.concatenate([owner[low], owner[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        return owner, node - len(self.cut)


def plan_cells(sample: np.ndarray, total: int, cell_points: int = CELL_POINTS) -> Cells:
    """Cut the sample in halves, each part along the axis on which it spreads most."""
    wanted = min(total / cell_points, len(sample) / _FEWEST_SAMPLED)
    levels = max(0, int(np.ceil(np.log2(max(wanted, 1)))))
    axis, cut = np.zeros(2 ** levels - 1, np.int64), np.zeros(2 ** levels - 1)
    parts = [sample]
    for level in range(levels):
        halves = []
        for i, part in enumerate(parts, 2 ** level - 1):
            if len(part):
                axis[i] = np.ptp(part, axis=0).argmax()
                cut[i] = np.median(part[:, axis[i]])
            above = part[:, axis[i]] >= cut[i]
            halves += [part[~above], part[above]]
        parts = halves
    return Cells(axis, cut)


def _nearest(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances and positions of the ``k`` nearest points (ids sorted) other than the query itself, ties by position.

    Missing ones have an infinite distance.
    """
    take = min(k, len(points))
    distances, places = np.full((len(queries), k), np.inf), np.zeros((len(queries), k), np.int64)
    own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    for at in range(0, len(queries), _TOGETHER):
        some = slice(at, at + _TOGETHER)
        apart = np.sqrt(sum(np.square(queries[some, i, None] - points[None, :, i]) for i in range(points.shape[1])))
        mine = ids[own[some]] == query_ids[some]
        apart[np.flatnonzero(mine), own[some][mine]] = np.inf
        best = np.sort(np.argpartition(apart, take - 1, axis=1)[:, :take], axis=1)
        near = np.take_along_axis(apart, best, axis=1)
        order = np.argsort(near, axis=1, kind="stable")
        distances[some, :take], places[some, :take] = np.take_along_axis(near, order, 1), np.take_along_axis(best, order, 1)
    return distances, places


def _lists(distances: np.ndarray, names: np.ndarray, most: np.ndarray) -> dict[str, list]:
    """The distances up to each row's limit, and the names beside them."""
    counts = ((distances <= most[:, None]) & np.isfinite(distances)).sum(axis=1)
    return {"distances": [d[:n] for d, n in zip(distances, counts, strict=True)], "ids": [i[:n] for i, n in zip(names, counts, strict=True)]}


def nearest_neighbours(points: DataFrame, key: str, coordinates: list[str], k: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """The ``k`` nearest other points of each: ``key``, ``rank`` from 1, ``neighbour_id`` and ``distance``.

    ``key`` is a unique string; coordinates are finite. At most ``k + 1`` points may share a place,
    since a place is never cut: keep the smallest keys of crowded ones and answer the rest from those.
    """
    total = points.count()
    sample = points.select(*coordinates).sample(min(1.0, 0.95 * SAMPLE / max(total, 1)), seed=1).limit(SAMPLE).toPandas().to_numpy(float)
    cells = plan_cells(sample, total, cell_points)
    names = [f"_x{i}" for i in range(len(coordinates))]

    @F.pandas_udf("int")
    def cell_of(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(cells.of(rows.to_numpy(float)))

    columns = [F.col(key).alias("_id"), *[F.col(c).alias(n) for c, n in zip(coordinates, names, strict=True)]]
    placed = points.select(*columns, cell_of(F.struct(*coordinates)).alias("_cell"))
    if total:
        placed = reliable_checkpoint(placed)

    def inside(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_id")
        here, ids = part[names].to_numpy(float), part["_id"].to_numpy()
        distances, places = _nearest(here, ids, here, ids, k)
        owner, cell = cells.within(here, distances[:, -1])
        order = np.argsort(owner, kind="stable")
        visits = np.split(cell[order], np.cumsum(np.bincount(owner, minlength=len(here)))[:-1])
        visits = [v[v != own] for v, own in zip(visits, part["_cell"], strict=True)]
        return part.assign(_radius=distances[:, -1], _visits=visits, **_lists(distances, ids[places], distances[:, -1]))

    found_type = "distances array<double>, ids array<string>"
    shape = ", ".join(f"{n} double" for n in names)
    local = reliable_checkpoint(placed.groupBy("_cell").applyInPandas(
        inside, f"_id string, {shape}, _cell int, _radius double, _visits array<int>, {found_type}"))

    def visit(guests: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(guests) or not len(part):
            return pd.DataFrame({"_id": [], "distances": [], "ids": []}, dtype=object)
        part = part.sort_values("_id")
        ids = part["_id"].to_numpy()
        distances, places = _nearest(guests[names].to_numpy(float), guests["_id"].to_numpy(), part[names].to_numpy(float), ids, k)
        return pd.DataFrame({"_id": guests["_id"].to_numpy(), **_lists(distances, ids[places], guests["_radius"].to_numpy())})

    guests = local.select("_id", *names, "_radius", F.explode("_visits").alias("_cell"))
    beyond = guests.groupBy("_cell").cogroup(placed.groupBy("_cell")).applyInPandas(visit, f"_id string, {found_type}")
    lists = local.select("_id", "distances", "ids").unionByName(beyond).select("_id", F.arrays_zip("distances", "ids").alias("found"))
    merged = lists.groupBy("_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return (merged.select(F.col("_id").alias(key), F.posexplode("found"))
            .select(key, (F.col("pos") + 1).alias("rank"), F.col("col.ids").alias("neighbour_id"), F.col("col.distances").alias("distance")))
