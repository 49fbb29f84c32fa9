"""Lloyd's k-means on one or two numeric columns, with the catalogue's tie and empty rules.

Points are first collapsed into a weighted histogram of distinct values (one shuffle with
map-side combining); assignment depends only on the value, so every round runs over the
histogram instead of the raw rows. Each round is one aggregation whose output has one
row per (group, cluster): the centroids go back into the next round's plan as literals,
so the lineage never grows and nothing but centroids reaches the driver.

Rules (all parameters):
  * 1-D ties go to the highest cluster id, 2-D ties to the lowest;
  * an empty cluster either gets a sentinel centroid (``on_empty='sentinel'``), keeps its
    centroid (``'keep'``), or is removed for good (``'drop'``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlab.session import persisted

EMPTY_CENTROID = -1.0  # centroid given to an empty 1-D cluster


@dataclass
class KMeansResult:
    """Final centroids, sizes under the final assignment, and the rounds run, per group."""
    centroids: dict = field(default_factory=dict)   # group -> {cluster_id: centroid}
    sizes: dict = field(default_factory=dict)       # group -> {cluster_id: size}
    rounds: dict = field(default_factory=dict)      # group -> rounds run
    history: list = field(default_factory=list)     # per round: {group: {cluster_id: centroid}}


def weighted_points(points: DataFrame, group_col: str, value_cols: list[str]) -> DataFrame:
    """Collapse points into ``(group, values..., weight)``; equal points cluster alike."""
    return points.groupBy(group_col, *value_cols).agg(F.count(F.lit(1)).alias("weight"))


def _num(x: float) -> str:
    """An exact double literal in SQL text."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def nearest_1d_sql(value: str, centroids: dict[int, float], ties_to_highest: bool = True) -> str:
    """SQL for the id of the centroid nearest ``value`` by absolute difference.

    ``array_min`` over ``struct(distance, tie key)`` picks the smallest distance and then
    the tie key; the key is ``-id`` when ties go to the highest id.
    """
    sign = -1 if ties_to_highest else 1
    cands = ", ".join(f"struct(abs({value} - {_num(c)}) AS d, {sign * int(cid)} AS k)"
                      for cid, c in sorted(centroids.items()))
    return f"({sign} * array_min(array({cands})).k)"


def nearest_2d_sql(x: str, y: str, centroids: dict[int, tuple[float, float]], field: str = "k") -> str:
    """SQL for the nearest 2-D centroid by Euclidean distance, ties to the lowest id.

    ``field`` is ``k`` for the id or ``d`` for the distance.
    """
    cands = ", ".join(
        f"struct(sqrt(({x} - {_num(cx)}) * ({x} - {_num(cx)}) + ({y} - {_num(cy)}) * ({y} - {_num(cy)})) AS d, "
        f"{int(cid)} AS k)" for cid, (cx, cy) in sorted(centroids.items()))
    return f"array_min(array({cands})).{field}"


def nearest_1d(value_col: str, centroids: dict[int, float], ties_to_highest: bool = True) -> Column:
    """Column form of :func:`nearest_1d_sql` for the column named ``value_col``."""
    return F.expr(nearest_1d_sql(f"`{value_col}`", centroids, ties_to_highest))


def nearest_2d(x_col: str, y_col: str, centroids: dict[int, tuple[float, float]]) -> Column:
    return F.expr(nearest_2d_sql(f"`{x_col}`", f"`{y_col}`", centroids))


def distance_to_nearest_2d(x_col: str, y_col: str, centroids: dict[int, tuple[float, float]]) -> Column:
    return F.expr(nearest_2d_sql(f"`{x_col}`", f"`{y_col}`", centroids, "d"))


def _by_group_sql(group_col: str, per_group: dict, make) -> str:
    if not per_group:  # no cluster is left
        return "NULL"
    whens = " ".join(f"WHEN {group_col} = '{g}' THEN {make(c)}" for g, c in per_group.items())
    return f"CASE {whens} END"


def assign_1d(hist: DataFrame, group_col: str, value_col: str, centroids: dict,
              ties_to_highest: bool = True) -> DataFrame:
    """Label each histogram row with its nearest centroid of its own group."""
    live = {g: c for g, c in centroids.items() if c}
    label = _by_group_sql(group_col, live, lambda c: nearest_1d_sql(value_col, c, ties_to_highest))
    return hist.withColumn("cluster_id", F.expr(label).cast("int"))


def assign_2d(hist: DataFrame, group_col: str, x_col: str, y_col: str, centroids: dict) -> DataFrame:
    live = {g: c for g, c in centroids.items() if c}
    label = _by_group_sql(group_col, live, lambda c: nearest_2d_sql(x_col, y_col, c))
    return hist.withColumn("cluster_id", F.expr(label).cast("int"))


def _update(stats: list, prev: dict, dims: int, on_empty: str) -> dict:
    """New centroids from per-cluster sums; apply the empty-cluster rule."""
    new = {g: {} for g in prev}
    for r in stats:
        g, cid, n = r["grp"], r["cluster_id"], r["n"]
        if cid is None or not n:
            continue
        if dims == 1:
            new[g][cid] = r["s0"] / n
        else:
            new[g][cid] = (r["s0"] / n, r["s1"] / n)
    for g, cents in prev.items():
        for cid, c in cents.items():
            if cid in new[g]:
                continue
            if on_empty == "sentinel":
                new[g][cid] = EMPTY_CENTROID if dims == 1 else (EMPTY_CENTROID, EMPTY_CENTROID)
            elif on_empty == "keep":
                new[g][cid] = c
            # 'drop': the cluster is gone for good
    return new


def _max_move(old: dict, new: dict, dims: int) -> float:
    worst = 0.0
    for g, cents in new.items():
        for cid, c in cents.items():
            o = old[g].get(cid)
            if o is None:
                continue
            if dims == 1:
                worst = max(worst, abs(c - o))
            else:
                worst = max(worst, abs(c[0] - o[0]), abs(c[1] - o[1]))
    return worst


def lloyd(hist: DataFrame, group_col: str, value_cols: list[str], start: dict,
          max_rounds: int = 11, tol: float | None = None, on_empty: str = "sentinel",
          ties_to_highest: bool | None = None, keep_history: bool = False) -> KMeansResult:
    """Run Lloyd rounds on a weighted histogram ``(group, values..., weight)``.

    ``start`` maps each group to ``{cluster_id: centroid}`` (a float, or an ``(x, y)``
    pair). Every group runs exactly ``max_rounds`` rounds unless ``tol`` is given, in
    which case a group stops after the first round whose largest absolute centroid move
    is at most ``tol``. The sizes come from one final assignment to the final centroids.
    The histogram is persisted for the loop and released afterwards.
    """
    dims = len(value_cols)
    if ties_to_highest is None:
        ties_to_highest = dims == 1
    hist = cached = persisted(hist.select(F.col(group_col).alias("grp"), *value_cols, "weight"))
    try:
        cents = {g: dict(c) for g, c in start.items()}
        rounds = {g: 0 for g in cents}
        active = set(cents)
        result = KMeansResult()
        for _ in range(max_rounds):
            if not active:
                break
            run = {g: cents[g] for g in active}
            stats = _round_stats(hist, value_cols, run, dims, ties_to_highest)
            new = _update(stats, run, dims, on_empty)
            for g in list(active):
                moved = _max_move({g: run[g]}, {g: new[g]}, dims)
                cents[g] = new[g]
                rounds[g] += 1
                if tol is not None and moved <= tol:
                    active.discard(g)
            if keep_history:
                result.history.append({g: dict(c) for g, c in cents.items()})
        result.centroids = cents
        result.rounds = rounds
        result.sizes = final_sizes(hist, value_cols, cents, dims, ties_to_highest)
        return result
    finally:
        cached.unpersist()


def _labelled(hist: DataFrame, value_cols: list[str], cents: dict, dims: int, ties_to_highest: bool) -> DataFrame:
    if dims == 1:
        return assign_1d(hist.filter(F.col("grp").isin(list(cents))), "grp", value_cols[0], cents, ties_to_highest)
    return assign_2d(hist.filter(F.col("grp").isin(list(cents))), "grp", value_cols[0], value_cols[1], cents)


def _round_stats(hist, value_cols, cents, dims, ties_to_highest):
    lab = _labelled(hist, value_cols, cents, dims, ties_to_highest)
    aggs = [F.sum(F.col(v) * F.col("weight")).alias(f"s{i}") for i, v in enumerate(value_cols)]
    return lab.groupBy("grp", "cluster_id").agg(F.sum("weight").alias("n"), *aggs).collect()


def final_sizes(hist: DataFrame, value_cols: list[str], cents: dict, dims: int, ties_to_highest: bool) -> dict:
    lab = _labelled(hist, value_cols, cents, dims, ties_to_highest)
    sizes = {g: {cid: 0 for cid in c} for g, c in cents.items()}
    for r in lab.groupBy("grp", "cluster_id").agg(F.sum("weight").alias("n")).collect():
        if r["cluster_id"] is not None:
            sizes[r["grp"]][r["cluster_id"]] = int(r["n"])
    return sizes


def squared_error(hist: DataFrame, group_col: str, value_cols: list[str], cents: dict,
                  ties_to_highest: bool | None = None, assigned_by: dict | None = None) -> dict:
    """Sum of squared distances of points to their centroid, per group.

    Points belong to the nearest centroid of ``assigned_by`` (default: ``cents`` themselves).
    """
    dims = len(value_cols)
    if ties_to_highest is None:
        ties_to_highest = dims == 1
    h = hist.select(F.col(group_col).alias("grp"), *value_cols, "weight")
    lab = _labelled(h, value_cols, assigned_by or cents, dims, ties_to_highest)
    cent_rows = []
    for g, cs in cents.items():
        for cid, c in cs.items():
            cx, cy = (c, 0.0) if dims == 1 else c
            cent_rows.append((g, int(cid), float(cx), float(cy)))
    spark = hist.sparkSession
    ct = spark.createDataFrame(cent_rows, "grp string, cluster_id int, cx double, cy double")
    j = lab.join(F.broadcast(ct), ["grp", "cluster_id"])
    dx = F.col(value_cols[0]) - F.col("cx")
    sq = dx * dx
    if dims == 2:
        dy = F.col(value_cols[1]) - F.col("cy")
        sq = sq + dy * dy
    out = {g: 0.0 for g in cents}
    for r in j.groupBy("grp").agg(F.sum(sq * F.col("weight")).alias("e")).collect():
        out[r["grp"]] = float(r["e"] or 0.0)
    return out
