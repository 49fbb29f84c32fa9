"""Exact centroid-linkage agglomerative clustering of one numeric column.

In one dimension clusters are value intervals and the closest pair of cluster means is
always a pair of neighbours. Merging two neighbours moves the new mean away from both
outer neighbours, so every other gap can only grow. A gap that is smaller than both of
its neighbouring gaps therefore merges at its current height whatever happens elsewhere
(reciprocal nearest neighbours, Murtagh 1983), and many such gaps can merge at once.

Gaps are ordered by ``(distance, smallest value of the lower cluster)``, the tie rule of
the sequential algorithm, so merge keys are unique and merge order is the key order.

Distributed plan:
  1. Equal values start as one cluster: ``(lo, hi, total, size)`` per distinct value.
  2. Clusters are cut into value-range buckets of similar size. Each bucket learns the
     current means of the clusters just outside it; since those gaps only grow, they are
     safe lower bounds. A grouped-map task then performs, in key order, every merge of
     its bucket that no outside change can pre-empt, and reports what stays blocked.
  3. Buckets are merged ``fan_in`` at a time and step 2 repeats until a single bucket
     remains, which finishes the merging. Each level is checkpointed.
The merge log (one row per merge) stays distributed; its step numbers come from a dense
index on the merge key, and a cut into ``k`` clusters needs only the last ``k - 1``
merges.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlab.operators.indexing import bucketize, dense_index, value_buckets
from clusterlab.session import reliable_checkpoint

LEVEL_SCHEMA = ("kind string, bucket int, lo double, hi double, total double, size long, "
                "height double")
_INF = (math.inf, math.inf)


def value_groups(points: DataFrame, value_col: str) -> DataFrame:
    """One row per distinct value with its number of points."""
    return points.groupBy(value_col).agg(F.count(F.lit(1)).alias("tracks"))


def bucket_merger():
    """The grouped-map function that merges within one bucket.

    It is built inside this factory so that it travels to the Python workers by value:
    the workers need pandas, not this package.
    """

    def _exhaust_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        """Perform every merge of one bucket that outside changes cannot pre-empt.

        Gaps are taken in key order. A gap merges when it is smaller than both neighbouring
        gaps; a neighbouring gap that crosses the bucket edge uses the outside cluster's
        current mean, a lower bound of its future value. A gap that loses to a frozen
        neighbour or an edge gap is frozen for this pass. Returns the surviving clusters
        (kind 'c') and the merges (kind 'm': lo = lower cluster's minimum, hi = upper
        cluster's minimum, height, size of the merged cluster).
        """
        pdf = pdf.sort_values("lo", kind="mergesort")
        bucket = int(pdf["bucket"].iloc[0])
        lo = pdf["lo"].tolist()
        hi = pdf["hi"].tolist()
        tot = pdf["total"].tolist()
        size = pdf["size"].tolist()
        left_c, left_lo, right_c = pdf["left_c"].iloc[0], pdf["left_lo"].iloc[0], pdf["right_c"].iloc[0]
        has_left = left_c is not None and not pd.isna(left_c)
        has_right = right_c is not None and not pd.isna(right_c)
        n = len(lo)
        cent = [t / s for t, s in zip(tot, size)]
        prev = list(range(-1, n - 1))
        nxt = list(range(1, n + 1))
        nxt[-1] = -1
        alive = [True] * n
        ver = [0] * n

        def gap(i):
            return (cent[nxt[i]] - cent[i], lo[i])

        def left_edge(i):
            return (cent[i] - left_c, left_lo) if has_left else _INF

        def right_edge(j):
            return (right_c - cent[j], lo[j]) if has_right else _INF

        heap = [(gap(i), i, 0) for i in range(n - 1)]
        heapq.heapify(heap)
        merges = []
        while heap:
            key, i, v = heapq.heappop(heap)
            if not alive[i] or v != ver[i] or nxt[i] == -1:
                continue
            p, j = prev[i], nxt[i]
            q = nxt[j]
            lk = gap(p) if p != -1 else left_edge(i)
            rk = gap(j) if q != -1 else right_edge(j)
            if lk < key or rk < key:
                continue  # frozen for this pass
            tot[i] += tot[j]
            size[i] += size[j]
            hi[i] = hi[j]
            cent[i] = tot[i] / size[i]
            merges.append(("m", bucket, lo[i], lo[j], 0.0, size[i], key[0]))
            alive[j] = False
            nxt[i] = q
            if q != -1:
                prev[q] = i
                ver[i] += 1
                heapq.heappush(heap, (gap(i), i, ver[i]))
            if p != -1:
                ver[p] += 1
                heapq.heappush(heap, (gap(p), p, ver[p]))
        rows = merges + [("c", bucket, lo[i], hi[i], tot[i], size[i], None) for i in range(n) if alive[i]]
        return pd.DataFrame(rows, columns=["kind", "bucket", "lo", "hi", "total", "size", "height"])

    return _exhaust_bucket


def _with_neighbours(clusters: DataFrame) -> DataFrame:
    """Attach to each cluster the means of the clusters just outside its bucket."""
    edges = clusters.groupBy("bucket").agg(
        F.min(F.struct("lo", "total", "size")).alias("first"),
        F.max(F.struct("lo", "total", "size")).alias("last"))
    # One row per bucket, so this window is bounded by the bucket count.
    w = Window.orderBy("bucket")
    prev_last = F.lag("last").over(w)
    next_first = F.lead("first").over(w)
    nb = edges.select(
        "bucket",
        (prev_last["total"] / prev_last["size"]).alias("left_c"), prev_last["lo"].alias("left_lo"),
        (next_first["total"] / next_first["size"]).alias("right_c"))
    return clusters.join(nb, "bucket")


def merge_log(groups: DataFrame, value_col: str, weight_col: str, bucket_size: int = 50000,
              fan_in: int = 16) -> DataFrame:
    """All merges of centroid-linkage clustering, from distinct values down to one cluster.

    ``groups`` holds one row per distinct value with its weight. It is cut into at least as many
    ranges as the session has shuffle partitions, so that all tasks merge from the first level on,
    and into more where a range would hold over ``bucket_size`` values. Returns unnumbered rows
    ``(left_min, right_min, height, size)``; see :func:`number_merges`.
    """
    clusters = groups.select(F.col(value_col).alias("lo"), F.col(value_col).alias("hi"),
                             (F.col(value_col) * F.col(weight_col)).alias("total"),
                             F.col(weight_col).cast("long").alias("size"))
    n = clusters.count()
    partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, min(n, partitions), math.ceil(n / bucket_size))
    splits = value_buckets(clusters, "lo", buckets)
    clusters = bucketize(clusters, "lo", splits)
    live_buckets = len(splits) + 1
    logs = []
    while True:
        out = reliable_checkpoint(_with_neighbours(clusters)
                                  .groupBy("bucket").applyInPandas(bucket_merger(), LEVEL_SCHEMA))
        logs.append(out.filter(F.col("kind") == "m"))
        if live_buckets <= 1:
            break
        live_buckets = math.ceil(live_buckets / fan_in)
        clusters = (out.filter(F.col("kind") == "c")
                    .select((F.col("bucket") / F.lit(fan_in)).cast("int").alias("bucket"),
                            "lo", "hi", "total", "size"))
    log = logs[0]
    for part in logs[1:]:
        log = log.unionByName(part)
    return log.select(F.col("lo").alias("left_min"), F.col("hi").alias("right_min"), "height", "size")


def number_merges(log: DataFrame, distinct_values: int) -> DataFrame:
    """Step numbers (1-based, merge order) and clusters left after each merge."""
    indexed = dense_index(log, ["height", "left_min"], "step0")
    return indexed.select((F.col("step0") + 1).alias("step"), "left_min", "right_min", "height", "size",
                          (F.lit(distinct_values) - F.col("step0") - 1).alias("clusters_left"))


def cut_points(log: DataFrame, k: int, distinct_values: int) -> list[float]:
    """Lower bounds of the upper ``k - 1`` clusters: where the last ``k - 1`` merges joined.

    Only ``k - 1`` rows reach the driver (a top-k on the merge key).
    """
    k = max(1, min(k, distinct_values))
    if k == 1:
        return []
    last = log.orderBy(F.desc("height"), F.desc("left_min")).limit(k - 1).collect()
    return sorted(r["right_min"] for r in last)


def label_by_cuts(df: DataFrame, value_col: str, cuts: list[float], out_col: str = "cluster_id") -> DataFrame:
    """Cluster id 1..k: one plus the number of cut points at or below the value."""
    label = F.lit(1)
    for c in cuts:
        label = label + F.when(F.col(value_col) >= F.lit(float(c)), 1).otherwise(0)
    return df.withColumn(out_col, label.cast("int"))


def hac_labels(points: DataFrame, value_col: str, k: int = 3, bucket_size: int = 50000) -> DataFrame:
    """Label points with their cluster (1..k by ascending minimum value)."""
    groups = reliable_checkpoint(value_groups(points, value_col))
    d = groups.count()
    cuts = cut_points(merge_log(groups, value_col, "tracks", bucket_size), k, d) if d > 1 else []
    return label_by_cuts(points, value_col, cuts)


def cluster_summary(labelled: DataFrame, value_col: str) -> DataFrame:
    """Per cluster: size, minimum, maximum and mean of the value."""
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.min(value_col).alias(f"min_{value_col}"),
        F.max(value_col).alias(f"max_{value_col}"), F.avg(value_col).alias(f"mean_{value_col}"))
