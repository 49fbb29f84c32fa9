"""Agglomerative clustering against a plain sequential version, plus indexing and pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from clusterlab.operators import hierarchical as H


def sequential_merges(values):
    """Plain centroid-linkage clustering over all cluster pairs.

    Equal values start together. Each step merges the pair with the closest means; ties
    go to the pair whose lower cluster has the smaller minimum. Returns merges as
    (left_min, right_min, height, size) in order.
    """
    groups = {}
    for v in values:
        groups[v] = groups.get(v, 0) + 1
    clusters = [[v, v * c, c] for v, c in sorted(groups.items())]  # min, total, size
    merges = []
    while len(clusters) > 1:
        best = None
        for i in range(len(clusters)):
            for j in range(len(clusters)):
                if i == j:
                    continue
                a, b = clusters[i], clusters[j]
                ca, cb = a[1] / a[2], b[1] / b[2]
                if ca > cb or (ca == cb and a[0] > b[0]):
                    continue
                key = (cb - ca, min(a[0], b[0]))
                if best is None or key < best[0]:
                    best = (key, i, j)
        (height, _), i, j = best
        a, b = clusters[i], clusters[j]
        lower, upper = (a, b) if a[0] < b[0] else (b, a)
        merged = [lower[0], a[1] + b[1], a[2] + b[2]]
        merges.append((lower[0], upper[0], height, merged[2]))
        clusters = [c for k, c in enumerate(clusters) if k not in (i, j)] + [merged]
    return merges


def adjacent_merges(values):
    """Sequential merging of neighbouring clusters only (fast enough for real tables)."""
    groups = {}
    for v in values:
        groups[v] = groups.get(v, 0) + 1
    items = sorted(groups.items())
    lo = [v for v, _ in items]
    tot = [v * c for v, c in items]
    size = [c for _, c in items]
    merges = []
    while len(lo) > 1:
        cent = np.array(tot) / np.array(size)
        gaps = cent[1:] - cent[:-1]
        m = gaps.min()
        i = int(np.flatnonzero(gaps == m)[0])
        merges.append((lo[i], lo[i + 1], float(m), size[i] + size[i + 1]))
        tot[i] += tot[i + 1]
        size[i] += size[i + 1]
        del lo[i + 1], tot[i + 1], size[i + 1]
    return merges


def spark_log(spark, values, bucket_size=50000, fan_in=16):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    groups = H.value_groups(df, "v")
    log = H.number_merges(H.merge_log(groups, "v", "tracks", bucket_size, fan_in), groups.count())
    return [(r["left_min"], r["right_min"], r["height"], r["size"]) for r in log.orderBy("step").collect()]


def test_hand_worked_heights(spark):
    got = spark_log(spark, [0, 1, 3, 10, 14, 30])
    assert [round(h, 9) for _, _, h, _ in got] == [1.0, 2.5, 4.0, round(32 / 3, 9), 24.4]
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 3, 10, 14, 30]], "v double")
    k3 = {r["v"]: r["cluster_id"] for r in H.hac_labels(df, "v", 3).collect()}
    assert k3 == {0: 1, 1: 1, 3: 1, 10: 2, 14: 2, 30: 3}
    k4 = {r["v"]: r["cluster_id"] for r in H.hac_labels(df, "v", 4).collect()}
    assert k4 == {0: 1, 1: 1, 3: 1, 10: 2, 14: 3, 30: 4}


def test_matches_all_pairs_on_random_data_with_many_buckets(spark):
    rng = random.Random(7)
    for trial in range(3):
        # Integers make ties and repeated values common.
        values = [rng.randint(0, 60) for _ in range(70)] + [rng.random() * 60 for _ in range(20)]
        want = sequential_merges(values)
        for bucket_size, fan_in in ((50000, 16), (5, 2), (9, 3)):
            got = spark_log(spark, values, bucket_size, fan_in)
            assert len(got) == len(want)
            for g, w in zip(got, want):
                assert g[0] == w[0] and g[1] == w[1] and g[3] == w[3] and abs(g[2] - w[2]) < 1e-9, (trial, g, w)


def test_sample_does_not_depend_on_partitioning(spark, sf_dir):
    from clusterlab.operators.indexing import keyed_sample
    from clusterlab.sources import tables
    songs = tables.song_info(spark, sf_dir)
    a = keyed_sample(songs, "track_id", 0.05, 1).select("track_id").distinct()
    b = keyed_sample(songs.repartition(17), "track_id", 0.05, 1).select("track_id").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
