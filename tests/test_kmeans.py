"""K-means jobs against plain SQL, and the k-means rules on hand-made points."""

from __future__ import annotations

import pytest

import contextlib
import io

from pyspark.sql import functions as F

from clusterlab.operators import kmeans as K
from clusterlab.plans import kmeans_jobs as KJ
from tests.compare import assert_same


def test_all_features_match_sql(spark, sf_dir, duck):
    assert_same(KJ.kmeans_all_features(spark, sf_dir), duck, KJ.KMEANS_ALL_FEATURES_SQL, ["feature", "cluster_id"])


def test_loudness_matches_sql(spark, sf_dir, duck):
    assert_same(KJ.kmeans_loudness(spark, sf_dir), duck, KJ.KMEANS_LOUDNESS_SQL, ["cluster_id"])


def test_combined_hotness_matches_sql_and_files(spark, sf_dir, duck, tmp_out):
    from clusterlab.sources.text_sinks import read_assignments, read_centroids
    got = KJ.kmeans_combined_hotness(spark, sf_dir, out_dir=tmp_out)
    assert_same(got, duck, KJ.KMEANS_COMBINED_HOTNESS_SQL, ["track_id"])
    back = read_assignments(spark, f"{tmp_out}/assignments")
    assert back.exceptAll(got).count() == 0 and got.exceptAll(back).count() == 0
    cents = {r["cluster_id"]: (r["x"], r["y"]) for r in read_centroids(spark, f"{tmp_out}/centroids").collect()}
    stats = got.groupBy("cluster_id").agg(F.min("artist_hotness").alias("x0"), F.max("artist_hotness").alias("x1"),
                                          F.min("song_hotness").alias("y0"), F.max("song_hotness").alias("y1"))
    for r in stats.collect():
        x, y = cents[r["cluster_id"]]
        assert r["x0"] <= x <= r["x1"] and r["y0"] <= y <= r["y1"]


def _hist(spark, values, group="g"):
    df = spark.createDataFrame([(group, float(v)) for v in values], "grp string, value double")
    return K.weighted_points(df, "grp", ["value"])


def test_separated_points(spark):
    res = K.lloyd(_hist(spark, [1, 2, 3, 10, 11, 12, 20, 21, 22]), "grp", ["value"], {"g": {1: 0.0, 2: 9.0, 3: 30.0}})
    assert res.centroids["g"] == {1: 2.0, 2: 11.0, 3: 21.0}
    assert res.sizes["g"] == {1: 3, 2: 3, 3: 3}


def test_ties_go_to_highest_id(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "value double")
    got = [r[0] for r in df.select(K.nearest_1d("value", {1: 0.0, 2: 2.0, 3: 4.0})).collect()]
    assert got == [2, 3]


def test_empty_cluster_gets_sentinel_then_captures(spark):
    res = K.lloyd(_hist(spark, [-0.5, -10, -11, -30]), "grp", ["value"], {"g": {1: 100.0, 2: -10.0, 3: -30.0}})
    assert res.centroids["g"] == {1: -0.5, 2: -10.5, 3: -30.0}


def test_empty_2d_cluster_is_dropped(spark):
    df = spark.createDataFrame([("g", 0.0, 0.0), ("g", 0.0, 1.0), ("g", 10.0, 0.0), ("g", 10.0, 1.0)],
                               "grp string, x double, y double")
    res = K.lloyd(K.weighted_points(df, "grp", ["x", "y"]), "grp", ["x", "y"],
                  {"g": {0: (0.0, 0.0), 1: (10.0, 0.0), 2: (100.0, 100.0)}}, on_empty="drop")
    assert res.centroids["g"] == {0: (0.0, 0.5), 1: (10.0, 0.5)}


def test_cost_never_rises(spark, sf_dir):
    rows = sorted(KJ.kmeans_combined_cost_by_round(spark, sf_dir).collect())
    assert [r["round"] for r in rows] == list(range(1, 12))
    costs = [r["cost"] for r in rows]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_until_stable_stops_early_or_caps(spark, sf_dir):
    rows = KJ.kmeans_until_stable(spark, sf_dir, feature="tempo", tol=0.01).collect()
    assert len(rows) == 3 and 1 <= rows[0]["rounds"] <= 11
    full = {r["cluster_id"]: r["size"] for r in KJ.kmeans_tempo(spark, sf_dir).collect()}
    assert sum(r["size"] for r in rows) == sum(full.values())


def _plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_histogram_scan_is_pruned_and_partially_aggregated(spark, sf_dir):
    from clusterlab.sources import tables

    pts = KJ.feature_points(tables.song_info(spark, sf_dir), ("loudness",))
    plan = _plan_text(K.weighted_points(pts, "feature", ["value"]))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("tempo" not in s and "duration" not in s for s in schemas)
    assert "loudness" in schemas[0]
    # the count is combined before the shuffle and no Python runs in the plan
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cost_of_each_round_matches_a_plain_computation(spark, small_dir):
    import numpy as np

    from clusterlab.plans import kmeans_jobs as J
    from clusterlab.sources import tables

    points = np.array([(r["artist_hotness"], r["song_hotness"]) for r in J.hotness_points(tables.song_info(spark, small_dir)).collect()])
    seeds = J.seeds_2d(spark, small_dir)
    centres = np.array([seeds[k] for k in sorted(seeds)])
    for row in sorted(J.kmeans_combined_cost_by_round(spark, small_dir).collect(), key=lambda r: r["round"]):
        owner = np.linalg.norm(points[:, None] - centres[None], axis=2).argmin(axis=1)
        centres = np.array([points[owner == k].mean(axis=0) for k in np.unique(owner)])
        owner = np.unique(owner, return_inverse=True)[1]
        assert row["cost"] == pytest.approx(((points - centres[owner]) ** 2).sum(), rel=1e-9)
