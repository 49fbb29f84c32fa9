"""Approximate statistics and models against exact answers computed from collected rows."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from clusterlab.plans import artists as AR
from clusterlab.plans import statistics as ST
from clusterlab.plans.kmeans_jobs import feature_points
from clusterlab.sources import tables
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    path = os.path.join(data_root(), folder)
    pts = feature_points(tables.song_info(spark, path), ("loudness", "tempo", "duration")).collect()
    values = defaultdict(list)
    for r in pts:
        values[r["feature"]].append(r["value"])
    got = ST.approx_feature_quantiles(spark, path).collect()
    assert len(got) == 3 * len(ST.DECILES)
    for r in got:
        v = np.sort(np.array(values[r["feature"]]))
        n = len(v)
        below = np.searchsorted(v, r["value"], side="left")
        upto = np.searchsorted(v, r["value"], side="right")
        target = r["q"] * n
        slack = n / 10000 + 1
        assert below - slack <= target <= upto + slack, (r, below, upto, target)


def test_distinct_counts_close_to_exact(spark, sf_dir, duck):
    want = dict(duck.sql(AR.TERM_ARTIST_COUNTS_SQL).fetchall())
    got = {r["term"]: r["artists"] for r in ST.approx_term_artist_counts(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for term, n in want.items():
        if n < 200:
            assert got[term] == n
        else:
            assert abs(got[term] - n) <= 0.05 * n


def test_top_terms_are_the_largest_estimates(spark, sf_dir):
    counts = sorted(((-r["artists"], r["term"]) for r in ST.approx_term_artist_counts(spark, sf_dir).collect()))
    got = [(r["rank"], r["term"], r["artists"]) for r in ST.approx_top_terms(spark, sf_dir).orderBy("rank").collect()]
    assert got == [(i + 1, t, -n) for i, (n, t) in enumerate(counts[:20])]


def test_similar_profiles_precision_and_recall(spark, sf_dir, duck):
    rows = duck.sql("SELECT trim(artist_id), lower(trim(term)) FROM artist_terms "
                    "WHERE term IS NOT NULL AND length(trim(term)) > 0").fetchall()
    sets = defaultdict(set)
    for a, t in rows:
        sets[a].add(t)
    sets = {a: s for a, s in sets.items() if len(s) >= 3}
    truth = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            truth[(a, b)] = j
    got = {(r["artist_a"], r["artist_b"]): r["jaccard"] for r in ST.approx_similar_term_profiles(spark, sf_dir).collect()}
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert pair in truth and abs(truth[pair] - j) < 1e-12
    high = [p for p, j in truth.items() if j >= 0.9]
    if high:
        assert sum(p in got for p in high) >= 0.9 * len(high)


def test_similar_sets_on_made_up_sets(spark):
    from clusterlab.operators.approx import similar_sets
    base = [f"t{i}" for i in range(20)]
    data = [("a", base), ("b", base), ("c", base[:19] + ["x"]), ("d", [f"u{i}" for i in range(20)])]
    sets = spark.createDataFrame(data, "k string, s array<string>")
    got = {(r["key_a"], r["key_b"]): r["jaccard"] for r in similar_sets(sets, "k", "s", 0.8).collect()}
    assert got[("a", "b")] == 1.0
    assert abs(got[("a", "c")] - 19 / 21) < 1e-12 and abs(got[("b", "c")] - 19 / 21) < 1e-12
    assert not any("d" in p for p in got)


def test_sets_sharing_only_a_band_are_no_candidates(spark):
    from clusterlab.operators.approx import candidate_pairs
    # Made-up sets that all hold one element; hundreds of their pairs agree in a band by that element alone.
    rng = np.random.default_rng(5)
    sets = [{"common", *(f"t{i}" for i in rng.choice(60, size=3 + n % 8, replace=False))} for n in range(400)]
    sets += [s | {"more"} for s in sets if len(s) > 9]
    rows = [(i, sorted(s)) for i, s in enumerate(sets)]
    got = {tuple(sorted(r)) for r in candidate_pairs(spark.createDataFrame(rows, "k long, s array<string>"), "k", "s", 0.8).collect()}
    alike = {(i, j) for i, j in combinations(range(len(sets)), 2) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert len(alike) >= 50 and len(got & alike) >= 0.95 * len(alike)
    assert len(got - alike) <= 5


def test_regression_matches_numpy(spark, sf_dir):
    rows = ST._training_rows(spark, sf_dir).collect()
    x = np.array([[1.0] + [r[f] for f in ST.REGRESSORS] for r in rows])
    y = np.array([r["song_hotness"] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r["value"] for r in ST.hotness_regression(spark, sf_dir).collect()}
    assert got["rows"] == len(rows)
    for name, b in zip(["intercept"] + ST.REGRESSORS, beta):
        assert abs(got[name] - b) <= 1e-6 * max(1.0, abs(b))
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert abs(got["r_squared"] - r2) < 1e-6


def test_classifier_runs_on_the_catalogue(spark, sf_dir):
    got = {r["metric"]: r["value"] for r in ST.hot_song_classifier(spark, sf_dir).collect()}
    assert got["train_rows"] > 0 and got["test_rows"] > 0
    assert 0.0 <= got["test_auc"] <= 1.0
    majority = max(got["test_hot_share"], 1 - got["test_hot_share"])
    assert got["test_accuracy"] >= majority - 0.05
    assert all(f"coef_{f}" in got for f in ST.CLASSIFIER_FEATURES)


def test_classifier_learns_a_planted_rule(spark):
    from pyspark.sql import functions as F

    from clusterlab.operators.models import train_classifier

    # Made-up tracks: hot exactly when loudness + 0.5 * tempo is above a threshold.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 2))
    label = (x[:, 0] + 0.5 * x[:, 1] > 0.2).astype(float)
    rows = [(float(a), float(b), float(y), i % 5 == 0) for i, ((a, b), y) in enumerate(zip(x, label))]
    df = spark.createDataFrame(rows, "loudness double, tempo double, label double, held_out boolean")
    model = train_classifier(df.filter(~F.col("held_out")), ["loudness", "tempo"], "label")
    scored = model.transform(df.filter("held_out"))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95
