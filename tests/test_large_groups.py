"""Ordered groups, frequent keys and neighbour searches against plain computations, with small limits."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlab.operators import hot_keys, ordered
from clusterlab.operators.neighbours import nearest_neighbours
from clusterlab.operators.ordered import carry_forward, large_apart, running_max, running_sums, running_total
from clusterlab.plans import artist_links, hotness_jobs, recordings


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_TOGETHER", 5)
    monkeypatch.setattr(ordered, "ROWS_IN_WINDOW", 5)


def test_values_and_totals_carry_over_chunks(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(5)
    chunk = F.floor(F.col("i") / 7)
    before = {r["i"]: r["x"] for r in carry_forward(df, ["g"], chunk, ["i"], F.col("v"), "x").collect()}
    number = {r["i"]: r["x"] for r in running_total(df, ["g"], chunk, ["i"], "x").collect()}
    last, seen = {}, Counter()
    for g, i, v in rows:
        seen[g] += 1
        assert before[i] == last.get(g) and number[i] == seen[g]
        last[g] = v if v is not None else last.get(g)


def test_groups_that_fit_one_window_are_shuffled_once(spark):
    rows = [(i % 9 or None, i, i if i % 4 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    found = carry_forward(df, ["g"], None, ["i"], F.col("v"), "x")
    found = carry_forward(found, ["g"], None, ["i"], F.col("v"), "y", current=True)
    found = running_max(found, ["g"], None, ["i"], -F.col("v"), "most")
    found = running_sums(found, ["g"], None, ["i"], {"total": F.col("v")})
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    seen = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["i"]):
        values = seen[r["g"]]
        assert r["x"] == (values[-1] if values else None)
        values += [] if r["v"] is None else [r["v"]]
        assert (r["y"], r["most"]) == ((values[-1], -values[0]) if values else (None, None)) and r["total"] == sum(values)


def test_large_groups_are_told_apart(spark, small_parts):
    rows = [("a", None)] * 9 + [(None, "b")] * 9 + [("a", "b")] * 5 + [(None, None)] * 2
    usual, large = large_apart(spark.createDataFrame(rows, "x string, y string"), ["x", "y"])
    # Nulls add nothing to a hash, so ("a", None) and (None, "a") would go together.
    assert Counter(map(tuple, usual.collect())) == {("a", "b"): 5, (None, None): 2}
    assert Counter(map(tuple, large.collect())) == {("a", None): 9, (None, "b"): 9}


def test_recordings_in_small_and_large_groups(spark, small_parts):
    rng = random.Random(4)
    rows = [(f"t{i:03}", rng.choice("aab"), rng.choice(["x", "x", *map(str, range(40))]), rng.choice([59.5, 61.0, 63.0, rng.uniform(50, 400)]))
            for i in range(300)]
    groups = defaultdict(list)
    for track, artist, title, duration in rows:
        groups[artist, title].append((duration, track))
    want = set()
    for group in groups.values():
        recording, last = [], None
        for duration, track in [*sorted(group), (float("inf"), None)]:
            if last is not None and duration - last > 2:
                want |= {(t, min(recording), len(recording)) for t in recording if len(recording) > 1}
                recording = []
            recording.append(track)
            last = duration
    df = spark.createDataFrame(rows, "track_id string, artist string, title string, duration double")
    found = recordings.recordings(df).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert recordings.recordings(df.limit(0)).count() == 0


def test_training_rows_of_small_and_large_groups(spark, small_parts):
    rng, start = random.Random(5), datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(150):
        taken = start + datetime.timedelta(hours=rng.randrange(600))
        rows.append((i, rng.choice(["t0", "t0", *[f"t{j}" for j in range(60)]]), rng.choice(["a0", None, *[f"a{j}" for j in range(40)]]),
                     rng.choice([None, 0.0, *[j / 16 for j in range(1, 17)]]), taken, taken + datetime.timedelta(hours=rng.randrange(-2, 200))))
    shape = "update_id long, track_id string, artist_id string, song_hotness double, measured_at timestamp, received_at timestamp"
    tracks = spark.createDataFrame([(f"t{j}", -5.0, 0.0, None) for j in range(50)], "track_id string, loudness double, tempo double, duration double")
    found = hotness_jobs.training_rows(spark.createDataFrame(rows + rows[::3], shape), tracks).collect()
    valid, want = [r for r in rows if r[3]], {}
    for i, track, artist, hotness, taken, _ in valid:
        known = [r for r in valid if r[4] < taken and r[5] < taken]
        last = max(((r[4], r[0], r[3]) for r in known if r[1] == track), default=(None,))[-1]
        near = [r[3] for r in known if r[2] == artist and r[4] >= taken - datetime.timedelta(days=7)]
        if int(track[1:]) < 50:
            want[i] = (track, taken, hotness, -5.0, None, None, last, len(near), sum(near) / len(near) if near else None)
    assert len(found) == len(want) and {r[0]: tuple(r[1:]) for r in found} == want


def test_frequent_keys_join_once(spark, small_parts):
    left = spark.createDataFrame([(i % 3 if i < 90 else i, i) for i in range(120)], "k int, a int")
    right = spark.createDataFrame([(i % 2, i) for i in range(40)] + [(100, 100)], "k int, b int")
    want = sorted(map(tuple, left.join(right, "k").collect()))
    assert sorted(map(tuple, hot_keys.spread_join(left, right, "k", "a", "b").collect())) == want
    assert sorted(map(tuple, hot_keys.spread_join(left, right, "k", "a").collect())) == want


def made_up_pairs() -> list[tuple[str, str]]:
    """Links among 60 artists; one is listed by all others and lists half of them."""
    rng = random.Random(2)
    pairs = {(f"a{i:02}", f"a{rng.randrange(60):02}") for i in range(50) for _ in range(4)}
    pairs |= {(f"a{i:02}", "a07") for i in range(50)} | {("a07", f"a{i:02}") for i in range(0, 60, 2)}
    return sorted(pairs)


def test_suggestions_count_the_artists_between(spark, small_parts):
    pairs = [p for p in made_up_pairs() if p[0] != p[1]]
    lists = defaultdict(set)
    for a, b in pairs:
        lists[a].add(b)
    want = set()
    for a in list(lists):
        shared = Counter(c for b in lists[a] for c in lists[b] if c != a and c not in lists[a])
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:10]
        want |= {(a, rank, c, n) for rank, (c, n) in enumerate(best, 1)}
    df = spark.createDataFrame(pairs, "artist_id string, similar_id string")
    assert set(map(tuple, artist_links.suggestions(df).collect())) == want


def test_listed_artists_are_left_out_where_paths_are_counted(spark):
    pairs = [("a", "b"), ("a", "c"), ("b", "c"), ("b", "d"), ("c", "d"), ("c", "a"), (None, "a"), ("d", None)]
    found = artist_links.suggestions(spark.createDataFrame(pairs, "artist_id string, similar_id string"))
    assert "LeftAnti" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("a", 1, "d", 2), ("b", 1, "a", 1), ("c", 1, "b", 1)]


def test_pagerank_with_frequent_sources(spark, small_parts):
    pairs = made_up_pairs()
    ids = sorted({x for p in pairs for x in p})
    out = defaultdict(list)
    for a, b in pairs:
        if a != b:
            out[a].append(b)
    value = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(5):
        lost = sum(v for x, v in value.items() if not out[x])
        new = dict.fromkeys(ids, (0.15 + 0.85 * lost) / len(ids))
        for a, targets in out.items():
            for b in targets:
                new[b] += 0.85 * value[a] / len(targets)
        value = new
    found = artist_links.pagerank(spark.createDataFrame(pairs, "artist_id string, similar_id string"), rounds=5).collect()
    assert {r["artist_id"]: r["pagerank"] for r in found} == pytest.approx(value)
    assert sum(r["links_in"] for r in found) == sum(map(len, out.values()))
    assert artist_links.pagerank(spark.createDataFrame([], "artist_id string, similar_id string")).count() == 0


def test_nearest_neighbours_are_exact_across_cells(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(500, 3)), rng.normal(size=(300, 3)) / 50, rng.normal(size=(20, 3)) * 30])
    df = spark.createDataFrame([(f"p{i:03}", *p) for i, p in enumerate(points.tolist())], "id string, x double, y double, z double")
    found = nearest_neighbours(df, "id", ["x", "y", "z"], 5, cell_points=20).toPandas().sort_values(["id", "rank"])
    apart = np.sqrt(np.square(points[:, None] - points).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    want = np.argsort(apart, axis=1, kind="stable")[:, :5]
    assert found["neighbour_id"].tolist() == [f"p{i:03}" for i in want.ravel()]
    assert np.allclose(found["distance"], np.take_along_axis(apart, want, 1).ravel())


def test_crowds_of_equal_tracks_are_each_others_neighbours(spark, small_parts):
    rows = [(f"t{i:02}", -5.0, 100.0, 200.0) for i in range(40)] + [("u1", -6.0, 90.0, 210.0), ("u2", -7.0, 95.0, 190.0)]
    found = defaultdict(list)
    df = spark.createDataFrame(rows, "track_id string, loudness double, tempo double, duration double")
    for r in sorted(recordings.similar_by_sound(df, 3).collect(), key=lambda r: (r["track_id"], r["rank"])):
        found[r["track_id"]].append(r["neighbour_id"])
    assert found["t00"] == ["t01", "t02", "t03"] and found["t02"] == ["t00", "t01", "t03"]
    assert found["t30"] == ["t00", "t01", "t02"] and len(found) == 42
    assert set(map(len, found.values())) == {3}
    few = recordings.similar_by_sound(df.limit(1), 3)
    assert few.count() == 0 and recordings.similar_by_sound(df.limit(0), 3).count() == 0


def test_nearest_value_with_ties_and_single_tracks(spark, small_parts):
    rows = [("c", -1.0), ("a", -3.0), ("b", -5.0), *[(f"e{i}", -9.0) for i in range(20)]]
    df = spark.createDataFrame(rows, "track_id string, loudness double")
    found = {r["track_id"]: (r["nearest_id"], r["distance"]) for r in recordings.nearest_by_value(df, "loudness").collect()}
    assert found["a"] == ("b", 2.0) and found["c"] == ("a", 2.0) and found["b"] == ("a", 2.0)
    assert found["e0"] == ("e1", 0.0) and found["e7"] == ("e0", 0.0) and len(found) == 23
    assert recordings.nearest_by_value(df.limit(1), "loudness").count() == 0
    assert recordings.nearest_by_value(df.limit(0), "loudness").count() == 0
