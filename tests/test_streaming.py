"""Streaming feed jobs: restarts lose and repeat nothing, late rows are set aside."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from clusterlab.streaming import hotness_feed as S
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


def _split_feed(folder: str, parts: int = 3) -> list:
    """The feed table cut into ``parts`` slices by receipt time, plus a re-sent slice."""
    table = pq.read_table(os.path.join(data_root(), folder, "hotness_updates.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("update_id", "ascending")])
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    slices = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    return slices + [table.slice(cuts[1], min(50, n - cuts[1]))]


@pytest.mark.parametrize("newest_first", [False, True])
def test_landing_resumes_without_loss_or_repeats(spark, newest_first):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slices = _split_feed("odd")[::-1 if newest_first else 1]
    for i, part in enumerate(slices):
        pq.write_table(part, os.path.join(feed, f"part-{i:03d}.parquet"))
        stream = S.read_feed(spark, feed)
        S.run_to_end(S.land(stream, f"{out}/landed", f"{out}/_checkpoints/landed"))
    got = S.landed_rows(spark, f"{out}/landed")
    want = spark.read.parquet(os.path.join(data_root(), "odd", "hotness_updates.parquet")).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_per_track_after_several_batches(spark):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slices = _split_feed("sf0.01")
    for i, part in enumerate(slices):
        pq.write_table(part, os.path.join(feed, f"part-{i:03d}.parquet"))
        stream = S.read_feed(spark, feed)
        S.run_to_end(S.keep_latest(stream, f"{out}/latest", f"{out}/_checkpoints/latest"))
    table = pq.read_table(os.path.join(data_root(), "sf0.01", "hotness_updates.parquet")).to_pandas()
    table = table[table["song_hotness"].notna()]
    best = (table.sort_values(["measured_at", "update_id"]).groupby("track_id").tail(1)
            .set_index("track_id")["update_id"].to_dict())
    got = {r["track_id"]: r["update_id"] for r in spark.read.parquet(f"{out}/latest").collect()}
    assert got == best


def test_late_rows_are_those_received_over_two_hours_after(spark):
    from clusterlab.plans.feed_jobs import late_update_quarantine
    path = os.path.join(data_root(), "sf0.01")
    table = pq.read_table(os.path.join(path, "hotness_updates.parquet"))
    lag = pc.subtract(table["received_at"], table["measured_at"])
    late = {u for u, d in zip(table["update_id"].to_pylist(), lag.to_pylist()) if d.total_seconds() > 2 * 3600}
    got = {r["update_id"] for r in late_update_quarantine(spark, path).collect()}
    assert got == late


def test_feed_is_found_as_a_folder_of_files(spark):
    from clusterlab.plans.feed_jobs import stream_hotness_ingest
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/hotness_updates.parquet")
    slices = _split_feed("odd")
    for i, part in enumerate(slices):
        pq.write_table(part, f"{base}/hotness_updates.parquet/part-{i}.parquet")
    want = {u for part in slices for u in part["update_id"].to_pylist()}
    assert sorted(r["update_id"] for r in stream_hotness_ingest(spark, base).collect()) == sorted(want)


def test_each_hour_is_emitted_once_after_it_closes(spark, tmp_path):
    from clusterlab.plans.feed_jobs import STREAM_HOURLY_ARTIST_HOTNESS_SQL, stream_hourly_artist_hotness
    (tmp_path / "hotness_updates.parquet").mkdir()
    out, emitted = str(tmp_path / "out"), 0
    for i, part in enumerate(_split_feed("sf0.001")):
        pq.write_table(part, tmp_path / f"hotness_updates.parquet/part-{i}.parquet")
        found = stream_hourly_artist_hotness(spark, str(tmp_path), out)
        hours = spark.read.parquet(f"{out}/hours")
        assert hours.select("artist_id", "window_start").distinct().count() == hours.count() >= emitted
        emitted = hours.count()
    assert emitted > 0
    assert_same(found, duck_for(os.path.join(data_root(), "sf0.001")), STREAM_HOURLY_ARTIST_HOTNESS_SQL, [])


def test_hours_by_the_clock_of_the_feed(spark, tmp_path):
    def batch(*rows):
        shape = "update_id long, song_hotness double, measured string, received string"
        return spark.createDataFrame(rows, shape).selectExpr(
            "update_id", "'t' AS track_id", "'a' AS artist_id", "song_hotness", "0.5D AS artist_hotness", "0.5D AS artist_familiarity",
            "timestamp(measured) AS measured_at", "timestamp(received) AS received_at")

    def ids(part):
        return sorted(r["update_id"] for r in spark.read.parquet(f"{tmp_path}/late/batch_id={part}").collect())

    def emitted(part):
        hours = spark.read.parquet(f"{tmp_path}/hours/batch_id={part}")
        return [tuple(r) for r in hours.selectExpr("hour(window_start)", "updates", "mean_song_hotness").collect()]

    day = "2026-03-01 "
    S.add_hourly(batch((1, 0.2, day + "00:10", day + "00:11"), (2, 0.4, day + "00:59", day + "03:00")), 0, str(tmp_path))
    assert emitted(0) == []  # a row received at 03:00 still counts, and so would another one
    second = batch((3, 0.9, day + "00:20", day + "03:00"), (4, 0.7, day + "00:30", day + "03:01"), (5, float("nan"), day + "03:02", day + "03:02"))
    for _ in range(2):  # a replayed batch changes nothing
        S.add_hourly(second, 1, str(tmp_path))
        assert emitted(1) == [(0, 3, pytest.approx(0.5))] and ids(1) == [4]
    S.add_hourly(batch((6, 0.1, day + "00:40", day + "00:41")), 2, str(tmp_path))  # its file came out of order
    assert emitted(2) == [] and ids(2) == [6]
    assert S.hours_so_far(spark, str(tmp_path)).count() == 1
