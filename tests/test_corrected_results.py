"""Jumps and dated versions stay right however the feed is cut, ordered, repeated or interrupted."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from clusterlab.plans import hotness_jobs
from clusterlab.streaming import corrected as K
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

JOBS = [(hotness_jobs.stream_hotness_jumps, hotness_jobs.STREAM_HOTNESS_JUMPS_SQL),
        (hotness_jobs.track_hotness_history, hotness_jobs.TRACK_HOTNESS_HISTORY_SQL)]


def _parts(folder: str, count: int) -> list:
    """The feed in shuffled parts, the first of them sent again at the end."""
    table = pq.read_table(os.path.join(data_root(), folder, "hotness_updates.parquet"))
    rows = list(range(table.num_rows))
    random.Random(1).shuffle(rows)
    parts = [table.take(rows[i::count]) for i in range(count)]
    return [*parts, parts[0]]


@pytest.mark.parametrize("job,sql", JOBS)
def test_feed_in_shuffled_parts_gives_the_same_table(spark, tmp_path, job, sql):
    feed = tmp_path / "hotness_updates.parquet"
    feed.mkdir()
    for i, part in enumerate(_parts("sf0.001", 3)):
        pq.write_table(part, feed / f"part-{i}.parquet")
        found = job(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same(found, duck_for(os.path.join(data_root(), "sf0.001")), sql, [])


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    rows = spark.read.parquet(os.path.join(data_root(), "odd", "hotness_updates.parquet"))
    first, second = rows.where("update_id % 2 = 0"), rows.where("update_id % 2 = 1")
    arguments = str(tmp_path), K.hotness_jumps, ["update_id"]
    for batch, batch_id in ((first, 0), (second, 1), (second, 1)):
        K.add_measurements(batch, batch_id, *arguments)
    assert_same(K.current_rows(spark, *arguments), duck_for(os.path.join(data_root(), "odd")), hotness_jobs.STREAM_HOTNESS_JUMPS_SQL, [])


def test_late_measurements_add_change_and_withdraw_jumps(spark, tmp_path):
    def batch(*rows):
        shape = "update_id long, song_hotness double, at string"
        return spark.createDataFrame(rows, shape).selectExpr("update_id", "'t' AS track_id", "song_hotness", "timestamp(at) AS measured_at")

    def jumps():
        found = K.current_rows(spark, str(tmp_path), K.hotness_jumps, ["update_id"]).collect()
        return {r["update_id"]: r["change"] for r in found}

    K.add_measurements(batch((1, 0.1, "2026-03-01"), (2, 0.9, "2026-03-05")), 0, str(tmp_path), K.hotness_jumps, ["update_id"])
    assert jumps() == {2: 0.8}
    K.add_measurements(batch((3, 0.5, "2026-03-03")), 1, str(tmp_path), K.hotness_jumps, ["update_id"])
    assert jumps() == {2: 0.4, 3: 0.4}
    K.add_measurements(batch((4, 0.7, "2026-03-04"), (5, float("nan"), "2026-03-02")), 2, str(tmp_path), K.hotness_jumps, ["update_id"])
    assert jumps() == {3: 0.4}


def test_an_empty_feed_has_no_rows(spark, tmp_path):
    source = os.path.join(data_root(), "odd", "hotness_updates.parquet")
    spark.read.parquet(source).where("false").write.parquet(f"{tmp_path}/hotness_updates.parquet")
    for job, _ in JOBS:
        assert job(spark, str(tmp_path)).count() == 0
    from clusterlab.plans.feed_jobs import stream_track_hotness_latest
    assert stream_track_hotness_latest(spark, str(tmp_path)).count() == 0
    assert hotness_jobs.weekly_artist_chart(spark, str(tmp_path)).count() == 0
