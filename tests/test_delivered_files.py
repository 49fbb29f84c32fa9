"""Merging deliveries: in parts, repeated and in any order."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from clusterlab.plans import feed_jobs, landing_jobs
from clusterlab.sources.tables import HOTNESS_UPDATES, SONG_INFO
from clusterlab.sources.versions import read_latest


def song_line(track: str, title: str, loudness: str) -> str:
    return ";".join([track, "SO1", title, "album", "1999", "200.5", loudness, "120", "5", "", "1", "", "4", *[""] * 3, "AR1", "Ann", "NA",
                     "0.5", "1e999", *[""] * 4, "0.25"])


def test_delivered_songs_replace_catalogue_rows_once(spark, tmp_out):
    os.makedirs(f"{tmp_out}/in")
    header = song_line("track_id", "title", "loudness")
    for name, lines in {"a.txt": [header, song_line("T1", "old", "-5"), "short;line", "", song_line("T3", "x", "-1")],
                        "b.txt": [header, song_line(" T1\t", "new", " -7 "), song_line("", "no id", "-1")]}.items():
        with open(f"{tmp_out}/in/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    blank = {f.name: None for f in SONG_INFO.fields}
    songs = spark.createDataFrame([{**blank, "track_id": t, "title": "kept"} for t in ("T1", "T2", "T2")], SONG_INFO)
    for _ in range(2):
        found = {r["track_id"]: r for r in landing_jobs.refresh_catalogue(songs, f"{tmp_out}/in", f"{tmp_out}/out").collect()}
        assert {t: r["title"] for t, r in found.items()} == {"T1": "new", "T2": "kept", "T3": "x"}
        new = found["T1"]
        assert (new["loudness"], new["year"], new["artist_location"], new["artist_hotness"], new["song_hotness"]) == (-7, 1999, None, None, 0.25)
        bad = read_latest(spark, f"{tmp_out}/out/quarantine").collect()
        assert sorted((r["file_name"], r["reason"]) for r in bad) == [("a.txt", "expected 26 fields, found 2"), ("b.txt", "missing track_id")]


def test_artist_files_count_lines_and_set_bad_ones_aside(spark, tmp_out):
    for name, text in {"terms": "artist_id;term\nA ; Rock\t;9\nA;Rock\nB;\nC\n", "similar": "artist_id;similar_id\nA;A\n;B\n"}.items():
        with open(f"{tmp_out}/{name}.txt", "w") as f:
            f.write(text)
    for _ in range(2):
        found = landing_jobs.load_artist_files(spark, f"{tmp_out}/terms.txt", f"{tmp_out}/similar.txt", f"{tmp_out}/out").collect()
        assert sorted(tuple(r) for r in found) == [("similar", "", "B", 1), ("similar", "A", "A", 1), ("terms", "A", "Rock", 2)]
    assert read_latest(spark, f"{tmp_out}/out/terms_quarantine").count() == 2


def test_ingesting_the_same_files_again_changes_nothing(spark, odd_dir, tmp_out):
    first = landing_jobs.ingest_song_file(spark, odd_dir, tmp_out)
    again = landing_jobs.ingest_song_file(spark, odd_dir, tmp_out)
    assert first.count() == again.count() > 0 and first.exceptAll(again).count() == 0


def test_updates_merge_alike_in_parts_and_any_order(spark, tmp_out):
    at = [datetime(2026, 3, d) for d in (1, 2, 3)]
    updates = [(1, "T1", "A", 0.7, None, None, at[0], at[0]), (2, "T1", "A", None, 0.4, None, at[1], at[1]),
               (3, "T1", "A", 0.9, float("nan"), None, at[0], at[2]), (4, "T9", "A", 0.1, 0.1, None, at[2], at[2])]
    songs = spark.createDataFrame([{**{f.name: None for f in SONG_INFO.fields}, "track_id": t, "song_hotness": 0.1} for t in ("T1", "T2")], SONG_INFO)
    for run, parts in enumerate(([updates], [[u] for u in updates], [[u] for u in updates[::-1]], [updates, updates])):
        for i, part in enumerate(parts):
            folder = f"{tmp_out}/{run}-{i}"
            songs.write.parquet(f"{folder}/song_info.parquet")
            spark.createDataFrame(part, HOTNESS_UPDATES).write.parquet(f"{folder}/hotness_updates.parquet")
            merged = feed_jobs.upsert_song_hotness(spark, folder, f"{tmp_out}/out-{run}")
        assert sorted(map(tuple, merged.withColumn("hotness_updated_at", F.dayofmonth("hotness_updated_at")).collect())) == [
            ("T1", 0.9, 0.4, 2), ("T2", 0.1, None, None)]
        assert [r["update_id"] for r in read_latest(spark, f"{tmp_out}/out-{run}/quarantine").collect()] == [4]
