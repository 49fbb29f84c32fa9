"""K-means reports against plain loops over the same tracks."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from clusterlab.plans import kmeans_jobs as KJ
from tests.conftest import data_root

SEED, ROUNDS = 20170418, 11


@pytest.fixture(scope="module")
def songs():
    return pd.read_parquet(os.path.join(data_root(), "sf0.001", "song_info.parquet")).drop_duplicates("track_id").set_index("track_id")


def draw(salt: str, key: str) -> float:
    return int(hashlib.md5(f"{SEED}:{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def nearest(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Places of the nearest centres; of equally near ones the last."""
    away = np.abs(values[:, None] - centres[None, :])
    return len(centres) - 1 - np.argmin(away[:, ::-1], axis=1)


def rounds_1d(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    for _ in range(ROUNDS):
        label = nearest(values, centres)
        centres = np.array([values[label == i].mean() if (label == i).any() else -1.0 for i in range(len(centres))])
    return centres


def test_elbow(spark, small_dir, songs):
    values = np.sort(songs.loudness[songs.loudness < 0].to_numpy())
    found = {r["k"]: (r["cost"], r["empty"]) for r in KJ.kmeans_elbow_loudness(spark, small_dir).collect()}
    assert sorted(found) == [2, 3, 4, 5, 6]
    for k, (cost, empty) in found.items():
        centres = rounds_1d(values, np.array([values[math.ceil((2 * i - 1) * len(values) / (2 * k)) - 1] for i in range(1, k + 1)]))
        label = nearest(values, centres)
        assert cost == pytest.approx(((values - centres[label]) ** 2).sum()) and empty == k - len(set(label))


def test_band_profile(spark, small_dir, songs):
    tracks = songs[songs.loudness < 0]
    seeds = pd.read_parquet(os.path.join(small_dir, "cluster_seeds.parquet")).query("feature == 'loudness'").sort_values("cluster_id")
    values = tracks.loudness.to_numpy()
    label = nearest(values, rounds_1d(values, seeds.x.to_numpy()))
    found = {r["cluster_id"]: r for r in KJ.loudness_band_profile(spark, small_dir).collect()}
    assert set(found) == {int(seeds.cluster_id.iloc[i]) for i in set(label)}
    for i in set(label):
        band, row = tracks[label == i], found[int(seeds.cluster_id.iloc[i])]
        assert row["tracks"] == len(band)
        assert row["mean_tempo"] == pytest.approx(band.tempo[band.tempo > 0].mean())
        assert row["mean_duration"] == pytest.approx(band.duration[band.duration > 0].mean())
        assert row["mean_song_hotness"] == pytest.approx(band.song_hotness.mean())


def test_sampled_start(spark, small_dir, songs):
    points = songs[["artist_hotness", "song_hotness"]].dropna()
    drawn = sorted(points.index, key=lambda track: (draw("centroids", track), track))[:3]
    xy, centres = points.to_numpy(), dict(enumerate(points.loc[drawn].to_numpy()))

    def labels():
        ids = np.array(sorted(centres))
        return ids[np.argmin([np.hypot(*(xy - centres[i]).T) for i in ids], axis=0)]

    for _ in range(ROUNDS):
        label = labels()
        centres = {i: xy[label == i].mean(axis=0) for i in set(label)}
    found = {r["track_id"]: r["cluster_id"] for r in KJ.kmeans_sample_start(spark, small_dir).collect()}
    assert found == dict(zip(points.index, map(int, labels())))


def test_threshold_start_of_loudness(spark, small_dir, songs):
    loud = songs.loudness[songs.loudness < 0]
    first = np.array([draw("u1", f"loudness:{t}") - math.floor(draw("i1", f"loudness:{t}") * 10) for t in loud.index])
    second = np.array([draw("u2", f"loudness:{t}") - math.floor(draw("i2", f"loudness:{t}") * 20) for t in loud.index])
    values = loud.to_numpy()
    label = np.where(values > first, 0, np.where(values > second, 1, 2))
    centres = rounds_1d(values, np.array([values[label == i].mean() if (label == i).any() else -1.0 for i in range(3)]))
    found = {r["cluster_id"]: r["centroid"] for r in KJ.kmeans_threshold_start(spark, small_dir).where("feature = 'loudness'").collect()}
    assert found == {i + 1: pytest.approx(c) for i, c in enumerate(centres)}
