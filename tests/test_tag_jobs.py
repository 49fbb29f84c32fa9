"""Tag, directory and training jobs on empty tables, and what the directory replaces."""

from __future__ import annotations

import json
import os

import pytest

from clusterlab.plans import artist_links, artist_tags, hotness_jobs
from clusterlab.sources.tables import SCHEMAS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [artist_tags.artist_directory, artist_tags.tag_sound_profile, artist_tags.common_tag_sets,
                                 artist_links.agglomerate_artists, hotness_jobs.hotness_training_set, hotness_jobs.weekly_cluster_moves])
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_directory_is_published_as_json_lines(spark, tmp_path):
    out = tmp_path / "site"
    for version in (1, 2):
        rows = artist_tags.artist_directory(spark, os.path.join(data_root(), "odd"), str(out)).collect()
        lines = [line for part in (out / f"version={version}").glob("*.json") for line in part.read_text().splitlines()]
        assert sorted(json.loads(line)["artist_id"] for line in lines) == sorted(r["artist_id"] for r in rows)
