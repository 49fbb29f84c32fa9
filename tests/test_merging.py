"""Merging by the strongest links equals taking the links one by one."""

from __future__ import annotations

import os
import random

import pytest

from clusterlab.operators.merging import merging_links
from clusterlab.plans import artist_links, artists
from tests.conftest import data_root

SHAPE = "a string, b string, weight int"


def one_by_one(links: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    group = {end: {end} for a, b, _ in links for end in (a, b)}
    merged = []
    for a, b, weight in sorted(links, key=lambda link: (-link[2], link[0], link[1])):
        if group[a] is not group[b]:
            merged.append((a, b, weight))
            group[a] |= group[b]
            for end in group[b]:
                group[end] = group[a]
    return sorted(merged)


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_artists_merge_as_one_by_one(spark, folder):
    path = os.path.join(data_root(), folder)
    weights = {}
    for src, dst, weight in artists.graph_edges(spark, path).collect():
        if src != dst and weight >= 1:
            weights[min(src, dst), max(src, dst)] = weight
    want = one_by_one([(a, b, w) for (a, b), w in weights.items()])
    assert want and found(artist_links.agglomerate_artists(spark, path)) == want


def test_ties_chains_and_separate_groups(spark):
    draw = random.Random(3)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}", 5) for i in range(60)]  # all equal: one long chain of choices
    star = [("a", f"s{i:02d}", 1 + i % 3) for i in range(40)]
    web = {(f"w{x:02d}", f"w{y:02d}"): draw.randint(1, 3) for x in range(15) for y in range(x + 1, 15) if draw.random() < 0.4}
    links = chain + star + [(a, b, w) for (a, b), w in web.items()]
    assert found(merging_links(spark.createDataFrame(links, SHAPE))) == one_by_one(links)


def test_no_links_merge_nothing(spark):
    assert found(merging_links(spark.createDataFrame([], SHAPE))) == []
    assert found(merging_links(spark.createDataFrame([("a", "a", 3)], SHAPE))) == []
