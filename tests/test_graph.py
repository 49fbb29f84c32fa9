"""Graph jobs against plain Python searches over the same edges.

The edges, seeds and vertices come from the SQL statements of the graph jobs (already
checked on their own), so each search here is compared with a breadth-first search or
union-find written directly over collected rows.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pytest

from clusterlab.operators import graph as G
from clusterlab.plans import artists as AR
from clusterlab.plans.graph_updates import deliver_tags, save_tagged_graph
from clusterlab.sources.versions import read_latest, write_next
from tests.conftest import data_root, duck_for


def _graph(folder):
    path = os.path.join(data_root(), folder)
    con = duck_for(path)
    edges = con.sql(AR.COMMONALITY_GRAPH_SQL).fetchall()
    seeds = [r[1] for r in con.sql(AR.TRENDSETTERS_SQL).fetchall()]
    verts = [r[0] for r in con.sql(AR.ARTIST_VERTICES_SQL).fetchall()]
    return path, con, edges, seeds, verts


def nearest_centres(edges, centres):
    """Multi-source search backwards along src -> dst; lowest centre id at the least hops."""
    into = defaultdict(set)
    for src, dst, _ in edges:
        into[dst].add(src)
    best = {}
    for c in centres:
        seen = {c: 0}
        queue = deque([c])
        while queue:
            v = queue.popleft()
            for u in into[v]:
                if u not in seen:
                    seen[u] = seen[v] + 1
                    queue.append(u)
        for v, h in seen.items():
            if v not in best or (h, c) < best[v]:
                best[v] = (h, c)
    return best


def medoids(edges, best):
    score = defaultdict(int)
    for src, dst, w in edges:
        if src != dst and src in best and dst in best and best[src][1] == best[dst][1]:
            score[src] += w
            score[dst] += w
    members = defaultdict(list)
    for v, (_, c) in best.items():
        members[c].append(v)
    out = {}
    for c, vs in members.items():
        top = min(vs, key=lambda v: (-score[v], v))
        out[c] = (top, score[top], len(vs))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_seed_hops_matches_search(spark, folder):
    path, _, edges, seeds, verts = _graph(folder)
    best = nearest_centres(edges, seeds)
    got = {r["artist_id"]: (r["hops"], r["center_id"]) for r in AR.nearest_seed_hops(spark, path).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert got[v] == best.get(v, (None, None)), v


def test_cluster_medoids_match(spark):
    path, _, edges, seeds, verts = _graph("sf0.01")
    best = {v: hc for v, hc in nearest_centres(edges, seeds).items() if v in set(verts)}
    want = medoids(edges, best)
    got = {r["center_id"]: (r["new_center_id"], r["score"], r["members"]) for r in AR.cluster_medoids(spark, path).collect()}
    assert got == want


def test_graph_clusters_match_repeated_updates(spark):
    path, _, edges, seeds, verts = _graph("sf0.01")
    vset = set(verts)
    centres, rounds = sorted(seeds), 0
    while rounds < AR.MAX_UPDATES:
        best = {v: hc for v, hc in nearest_centres(edges, centres).items() if v in vset}
        moved = sorted(t for t, _, _ in medoids(edges, best).values())
        rounds += 1
        if moved == centres:
            break
        centres = moved
    best = {v: hc for v, hc in nearest_centres(edges, centres).items() if v in vset}
    rows = AR.artist_graph_clusters(spark, path).collect()
    assert {r["rounds"] for r in rows} == {rounds}
    assert {r["artist_id"]: (r["hops"], r["center_id"]) for r in rows} == {v: best.get(v, (None, None)) for v in verts}


def test_cluster_stability_matches_repeated_updates(spark):
    path, _, edges, seeds, verts = _graph("sf0.01")
    vset = set(verts)
    centres, prev, want = sorted(seeds), None, []
    for rnd in range(1, AR.MAX_UPDATES + 1):
        best = {v: hc for v, hc in nearest_centres(edges, centres).items() if v in vset}
        cur = {v: best.get(v, (None, None))[1] for v in verts}
        moved = sorted(t for t, _, _ in medoids(edges, best).values())
        changed = None if prev is None else sum(cur[v] != prev[v] for v in verts)
        unreached = sum(c is None for c in cur.values())
        want.append((rnd, len(centres), len(set(moved) - set(centres)), changed, unreached))
        prev = cur
        if moved == centres:
            break
        centres = moved
    got = [tuple(r) for r in AR.artist_cluster_stability(spark, path).orderBy("round").collect()]
    assert got == want


def test_reach_within_hops_matches_search(spark):
    path, _, edges, seeds, _ = _graph("sf0.01")
    into = defaultdict(set)
    for src, dst, _ in edges:
        into[dst].add(src)
    want = {}
    for c in seeds:
        seen, frontier = {c}, {c}
        for _ in range(3):
            frontier = {u for v in frontier for u in into[v]} - seen
            seen |= frontier
        want[c] = len(seen) - 1
    got = {r["artist_id"]: r["reached"] for r in AR.artist_reach_within_hops(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    path = os.path.join(data_root(), folder)
    pairs = duck_for(path).sql(AR.CLEAN_SIMILAR_ARTISTS_SQL).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(vs), len(vs)) for vs in groups.values() for v in vs}
    got = {r["artist_id"]: (r["component_id"], r["component_size"])
           for r in AR.similarity_components(spark, path).collect()}
    assert got == want


def test_components_on_a_long_chain_and_a_cycle(spark):
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    cycle = [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("solo", "solo")]
    links = spark.createDataFrame(chain + cycle, "a string, b string")
    got = {r["artist_id"]: r["component_id"] for r in G.connected_components(links).collect()}
    assert all(got[f"v{i:03d}"] == "v000" for i in range(61))
    assert got["c1"] == got["c2"] == got["c3"] == "c1"
    assert got["solo"] == "solo"


def test_hops_prefer_fewer_hops_then_lower_centre(spark):
    # b -> a -> X and b -> Y: b is one hop from Y, two from X.
    edges = spark.createDataFrame([("a", "X", 1), ("b", "a", 1), ("b", "Y", 1), ("c", "X", 1), ("c", "Y", 1)],
                                  "src string, dst string, commonality int")
    centres = spark.createDataFrame([("X",), ("Y",)], "artist_id string")
    got = {r["artist_id"]: (r["center_id"], r["hops"]) for r in G.nearest_centre_hops(edges, centres).collect()}
    assert got == {"X": ("X", 0), "Y": ("Y", 0), "a": ("X", 1), "b": ("Y", 1), "c": ("X", 1)}


def test_clustering_goes_on_after_the_last_completed_round(spark, tmp_out):
    links = [(f"v{i:02d}", f"v{(i * 7 + j) % 24:02d}", i * j % 5) for i in range(24) for j in (1, 2, 3)]
    edges = spark.createDataFrame(links, "src string, dst string, commonality int")
    vertices = edges.select(edges.src.alias("artist_id")).distinct()
    AR.graph_clusters(spark, edges, vertices, ["v00", "v01", "v02"], max_updates=1, rounds_dir=tmp_out)
    assert read_latest(spark, tmp_out).first()["round"] == 1
    # An unknown seed would change the result if the saved centres weren't used.
    resumed = AR.graph_clusters(spark, edges, vertices, ["nobody"], max_updates=2, rounds_dir=tmp_out)
    at_once = AR.graph_clusters(spark, edges, vertices, ["v00", "v01", "v02"], max_updates=2)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, at_once.collect()))


def test_graph_jobs_read_the_saved_edges(spark, sf_dir, tmp_out):
    write_next(spark.createDataFrame([("a", "b", 3), ("a", "c", 5)], "src string, dst string, commonality int"), tmp_out)
    assert [tuple(r) for r in AR.strongest_edge(spark, sf_dir, graph_dir=tmp_out).collect()] == [("a", "c", 5)]


def test_delivered_tags_update_the_saved_graph(spark, tmp_out):
    pairs = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "c"), ("a", "b"), ("d", "a")], "artist_id string, similar_id string")
    first = [("a", "rock"), ("b", "rock"), ("b", "pop"), ("c", "jazz")]
    later = [("a", "pop"), ("a", "rock"), ("d", "soul"), ("a", "pop")]

    def tags(rows):
        return spark.createDataFrame(rows, "artist_id string, term string")

    save_tagged_graph(tags(first), pairs, tmp_out)
    changed = deliver_tags(spark, tags(later), pairs, tmp_out)
    assert {tuple(r) for r in changed.collect()} == {("b", "a", 1, 2), ("a", "d", None, 0)}
    rebuilt = save_tagged_graph(tags(first + later), pairs, f"{tmp_out}/rebuilt")
    assert {tuple(r) for r in read_latest(spark, f"{tmp_out}/graph").collect()} == {tuple(r) for r in rebuilt.collect()}
    assert deliver_tags(spark, tags(later), pairs, tmp_out).count() == 0
