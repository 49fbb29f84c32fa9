"""Approximate nearest neighbours over robust-pruned directed graphs, one for each shard.

Equal vectors are one node. Building a shard searches the graph made so far for each node's
neighbours, keeps those that no closer kept neighbour already covers (with a slack that leaves
some long edges in), and adds the edges back. A query runs a beam search in every shard; the
neighbours found are scored exactly, on the original vectors, and the best of all shards win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlab.llm import common
from clusterlab.session import reliable_checkpoint

DEGREE = 24
BEAM = 48  # while building
SEARCH_BEAM = 160
SLACK = 1.3
SHARD_ROWS = 16384
QUERY_BLOCK = 16384
_AT_ONCE = 512
_EXPANDED = 4


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, with their distances.

    Points and queries are unit vectors. Missing edges and results are -1.
    """
    n, rows = len(points), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # where missing edges point
    seen[:, starts] = True
    ids = np.tile(starts, (len(queries), 1))
    apart = 1 - queries @ points[starts].T
    done = np.zeros(ids.shape, bool)
    while True:
        order = np.argsort(apart, axis=1, kind="stable")[:, :beam]
        ids, apart, done = ids[rows, order], apart[rows, order], done[rows, order]
        open_ = np.where(done | ~np.isfinite(apart), np.inf, apart)
        take = np.argsort(open_, axis=1, kind="stable")[:, :_EXPANDED]
        useful = np.isfinite(open_[rows, take])
        if not useful.any():
            return np.where(np.isfinite(apart), ids, -1), apart
        done[rows, take] |= useful
        near = np.where(useful[:, :, None], edges[ids[rows, take]], n).reshape(len(queries), -1)
        near[near < 0] = n
        near.sort(axis=1)
        fresh = ~seen[rows, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, near] = True
        q, c = np.nonzero(fresh)
        found = np.full(near.shape, np.inf, np.float32)
        found[q, c] = 1 - np.einsum("ij,ij->i", queries[q], points[near[q, c]])
        ids = np.concatenate([ids, np.where(fresh, near, 0)], axis=1)
        apart = np.concatenate([apart, found], axis=1)
        done = np.concatenate([done, np.zeros(near.shape, bool)], axis=1)


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, slack: float, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node among its candidates (-1 for none).

    Going by distance, a candidate is dropped if a kept one is ``slack`` times closer to it than
    the node is.
    """
    rows = np.arange(len(nodes))[:, None]
    vectors = points[candidates]
    apart = 1 - np.einsum("ijk,ik->ij", vectors, points[nodes])
    apart[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(apart, axis=1, kind="stable")
    candidates, apart, vectors = candidates[rows, order], apart[rows, order], vectors[rows, order]
    between = 1 - vectors @ vectors.transpose(0, 2, 1)
    alive = np.isfinite(apart)
    alive[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    kept = np.full((len(nodes), degree), -1)
    count = np.zeros(len(nodes), int)
    for j in range(candidates.shape[1]):
        chosen = np.flatnonzero(alive[:, j] & (count < degree))
        kept[chosen, count[chosen]] = candidates[chosen, j]
        count[chosen] += 1
        alive[chosen] &= slack * between[chosen, j] > apart[chosen]
    return kept


def back_edges(nodes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The edges of ``nodes`` turned round: nodes they lead to, and who leads there (-1 for none).

    As many as a node may have come at once; nodes with more of them appear again, until all came.
    """
    degree = edges.shape[1]
    source, target = np.repeat(nodes, degree), edges.ravel()
    source, target = source[target >= 0], target[target >= 0]
    by_target = np.argsort(target, kind="stable")
    source = source[by_target]
    ends, first, counts = np.unique(target[by_target], return_index=True, return_counts=True)
    for done in range(0, counts.max(initial=0), degree):
        more = counts > done
        at = first[more, None] + done + np.arange(degree)
        inside = at < (first + counts)[more, None]
        yield ends[more], np.where(inside, source[np.where(inside, at, 0)], -1)


def build(points: np.ndarray, degree: int = DEGREE, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the graph and the nodes at which searches start."""
    n, rng = len(points), np.random.default_rng(seed)
    starts = np.unique(np.linspace(0, n - 1, min(n, 32)).astype(int))
    edges = np.full((n, degree), -1)
    if n > 1:
        edges[:, :min(degree // 2, n - 1)] = rng.integers(0, n, (n, min(degree // 2, n - 1)))
    for slack in (1.0, SLACK):
        order = rng.permutation(n)
        for at in range(0, n, _AT_ONCE):
            nodes = order[at:at + _AT_ONCE]
            found, _ = beam_search(points, edges, starts, points[nodes])
            edges[nodes] = prune(points, nodes, np.concatenate([found, edges[nodes]], axis=1), slack, degree)
            # Each new edge also leads back; a node that gets many keeps a diverse set.
            for ends, back in back_edges(nodes, edges[nodes]):
                edges[ends] = prune(points, ends, np.concatenate([edges[ends], back], axis=1), slack, degree)
    return edges, starts


def usable(vector: str):
    """Vectors with a direction: no null or non-finite component, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def index(df: DataFrame, vector: str, row_id: str, copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard: its distinct vectors, their smallest ``copies`` ids, and the graph.

    Vectors of another length get shards of their own.
    """
    rows = df.where(usable(vector) & F.col(row_id).isNotNull()).select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    smallest = rows.withColumn("_n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("_n") <= copies)
    distinct = reliable_checkpoint(smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-distinct.count() // shard_rows))
    placed = distinct.select(F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")

    def make(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(np.float64)
        ids = np.full((len(vectors), copies), -1, np.int64)
        for i, found in enumerate(group["ids"].to_pylist()):
            ids[i, :len(found)] = found
        by_id = np.argsort(ids[:, 0], kind="stable")
        vectors, ids = vectors[by_id], ids[by_id]
        edges, starts = build((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32))
        return pa.table({"width": pa.array([width], pa.int32()), "shard": group["shard"][:1], "vectors": pa.array([vectors.tobytes()], pa.binary()),
                         "ids": pa.array([ids.tobytes()], pa.binary()), "edges": pa.array([edges.astype(np.int32).tobytes()], pa.binary()),
                         "starts": pa.array([starts.astype(np.int32).tobytes()], pa.binary())})

    return placed.groupBy("width", "shard").applyInArrow(
        make, "width int, shard int, vectors binary, ids binary, edges binary, starts binary")


def search(shards: DataFrame, queries: DataFrame, vector: str, row_id: str, k: int, copies: int) -> DataFrame:
    """The ``k`` nearest rows found for each query, never the query's own row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id. Queries without a usable vector find nothing.
    """
    shards = reliable_checkpoint(shards)
    asked = queries.where(usable(vector) & F.col(row_id).isNotNull()).select(F.col(row_id).cast("long").alias("query_id"), F.col(vector).alias("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("width", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    sent = asked.join(F.broadcast(shards.select("width", "shard")), "width")  # one small row for each shard
    held = shards.toDF(*shards.columns).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["width", "shard", "block"]

    def run(wanted: pa.Table, graph: pa.Table) -> pa.Table:
        out = []
        if len(wanted) and len(graph):
            width = graph["width"][0].as_py()

            def read(name: str, kind: type, columns: int) -> np.ndarray:
                return np.frombuffer(graph[name][0].as_py(), kind).reshape(-1, columns)

            vectors, ids, edges = read("vectors", np.float64, width), read("ids", np.int64, copies), read("edges", np.int32, DEGREE)
            starts = read("starts", np.int32, 1).ravel()
            lengths = np.linalg.norm(vectors, axis=1)
            points = (vectors / lengths[:, None]).astype(np.float32)
            asked_for = wanted["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(np.float64)
            own = wanted["query_id"].to_numpy()
            for at in range(0, len(own), _AT_ONCE):
                part, mine = asked_for[at:at + _AT_ONCE], own[at:at + _AT_ONCE]
                size = np.linalg.norm(part, axis=1)
                near, _ = beam_search(points, edges, starts, (part / size[:, None]).astype(np.float32), SEARCH_BEAM)
                score = np.einsum("ijk,ik->ij", vectors[near], part) / (lengths[near] * size[:, None])
                found = np.where(near[:, :, None] >= 0, ids[near], -1).reshape(len(mine), -1)
                score = np.repeat(score, copies, axis=1)
                score[(found < 0) | (found == mine[:, None])] = -np.inf
                best = np.lexsort((found, -score), axis=1)[:, :k]
                rows = np.arange(len(mine))[:, None]
                found, score = found[rows, best], score[rows, best]
                fine = np.isfinite(score)
                out.append((np.repeat(mine, fine.sum(axis=1)), found[fine], np.clip(score[fine], -1, 1)))
        query, vec, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})

    found = sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = common.table(spark, data_dir, "embeddings")
    shards = index(rows, "embedding", "vec_id", copies=6)  # five besides the query itself
    return search(shards, rows.where(F.col("vec_id") % 50 == 0), "embedding", "vec_id", k=5, copies=6)
