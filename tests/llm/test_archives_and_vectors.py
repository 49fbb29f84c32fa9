"""Archives read back as written, and neighbours found by brute force."""

from __future__ import annotations

import io

import numpy as np
import pytest
import zstandard

from clusterlab.llm import vector_graph, warc


def test_archives_round_trip(spark):
    html = [f"<p>page {i % 40} {'x' * (i % 7)}</p>" for i in range(300)] + [None, ""]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n" if i % 9 else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    first: dict[str, int] = {}
    for i, h in enumerate(html):
        earliest = first.setdefault(h or "", i)
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(h or ""), warc.payload_digest((h or "").encode()))
        assert (row["record_type"], row["refers_to"]) == (("response", None) if earliest == i else ("revisit", earliest))
        assert row["payload"] is None if earliest != i else bytes(row["payload"]) == (h or "").encode()
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_broken_archives_are_refused():
    record = warc.record(1, "http://a.example/", b"body", None)
    frame = zstandard.compress(record)
    assert next(warc.read_records(io.BytesIO(frame)))["payload"] == b"body"
    for broken in (frame[:-4], zstandard.compress(record[:-1]), zstandard.compress(record.replace(b"body", b"eddy")), warc.dictionary_frame(b"abc")[:-1]):
        with pytest.raises(warc.ArchiveError):  # deliberately damaged
            list(warc.read_records(io.BytesIO(broken)))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:900] = vectors[100]  # a large group of copies
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (None, vectors[0].tolist())]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    found = vector_graph.search(vector_graph.index(rows, "embedding", "vec_id", 6, shard_rows=1000), rows.where("vec_id % 50 = 0"), "embedding", "vec_id", 5, 6).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = []
    for i in range(0, 3000, 50):
        score = np.round(unit @ unit[i], 12)
        score[i] = -2
        want = np.lexsort((np.arange(3000), -score))[:5].tolist()
        mine = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == i), key=lambda r: r["rank"])]
        assert len(mine) == 5
        hits.append(len(set(want) & set(mine)) / 5)
    assert np.mean(hits) >= 0.9


def test_every_edge_leads_back():
    nodes = np.arange(1, 60)
    edges = np.stack([np.zeros(59, int), nodes % 7, np.full(59, -1)], axis=1)  # all lead to node 0
    found = [(int(end), int(source)) for ends, back in vector_graph.back_edges(nodes, edges) for end, row in zip(ends, back) for source in row if source >= 0]
    assert sorted(found) == sorted((int(end), int(node)) for node, row in zip(nodes, edges) for end in row if end >= 0)
