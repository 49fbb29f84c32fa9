"""Weights, scores and draws against a plain count of every word run."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from clusterlab.llm import resampling

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[list[int], int]:
    small = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    words = WORDS.findall(small)
    return [zlib.crc32(b" ".join(words[i:i + n])) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_rows(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    """(id, features, weight, score, rank) of each (id, text), by the definition."""
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(features(text)[0])
    for text in target:
        t.update(features(text)[0])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10000)]
    scored, eligible = [], []
    for row_id, text in rows:
        found, words = features(text)
        weight = sum(gain[b] for b in found)
        u = (int(sha256(f"42:{row_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        scored.append((row_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
        if words >= 20:
            eligible.append((-scored[-1][3], row_id))
    drawn = {row_id: rank for rank, (_, row_id) in enumerate(sorted(eligible)[:5 * len(eligible) // 100], 1)}
    return [(*row, drawn.get(row[0])) for row in scored]


def test_draw_matches_the_definition(spark, rows, tmp_path):
    rng = random.Random(8)
    odd = ["".join(rng.choice(["a", "B", "é", "漢", " ", "  ", "\n", "7", "Zed", "word", "x" * 300, "[", "`", "\x7f", "@"])
                   for _ in range(rng.randrange(90))) for _ in range(300)]
    texts = list(enumerate([*odd, *(r[1] for r in rows)]))
    target = [*odd[:20], None, "", "word word word"]
    columns = "doc_id long, text string, score string, rank string"  # the last two clash with what is added
    spark.createDataFrame([(*r, "x", None) for r in texts], columns).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = resampling.benchmark_like_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = sorted(map(tuple, found.collect()))
    assert got == sorted(plain_rows(texts, target))
    assert any(r[4] for r in got)


def test_repeated_and_missing_ids_and_empty_tables(spark, docs, no_docs):
    everything = resampling.resample(docs, "text", "doc_id", docs, "text", percent=100, least_words=1).collect()
    assert len(everything) == docs.count()
    ranks = sorted(r["rank"] for r in everything if r["rank"] is not None)
    assert ranks == list(range(1, len(ranks) + 1))
    assert resampling.resample(docs, "text", "doc_id", no_docs, "text").count() == docs.count()
    assert resampling.resample(no_docs, "text", "doc_id", docs, "text").count() == 0
