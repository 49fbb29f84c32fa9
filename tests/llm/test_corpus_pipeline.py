"""The stages of the corpus pipeline, run one after another over invented documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from tests.llm.conftest import SCHEMA, sentence


def test_stages_keep_clean_documents_and_one_of_each_copy(spark):
    rng = random.Random(8)
    passage = sentence(rng, 60)
    texts = [sentence(rng, 150) for _ in range(40)]
    near = texts[0].rsplit(" ", 1)[0] + " end"
    rows = [(i, t, "xx", "s", len(t)) for i, t in enumerate([*texts, texts[1], near, f"{sentence(rng, 150)} {passage}", f"{passage} {sentence(rng, 150)}"])]
    rows += [(90, None, None, None, None), (91, "12 !", None, None, 4)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = docs
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").checkpoint()
        assert kept.columns == docs.columns
        found[name] = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(found["language"]) == set(range(44))
    assert set(found["near_duplicates"]) == set(range(44)) - {40, 41}
    assert found["repeats"][42].endswith(passage) and passage not in found["repeats"][43]
    assert all(found["repeats"][i] == texts[i] for i in range(40))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == set(found["repeats"])


def test_columns_named_like_results_keep_their_values(spark):
    rng = random.Random(9)
    text = sentence(rng, 80)
    names = ("score", "simhash", "lang_pred", "rejected", "kept", "spans", "root", "component_id")
    rows = [(i, t, "xx", "s", len(t), *(f"{n}{i}" for n in names)) for i, t in enumerate([text, text, f"{sentence(rng, 80)} {text}"])]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert all(r[n] == f"{n}{r['doc_id']}" for r in found.collect() for n in names)
