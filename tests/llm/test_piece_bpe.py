"""SentencePiece ids and texts against the library, through the table of distinct words."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from clusterlab.llm import piece_bpe

SIGNS = ["'", "s", "re", " ", "  ", "\n", ",", "é", "1", "漢", "　", "\x1c", "S", "́", "😀", "▁", "<s>", "<unk>", "the", "\x00", "<0x41>", "hello"]


@pytest.fixture(scope="module")
def encoder():
    return piece_bpe.PieceBpe(piece_bpe.read_model())


def test_ids_and_decoded_texts_match_the_library(encoder):
    rng = random.Random(4)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(30))) for _ in range(3000)] + [" " * n for n in range(40)]
    ids, sizes = encoder.encode([t.encode() for t in texts])
    want = encoder.library.encode(texts, add_bos=True, add_eos=True)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want
    assert [t.decode() for t in encoder.decode(ids, sizes)] == encoder.library.decode(want)


def test_ids_that_no_text_has_are_decoded_as_the_library_does(encoder):
    rng = random.Random(5)
    runs = [[rng.choice([0, 3, 68, 130, 230, 198, 172, 259, 28705, 264, rng.randrange(3, 32000)]) for _ in range(rng.randrange(7))]
            for _ in range(3000)]
    got = encoder.decode(np.array([i for run in runs for i in run], np.uint32), np.array([len(run) for run in runs]))
    assert [t.decode() for t in got] == encoder.library.decode(runs)


def test_a_forgetful_table_gives_the_same_ids(encoder):
    texts = [f"word{i} word{i % 7}".encode() for i in range(400)]
    short = piece_bpe.PieceBpe(piece_bpe.read_model(), remembered=10)
    for at in range(0, 400, 50):
        assert short.encode(texts[at:at + 50])[0].tolist() == encoder.encode(texts[at:at + 50])[0].tolist()


def test_rows_keep_their_columns_and_decode_again(spark, docs, no_docs, encoder):
    model = piece_bpe.read_model()
    encoded = piece_bpe.encode_texts(docs.withColumnRenamed("lang", "ids"), "text", model)
    assert sorted(encoded.columns) == ["doc_id", "ids", "n_chars", "source", "text"]
    found = piece_bpe.decode_ids(encoded, "ids", model).collect()
    assert len(found) == docs.count()
    for row in found:
        assert row["ids"] == encoder.library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert row["decoded"] == (row["text"] or "")
    assert piece_bpe.encode_texts(no_docs, "text", model).count() == piece_bpe.round_trips(no_docs, "text", model).count() == 0


def test_document_digests(spark, docs, encoder, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, piece_bpe.document_pieces(spark, str(tmp_path)).collect()), key=str)
    want = []
    for row in docs.collect():
        ids = encoder.library.encode(row["text"] or "", add_bos=True, add_eos=True)
        want.append((row["doc_id"], len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     sha256(encoder.library.decode(ids).encode()).hexdigest()))
    assert found == sorted(want, key=str)
