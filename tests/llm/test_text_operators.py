"""Corpus operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clusterlab.llm import byte_bpe, chat, common, fingerprints, language_id, packing, repeats, sharding, simhash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "t", "re", "ve", "LL", "m", "d", " ", "  ", "\n", ",", ".", "é", "1", "!", "漢", "　", "\x1c", "S", "́", "İ", "😀",
         "<|endoftext|>", "<|EndOfText|>"]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(common.tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(40))) for _ in range(4000)]


def test_byte_bpe_matches_the_library_and_decodes(odd_texts):
    ranks = byte_bpe.read_ranks(common.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.ByteBpe(ranks)
    for text, by_piece in zip(odd_texts, encoder.encode(odd_texts), strict=True):
        ids = [i for piece in by_piece for i in piece]
        assert ids == library.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_encoded_rows_keep_ids_and_piece_ends(spark, docs, no_docs):
    ranks = byte_bpe.read_ranks(common.tokenizer_file("byte_bpe_50k.tiktoken"))
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.withColumn("copy", F.col("text")), "text", ranks), "ids", ranks).collect()
    assert len(found) == docs.count()
    for row in found:
        assert bytes(row["decoded"]).decode() == (row["copy"] or "")
        assert (row["piece_ends"] or [0])[-1] == len(row["ids"])
    assert byte_bpe.encode_texts(no_docs, "text", ranks).count() == 0


def test_word_tokens_match_the_whole_text(odd_texts):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, sizes = packing.WordTokens(packing.read_tokenizer()).encode([t.encode() for t in odd_texts])
    for text, found in zip(odd_texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert found.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, no_docs):
    pieces = packing.token_pieces(docs, "text", "doc_id", packing.read_tokenizer(), length=64)
    placed = packing.pack(pieces, ["doc_id", "start"], length=64).collect()
    assert len(placed) == pieces.count()
    assert sum(r["length"] for r in placed) == sum(r["doc_tokens"] for r in placed if r["start"] == 0)
    filled = defaultdict(list)
    for r in placed:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(packing.token_pieces(no_docs, "text", "doc_id", packing.read_tokenizer()), ["doc_id"]).count() == 0


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(1)
    for _ in range(300):
        symbols = rng.integers(1, 4, rng.integers(0, 60))
        assert repeats.suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_suffix_array_refuses_more_than_its_sort_keys_hold():
    for symbols in (np.ones(3_200_000, np.int64), np.array([1, 1 << 21])):
        with pytest.raises(ValueError, match="too many"):
            repeats.suffix_array(symbols)


def kept_by_scan(order: list[tuple[float, bytes]]) -> list[tuple[float, bytes]]:
    """What each text keeps, found by looking at every run of every text."""
    first: dict[bytes, float] = {}
    for doc_id, body in order:
        for i in range(len(body) - repeats.LENGTH + 1):
            run = body[i:i + repeats.LENGTH]
            first[run] = min(first.get(run, doc_id), doc_id)
    want = []
    for doc_id, body in order:
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - repeats.LENGTH + 1):
            if first[body[i:i + repeats.LENGTH]] < doc_id:
                gone[i:i + repeats.LENGTH] = True
        want.append((doc_id, np.frombuffer(body, np.uint8)[~gone].tobytes()))
    return want


def test_repeats_of_a_passage_with_very_many_neighbours(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = letters(50)
    rows = [(i, letters(20) + passage + letters(20)) for i in range(60_000)]
    rows += [(60_000 + i, letters(9) + "ab " * (40_000 + i) + letters(9)) for i in range(3)]  # one long window each
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "text", "doc_id").select("doc_id", "kept").collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in found) == kept_by_scan([(i, t.encode()) for i, t in rows])


def test_repeats_match_a_scan_of_all_runs(docs, rows, no_docs):
    order = [(float("inf") if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    want = kept_by_scan(order)
    found = repeats.find_repeats(docs, "text", "doc_id").collect()
    assert sorted((float("inf") if r["doc_id"] is None else r["doc_id"], bytes(r["kept"])) for r in found) == sorted(want)
    assert Counter(r["text"] for r in found) == Counter(r[1] for r in rows)  # the text itself stays, null too
    assert repeats.find_repeats(no_docs, "text", "doc_id").count() == 0


def test_trie_join_connects_the_same_fingerprints_as_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = list(base)
    for _ in range(400):  # near copies of near copies
        code = codes[rng.integers(len(codes))]
        for bit in rng.integers(0, 64, rng.integers(1, 8)):
            code ^= np.uint64(1 << int(bit))
        codes.append(code)
    codes = np.unique(np.array(codes, np.uint64))
    labels = np.arange(len(codes))
    while True:
        least = np.array([labels[np.bitwise_count(codes ^ c) <= simhash.MOST_BITS].min() for c in codes])
        if (least == labels).all():
            break
        labels = least
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "simhash long")
    root = {r["node"]: r["root"] for r in simhash.components(simhash.links(frame)).collect()}
    found = [root.get(int(c), int(c)) for c in codes.view(np.int64)]
    assert len(set(zip(labels.tolist(), found, strict=True))) == len(set(labels.tolist())) == len(set(found))


def test_near_duplicates_of_odd_rows(docs, no_docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, "text", "doc_id").collect()}
    assert found[70]["component_id"] == found[69]["component_id"] == 68
    assert found[73]["simhash"] == found[74]["simhash"] == 0 and found[74]["component_id"] == 73
    assert simhash.near_duplicates(no_docs, "text", "doc_id").count() == 0


def test_shards_are_even_and_slots_gapless(docs, no_docs):
    placed = sharding.shard_by_bytes(docs, "text", "doc_id", shards=3).collect()
    assert len(placed) == docs.count()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(no_docs, "text", "doc_id").count() == 0


def test_splitters_cut_a_group_only_when_it_is_too_heavy(spark):
    keys = (
        spark.range(4000).withColumn("text", F.when(F.col("id") < 2000, "same").otherwise(F.col("id").cast("string")))
        .select(sharding.sort_key("text", "id").alias("key"), F.lit(1).cast("long").alias("size")))
    cuts = sharding.find_splitters(keys, 8)
    counts = [keys.where(F.col("key") < c).count() for c in cuts]
    assert np.abs(np.diff([0, *counts, 4000]) - 500).max() <= 12


def test_fingerprints_tell_equal_near_and_other_texts_apart(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    one, other = " ".join(words[:1000]), " ".join(words[1500:2500])
    near = " ".join(words[:900] + words[2900:3000])
    found = fingerprints.compare_versions(
        spark.createDataFrame([(one, near, other), (None, "", one)], "text string, near string, other string"), "text", ["near", "other"]).collect()
    assert found[0]["near_near"] > 0.7 and found[0]["near_other"] < 0.1
    assert found[1]["near_near"] == 1 and found[1]["fingerprint"] == found[1]["near_fingerprint"]


def test_paragraphs_do_not_depend_on_neighbouring_texts():
    starts = ["", " ", "  ", *"AIO", *(a + b for a in "abcdefgh" for b in "norst")]
    for text in (f"{start} few words follow".encode() for start in starts):
        alone, _ = fingerprints.paragraph_digests([text])
        for other in (b"", b"x", b"some end", b"another one", b"last.", "é".encode()):
            keys, counts = fingerprints.paragraph_digests([other, text, other])
            assert keys[counts[0]:counts[0] + counts[1]].tolist() == alone.tolist()


def test_language_of_held_out_texts(spark, no_docs):
    rng = random.Random(6)  # two invented languages
    letters = {"aa": "aeioulmn", "bb": "zkrtsguy"}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(40))
    rows = spark.createDataFrame([(i, text(lang), lang) for i in range(300) for lang in [("aa", "bb")[i % 2]]], "doc_id long, text string, lang string")
    model = language_id.fit(rows.where("doc_id < 200"), "text", "lang", "doc_id")
    assert language_id.identify(rows.where("doc_id >= 200"), "text", model).where("lang <> lang_pred or rejected").count() == 0
    names, scores, rejected = model.predict([b"", b"12 !", "漢字かな".encode(), text("aa").encode()])
    assert names[:2] == ["und", "und"] and rejected == [True, True, True, False] and all(0 <= s <= 1 for s in scores)
    assert language_id.fit(no_docs, "text", "lang", "doc_id").predict([b"word"]) == (["und"], [0.0], [True])


def test_a_language_never_learned_is_rejected_in_the_same_script(spark):
    rng = random.Random(8)  # three invented languages that share letters and a few words
    word = lambda: "".join(rng.choice("aeioulmnst") for _ in range(5))
    shared = [word() for _ in range(10)]
    words = {lang: shared + [word() for _ in range(40)] for lang in ("aa", "bb", "cc")}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang, 1 if i % 20 < 2 else rng.randint(40, 90)), lang) for i in range(600) for lang in [("aa", "bb")[i % 2]]]
    rows += [(600 + i, text("cc", 80), "aa") for i in range(2)]  # labelled with the wrong language
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    assert all(model.predict([text("cc", 60).encode() for _ in range(50)])[2])
    assert not any(model.predict([text(lang, n).encode() for lang in ("aa", "bb") for n in (1, 60) for _ in range(20)])[2])


def test_conversations_can_be_read_back(spark, ranks):
    rng = random.Random(7)  # invented chat turns with control strings in them
    texts = ["hello <|end|> there", "[INST] <\\|turn|> [/INST]</s>", "", None, "word " * 700]
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], rng.choice(texts)) for c in range(12) for t in range(30)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks, budget=300, history=60).collect()
    for conversation in range(12):
        mine = [r for r in rows if r[0] == conversation]
        found = sorted((w for w in windows if w["conv_id"] == conversation), key=lambda w: w["window"])
        assert [t for w in found for t in chat.parse(w["formatted"][w["repeated"]:])] == [(r[2], r[3] or "") for r in mine]
        assert [chat.unescape(w["formatted"][s["start"]:s["end"]]) for w in found for s in w["loss"]] == [r[3] or "" for r in mine if r[2] == "assistant"]
        if conversation % 2:
            assert all(chat.parse(w["formatted"])[0] == (mine[0][2], mine[0][3] or "") for w in found)


def test_windows_keep_to_the_budget_and_repeat_all_that_history_holds(spark, ranks):
    # Made-up turns: many short ones, and text without spaces.
    rows = [(1, t, ("user", "assistant")[t % 2], "ok") for t in range(400)] + [(2, t, "user", "漢字仮名" * 5) for t in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, ranks, budget=3000, history=2000).collect()
    encoder = byte_bpe.ByteBpe(ranks)
    for window in windows:
        assert sum(chat.turn_tokens(encoder, chat.parse(window["formatted"]))) <= 3000
    size = next(chat.turn_tokens(encoder, [("assistant", "ok")]))
    second = next(w for w in windows if (w["conv_id"], w["window"]) == (1, 1))
    repeated = list(chat.turn_tokens(encoder, chat.parse(second["formatted"][:second["repeated"]])))
    assert len(repeated) > 64
    assert 2000 - 2 * size < sum(repeated) <= 2000


def test_halves_of_characters_go_with_a_passage(spark):
    passage = "one passage that both of these invented documents share "
    docs = spark.createDataFrame([(1, passage + "é"), (2, passage + "è!")], "doc_id long, text string")  # the letters share a byte
    for whole, left in ((False, b"\xa8!"), (True, b"!")):
        found = repeats.find_repeats(docs, "text", "doc_id", whole_characters=whole).where("doc_id = 2").first()
        assert bytes(found["kept"]) == left
