"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut into pieces without a regular expression. Every code point gets a class from its
category and its neighbour; an eight-state automaton over the classes says where a piece
begins. Transition functions compose associatively, so the automaton runs over many blocks of
text side by side: each block's composed function first, then the states at the block starts,
then all boundaries. Pieces are merged into token ids once and remembered.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import unicodedata
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common

LETTER, NUMBER, OTHER, SHORT, LONG, PREFIX, LAST_GAP, GAP, BREAK = range(9)
# States: 0 a piece has ended, 1 in letters, 2 in numbers, 3 in other signs, 4 in white space,
# 5 after a space that joins the next piece, 6 and 7 two or one letters left of a contraction.
# For each class: the next state from each state, and the states in which it continues a piece.
_RULES = {
    LETTER: ((1, 1, 1, 1, 1, 1, 7, 0), {1, 5, 6, 7}),
    NUMBER: ((2, 2, 2, 2, 2, 2, 2, 2), {2, 5}),
    OTHER: ((3, 3, 3, 3, 3, 3, 3, 3), {3, 5}),
    SHORT: ((7, 7, 7, 3, 7, 3, 7, 7), {3, 5}),  # an apostrophe before s, t, m or d
    LONG: ((6, 6, 6, 3, 6, 3, 6, 6), {3, 5}),  # an apostrophe before re, ve or ll
    PREFIX: ((5,) * 8, set()),  # a space before anything but white space
    LAST_GAP: ((0,) * 8, set()),  # other white space before anything but white space
    GAP: ((4,) * 8, {4}),  # white space before white space or the end
    BREAK: ((0,) * 8, set()),  # between two texts
}
_NEXT = np.array([_RULES[c][0] for c in range(9)], np.uint8)
_BEGINS = np.array([[s not in _RULES[c][1] for s in range(8)] for c in range(9)])
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CACHED_PIECES = 400_000


@functools.cache
def _categories() -> np.ndarray:
    """Letter, number, other or white space for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE] = GAP
    return table


def classes(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The class of each code point; ``breaks`` are the positions of line feeds between texts."""
    out = _categories()[points]
    after = np.append(out[1:], GAP)
    gap = (out == GAP) & (after != GAP)
    out[gap] = np.where(points[gap] == 32, PREFIX, LAST_GAP)
    marks = np.flatnonzero(points[:-1] == 39)
    first, second = points[marks + 1], points[np.minimum(marks + 2, len(points) - 1)]
    out[marks[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    pair = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    out[marks[pair & (marks + 2 < len(points))]] = LONG
    out[breaks] = BREAK
    return out


def piece_starts(kinds: np.ndarray, block: int = 256) -> np.ndarray:
    """Where pieces begin, by scanning the transition functions of all blocks side by side."""
    rows = -(-len(kinds) // block)
    padded = np.full(rows * block, BREAK, np.uint8)
    padded[:len(kinds)] = kinds
    columns = np.ascontiguousarray(padded.reshape(rows, block).T)
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    flat = _NEXT.ravel()
    for kind in columns:
        whole = flat[(kind * np.uint8(8))[:, None] + whole]
    state = np.fromiter(accumulate(whole[:-1].tolist(), lambda s, f: f[s], initial=0), np.uint8, rows)
    begins = np.empty((block, rows), bool)
    flat_begins = _BEGINS.ravel()
    for i, kind in enumerate(columns):
        at = kind * np.uint8(8) + state
        begins[i] = flat_begins[at]
        state = flat[at]
    return np.flatnonzero(begins.T.ravel()[:len(kinds)])


def pieces(texts: list[str]) -> list[list[str]]:
    """Each text cut into the pieces that are merged separately."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(classes(points, breaks))
    cuts = starts.tolist()
    found = list(map(joined.__getitem__, map(slice, cuts, [*cuts[1:], len(joined)])))
    ends = np.searchsorted(starts, breaks).tolist()
    return [found[a:b] for a, b in zip([0, *(e + 1 for e in ends[:-1])], ends, strict=True)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as ranks by token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: token for token, i in ranks.items()}
        # The pattern takes a piece as it is: only the merging of pairs is left to the encoder.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.cache: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> Iterator[list[list[int]]]:
        """For each text, the ids of each of its pieces."""
        cut = pieces(texts)
        if len(self.cache) > _CACHED_PIECES:
            self.cache.clear()
        for piece in set(chain.from_iterable(cut)).difference(self.cache):
            self.cache[piece] = self.merge(piece)
        for found in cut:
            yield list(map(self.cache.__getitem__, found))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _encoded(df: DataFrame, ranks: dict[bytes, int], columns: dict[str, tuple[str, pa.DataType]], row) -> DataFrame:
    """Run ``row(encoder, ids by piece)`` over each text (the last column) and add its values."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, a few MB
    key = uuid.uuid4().hex
    schema = common.schema_with(df.drop(df.columns[-1]), ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = common.kept_in_worker("byte_bpe", key, lambda: ByteBpe(shared.value))
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            for a, b in common.runs_by_size([len(t) for t in texts], 1 << 20):
                rows = [row(encoder, ids) for ids in encoder.encode(texts[a:b])]
                added = [pa.array(values, kind) for values, (_, kind) in
                         zip(zip(*rows, strict=True), columns.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[:-1], *added], schema.names)

    return df.mapInArrow(encode, schema)


def encode_texts(df: DataFrame, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``text`` by ``ids`` and ``piece_ends`` (the number of ids up to each piece's end).

    Null and empty texts have no ids. ``ids`` and ``piece_ends`` replace columns of that name.
    """
    def row(encoder: ByteBpe, by_piece: list[list[int]]) -> tuple:
        return list(chain.from_iterable(by_piece)), list(accumulate(map(len, by_piece)))

    kept = [c for c in df.columns if c not in (text, "ids", "piece_ends")]
    kinds = {"ids": ("array<int>", pa.list_(pa.int32())), "piece_ends": ("array<int>", pa.list_(pa.int32()))}
    return _encoded(df.select(*kept, text), ranks, kinds, row)


def decode_ids(df: DataFrame, ids: str, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that an array of ids stands for; null ids decode to nothing."""
    tokens = {i: token for token, i in ranks.items()}
    shared = df.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def joined(column):
        import pandas as pd

        known = shared.value
        return pd.Series([b"" if x is None else b"".join(map(known.__getitem__, x.tolist())) for x in column], dtype=object)

    return df.withColumn("decoded", joined(F.col(ids)))


def round_trips(df: DataFrame, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each text and decode its ids again, keeping counts and digests in place of both."""
    numerals = {i: str(i) for i in ranks.values()}
    shared = df.sparkSession.sparkContext.broadcast(numerals)

    def row(encoder: ByteBpe, by_piece: list[list[int]]) -> tuple:
        ids = list(chain.from_iterable(by_piece))
        decimal = " ".join(map(shared.value.__getitem__, ids))
        return len(ids), hashlib.sha256(decimal.encode()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    kept = [c for c in df.columns if c not in (text, "n_tokens", "ids_sha256", "decoded_sha256")]
    kinds = {"n_tokens": ("long", pa.int64()), "ids_sha256": ("string", pa.string()), "decoded_sha256": ("string", pa.string())}
    return _encoded(df.select(*kept, text), ranks, kinds, row)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = read_ranks(common.tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return round_trips(common.table(spark, data_dir, "documents").select("doc_id", "text"), "text", ranks)
