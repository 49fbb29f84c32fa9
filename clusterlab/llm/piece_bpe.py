"""SentencePiece encoding and decoding through a table of distinct words.

No piece of the vocabulary holds a white-space marker behind another character, so merging
never crosses the start of a marked word. Each distinct marked word is segmented once, and a
text's ids are joined from those of its words by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from clusterlab.llm import common
from clusterlab.llm.word_table import WordTable, ranges

MARKER = "▁"
REMEMBERED_WORDS = 1_000_000
_RUN_BYTES = 4 << 20
_TOGETHER = 64  # words segmented in one call; longer texts cost more for each word


class PieceBpe:
    """Encoder and decoder for one model; ids and texts are those of the sentencepiece library."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED_WORDS):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("pieces of this model reach over the start of a word")
        self.marked = np.array([p.startswith(MARKER) for p in pieces])
        self.blank = np.array([not p.strip(MARKER) for p in pieces])
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        values = [self._value(i, p) for i, p in enumerate(pieces)]
        self.value_ends = np.cumsum([0, *map(len, values)])
        self.values = np.frombuffer(b"".join(values), np.uint8)
        self.table = WordTable(self._segment, remembered)

    def _value(self, i: int, piece: str) -> bytes:
        """What a piece adds to a decoded text."""
        if self.library.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.library.is_unknown(i):
            return " \u2047 ".encode()
        return b"" if self.library.is_control(i) else piece.replace(MARKER, " ").encode()

    def _segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of marked words, and the number of ids of each.

        The library puts a marker of its own before each text, in place of the first space here.
        Words of spaces alone are segmented behind a letter, others many at a time.
        """
        blank = np.array([not w.strip(b" ") for w in words])
        order = np.append(np.flatnonzero(blank), np.flatnonzero(~blank))
        spaces = int(blank.sum())
        calls = [b"a" + words[i] for i in order[:spaces]]
        calls += [b"".join([words[i] for i in order[at:at + _TOGETHER]])[1:] for at in range(spaces, len(words), _TOGETHER)]
        found = self.library.encode([c.decode() for c in calls], num_threads=1)
        letter = len(self.library.encode("a"))
        found[:spaces] = [ids[letter:] for ids in found[:spaces]]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        first = self.marked[ids]
        first[1:] &= ~self.blank[ids[:-1]]
        first[:lengths[:spaces].sum()] = False
        first[np.cumsum(lengths) - lengths] = True
        cuts = np.flatnonzero(first)
        sizes, starts = np.empty((2, len(words)), np.int64)
        starts[order], sizes[order] = cuts, np.diff(np.append(cuts, len(ids)))
        return ids[ranges(starts, sizes)], sizes

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 texts with begin and end ids, and the number of ids of each."""
        marker = MARKER.encode()
        filled = np.array([bool(t) for t in texts], bool)
        sizes = np.zeros(len(texts), np.int64)
        ids, sizes[filled] = self.table.encode([t.replace(marker, b" ") for t in texts if t]) if filled.any() else ([], 0)
        ends = np.cumsum(sizes + 2)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint32)
        inner = np.ones(len(out), bool)
        inner[ends - 1] = inner[ends - sizes - 2] = False
        out[ends - sizes - 2], out[ends - 1], out[inner] = self.begin, self.end, ids
        return out, sizes + 2

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The text that each run of ids stands for, in UTF-8, without the first marker.

        Control ids stand for nothing, also between the byte pieces of one character. Runs whose
        byte pieces are no valid text are left to the library, which replaces them.
        """
        starts = self.value_ends[ids]
        lengths = self.value_ends[ids + 1] - starts
        joined = self.values[ranges(starts, lengths)].tobytes()
        edges = np.append(0, np.cumsum(sizes))
        shown = np.append(np.flatnonzero(lengths), len(ids))
        first = shown[np.searchsorted(shown, edges[:-1])]
        opened = (first < edges[1:]) & np.append(self.marked[ids], False)[first]
        cuts = np.append(0, np.cumsum(lengths))[edges]
        texts = [joined[a:b] for a, b in zip((cuts[:-1] + opened).tolist(), cuts[1:].tolist(), strict=True)]
        for i, text in enumerate(texts):
            try:
                text.decode()
            except UnicodeDecodeError:
                texts[i] = self.library.decode(ids[edges[i]:edges[i + 1]].tolist()).encode()
        return texts


def _encoder(df: DataFrame, model: bytes):
    """A function that gives the encoder a Python worker keeps between tasks."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # one model file, under a MB
    key = uuid.uuid4().hex
    return lambda: common.kept_in_worker("piece_bpe", key, lambda: PieceBpe(shared.value))


def encode_texts(df: DataFrame, text: str, model: bytes) -> DataFrame:
    """Add ``ids``, with begin and end ids, to each row; a column of that name is replaced.

    Null counts as empty, and an empty text has only the begin and end ids. Each text is encoded
    whole. An empty table stays empty.
    """
    kept = df.drop("ids")
    encoder, schema, column = _encoder(df, model), common.schema_with(kept, "ids array<int>"), kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in common.batch_runs(batch, column, _RUN_BYTES):
                ids, sizes = encoder().encode(texts)
                ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))],
                                                 schema.names)

    return kept.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ids: str, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that an array of ids stands for; null ids give an empty text.

    A column of that name is replaced.
    """
    kept = df.drop("decoded")
    encoder, schema, column = _encoder(df, model), common.schema_with(kept, "decoded string"), kept.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy()
            texts = encoder().decode(batch.column(column).flatten().to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.decode() for t in texts], pa.string())], schema.names)

    return kept.mapInArrow(decode, schema)


def round_trips(df: DataFrame, text: str, model: bytes) -> DataFrame:
    """Encode each text and decode its ids again; counts and digests take the place of the text.

    Adds ``n_tokens``, ``ids_sha256`` (over little-endian unsigned 32-bit ids) and
    ``decoded_sha256``, in place of columns of those names. Null counts as empty.
    """
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    kept = [c for c in df.columns if c not in (text, "n_tokens", "ids_sha256", "decoded_sha256")]
    encoder, schema = _encoder(df, model), common.schema_with(df.select(*kept), added)

    def trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in common.batch_runs(batch, len(kept), _RUN_BYTES):
                ids, sizes = encoder().encode(texts)
                data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(4 * sizes)
                digests = [sha256(data[a:b]).hexdigest() for a, b in zip((ends - 4 * sizes).tolist(), ends.tolist(), strict=True)]
                decoded = [sha256(t).hexdigest() for t in encoder().decode(ids, sizes)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sizes), pa.array(digests), pa.array(decoded)], schema.names)

    return df.select(*kept, text).mapInArrow(trip, schema)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(common.tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = common.table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trips(docs, "text", read_model(tokenizer_dir))
