"""Pack tokenised documents into fixed-length sequences with little padding.

Documents longer than a sequence are cut into pieces. Only the histogram of piece lengths, at
most one row per possible length, reaches the Spark driver. There, lengths are placed longest
first into the pack that is shortest so far, and equal packs are kept as one pattern with a
count. Pieces then find their place by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clusterlab.llm import common
from clusterlab.llm.word_table import WordTable, ranges
from clusterlab.session import reliable_checkpoint

SEQUENCE = 2048
END_OF_DOCUMENT = 1
REMEMBERED_WORDS = 1_000_000
_RUN_BYTES = 4 << 20
_END = "\x01"  # marks the end of a piece while it is merged; plain words hold no control characters
# What the tokenizer merges separately, in lower-case text.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _gaps(data: np.ndarray) -> None:
    """Turn all white space of the tokenizer into spaces, in place, in UTF-8 text."""
    data[(data >= 9) & (data <= 13)] = 32
    lead = np.flatnonzero(data[:-1] >= 0xC2)
    lead = lead[np.isin(data[lead], [0xC2, 0xE1, 0xE2, 0xE3])]
    second, third = data[lead + 1], data[np.minimum(lead + 2, len(data) - 1)]
    code = np.where(data[lead] == 0xC2, second, (data[lead] & 15).astype(np.int64) << 12 | (second & 63).astype(np.int64) << 6 | third & 63)
    for character in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000):
        found = lead[code == character]
        for i in range(len(chr(character).encode())):
            data[found + i] = 32


def _plain(word: str) -> bool:
    """Whether lower-casing is all that the tokenizer does to a word before it cuts it into pieces."""
    return word.isprintable() and max(word) < "\u0250" and "\u0130" not in word and "<|" not in word


def _letters() -> dict[str, int]:
    """The byte for each character in which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}


class WordTokens:
    """Token ids of texts, from a table of distinct words.

    The tokenizer drops white space and never looks across it, so a text's ids are those of its
    words in turn.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        letters = _letters()
        ranks = {}
        for token, i in json.loads(tokenizer_json)["model"]["vocab"].items():
            body = token.removesuffix("</w>")
            if all(c in letters for c in body):
                ranks[bytes(map(letters.__getitem__, body)) + _END.encode() * (body != token)] = i
        # Ids follow the order of merges, and the end mark joins the last byte before all else.
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{_END} ]+{_END}| ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.gap = ranks[b" "]
        self.table = WordTable(self._segment, remembered)

    def _segment(self, marked: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of marked words, and the number of ids of each; spaces alone have none."""
        words = [w.lstrip(b" ").decode() for w in marked]
        plain = np.array([bool(w) and _plain(w) for w in words], bool)
        sizes = np.zeros(len(words), np.int64)
        quick = " ".join([w for w, p in zip(words, plain, strict=True) if p])
        merged = np.array(self.merge(_PIECES.sub(rf"\g<0>{_END}", quick.lower())) if quick else [], np.int64)
        cuts = np.flatnonzero(np.append(merged, self.gap) == self.gap)
        if quick:
            sizes[plain] = np.diff(np.append(-1, cuts)) - 1
        other = [i for i, (w, p) in enumerate(zip(words, plain, strict=True)) if w and not p]
        found = self.tokenizer.encode_batch([words[i] for i in other], add_special_tokens=False)
        sizes[other] = [len(f.ids) for f in found]
        out = np.empty(int(sizes.sum()), np.uint32)
        starts = np.cumsum(sizes) - sizes
        out[ranges(starts[plain], sizes[plain])] = merged[merged != self.gap]
        out[ranges(starts[other], sizes[other])] = list(chain.from_iterable(f.ids for f in found))
        return out, sizes

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 texts one after another, and the number of ids of each."""
        return self.table.encode(texts, _gaps)


def token_pieces(df: DataFrame, text: str, row_id: str, tokenizer_json: str, length: int = SEQUENCE,
                 with_ids: bool = False, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its ids or their checksum.

    Every document ends with one end mark, so an empty or null text is a single id. Each Python
    worker keeps the ids of about ``remembered`` words, which saves time and never changes results.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = uuid.uuid4().hex
    id_type = df.schema[row_id].dataType.simpleString()
    schema = f"{row_id} {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    names = [row_id, "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = common.kept_in_worker("word_tokens", key, lambda: WordTokens(shared.value, remembered))
        for batch in batches:
            for part, texts in common.batch_runs(batch, 1, _RUN_BYTES):
                ids, sizes = words.encode(texts)
                sizes += 1
                ends = np.cumsum(sizes)
                full = np.full(ends[-1], END_OF_DOCUMENT, "<u4")
                inner = np.ones(len(full), bool)
                inner[ends - 1] = False
                full[inner] = ids
                owner = np.repeat(np.arange(len(sizes)), -(-sizes // length))
                start = length * (np.arange(len(owner)) - np.searchsorted(owner, owner))
                lengths = np.minimum(sizes[owner] - start, length)
                first = 4 * ((ends - sizes)[owner] + start)
                data = memoryview(full.tobytes())
                pieces = [data[a:b] for a, b in zip(first.tolist(), (first + 4 * lengths).tolist(), strict=True)]
                arrays = [part.column(0).take(pa.array(owner)), pa.array(start), pa.array(lengths),
                          pa.array(map(zlib.crc32, pieces), pa.int64()), pa.array(sizes[owner])]
                if with_ids:
                    arrays.append(pa.array(map(bytes, pieces), pa.binary()))
                yield pa.RecordBatch.from_arrays(arrays, names)

    return df.select(row_id, text).mapInArrow(cut, schema)


def pack_histogram(histogram: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (count, piece lengths) that place every piece of the histogram.

    Longest pieces go first, each into the shortest pack; when even that one has no room left,
    a new pack opens. Packs with the same contents are one pattern.
    """
    packs: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)  # by length so far
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            shortest = min((held for held in packs if packs[held]), default=length)
            if shortest + size > length:
                packs[size][(size,)] += left
                break
            pattern, count = next(iter(packs[shortest].items()))
            moved = min(left, count)
            packs[shortest][pattern] -= moved
            packs[shortest] += Counter()  # drops patterns that are used up
            if not packs[shortest]:
                del packs[shortest]
            packs[shortest + size][(*pattern, size)] += moved
            left -= moved
    return [(count, pattern) for held in sorted(packs, reverse=True) for pattern, count in packs[held].items()]


def pack(pieces: DataFrame, order: list[str], length: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Pieces of one length are numbered in ``order`` within hashed parts, and each takes the
    place that the patterns hold for its number. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by length: first rank, sequence, offset
    used: Counter[int] = Counter()
    sequence = 0
    for count, pattern in pack_histogram(counts, length):
        offset = 0
        for size in pattern:
            places[size].append((used[size], sequence, offset))
            used[size] += count
            offset += size
        sequence += count
    tables = {size: np.array(rows, np.int64).T for size, rows in places.items()}
    parts = max(4, common.shuffle_partitions(pieces.sparkSession) // 4)
    base = pieces.drop("sequence_id", "offset")
    kept = base.columns
    ranked = common.numbered(base, ["length"], order, "_rank", F.xxhash64(*order), parts)
    schema = common.schema_with(base, "sequence_id long, offset long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("length").to_numpy()
            ranks = batch.column("_rank").to_numpy()
            found = np.zeros((2, len(sizes)), np.int64)
            for size in np.unique(sizes):
                mine = sizes == size
                first, start, offset = tables[int(size)]
                at = np.searchsorted(first, ranks[mine], "right") - 1
                found[:, mine] = start[at] + ranks[mine] - first[at], offset[at]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(found[0]), pa.array(found[1])], schema.names)

    return ranked.select(*kept, "_rank").mapInArrow(place, schema)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    with open(common.tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2,048 tokens."""
    docs = common.table(spark, data_dir, "documents")
    pieces = reliable_checkpoint(token_pieces(docs, "text", "doc_id", read_tokenizer(tokenizer_dir)))
    return pack(pieces, ["doc_id", "start"])
