"""Remove passages that repeat across documents, found with suffix arrays.

A repeat is a run of ``LENGTH`` bytes that also starts in a document with a smaller id. The work
is dealt by content. In every run of ``LENGTH`` bytes the smallest hash of ``GRAM`` bytes marks a
place that all copies of the run share. Marks seen in one document only rule out their runs.
The windows of text around all other marks meet at the task of their mark, where a
difference-cover suffix sort orders them: triples at two of three positions are sorted and
named, the names are sorted recursively, the remaining suffixes are merged in, and neighbours
that agree in their first ``LENGTH`` bytes are copies of one run.

A passage that very many documents share between differing neighbours would bring all their
windows to one task. The runs of such a heavy mark are dealt one by one instead, by a digest of the
whole run: copies still meet, and no task or sort grows with the number of documents that share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from clusterlab.llm import common

LENGTH = 50
GRAM = 24
GROUP_BYTES = 8 << 20
_GROUP_BITS = np.uint64(24)
_SORTED_AT_ONCE = 1 << 18
_WINDOW = 2 * LENGTH - GRAM + 1  # most bytes around a mark that does not recur there, with a separator
_HEAVY = np.uint64(1 << 40)  # flag above the 40 bits kept of a mark's hash


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by the difference cover {1, 2} modulo 3.

    Symbols are integers from 1. Three symbols or ranks share one sort key, so each must stay below
    2**21; larger symbols, or more than about 3.1 million of them, raise an error.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    if max(int(symbols.max()), 2 * n // 3 + 1) >= 1 << 21:
        raise ValueError(f"{n} symbols up to {symbols.max()} are too many for one suffix array")
    s = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    ones = np.arange(1, n + (n % 3 == 1), 3)
    sample = np.concatenate([ones, np.arange(2, n, 3)])
    triples = s[sample] << 42 | s[sample + 1] << 21 | s[sample + 2]
    order = np.argsort(triples, kind="stable")
    fresh = np.diff(triples[order], prepend=-1) != 0
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(fresh)
    if not fresh.all():
        order = suffix_array(names)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 5, np.int64)
    rank[sample] = names
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] << 21 | rank[rest + 1], kind="stable")]
    first = sampled[sampled % 3 == 1]
    second = sampled[sampled % 3 == 2]
    ahead = (np.searchsorted(s[first] << 21 | rank[first + 1], s[rest] << 21 | rank[rest + 1])
             + np.searchsorted(s[second] << 42 | s[second + 1] << 21 | rank[second + 2],
                               s[rest] << 42 | s[rest + 1] << 21 | rank[rest + 2]))
    out = np.empty(n, np.int64)
    at = ahead + np.arange(len(rest))
    free = np.ones(n, bool)
    free[at] = False
    out[at] = rest
    out[free] = sampled
    return out


def marks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the marks of a text, with the first and last start of the runs they stand for."""
    none = np.empty(0, np.int64)
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), none, none
    words = common.word_values(np.frombuffer(text, np.uint8))
    n = len(text) - GRAM + 1
    h = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, GRAM, 8):
        h = (h ^ h >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F) + words[at:at + n]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    wide, least, span = LENGTH - GRAM + 1, h, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n - wide + 1], least[wide - span:wide - span + n - wide + 1])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[first], first, np.append(first[1:], len(least)) - 1


def _entries(texts: Iterable[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks with the group of their document, once for each document but twice at most.

    The second array has the marks with more windows or longer ones than these entries stand for,
    each with the number of further windows in place of the group.
    """
    low = np.uint64((1 << 24) - 1)
    found, more = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for text, group in zip(texts, groups, strict=True):
        hashes, first, last = marks(text)
        hashes = hashes & ~low | np.uint64(group)
        more.append(np.repeat(hashes, (last - first) // (LENGTH - GRAM + 1)))
        hashes.sort()
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        found.append(hashes[~again])
        more.append(hashes[again])
    all_ = np.sort(np.concatenate(found))
    keep = np.ones(len(all_), bool)
    keep[2:] = all_[2:] != all_[:-2]
    further, counts = np.unique(np.concatenate([*more, all_[~keep]]) & ~low, return_counts=True)
    return all_[keep], further | np.minimum(counts.astype(np.uint64), low)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays in one compressed value."""
    sink = pa.BufferOutputStream()
    lengths = np.array([x.nbytes for x in arrays], np.int64)
    for part in (lengths, *arrays):
        sink.write(np.ascontiguousarray(part).tobytes())
    return zstandard.ZstdCompressor(level=1).compress(sink.getvalue().to_pybytes())


def _unpack(value: bytes, *kinds: str) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(value)
    lengths = np.frombuffer(data, np.int64, len(kinds))
    at, out = 8 * len(kinds), []
    for kind, length in zip(kinds, lengths.tolist(), strict=True):
        out.append(np.frombuffer(data[at:at + length], kind))
        at += length
    return out


def _dealt(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that occurs, the positions of its items."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(ends)).tolist():
        yield i, order[ends[i]:ends[i + 1]]


def _copied_starts(windows: list[bytes], owners: np.ndarray) -> np.ndarray:
    """Which runs of the joined windows also start in a window of a smaller owner.

    The answer has one value for each byte of the joined windows, each followed by a separator.
    """
    lengths = np.array([len(w) for w in windows])
    ends = np.cumsum(lengths + 1)
    data = np.frombuffer(b"\0".join(windows) + b"\0", np.uint8)
    symbols = data.astype(np.int64) + 1
    symbols[ends - 1] = 257 + np.arange(len(windows))
    owner = np.repeat(np.arange(len(windows)), lengths + 1)
    order = suffix_array(symbols)
    order = order[ends[owner[order]] - 1 - order >= LENGTH]
    words = common.word_values(data)
    same = np.ones(max(len(order) - 1, 0), bool)
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        ahead = words[order + at]
        same &= ahead[1:] == ahead[:-1]
    copied = np.zeros(len(data), bool)
    if len(order):
        first = np.flatnonzero(np.append(True, ~same))
        mine = owners[owner[order]]
        least = np.minimum.reduceat(mine, first)
        copied[order] = mine > np.repeat(least, np.diff(np.append(first, len(order))))
    return copied


def _single_runs(windows: list[bytes], rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all runs in the windows, in order, and their places (row, start, length).

    Copies of a run that overlap or touch in one row share a place, so periodic text stays short.
    """
    digest = xxhash.xxh3_128_digest
    digests = np.frombuffer(b"".join(digest(w[i:i + LENGTH]) for w in windows for i in range(len(w) - LENGTH + 1)), np.uint64).reshape(-1, 2)
    counts = np.array([len(w) for w in windows]) - LENGTH + 1
    row = np.repeat(rows, counts)
    start = np.arange(len(row)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    order = np.lexsort((start, row, digests[:, 1], digests[:, 0]))
    digests, row, start = digests[order], row[order], start[order]
    joined = (digests[1:] == digests[:-1]).all(axis=1) & (row[1:] == row[:-1]) & (np.diff(start) <= LENGTH)
    first = np.flatnonzero(np.append(True, ~joined))
    last = np.append(first[1:], len(row)) - 1
    return digests[first], np.stack([row[first], start[first], start[last] - start[first] + LENGTH], axis=1)


def _copied_runs(digests: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which runs a smaller owner has too."""
    order = np.lexsort((owners, digests[:, 1], digests[:, 0]))
    ordered, mine = digests[order], owners[order]
    first = np.flatnonzero(np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1)))[:len(order)]
    copied = np.zeros(len(order), bool)
    copied[order] = mine > np.repeat(mine[first], np.diff(np.append(first, len(order))))
    return copied


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _order_of(ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """An order of a group's rows that does not depend on how they arrived."""
    digests = np.array([int.from_bytes(hashlib.blake2b(t, digest_size=7).digest()) for t in texts], np.int64)
    return np.lexsort((digests, ids))


def _rows(table: pa.Table, text: str, row_id: str) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    expand = zstandard.ZstdDecompressor().decompress
    texts = [expand(t) if t else b"" for t in table[text].to_pylist()]
    ids = np.array([np.iinfo(np.int64).max if i is None else i for i in table[row_id].to_pylist()], np.int64)
    return ids, texts, _order_of(ids, texts)


def find_repeats(df: DataFrame, text: str, row_id: str, whole_characters: bool = False) -> DataFrame:
    """Add ``kept`` (the remaining bytes) and ``spans`` (start, end of each removed run) to each row.

    A removed run can begin or end inside a character. With ``whole_characters`` the parts it
    leaves behind go too, so that ``kept`` is valid UTF-8.

    ``row_id`` is an integer; null ids count as the largest. Null texts count as empty, texts
    shorter than ``LENGTH`` bytes keep everything, and rows with the same id never remove each
    other's text. Columns already named like the new ones are replaced.
    """
    base = df.drop("kept", "spans")
    total = base.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = int(min(1 << 24, max(4, -(-total // GROUP_BYTES))))
    group: Column = F.pmod(F.xxhash64(row_id), F.lit(groups)).cast("int")
    names = base.columns
    at = names.index(text)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common.free_kept()
        for batch in batches:
            texts = chain.from_iterable(common.text_runs(batch.column(1), 1 << 20))
            entries, further = _entries(texts, batch.column(0).to_numpy())
            more = {i: further[mine].tobytes() for i, mine in _dealt((further >> _GROUP_BITS) % np.uint64(groups), groups)}
            for bucket, mine in _dealt((entries >> _GROUP_BITS) % np.uint64(groups), groups):
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([entries[mine].tobytes()]),
                                                  pa.array([more.get(bucket, b"")])], ["bucket", "entries", "further"])

    def repeated(table: pa.Table) -> pa.Table:
        found = np.sort(np.frombuffer(b"".join(table["entries"].to_pylist()), np.uint64))
        further = np.frombuffer(b"".join(table["further"].to_pylist()), np.uint64)
        low = np.uint64((1 << 24) - 1)
        hashes = found >> _GROUP_BITS
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))[:len(found)]
        counts = np.diff(np.append(first, len(found)))
        windows = counts + np.bincount(np.searchsorted(hashes[first], further >> _GROUP_BITS), further & low, len(first))
        heavy = hashes[first[windows * _WINDOW > _SORTED_AT_ONCE]]
        found = np.unique(found[np.repeat(counts > 1, counts)])
        hashes = found >> _GROUP_BITS
        hashes |= np.isin(hashes, heavy) * _HEAVY
        parts = list(_dealt(found & low, groups))
        return pa.table({"grp": pa.array([i for i, _ in parts], pa.int32()),
                         "marks": pa.array([hashes[mine].tobytes() for _, mine in parts], pa.binary())})

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        common.free_kept()
        for batch in batches:
            column = batch.column(1 + at)
            texts = chain.from_iterable(common.text_runs(column, 1 << 20))
            known = column.is_valid().to_pylist()
            packed = pa.array([(pack(t) if t else b"") if k else None for t, k in zip(texts, known, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([packed if i == at + 1 else c for i, c in enumerate(batch.columns)], ["grp", *names])

    def cut(rows: pa.Table, shared: pa.Table) -> pa.Table:
        """Windows around shared marks, dealt by mark, one copy for each group of documents.

        Windows around heavy marks are taken apart into runs, dealt by digest.
        """
        common.free_kept()
        ids, texts, order = _rows(rows, text, row_id)
        wanted = np.frombuffer(b"".join(shared["marks"].to_pylist()), np.uint64)
        heavy = set((wanted[wanted >= _HEAVY] ^ _HEAVY).tolist())
        wanted = np.sort(wanted & (_HEAVY - np.uint64(1)))
        held: dict[bytes, int] = {}
        place: list[tuple[int, int, int, int]] = []  # row, start, length, mark
        windows: list[bytes] = []
        settled: list[tuple[int, int, int]] = []
        apart: list[tuple[int, int, int]] = []
        for i, row in enumerate(order.tolist() if len(wanted) else []):
            body = texts[row]
            hashes, first, last = marks(body)
            hashes = hashes >> _GROUP_BITS
            hit = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
            for h, a, b in zip(hashes[hit].tolist(), first[hit].tolist(), (last[hit] + LENGTH).tolist(), strict=True):
                window = body[a:b]
                earlier = held.setdefault(window, int(ids[row]))
                if earlier < ids[row]:  # rows come by ascending id
                    settled.append((i, a, b - a))
                elif h in heavy:
                    apart.append((i, a, b))
                else:
                    place.append((i, a, b - a, h))
                    windows.append(window)
        out_buckets, out_values, out_runs = [], [], []
        if len(rows):
            own = rows["grp"][0].as_py()
            spans = np.array(settled, np.int32).reshape(-1, 3)
            for a, b in common.runs_by_size([end - start for _, start, end in apart], 1 << 20):
                part = np.array(apart[a:b])
                digests, spots = _single_runs([texts[order[i]][start:end] for i, start, end in apart[a:b]], part[:, 0], part[:, 1])
                owners = ids[order[spots[:, 0]]]
                copied = _copied_runs(digests, owners)
                spans = np.concatenate([spans, spots[copied].astype(np.int32)])
                digests, owners, spots = digests[~copied], owners[~copied], spots[~copied].astype(np.int32)
                for bucket, mine in _dealt(digests[:, 0] % np.uint64(groups), groups):
                    out_buckets.append(bucket)
                    out_runs.append(_pack(np.array([own], np.int64), owners[mine], digests[mine], spots[mine]))
            out_values += [None] * len(out_runs)
            out_buckets.append(own)
            out_values.append(_pack(np.array([own], np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), spans, np.empty(0, np.uint8)))
            spots = np.array(place, np.int64).reshape(-1, 4)
            for bucket, mine in _dealt(spots[:, 3] % groups, groups):
                out_buckets.append(bucket)
                out_values.append(_pack(np.array([own], np.int64), ids[order[spots[mine, 0]]], spots[mine, 3].astype(np.uint64),
                                        spots[mine, :3].astype(np.int32),
                                        np.frombuffer(b"".join(map(windows.__getitem__, mine.tolist())), np.uint8)))
        out_runs += [None] * (len(out_values) - len(out_runs))
        return pa.table({"bucket": pa.array(out_buckets, pa.int32()), "windows": pa.array(out_values, pa.binary()),
                         "runs": pa.array(out_runs, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        """Spans to remove, by group of documents: (row in the group, start, length)."""
        common.free_kept()
        sources, owners, hashes, places, windows, done = [], [], [], [], [], []
        single = [_unpack(value, "i8", "i8", "u8", "i4") for value in table["runs"].drop_null().to_pylist()]
        if single:
            source = np.concatenate([np.full(len(ids), own[0]) for own, ids, _, _ in single])
            owner, digests, spots = (np.concatenate([x[i] for x in single]) for i in (1, 2, 3))
            copied = _copied_runs(digests.reshape(-1, 2), owner)
            source, spots = source[copied], spots.reshape(-1, 3)[copied]
            done += [(g, spots[at_]) for g, at_ in _dealt(source, groups)]
        for value in table["windows"].drop_null().to_pylist():
            source, ids, marked, spots, body = _unpack(value, "i8", "i8", "u8", "i4", "u1")
            spots = spots.reshape(-1, 3)
            if not len(ids):
                done.append((int(source[0]), spots))
                continue
            ends = np.cumsum(spots[:, 2], dtype=np.int64).tolist()
            text_ = body.tobytes()
            windows += [text_[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            sources.append(np.full(len(ids), source[0]))
            owners.append(ids)
            hashes.append(marked)
            places.append(spots)
        if windows:
            source, owner, marked, spots = map(np.concatenate, (sources, owners, hashes, places))
            # Equal windows are sorted once, for their smallest owner; the others repeat it whole.
            order = np.lexsort((owner, marked))
            least: dict[bytes, int] = {}
            lead, repeats = [], []
            for i, own in zip(order.tolist(), owner[order].tolist(), strict=True):
                if least.setdefault(windows[i], own) < own:
                    repeats.append(i)
                else:
                    lead.append(i)
            if repeats:
                mine = np.array(repeats)
                done += [(g, spots[mine[at_]]) for g, at_ in _dealt(source[mine], groups)]
            lead = np.array(lead)
            fresh = np.append(True, marked[lead][1:] != marked[lead][:-1])
            alone = fresh & np.append(fresh[1:], True)  # no other window has this mark
            lead, fresh = lead[~alone], np.flatnonzero(fresh[~alone])
            sizes = np.add.reduceat(spots[lead, 2] + 1, fresh).tolist() if len(lead) else []
            bounds = [*fresh.tolist(), len(lead)]
            for a, b in common.runs_by_size(sizes, _SORTED_AT_ONCE):
                mine = lead[bounds[a]:bounds[b]]
                copied = _copied_starts([windows[i] for i in mine.tolist()], owner[mine])
                start, end = _runs(copied)
                ends = np.cumsum(spots[mine, 2].astype(np.int64) + 1)
                window = np.searchsorted(ends, start, "right")
                begin = spots[mine[window], 1] + start - (ends[window] - spots[mine[window], 2] - 1)
                found = np.stack([spots[mine[window], 0], begin, end - start + LENGTH - 1], axis=1).astype(np.int32)
                done += [(g, found[at_]) for g, at_ in _dealt(source[mine[window]], groups)]
        joined: dict[int, list[np.ndarray]] = {}
        for g, spans in done:
            if len(spans):
                joined.setdefault(g, []).append(spans)
        return pa.table({"grp": pa.array(list(joined), pa.int32()),
                         "removed": pa.array([_pack(np.concatenate(x)) for x in joined.values()], pa.binary())})

    schema = common.schema_with(base, "kept binary, spans array<struct<start:int,end:int>>")
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove(rows: pa.Table, removed: pa.Table) -> pa.Table:
        common.free_kept()
        ids, texts, order = _rows(rows, text, row_id)
        found = [_unpack(v, "i4")[0].reshape(-1, 3) for v in removed["removed"].to_pylist()]
        spans = np.concatenate([np.empty((0, 3), np.int32), *found])
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        ends = np.searchsorted(spans[:, 0], np.arange(len(texts) + 1)).tolist()
        kept, cuts = [b""] * len(texts), [[]] * len(texts)
        for i, row in enumerate(order.tolist()):
            body = texts[row]
            if ends[i] == ends[i + 1]:
                kept[row] = body
                continue
            change = np.zeros(len(body) + 1, np.int32)
            mine = spans[ends[i]:ends[i + 1]]
            np.add.at(change, mine[:, 1], 1)
            np.add.at(change, mine[:, 1] + mine[:, 2], -1)
            gone = np.cumsum(change[:-1]) > 0
            kept[row] = np.frombuffer(body, np.uint8)[~gone].tobytes()
            if whole_characters:
                kept[row] = kept[row].decode("utf-8", "ignore").encode()
            cuts[row] = [{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(gone)), strict=True)]
        originals = pa.array([None if c is None else t.decode("utf-8", "replace") for c, t in
                              zip(rows[text].to_pylist(), texts, strict=True)], pa.string())
        columns = [originals if n == text else rows[n] for n in names]
        return pa.table([*columns, pa.array(kept, pa.binary()), pa.array(cuts, span_type)], names=schema.names)

    packed_schema = StructType([StructField("grp", IntegerType())] + [
        StructField(f.name, BinaryType()) if f.name == text else f for f in base.schema.fields])
    packed = base.select(group.alias("grp"), *names).mapInArrow(compress, packed_schema)
    shared = (base.select(group.alias("grp"), F.col(text)).mapInArrow(mark, "bucket int, entries binary, further binary")
              .groupBy("bucket").applyInArrow(repeated, "grp int, marks binary"))
    windows = packed.groupBy("grp").cogroup(shared.groupBy("grp")).applyInArrow(cut, "bucket int, windows binary, runs binary")
    removed = windows.groupBy("bucket").applyInArrow(compare, "grp int, removed binary")
    return packed.groupBy("grp").cogroup(removed.groupBy("grp")).applyInArrow(remove, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed from it."""
    found = find_repeats(common.table(spark, data_dir, "documents").select("doc_id", "text"), "text", "doc_id")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
