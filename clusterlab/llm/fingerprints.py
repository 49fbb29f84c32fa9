"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A text is cut into short paragraphs: at line breaks, and in long lines after words picked by
their last letters, so that an edit moves no cut but those beside it. Each paragraph's digest is
added to three cells of a small table. Subtracting the tables of two versions leaves only the
paragraphs in which they differ; cells that hold a single one are read out and removed, which
frees further cells. When that gets stuck, both versions are sketched again in a larger table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from clusterlab.llm import common

CELLS = 18  # of a published fingerprint; a multiple of three
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def paragraph_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all paragraphs, and how many each text has.

    A paragraph that a text repeats gets another digest each time, so that copies count.
    """
    edge = b"\n\n\n"  # before each text, as far back as cuts look, so that none depends on its neighbours
    data = np.frombuffer(edge + edge.join(texts) + b"\n", np.uint8)
    gaps = np.flatnonzero(data <= 32)
    before = data[np.maximum(gaps - 1, 0)].astype(np.uint32) * 31 + data[np.maximum(gaps - 2, 0)] * np.uint32(7) + data[np.maximum(gaps - 3, 0)]
    cuts = gaps[(data[gaps] == 10) | ((before * np.uint32(2654435761)) >> np.uint32(29) == 0)]
    ends = np.cumsum([len(edge) + len(t) for t in texts])
    starts = np.append(0, cuts[:-1] + 1)
    some = cuts > starts  # blank lines say nothing
    joined = data.tobytes()
    digest = xxhash.xxh64_intdigest
    keys = np.fromiter((digest(joined[a:b]) for a, b in zip(starts[some].tolist(), cuts[some].tolist(), strict=True)), np.uint64, int(some.sum()))
    owner = np.searchsorted(ends, starts[some])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))))[:len(keys)]
    copy = np.arange(len(keys)) - np.repeat(fresh, np.diff(np.append(fresh, len(keys))))
    return keys + copy.astype(np.uint64) * _MIX[0], np.bincount(owner, minlength=len(texts))


def _check(keys: np.ndarray) -> np.ndarray:
    h = (keys ^ keys >> np.uint64(31)) * _MIX[1]
    return (h ^ h >> np.uint64(29)).astype(np.uint32)


def _places(keys: np.ndarray, base: np.ndarray, third: np.ndarray, salt: int) -> Iterator[np.ndarray]:
    """The cell of each key in each third of its table."""
    for i, mix in enumerate(_MIX):
        h = (keys + np.uint64(salt)) * mix
        yield base + i * third + ((h ^ h >> np.uint64(32)) % third.astype(np.uint64)).astype(np.int64)


class Sketches:
    """One table for each text, side by side: signed counts, digests and their check values."""

    def __init__(self, cells: np.ndarray, salt: int = 0):
        self.third, self.salt = cells // 3, salt
        self.base = np.append(0, np.cumsum(cells))
        total = int(self.base[-1])
        self.count, self.key, self.check = np.zeros(total, np.int32), np.zeros(total, np.uint64), np.zeros(total, np.uint32)

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        for at in _places(keys, self.base[owner], self.third[owner], self.salt):
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.key, at, keys)
            np.bitwise_xor.at(self.check, at, _check(keys))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The digests left in each table with their owners, and which tables gave up all of them."""
        keys, owners = [], []
        while True:
            pure = np.flatnonzero((np.abs(self.count) == 1) & (self.check == _check(self.key)))
            if not len(pure):
                break
            owner = np.searchsorted(self.base, pure, "right") - 1
            order = np.lexsort((self.key[pure], owner))
            pure, owner = pure[order], owner[order]
            key = self.key[pure]
            once = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
            key, owner, sign = key[once], owner[once], self.count[pure[once]]
            self.add(key, owner, -sign)
            keys.append(key)
            owners.append(owner)
        stuck = np.searchsorted(self.base, np.flatnonzero((self.count != 0) | (self.key != 0)), "right") - 1
        done = np.ones(len(self.third), bool)
        done[stuck] = False
        none = np.empty(0, np.int64)
        return np.concatenate([none.astype(np.uint64), *keys]), np.concatenate([none, *owners]), done

    def published(self) -> list[str]:
        cells = np.zeros(len(self.count), [("count", "<i2"), ("key", "<u8"), ("check", "<u4")])
        cells["count"], cells["key"], cells["check"] = self.count, self.key, self.check
        return [base64.b64encode(cells[a:b].tobytes()).decode() for a, b in zip(self.base[:-1].tolist(), self.base[1:].tolist(), strict=True)]


def sketch(digests: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The published fingerprint of each text."""
    keys, counts = digests
    tables = Sketches(np.full(len(counts), CELLS))
    tables.add(keys, np.repeat(np.arange(len(counts)), counts))
    return tables.published()


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shared paragraphs over all paragraphs, for each pair of texts; two empty texts are alike.

    The differing paragraphs are read from the subtracted sketches. Pairs whose table is too
    small are tried again in one that grows with their paragraphs.
    """
    (keys, counts), (other_keys, other_counts) = one, other
    total = counts + other_counts
    owner, other_owner = np.repeat(np.arange(len(counts)), counts), np.repeat(np.arange(len(counts)), other_counts)
    differ = np.zeros(len(counts), np.int64)
    left, tries = np.arange(len(counts)), 0
    while len(left):
        cells = np.full(len(left), CELLS) if tries == 0 else 3 * (8 + (total[left] * (tries + 1)) // 4)
        tables = Sketches(cells, tries)
        place = np.full(len(counts), -1)
        place[left] = np.arange(len(left))
        for k, o, sign in ((keys, owner, 1), (other_keys, other_owner, -1)):
            mine = place[o] >= 0
            tables.add(k[mine], place[o[mine]], sign)
        _, found, done = tables.peel()
        differ[left[done]] = np.bincount(found, minlength=len(left))[done]
        left, tries = left[~done], tries + 1
    return np.where(total == 0, 1.0, (total - differ) / np.maximum(total + differ, 1))


def compare_versions(df: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Fingerprint a text column and other versions of it, and tell how alike they are.

    Adds ``fingerprint``, and for each column in ``versions`` ``<version>_fingerprint`` and
    ``near_<version>``, from 0 to 1. Null texts count as empty; equal texts have equal
    fingerprints and likeness 1. Columns already named like the new ones are replaced.
    """
    added = {c: "string" for c in ("fingerprint", *(f"{v}_fingerprint" for v in versions))} | {f"near_{v}": "double" for v in versions}
    base = df.drop(*added)
    schema = common.schema_with(base, ", ".join(f"{c} {kind}" for c, kind in added.items()))
    places = [base.columns.index(c) for c in (text, *versions)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [common.utf8(batch.column(i)) for i in places]
            for a, b in common.runs_by_size([sum(map(len, row)) for row in zip(*texts, strict=True)], 2 << 20):
                own, *others = [paragraph_digests(column[a:b]) for column in texts]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns, *(pa.array(sketch(d), pa.string()) for d in (own, *others)),
                     *(pa.array(likeness(own, d), pa.float64()) for d in others)], schema.names)

    return base.mapInArrow(compare, schema)
