"""SimHash near-duplicate groups by joining a binary trie of fingerprints with itself.

Only distinct fingerprints are compared. Two that differ in at most four bits agree in at least
two of six blocks, so each fingerprint is dealt once for every pair of blocks, to the bucket
those two blocks name. In a bucket the fingerprints form a binary trie. Pairs of nodes are
walked down together, counting the bits in which they differ, and dropped as soon as the count
exceeds the limit or everything below them is already connected. A bucket reports a spanning
forest rather than pairs, so a large group of copies costs one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common
from clusterlab.operators.hot_keys import spread_join
from clusterlab.session import reliable_checkpoint

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
_WALKED_AT_ONCE = 1 << 19


def fingerprints(texts: list[bytes], words: int = SHINGLE_WORDS) -> list[int]:
    """64-bit SimHashes of the word shingles; a text without words has fingerprint zero.

    A bit is set when it is set in over half of the shingle hashes, repeated shingles included.
    """
    hashes: list[int] = []
    counts = []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        found = text.lower().split()
        if len(found) <= words:
            shingles = [b" ".join(found)] if found else []
        else:
            joined = b" ".join(found)
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
            starts = [0, *ends[:-words].tolist()]
            shingles = map(joined.__getitem__, map(slice, starts, (ends[words - 1:] - 1).tolist()))
        before = len(hashes)
        hashes.extend(digest(s, SEED) for s in shingles)
        counts.append(len(hashes) - before)
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    found, at = [], 0
    for n in counts:
        majority = 2 * bits[at:at + n].sum(axis=0, dtype=np.int32) > n
        found.append(int(np.packbits(majority, bitorder="little").view("<u8")[0]))
        at += n
    return found


def with_fingerprints(df: DataFrame, text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash`` (the 64 bits as a signed long); null texts count as empty."""
    base = df.drop("simhash")
    schema = common.schema_with(base, "simhash long")
    at = base.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common.free_kept()
        for batch in batches:
            codes: list[int] = []
            for texts in common.text_runs(batch.column(at), 1 << 18):
                codes += fingerprints(texts, words)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(codes, np.uint64).view(np.int64))], schema.names)

    return base.mapInArrow(add, schema)


def _roots(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; labels are positions of a group's first member."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := labels[labels], labels):
            labels = above
    return labels


def connect(codes: np.ndarray, shared_bits: int, most_bits: int = MOST_BITS) -> np.ndarray:
    """For sorted distinct codes, the position of the first code each is connected to.

    Codes are compared only if their top ``shared_bits`` agree. The walk keeps pairs of trie
    nodes, as ranges of the sorted codes, with the number of bits in which their paths differ.
    """
    n = len(codes)
    labels = np.arange(n)
    if n < 2:
        return labels
    near = np.flatnonzero((np.bitwise_count(codes[1:] ^ codes[:-1]) <= most_bits)
                          & ((codes[1:] ^ codes[:-1]) >> np.uint64(64 - shared_bits) == 0))
    labels = _roots(labels, near, near + 1)
    top = codes >> np.uint64(64 - shared_bits)
    first = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
    last = np.append(first[1:], n)
    many = last - first > 1
    first, last = first[many], last[many]
    waiting = [(64 - shared_bits, np.stack([first, last, first, last]), np.zeros(len(first), np.int64))]
    while waiting:
        depth, pairs, apart = waiting.pop()
        if pairs.shape[1] > _WALKED_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, half:], apart[half:]), (depth, pairs[:, :half], apart[:half])]
            continue
        # Pairs below which all codes are in one group already have nothing to add.
        changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
        a, a_end, b, b_end = pairs
        settled = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels[a] == labels[b])
        pairs, apart = pairs[:, ~settled], apart[~settled]
        a, a_end, b, b_end = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        close = single & (np.bitwise_count(codes[a] ^ codes[b]) <= most_bits)
        labels = _roots(labels, a[close], b[close])
        pairs, apart = pairs[:, ~single], apart[~single]
        if depth == 0 or not pairs.shape[1]:
            continue
        a, a_end, b, b_end = pairs
        bit = np.uint64(1 << (depth - 1))
        below = ~np.uint64((1 << depth) - 1)
        a_mid = np.clip(np.searchsorted(codes, codes[a] & below | bit), a, a_end)
        b_mid = np.clip(np.searchsorted(codes, codes[b] & below | bit), b, b_end)
        same = a == b
        grown = [(np.stack([a, a_mid, b, b_mid]), apart), (np.stack([a_mid, a_end, b_mid, b_end]), apart),
                 (np.stack([a, a_mid, b_mid, b_end]), apart + 1),
                 (np.stack([a_mid, a_end, b, b_mid])[:, ~same], apart[~same] + 1)]
        pairs = np.concatenate([p for p, _ in grown], axis=1)
        apart = np.concatenate([x for _, x in grown])
        some = (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (apart <= most_bits)
        some &= ~((pairs[0] == pairs[2]) & (pairs[1] - pairs[0] == 1))  # a code beside itself
        waiting.append((depth - 1, pairs[:, some], apart[some]))
    return labels


# Six blocks of the 64 bits as (lowest bit, width); any two of them name a bucket.
_BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
_ARRANGED = [[*pair, *(i for i in range(6) if i not in pair)] for pair in combinations(range(6), 2)]


def _arrange(codes: np.ndarray, order: list[int]) -> np.ndarray:
    out = np.zeros_like(codes)
    for i in order:
        low, width = _BLOCKS[i]
        out = out << np.uint64(width) | codes >> np.uint64(low) & np.uint64((1 << width) - 1)
    return out


def _restore(codes: np.ndarray, order: list[int]) -> np.ndarray:
    out = np.zeros_like(codes)
    for i in reversed(order):
        low, width = _BLOCKS[i]
        out |= (codes & np.uint64((1 << width) - 1)) << np.uint64(low)
        codes = codes >> np.uint64(width)
    return out


def links(codes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges (``a``, ``b``) that connect distinct fingerprints (``simhash``) as their pairs do."""
    if not 0 <= most_bits <= 4:
        raise ValueError("six blocks find pairs up to four differing bits")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for i, order in enumerate(_ARRANGED):
                arranged = _arrange(own, order)
                width = _BLOCKS[order[0]][1] + _BLOCKS[order[1]][1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), i, np.int32)), pa.array((arranged >> np.uint64(64 - width)).astype(np.int32)),
                     pa.array(arranged.view(np.int64))], ["arrangement", "bucket", "code"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("arrangement", pa.int32()), ("code", pa.int64())]))
        kinds, dealt = held["arrangement"].to_numpy(), held["code"].to_numpy().view(np.uint64)
        for i in np.unique(kinds):
            order = _ARRANGED[i]
            mine = np.sort(dealt[kinds == i])
            labels = connect(mine, _BLOCKS[order[0]][1] + _BLOCKS[order[1]][1], most_bits)
            linked = np.flatnonzero(labels != np.arange(len(mine)))
            yield pa.RecordBatch.from_arrays([pa.array(_restore(mine[linked], order).view(np.int64)),
                                              pa.array(_restore(mine[labels[linked]], order).view(np.int64))], ["a", "b"])

    dealt = codes.select("simhash").mapInArrow(deal, "arrangement int, bucket int, code long")
    return (dealt.repartition("arrangement", "bucket").select("arrangement", "code")
            .mapInArrow(join, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (``a``, ``b``) as (``node``, ``root``), root the smallest node.

    Each round hangs every node's larger neighbours below its smallest one, then does the same
    for the smaller ones, which at least halves the depth. Rounds go on until nothing moves.
    """
    def settle(pairs: DataFrame) -> DataFrame:
        """Pairs (node, smaller node) with the two steps of a round applied."""
        both = pairs.select("node", "root").union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        up = (both.where("root > node").join(least, "node")
              .select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        return (up.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                .union(least.select("node", F.col("least").alias("root")))).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    pairs = reliable_checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    before = state(pairs)
    while before[0]:
        pairs = reliable_checkpoint(settle(pairs))
        now = state(pairs)
        if now == before:
            break
        before = now
    return pairs


def near_duplicates(df: DataFrame, text: str, row_id: str, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Each row's id, ``simhash`` and group: its smallest id ``component_id`` and fingerprint ``root``.

    Texts without words share fingerprint zero and are linked like any other. Repeated rows
    stay repeated; null ids never name a group unless it has no other.
    """
    coded = reliable_checkpoint(with_fingerprints(df.select(row_id, text), text, words).select(row_id, "simhash"))
    nodes = coded.groupBy("simhash").agg(F.min(row_id).alias("_first"))
    found = components(links(nodes, most_bits)).withColumnRenamed("node", "simhash")
    rooted = reliable_checkpoint(nodes.join(found, "simhash", "left").withColumn("root", F.coalesce("root", "simhash")))
    smallest = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = spread_join(rooted, smallest, "root", "simhash").select("simhash", "component_id", "root")
    return spread_join(coded, named, "simhash", row_id).select(row_id, "simhash", "component_id", "root")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(common.table(spark, data_dir, "documents"), "text", "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
