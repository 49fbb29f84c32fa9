"""Draw the documents of a corpus whose words resemble a target collection.

Runs of one to three words are hashed into buckets. A bucket's gain is the logarithm of how much
more often the target fills it than the corpus does, and a document's weight is the sum of gains
over its word runs. A random draw in proportion to the weights takes the highest sums of weight
and noise.

Weights are exact whole numbers from bits alone: the bucket counts of a document are held as bit
planes, one bit for each bucket. Each is ANDed with the bit planes of the gains, and the set bits
count for the power of two that both planes stand for.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common
from clusterlab.llm.word_table import marked_words
from clusterlab.operators.indexing import dense_index
from clusterlab.session import reliable_checkpoint

BUCKETS = 10_000
_RUN_BYTES = 4 << 20
_TOGETHER = 64  # documents whose planes are built in one step


def _letters() -> np.ndarray:
    """What each byte counts as: small letters, digits and all beyond ASCII stay, the rest are gaps."""
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    table[48:58] = np.arange(48, 58)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


_LETTERS = _letters()


def _clean(data: np.ndarray) -> None:
    data[:] = _LETTERS[data]


@functools.lru_cache(4096)
def _shift_table(size: int) -> np.ndarray:
    """For each byte of a checksum, what it becomes once ``size`` more bytes have followed."""
    zeros = bytes(size)
    bits = [zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros, 0) for i in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for i, value in enumerate(bits):
        table[i // 8, np.arange(256) >> i % 8 & 1 == 1] ^= np.uint32(value)
    return table


def joined_checksums(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of strings joined, from that of each and the size of the second."""
    distinct, which = np.unique(sizes, return_inverse=True)
    tables = np.array([_shift_table(int(s)) for s in distinct], np.uint32).reshape(-1)
    at = which * 1024
    out = second.copy()
    for i in range(4):
        out ^= tables[at + 256 * i + (first >> np.uint32(8 * i) & np.uint32(255))]
    return out


def word_runs(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every run of one to three words, and each text's number of words."""
    words, per_text = marked_words(texts, _clean)
    coded = words.dictionary_encode()
    plain = [w.lstrip(b" ") for w in coded.dictionary.to_numpy(zero_copy_only=False)]
    code = coded.indices.to_numpy()
    sizes = np.fromiter(map(len, plain), np.int64, len(plain))[code]
    owner, code, sizes = (x[sizes > 0] for x in (np.repeat(np.arange(len(texts)), per_text), code, sizes))
    alone = np.fromiter(map(zlib.crc32, plain), np.uint32, len(plain))[code]
    opening = np.fromiter((zlib.crc32(w + b" ") for w in plain), np.uint32, len(plain))[code]
    two = joined_checksums(opening[:-1], alone[1:], sizes[1:])
    opening_two = joined_checksums(opening[:-2], opening[1:-1], sizes[1:-1] + 1)
    three = joined_checksums(opening_two, alone[2:], sizes[2:])
    within_two, within_three = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
    owners = np.concatenate([owner, owner[1:][within_two], owner[2:][within_three]])
    sums = np.concatenate([alone, two[within_two], three[within_three]])
    return owners, sums % np.uint32(buckets), np.bincount(owner, minlength=len(texts))


def bit_planes(counts: np.ndarray) -> np.ndarray:
    """Rows of whole numbers as bits: plane, row, then 64 columns to a word."""
    most = int(counts.max(initial=0))
    padded = np.zeros((len(counts), -(-counts.shape[1] // 64) * 64), np.min_scalar_type(most))
    padded[:, :counts.shape[1]] = counts
    planes = [padded.dtype.type(1 << i) for i in range(most.bit_length())]
    bits = [np.packbits(padded & plane != 0, axis=1).view(np.uint64) for plane in planes]
    return np.array(bits, np.uint64).reshape(-1, len(counts), padded.shape[1] // 64)


def weights(owners: np.ndarray, buckets: np.ndarray, texts: int, gains: np.ndarray) -> np.ndarray:
    """The sum of gains over the word runs of each text, by counting the bits that planes share."""
    signed = [(sign, bit_planes(np.maximum(sign * gains, 0)[None])[:, 0]) for sign in (1, -1)]
    factors = np.concatenate([sign * (1 << np.arange(len(planes))) for sign, planes in signed])
    gain_planes = np.concatenate([planes for _, planes in signed])
    order = np.argsort(owners, kind="stable")
    owners, buckets = owners[order], buckets[order].astype(np.int64)
    out = np.zeros(texts, np.int64)
    for first in range(0, texts, _TOGETHER):
        a, b = np.searchsorted(owners, [first, first + _TOGETHER])
        rows = min(_TOGETHER, texts - first)
        cells = (owners[a:b] - first) * len(gains) + buckets[a:b]
        counts = np.bincount(cells, minlength=rows * len(gains)).reshape(rows, -1)
        for i, plane in enumerate(bit_planes(counts)):
            used = np.flatnonzero(plane.any(axis=1))
            shared = np.bitwise_count(plane[used, None] & gain_planes).sum(axis=2, dtype=np.int64)
            out[first + used] += shared @ factors << i
    return out


def bucket_counts(df: DataFrame, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; only these sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in common.batch_runs(batch, 0, _RUN_BYTES):
                held += np.bincount(word_runs(texts, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(held[filled])], ["bucket", "runs"])

    sums = df.select(text).mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["runs"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(df: DataFrame, text: str, row_id: str, gains: np.ndarray) -> DataFrame:
    """One row per text: its id, ``n_words``, ``n_features`` (word runs) and ``weight``."""
    shared = df.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket
    schema = common.schema_with(df.select(row_id), "n_words long, n_features long, weight long")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in common.batch_runs(batch, 1, _RUN_BYTES):
                owners, buckets, words = word_runs(texts, len(shared.value))
                found = [words, np.bincount(owners, minlength=len(texts)), weights(owners, buckets, len(texts), shared.value)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found)], schema.names)

    return df.select(row_id, text).mapInArrow(add, schema)


def resample(df: DataFrame, text: str, row_id: str, target: DataFrame, target_text: str, percent: int = 5,
             least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the texts with at least ``least_words`` words, as a target would have them.

    Returns ``row_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row; rows that are
    not drawn have no rank. Equal scores go by id, a null id first. Null and empty texts have weight
    0 and are never drawn; repeated rows take part each by itself; other columns are left out. An
    empty corpus or target is fine.
    """
    gains = bucket_gains(bucket_counts(df, text, buckets), bucket_counts(target, target_text, buckets))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(row_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = reliable_checkpoint(weigh(df, text, row_id, gains).withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    ordered = dense_index(scored.where(long_enough).withColumn("_order", -F.col("score")), ["_order", row_id], "_place")
    ranked = ordered.withColumn("rank", F.when(F.col("_place") < drawn, F.col("_place") + 1))
    columns = [row_id, "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark texts, and its rank if it is drawn."""
    return resample(common.table(spark, data_dir, "documents"), "text", "doc_id", common.table(spark, data_dir, "benchmark"), "text")
