"""Histogram sort: deal documents into shards of near-equal bytes with one exchange.

Documents are ordered by a hashed key that keeps equal texts side by side. Exact byte counts
below candidate key boundaries are taken over all partitions at once; the ranges that hold a
shard's end are probed again, 2,048 finer boundaries at a time, until the boundary lies within
the tolerance. Only then do rows move, once, to their shard.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common

# A key has 44 bits of the text's hash above 18 bits of the row id's hash, so that a group of
# equal texts is one key range, which can still be cut when it outweighs a shard.
GROUP_BITS = 18
KEY_BITS = 62
PROBE_BITS = (51, 40, 29, 18, 9, 0)


def sort_key(text: str, row_id: str) -> Column:
    group = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 20)
    return F.shiftleft(group, GROUP_BITS).bitwiseOR(F.pmod(F.xxhash64(row_id), F.lit(1 << GROUP_BITS)))


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.001, group_slack: float = 0.01) -> list[int]:
    """The ``shards - 1`` keys that cut ``keys`` (key, size) into near-equal sums of size.

    A boundary is accepted within ``tolerance`` of a shard's size. Beside a single group of
    equal texts it may be off by ``group_slack`` to keep the group whole; a heavier group is cut.
    """
    splitters: dict[int, int] = {}
    pending: dict[int, tuple[int, list[int]]] = {0: (0, list(range(1, shards)))}
    share, above = 0.0, KEY_BITS
    for bits in PROBE_BITS:
        if not pending:
            break
        parent, probe = F.shiftright("key", above), F.shiftright("key", bits)
        inside = keys if above == KEY_BITS else keys.where(parent.isin(list(pending)))
        counted = inside.groupBy(probe.alias("probe")).agg(F.sum("size").alias("size")).collect()
        by_parent: dict[int, list[tuple[int, int]]] = {}
        for row in sorted(counted):
            by_parent.setdefault(row["probe"] >> (above - bits), []).append((row["probe"], row["size"]))
        if above == KEY_BITS:
            share = sum(row["size"] for row in counted) / shards
        following: dict[int, tuple[int, list[int]]] = {}
        allowed = share * (tolerance if bits > GROUP_BITS else group_slack if bits == GROUP_BITS else tolerance)
        for code, (below, wanted) in pending.items():
            for probe_code, size in by_parent.get(code, []):
                for shard in [s for s in wanted if s * share < below + size]:
                    left, right = shard * share - below, below + size - shard * share
                    if min(left, right) <= allowed or bits == 0:
                        splitters[shard] = (probe_code + (right < left)) << bits
                    else:
                        following.setdefault(probe_code, (below, []))[1].append(shard)
                    wanted = [s for s in wanted if s != shard]
                below += size
            for shard in wanted:  # the end of the range, or an empty table
                splitters[shard] = (code + 1) << above
        pending, above = following, bits
    return [splitters[s] for s in range(1, shards)]


def shard_by_bytes(df: DataFrame, text: str, row_id: str, shards: int = 16) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (gapless from 0 in its shard).

    Every row gets a place: null texts count as empty, repeated rows each take a slot, and an
    empty table stays empty. Columns already named like the new ones are replaced. Slots follow
    a hash within a shard, so reading a shard in slot order reads it shuffled.
    """
    spark: SparkSession = df.sparkSession
    keyed = (df.withColumn("size", F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1)
             .withColumn("_key", sort_key(text, row_id)))
    keys = keyed.select(F.col("_key").alias("key"), "size").persist(StorageLevel.MEMORY_AND_DISK)
    splitters = find_splitters(keys, shards)
    keys.unpersist()
    shard = sum((F.when(F.col("_key") >= s, 1).otherwise(0) for s in splitters), F.lit(0))
    parts = max(4, 4 * common.shuffle_partitions(spark) // shards)
    return common.numbered(keyed.withColumn("shard", shard.cast("int")), ["shard"], ["_key", row_id], "slot",
                           F.xxhash64("_key", row_id), parts).drop("_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes over all documents, with each document's slot."""
    docs = common.table(spark, data_dir, "documents").select("doc_id", "text")
    body = F.coalesce(F.col("text"), F.lit(""))
    placed = shard_by_bytes(docs.withColumn("text_crc32", F.crc32(body.cast("binary"))), "text", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
