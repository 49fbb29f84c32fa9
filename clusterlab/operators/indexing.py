"""Row indexing, order statistics and repeatable sampling.

None of these sorts the whole table in one task: a dense index is built from a range
partitioning plus per-partition offsets, and order statistics are found by bucketing
values on approximate quantiles and then scanning only the buckets that hold the ranks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.functions.columns import keyed_uniform
from clusterlab.session import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_index(df: DataFrame, order_cols: list[str], idx_col: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based row index in ``order_cols`` order.

    The rows are range-partitioned and sorted within partitions; each row's position in
    its partition is taken from ``monotonically_increasing_id`` and fixed with a reliable
    checkpoint, so recomputing a lost partition cannot shift the numbering. Partition
    sizes (one row per partition) give the offsets, which are broadcast back. The order
    keys should be unique; ties get an arbitrary but fixed order.
    """
    n_parts = _partitions(df, partitions)
    ranged = reliable_checkpoint(df.repartitionByRange(n_parts, *order_cols)
                                 .sortWithinPartitions(*order_cols)
                                 .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range partition, so this window is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    indexed = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    out_cols = [c for c in df.columns]
    return indexed.select((F.col("_offset") + position).alias(idx_col), *out_cols)


def value_buckets(df: DataFrame, value_col: str, buckets: int, rel_error: float | None = None) -> list[float]:
    """Split points that cut ``value_col`` into about ``buckets`` ranges of similar row counts.

    The ranks of the points are off by a quarter of a range at most, unless ``rel_error`` is given.
    """
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(value_col, probs, rel_error or 0.25 / buckets)
    return sorted(set(q for q in qs if q is not None))


def bucketize(df: DataFrame, value_col: str, splits: list[float], out_col: str = "bucket") -> DataFrame:
    """Label rows with the index of the range (between consecutive splits) holding the value."""
    if not splits:
        return df.withColumn(out_col, F.lit(0))
    full = [float("-inf")] + list(splits) + [float("inf")]
    tmp = f"{out_col}_d"
    b = Bucketizer(splits=full, inputCol=value_col, outputCol=tmp, handleInvalid="keep")
    return b.transform(df).withColumn(out_col, F.col(tmp).cast("int")).drop(tmp)


def order_statistics(hist: DataFrame, value_col: str, weight_col: str, ranks: list[int],
                     buckets: int | None = None) -> dict[int, float]:
    """Exact values at 1-based ``ranks`` of the weighted multiset ``(value, weight)``.

    Values are bucketed on approximate quantiles; the per-bucket weights (one row per
    bucket) locate the bucket of each rank, and only those buckets are scanned with a
    running sum. Returns ``{rank: value}``; ranks outside 1..total are left out.
    """
    if not ranks:
        return {}
    nb = buckets or _partitions(hist, None)
    splits = value_buckets(hist, value_col, nb)
    b = bucketize(hist, value_col, splits)
    totals = sorted((r["bucket"], r["w"]) for r in
                    b.groupBy("bucket").agg(F.sum(weight_col).alias("w")).collect())
    targets = []
    for rank in sorted(set(ranks)):
        before = 0
        for bucket, w in totals:
            if rank <= before + w:
                targets.append((rank, bucket, rank - before))
                break
            before += w
    if not targets:
        return {}
    spark = hist.sparkSession
    t = spark.createDataFrame(targets, "rank long, bucket int, local long")
    wanted = sorted({bucket for _, bucket, _ in targets})
    running = Window.partitionBy("bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = (b.filter(F.col("bucket").isin(wanted))
           .withColumn("_cum", F.sum(weight_col).over(running)))
    hits = (cum.join(F.broadcast(t), "bucket")
            .filter(F.col("_cum") >= F.col("local"))
            .groupBy("rank").agg(F.min(value_col).alias("value")))
    return {int(r["rank"]): float(r["value"]) for r in hits.collect()}


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int, salt: str = "sample") -> DataFrame:
    """Keep each key with probability ``fraction``, decided by a keyed hash.

    The same seed keeps the same keys however the data is split, and all copies of a key
    are kept or dropped together.
    """
    return df.filter(keyed_uniform(key, seed, salt) < F.lit(float(fraction)))
