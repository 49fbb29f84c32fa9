"""Results kept up to date from the feed, corrected whenever a late measurement arrives.

Each micro-batch stores its new measurements, derives the result of the tracks it touches from
their measurements without and with the new ones, and logs the rows that differ: new, changed or
withdrawn. The newest entry of each row is the result. It depends only on the measurements, not
on the order or the parts in which they came. Nothing is ever rewritten but the folders of a
batch that is replayed after a stop, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clusterlab.functions import columns as C
from clusterlab.operators.hot_keys import spread_join
from clusterlab.operators.ordered import carry_forward
from clusterlab.sources.tables import HOTNESS_UPDATES
from clusterlab.sources.versions import path_exists
from clusterlab.streaming.hotness_feed import bucket_of

BUCKETS = 32
SHARP_CHANGE = 0.3
MEASUREMENT = ("update_id", "track_id", "song_hotness", "measured_at")
_STORED = StructType([*[HOTNESS_UPDATES[c] for c in MEASUREMENT], StructField("batch_id", LongType()), StructField("bucket", IntegerType())])


def _stored(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/measurements"
    return spark.read.schema(_STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _STORED)


def add_measurements(batch: DataFrame, batch_id: int, out_dir: str, derive: Callable[[DataFrame], DataFrame], keys: list[str]) -> None:
    """Store a batch's new measurements and log what they change in ``derive``'s result.

    ``derive`` takes measurements and returns rows unique in ``keys``, each from one track alone.
    Measurements lie in buckets by track, and only the buckets that the batch touches are read.
    """
    spark = batch.sparkSession
    rows = (batch.where(C.present("song_hotness")).select(*MEASUREMENT).dropDuplicates(["update_id"])
            .withColumn("bucket", bucket_of("track_id", BUCKETS)))
    touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
    earlier = _stored(spark, out_dir).where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
    new = rows.join(earlier.select("bucket", "update_id"), ["bucket", "update_id"], "left_anti")
    own = f"{out_dir}/measurements/batch_id={batch_id}"
    new.select(*MEASUREMENT, "bucket").hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(own)
    new = _stored(spark, out_dir).where(F.col("batch_id") == batch_id).select(*MEASUREMENT)
    before = spread_join(earlier.select(*MEASUREMENT), new.select("track_id").distinct(), "track_id", "update_id").select(*MEASUREMENT)
    old, now = (derive(part) for part in (before, before.unionByName(new)))
    values = [c for c in now.columns if c not in keys]
    old, now = (part.select(*keys, F.struct(*values).alias(name)) for part, name in ((old, "_old"), (now, "row")))
    changes = old.join(now, keys, "full").where(~F.col("_old").eqNullSafe(F.col("row"))).drop("_old")
    changes.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")


def current_rows(spark: SparkSession, out_dir: str, derive: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    """The result as it stands: the newest entry of each row, unless it was withdrawn."""
    path = f"{out_dir}/changes"
    if not path_exists(spark, path):
        return derive(_stored(spark, out_dir).select(*MEASUREMENT))
    newest = spark.read.parquet(path).groupBy(*keys).agg(F.max_by("row", "batch_id").alias("row"))
    return newest.where(F.col("row").isNotNull()).select(*keys, "row.*")


def keep_corrected(feed: DataFrame, out_dir: str, derive: Callable[[DataFrame], DataFrame], keys: list[str]):
    """Keep ``derive``'s result over the feed in ``out_dir``; started again, it goes on where it stopped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            add_measurements(batch, batch_id, out_dir, derive, keys)
        finally:
            batch.unpersist()

    return (feed.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(write)
            .trigger(availableNow=True).start())


def _day(time: str = "measured_at"):
    return F.floor(F.unix_seconds(time) / 86400)


def hotness_jumps(measurements: DataFrame, least: float = SHARP_CHANGE) -> DataFrame:
    """Measurements that differ by ``least`` or more from the one before them of the same track."""
    order = ["measured_at", "update_id"]
    rows = carry_forward(measurements, ["track_id"], _day(), order, F.col("song_hotness"), "previous_hotness")
    change = F.round(F.col("song_hotness") - F.col("previous_hotness"), 6)
    return (rows.withColumn("change", change).where(F.abs("change") >= least)
            .select("update_id", "track_id", "measured_at", "previous_hotness", "song_hotness", "change"))


def hotness_versions(measurements: DataFrame) -> DataFrame:
    """Each track's hotness as versions that follow each other without gaps.

    Of measurements at the same moment the one with the greatest update_id holds; neighbouring
    ones with equal values are one version, from its first moment up to the next version's.
    """
    one = measurements.groupBy("track_id", "measured_at").agg(F.max_by("song_hotness", "update_id").alias("song_hotness"))
    rows = carry_forward(one, ["track_id"], _day(), ["measured_at"], F.col("song_hotness"), "previous")
    starts = F.when(~F.col("song_hotness").eqNullSafe(F.col("previous")), F.col("measured_at"))
    rows = carry_forward(rows, ["track_id"], _day(), ["measured_at"], starts, "valid_from", current=True)
    versions = rows.groupBy("track_id", "valid_from").agg(F.min_by("song_hotness", "measured_at").alias("song_hotness"),
                                                          F.count(F.lit(1)).alias("measurements"))
    ended = carry_forward(versions, ["track_id"], -_day("valid_from"), [-F.unix_micros("valid_from")], F.col("valid_from"), "valid_to")
    return ended.select("track_id", "song_hotness", "valid_from", "valid_to", "measurements")
