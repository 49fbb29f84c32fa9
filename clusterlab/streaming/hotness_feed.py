"""The popularity feed as a stream: landing, latest value per track, hourly means.

Every job reads the feed folder with Structured Streaming, keeps its progress in a
checkpoint folder, and writes with exactly-once semantics, so it can be stopped and
restarted at any point: a restarted query resumes from the last committed micro-batch,
and a replayed micro-batch overwrites its own output instead of adding to it.

Re-sent measurements repeat the whole row, including ``received_at``. Landed rows are laid out
by their day of receipt, and a new batch is compared with the days it touches. That finds every
copy without stream state, and keeps rows however late or out of order their files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clusterlab.functions import columns as C
from clusterlab.operators import kmeans as K
from clusterlab.sources.tables import HOTNESS_UPDATES
from clusterlab.sources.versions import path_exists
from clusterlab.session import reliable_checkpoint

LATE_AFTER_SECONDS = 2 * 3600


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream (explicit schema; files picked up in arrival order).

    ``path`` is a folder or a pattern; its files may come in any order.
    """
    reader = spark.readStream.schema(HOTNESS_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landed_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed measurements, without the columns that lay them out."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], HOTNESS_UPDATES)
    return spark.read.schema(HOTNESS_UPDATES).parquet(table_dir).select(*HOTNESS_UPDATES.names)


def append_new(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Append the measurements of a micro-batch that no earlier one had; returns what it added.

    A re-sent row repeats ``received_at``, so all copies of it share a day of receipt, and only
    the days that the batch touches are looked up. Nothing is too late. A replayed batch leaves
    its own earlier output out of the comparison and replaces it.
    """
    spark, own = batch.sparkSession, f"{table_dir}/batch_id={batch_id}"
    rows = batch.dropDuplicates(["update_id"]).withColumn("received_day", F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    if path_exists(spark, table_dir) and (days := [r[0] for r in rows.select("received_day").distinct().collect()]):
        layout = StructType([*HOTNESS_UPDATES.fields, *StructType.fromDDL("batch_id long, received_day int").fields])
        earlier = (spark.read.schema(layout).parquet(table_dir)
                   .where(F.col("received_day").isin(days) & (F.col("batch_id") != batch_id)).select("received_day", "update_id"))
        rows = rows.join(earlier, ["received_day", "update_id"], "left_anti")
    rows.select(*HOTNESS_UPDATES.names, "received_day").write.mode("overwrite").partitionBy("received_day").parquet(own)
    return landed_rows(spark, own)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def land(feed: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    """Append the feed without re-sent measurements to a Parquet table, exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, batch_id, table_dir)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ latest value per track

def latest_valid_song_hotness(feed: DataFrame) -> DataFrame:
    """Per track, the valid measurement with the greatest (measured_at, update_id).

    ``max`` of a struct is idempotent, so re-sent rows change nothing and need no
    de-duplication; the aggregation state holds one row per track.
    """
    valid = feed.filter(C.present("song_hotness"))
    best = valid.groupBy("track_id").agg(F.max(F.struct("measured_at", "update_id", "song_hotness")).alias("b"))
    return best.select("track_id", F.col("b.song_hotness").alias("song_hotness"),
                       F.col("b.measured_at").alias("measured_at"), F.col("b.update_id").alias("update_id"))


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_by_key(batch: DataFrame, table_dir: str, key: str, order_cols: list[str], buckets: int) -> None:
    """Merge ``batch`` into a Parquet table partitioned by a hash bucket of ``key``.

    Only the buckets the batch touches are read, merged (the row with the greatest
    ``order_cols`` wins per key) and rewritten with dynamic partition overwrite. The
    merged rows are checkpointed before the write so the rewrite never reads the files it
    replaces. Re-applying a batch gives the same table.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn("bucket", bucket_of(key, buckets))
    touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    cols = [c for c in incoming.columns if c != "bucket"]
    both = incoming.select(*cols, "bucket")
    if path_exists(spark, table_dir):
        current = spark.read.parquet(table_dir).filter(F.col("bucket").isin(touched))
        both = current.select(*cols, "bucket").unionByName(both)
    order = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in cols if c not in order_cols and c != key])
    merged = (both.groupBy("bucket", key).agg(F.max(order).alias("_w"))
              .select("bucket", key, *[F.col(f"_w.{c}").alias(c) for c in cols if c != key]))
    reliable_checkpoint(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("bucket").parquet(table_dir)


def keep_latest(feed: DataFrame, table_dir: str, checkpoint: str, buckets: int = 16):
    """Stream the latest valid song hotness per track into an upserted table."""
    latest = latest_valid_song_hotness(feed)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table_dir, "track_id", ["measured_at", "update_id"], buckets)

    return (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start())


# ------------------------------------------------------------------ hourly means per artist

def hour_window(ts: str = "measured_at"):
    """The hour of UTC that holds ``ts``, whatever the session's time zone."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
    return start, start + F.expr("INTERVAL 1 HOUR")


HOUR_SUMS = "artist_id string, window_start timestamp, updates long, total double, closes long, batch_id long"
HOURS = "artist_id string, window_start timestamp, updates long, mean_song_hotness double, batch_id long"


def _kept(spark: SparkSession, path: str, shape: str) -> DataFrame:
    return spark.read.schema(shape).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], shape)


def _received_until(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> int:
    """The latest moment of receipt in the batches so far, in microseconds; far in the past without any."""
    clock = _kept(spark, f"{out_dir}/clock", "received_until long, batch_id long")
    if before_batch is not None:
        clock = clock.where(F.col("batch_id") < before_batch)
    return clock.agg(F.coalesce(F.max("received_until"), F.lit(-2**62))).first()[0]


def _hourly_means(sums: DataFrame) -> DataFrame:
    return (sums.groupBy("artist_id", "window_start").agg(F.sum("updates").alias("updates"), F.sum("total").alias("total"))
            .select("artist_id", "window_start", "updates", (F.col("total") / F.col("updates")).alias("mean_song_hotness")))


def add_hourly(batch: DataFrame, batch_id: int, out_dir: str, close_after_seconds: int = LATE_AFTER_SECONDS) -> None:
    """Add a batch to the sums per artist and hour, and emit the hours that have closed since the last one.

    The feed's own moments of receipt are the clock: an hour closes once a row is received later
    than its end plus the allowed delay. It is then written to ``hours`` once and never again. Late
    rows go to ``late``, as do rows from files that come out of order, after their hour was emitted.
    Each batch writes folders of its own, which a replay replaces.
    """
    spark = batch.sparkSession
    start, end = hour_window()
    before = _received_until(spark, out_dir, batch_id)
    rows = (append_new(batch, batch_id, f"{out_dir}/landed")
            .withColumns({"window_start": start, "closes": F.unix_micros(end) + close_after_seconds * 1_000_000}).persist())
    try:
        latest = rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
        clock = before if latest is None else max(before, latest)
        late = (F.unix_micros("received_at") > F.col("closes")) | (F.col("closes") < before)
        valid = rows.where(C.present("song_hotness"))
        valid.where(late).select(*HOTNESS_UPDATES.names).write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
        (valid.where(~late).groupBy("artist_id", "window_start", "closes")
         .agg(F.count(F.lit(1)).alias("updates"), F.sum("song_hotness").alias("total"))
         .write.mode("overwrite").parquet(f"{out_dir}/sums/batch_id={batch_id}"))
    finally:
        rows.unpersist()
    closed = _kept(spark, f"{out_dir}/sums", HOUR_SUMS).where((F.col("closes") >= before) & (F.col("closes") < clock) & (F.col("batch_id") <= batch_id))
    _hourly_means(closed).write.mode("overwrite").parquet(f"{out_dir}/hours/batch_id={batch_id}")
    spark.range(1).select(F.lit(clock).alias("received_until")).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/clock/batch_id={batch_id}")


def emit_hours(feed: DataFrame, out_dir: str, close_after_seconds: int = LATE_AFTER_SECONDS):
    """Stream the feed through :func:`add_hourly`; started again, it goes on where it stopped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        add_hourly(batch, batch_id, out_dir, close_after_seconds)

    return (feed.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/hourly").foreachBatch(write)
            .trigger(availableNow=True).start())


def hours_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The emitted hours, and as they stand now those that are still open."""
    still_open = _kept(spark, f"{out_dir}/sums", HOUR_SUMS).where(F.col("closes") >= _received_until(spark, out_dir))
    return _kept(spark, f"{out_dir}/hours", HOURS).drop("batch_id").unionByName(_hourly_means(still_open))


# ------------------------------------------------------------------ nearest fixed centroid

def assign_stream(feed: DataFrame, centroids: dict, table_dir: str, checkpoint: str):
    """Label each measurement with its nearest fixed 2-D centroid (exactly once)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = append_new(batch, batch_id, f"{table_dir}_landed").filter(C.present("artist_hotness") & C.present("song_hotness"))
        rows.select("update_id", "track_id",
                    K.nearest_2d("artist_hotness", "song_hotness", centroids).cast("int").alias("cluster_id"),
                    K.distance_to_nearest_2d("artist_hotness", "song_hotness", centroids).alias("distance")
                    ).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())
