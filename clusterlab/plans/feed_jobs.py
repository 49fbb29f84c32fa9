"""Jobs over the popularity feed: streaming landing and aggregates, late rows, catalogue merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.operators.cleaning import distinct_tracks
from clusterlab.plans.kmeans_jobs import seeds_2d
from clusterlab.session import work_dir
from clusterlab.sources import tables
from clusterlab.sources.versions import read_latest, write_next
from clusterlab.streaming import hotness_feed as S

# A pattern, so that the table is found as a file and as a folder of files.
FEED_FILES = "hotness_updates.parque[t]"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurements as a stream."""
    return S.read_feed(spark, f"{data_dir.rstrip('/')}/{FEED_FILES}")


def stream_hotness_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the feed into a table, dropping re-sent measurements; restartable.

    ``out_dir`` (default: a new folder under the checkpoint folder) holds the landed table
    and the stream checkpoint; running again with the same ``out_dir`` resumes.
    """
    out_dir = out_dir or work_dir(spark, "hotness_landed")
    S.run_to_end(S.land(feed(spark, data_dir), f"{out_dir}/landed", f"{out_dir}/_checkpoints/landed"))
    return S.landed_rows(spark, f"{out_dir}/landed")


STREAM_HOTNESS_INGEST_SQL = "SELECT DISTINCT * FROM hotness_updates"


def stream_track_hotness_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per track, the latest valid song-hotness measurement, kept as the feed streams in."""
    out_dir = out_dir or work_dir(spark, "hotness_latest")
    S.run_to_end(S.keep_latest(feed(spark, data_dir), f"{out_dir}/latest", f"{out_dir}/_checkpoints/latest"))
    if not S.path_exists(spark, f"{out_dir}/latest"):  # no valid measurement yet
        return S.latest_valid_song_hotness(S.landed_rows(spark, f"{out_dir}/latest"))
    return spark.read.parquet(f"{out_dir}/latest").select("track_id", "song_hotness", "measured_at", "update_id")


STREAM_TRACK_HOTNESS_LATEST_SQL = """
SELECT track_id, song_hotness, measured_at, update_id FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY measured_at DESC, update_id DESC) AS rn
  FROM hotness_updates WHERE song_hotness IS NOT NULL AND NOT isnan(song_hotness)) WHERE rn = 1
"""


def stream_hourly_artist_hotness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly mean song hotness per artist; rows received over two hours after the hour are set aside.

    ``out_dir/hours`` gets each hour once, when it closes. Running again with the same ``out_dir``
    takes in new files. The result also holds the hours that are still open at the end of the feed.
    """
    out_dir = out_dir or work_dir(spark, "hotness_hourly")
    S.run_to_end(S.emit_hours(feed(spark, data_dir), out_dir))
    return S.hours_so_far(spark, out_dir)


STREAM_HOURLY_ARTIST_HOTNESS_SQL = """
WITH u AS (SELECT DISTINCT * FROM hotness_updates WHERE song_hotness IS NOT NULL AND NOT isnan(song_hotness))
SELECT artist_id, date_trunc('hour', measured_at) AS window_start, count(*) AS updates,
       avg(song_hotness) AS mean_song_hotness
FROM u WHERE received_at <= date_trunc('hour', measured_at) + INTERVAL 3 HOUR
GROUP BY artist_id, date_trunc('hour', measured_at)
"""


def late_update_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements received more than two hours after they were taken."""
    u = tables.hotness_updates(spark, data_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("measured_at")
    late = u.filter(delay > F.lit(S.LATE_AFTER_SECONDS * 1_000_000))
    return (late.select("update_id", "track_id", "measured_at", "received_at",
                        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
            .dropDuplicates(["update_id"]))


LATE_UPDATE_QUARANTINE_SQL = """
SELECT DISTINCT update_id, track_id, measured_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(measured_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM hotness_updates WHERE epoch_us(received_at) - epoch_us(measured_at) > 7200000000
"""


def stream_assign_combined_hotness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each streamed measurement labelled with its nearest fixed hotness centroid."""
    out_dir = out_dir or work_dir(spark, "hotness_assigned")
    cents = seeds_2d(spark, data_dir)
    S.run_to_end(S.assign_stream(feed(spark, data_dir), cents, f"{out_dir}/assigned",
                                 f"{out_dir}/_checkpoints/assigned"))
    return spark.read.parquet(f"{out_dir}/assigned").drop("batch_id")


STREAM_ASSIGN_COMBINED_HOTNESS_SQL = """
WITH u AS (SELECT DISTINCT update_id, track_id, artist_hotness AS x, song_hotness AS y FROM hotness_updates
           WHERE artist_hotness IS NOT NULL AND NOT isnan(artist_hotness)
             AND song_hotness IS NOT NULL AND NOT isnan(song_hotness)),
c AS (SELECT cluster_id, x AS cx, y AS cy FROM cluster_seeds WHERE feature = 'combined_hotness'),
d AS (SELECT u.update_id, u.track_id, c.cluster_id, sqrt((u.x - c.cx) * (u.x - c.cx) + (u.y - c.cy) * (u.y - c.cy)) AS distance,
             row_number() OVER (PARTITION BY u.update_id ORDER BY sqrt((u.x - c.cx) * (u.x - c.cx) + (u.y - c.cy) * (u.y - c.cy)), c.cluster_id) AS rn
      FROM u, c)
SELECT update_id, track_id, CAST(cluster_id AS INTEGER) AS cluster_id, distance FROM d WHERE rn = 1
"""


# ------------------------------------------------------------------ catalogue merge

MERGED_COLUMNS = ("song_hotness", "artist_hotness")


def latest_per_track(updates: DataFrame, value: str) -> DataFrame:
    """Per track, the value, time and id of its latest update with that value present."""
    best = (updates.filter(C.present(value)).groupBy("track_id")
            .agg(F.max(F.struct("measured_at", "update_id", value)).alias("b")))
    return best.select("track_id", F.col(f"b.{value}").alias(f"new_{value}"),
                       F.struct(F.col("b.measured_at").alias("measured_at"), F.col("b.update_id").alias("update_id"))
                       .alias(f"new_{value}_from"))


def merge_hotness(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest valid hotness updates to the catalogue rows (one per track).

    Each value keeps the (measured_at, update_id) it came from, and only a later update
    replaces it. So updates may be merged in any order, in parts and repeatedly.
    """
    merged = catalogue
    for value in MERGED_COLUMNS:
        newer = F.col(f"new_{value}_from").isNotNull() & (
            F.col(f"{value}_from").isNull() | (F.col(f"new_{value}_from") > F.col(f"{value}_from")))
        merged = (merged.join(latest_per_track(updates, value), "track_id", "left")
                  .withColumns({value: F.when(newer, F.col(f"new_{value}")).otherwise(F.col(value)),
                                f"{value}_from": F.when(newer, F.col(f"new_{value}_from")).otherwise(F.col(f"{value}_from"))}))
    return merged.select(*catalogue.columns)


def upsert_song_hotness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest valid hotness measurements into a catalogue table.

    The catalogue at ``out_dir/catalogue`` starts from song_info, one row per track. Each run
    writes its next version, so a run that stops midway changes nothing. Updates for unknown
    tracks are added to ``out_dir/quarantine`` once. Running again with the same updates
    leaves both unchanged.
    """
    out_dir = out_dir or work_dir(spark, "hotness_catalogue")
    catalogue = read_latest(spark, f"{out_dir}/catalogue")
    if catalogue is None:
        source = "struct<measured_at: timestamp, update_id: bigint>"
        catalogue = (distinct_tracks(tables.song_info(spark, data_dir), *MERGED_COLUMNS)
                     .withColumns({f"{value}_from": F.lit(None).cast(source) for value in MERGED_COLUMNS}))
    updates = tables.hotness_updates(spark, data_dir)
    unknown = updates.join(catalogue.select("track_id"), "track_id", "left_anti").select(*updates.columns)
    earlier = read_latest(spark, f"{out_dir}/quarantine")
    write_next((unknown if earlier is None else earlier.unionByName(unknown)).dropDuplicates(["update_id"]), f"{out_dir}/quarantine")
    merged = write_next(merge_hotness(catalogue, updates), f"{out_dir}/catalogue")
    return merged.select("track_id", *MERGED_COLUMNS, F.greatest(*[F.col(f"{value}_from.measured_at") for value in MERGED_COLUMNS])
                         .alias("hotness_updated_at"))


UPSERT_SONG_HOTNESS_SQL = """
WITH c AS (SELECT DISTINCT track_id, song_hotness, artist_hotness FROM song_info),
u AS (SELECT DISTINCT * FROM hotness_updates),
s AS (SELECT track_id, arg_max(song_hotness, (measured_at, update_id)) AS v, max(measured_at) AS at FROM u
      WHERE song_hotness IS NOT NULL AND NOT isnan(song_hotness) GROUP BY track_id),
a AS (SELECT track_id, arg_max(artist_hotness, (measured_at, update_id)) AS v, max(measured_at) AS at FROM u
      WHERE artist_hotness IS NOT NULL AND NOT isnan(artist_hotness) GROUP BY track_id)
SELECT c.track_id, coalesce(s.v, c.song_hotness) AS song_hotness, coalesce(a.v, c.artist_hotness) AS artist_hotness,
       CASE WHEN s.at IS NULL THEN a.at WHEN a.at IS NULL THEN s.at ELSE greatest(s.at, a.at) END AS hotness_updated_at
FROM c LEFT JOIN s ON s.track_id = c.track_id LEFT JOIN a ON a.track_id = c.track_id
"""
