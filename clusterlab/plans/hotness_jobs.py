"""Jobs over the popularity feed in the order of time: jumps, versions, charts, cluster moves, training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.operators.cleaning import distinct_tracks
from clusterlab.operators.hot_keys import spread_join
from clusterlab.operators.indexing import bucketize, value_buckets
from clusterlab.operators.kmeans import nearest_2d
from clusterlab.operators.ordered import large_apart, running_max, running_sums, running_total
from clusterlab.plans.feed_jobs import feed
from clusterlab.plans.kmeans_jobs import ROUNDS, combined_hotness_model, kmeans_2d_sql
from clusterlab.session import reliable_checkpoint, work_dir
from clusterlab.sources import tables
from clusterlab.sources.versions import write_next
from clusterlab.streaming import corrected as K
from clusterlab.streaming.hotness_feed import run_to_end

CHART_LENGTH = 40
MEMORY_DAYS = 7
_VALID = "song_hotness IS NOT NULL AND NOT isnan(song_hotness)"


def stream_hotness_jumps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measurements at which a track's song hotness jumps or drops by 0.3 or more.

    ``out_dir`` (default: a new folder under the checkpoint folder) keeps the reported jumps;
    running again with the same ``out_dir`` takes in new measurements, late ones included.
    """
    out_dir = out_dir or work_dir(spark, "hotness_jumps")
    run_to_end(K.keep_corrected(feed(spark, data_dir), out_dir, K.hotness_jumps, ["update_id"]))
    return K.current_rows(spark, out_dir, K.hotness_jumps, ["update_id"])


STREAM_HOTNESS_JUMPS_SQL = f"""
SELECT update_id, track_id, measured_at, previous_hotness, song_hotness, round(song_hotness - previous_hotness, 6) AS change
FROM (SELECT *, lag(song_hotness) OVER (PARTITION BY track_id ORDER BY measured_at, update_id) AS previous_hotness
      FROM (SELECT DISTINCT * FROM hotness_updates WHERE {_VALID}))
WHERE abs(round(song_hotness - previous_hotness, 6)) >= {K.SHARP_CHANGE}
"""


def track_hotness_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each track's song hotness as dated versions, to look up its value at any past moment.

    ``out_dir`` keeps the history as in :func:`stream_hotness_jumps`; the feed may be loaded in
    several parts and in any order.
    """
    out_dir, keys = out_dir or work_dir(spark, "hotness_history"), ["track_id", "valid_from"]
    run_to_end(K.keep_corrected(feed(spark, data_dir), out_dir, K.hotness_versions, keys))
    return K.current_rows(spark, out_dir, K.hotness_versions, keys).select("track_id", "song_hotness", "valid_from", "valid_to", "measurements")


TRACK_HOTNESS_HISTORY_SQL = f"""
WITH m AS (SELECT track_id, measured_at, arg_max(song_hotness, update_id) AS v FROM hotness_updates WHERE {_VALID} GROUP BY ALL),
s AS (SELECT *, lag(v) OVER o IS DISTINCT FROM v AS starts FROM m WINDOW o AS (PARTITION BY track_id ORDER BY measured_at)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY track_id ORDER BY measured_at) AS version FROM s),
g AS (SELECT track_id, version, min(v) AS song_hotness, min(measured_at) AS valid_from, count(*) AS measurements FROM n GROUP BY ALL)
SELECT track_id, song_hotness, valid_from, lead(valid_from) OVER (PARTITION BY track_id ORDER BY version) AS valid_to, measurements FROM g
"""


def week_start(time: str = "measured_at"):
    """The Monday of the UTC week that holds ``time``, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(time) / 86400)  # day 0 was a Thursday
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_ranks(updates: DataFrame) -> DataFrame:
    """All artists of each week by the summed hotness of their tracks' latest measurements."""
    counted = updates.where(C.unit_interval("song_hotness"))
    latest = (counted.groupBy(week_start().alias("week_start"), "track_id")
              .agg(F.max_by(F.struct("artist_id", "song_hotness"), F.struct("measured_at", "update_id")).alias("m")))
    scores = (latest.where(F.length("m.artist_id") > 0).groupBy("week_start", F.col("m.artist_id").alias("artist_id"))
              .agg(F.count(F.lit(1)).alias("tracks"), F.round(F.sum("m.song_hotness"), 6).alias("score")))
    scores = reliable_checkpoint(scores.withColumn("_order", -F.col("score")))
    splits = value_buckets(scores, "_order", int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = running_total(bucketize(scores, "_order", splits), ["week_start"], F.col("bucket"), ["_order", "artist_id"], "rank")
    return ranked.select("week_start", F.col("rank").cast("int").alias("rank"), "artist_id", "tracks", "score")


def weekly_artist_chart(spark: SparkSession, data_dir: str, length: int = CHART_LENGTH) -> DataFrame:
    """The top artists of each week by measured song hotness, with their rank in the week before."""
    ranks = reliable_checkpoint(weekly_ranks(tables.hotness_updates(spark, data_dir)))
    before = ranks.select(F.date_add("week_start", 7).alias("week_start"), "artist_id", F.col("rank").alias("previous_rank"))
    return (ranks.where(F.col("rank") <= length).join(before, ["week_start", "artist_id"], "left")
            .select("week_start", "rank", "artist_id", "tracks", "score", "previous_rank"))


WEEKLY_ARTIST_CHART_SQL = f"""
WITH l AS (SELECT CAST(date_trunc('week', measured_at) AS DATE) AS week_start, track_id,
                  arg_max(artist_id, (measured_at, update_id)) AS artist_id, arg_max(song_hotness, (measured_at, update_id)) AS v
           FROM hotness_updates WHERE {_VALID} AND song_hotness > 0 AND song_hotness <= 1 GROUP BY ALL),
s AS (SELECT week_start, artist_id, count(*) AS tracks, round(sum(v), 6) AS score FROM l WHERE artist_id <> '' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY score DESC, artist_id) AS INTEGER) AS rank FROM s)
SELECT r.week_start, r.rank, r.artist_id, r.tracks, r.score, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.artist_id = r.artist_id AND b.week_start = r.week_start - INTERVAL 7 DAY WHERE r.rank <= {CHART_LENGTH}
"""


def cluster_moves(updates: DataFrame, centroids: dict[int, tuple[float, float]]) -> DataFrame:
    """Tracks per week, by their nearest centroid in that week and in the last earlier week with a measurement.

    A track's latest measurement of a week decides. Without centroids there are no rows.
    """
    if not centroids:
        return updates.sparkSession.createDataFrame([], "week_start date, from_cluster int, to_cluster int, tracks bigint")
    latest = (updates.where(C.present("artist_hotness") & C.present("song_hotness"))
              .groupBy(week_start().alias("week_start"), "track_id")
              .agg(F.max_by(F.struct("artist_hotness", "song_hotness"), F.struct("measured_at", "update_id")).alias("m"))
              .select("week_start", "track_id", "m.*"))
    weeks = Window.partitionBy("track_id").orderBy("week_start")  # one row for each week of a track
    placed = latest.withColumn("to_cluster", nearest_2d("artist_hotness", "song_hotness", centroids).cast("int"))
    return (placed.withColumn("from_cluster", F.lag("to_cluster").over(weeks))
            .groupBy("week_start", "from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("tracks")))


def weekly_cluster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tracks move between the catalogue's combined-hotness clusters from week to week."""
    _, model = combined_hotness_model(spark, data_dir)
    return cluster_moves(tables.hotness_updates(spark, data_dir), model.centroids["combined_hotness"])


WEEKLY_CLUSTER_MOVES_SQL = f"""
WITH {", ".join(kmeans_2d_sql())},
l AS (SELECT CAST(date_trunc('week', measured_at) AS DATE) AS week_start, track_id,
             arg_max(artist_hotness, (measured_at, update_id)) AS ax, arg_max(song_hotness, (measured_at, update_id)) AS ay
      FROM hotness_updates WHERE {_VALID} AND artist_hotness IS NOT NULL AND NOT isnan(artist_hotness) GROUP BY ALL),
n AS (SELECT week_start, track_id, CAST(cluster_id AS INTEGER) AS to_cluster
      FROM (SELECT *, row_number() OVER (PARTITION BY week_start, track_id
                                         ORDER BY sqrt((ax - cx) * (ax - cx) + (ay - cy) * (ay - cy)), cluster_id) AS rn
            FROM l, c{ROUNDS}) WHERE rn = 1),
m AS (SELECT *, lag(to_cluster) OVER (PARTITION BY track_id ORDER BY week_start) AS from_cluster FROM n)
SELECT week_start, from_cluster, to_cluster, count(*) AS tracks FROM m GROUP BY ALL
"""


def training_rows(updates: DataFrame, tracks: DataFrame, memory_days: int = MEMORY_DAYS) -> DataFrame:
    """Each valid measurement of a known track with what had been received before it was taken.

    ``tracks`` holds track_id, loudness, tempo and duration, one row per track. Measurements and the
    moments at which they become known, or too old to count, are put in one order of time, and
    running values are read off at each measurement. So no measurement is paired with its past.
    """
    valid = updates.where(C.unit_interval("song_hotness")).dropDuplicates(["update_id"])
    valid = reliable_checkpoint(valid.select("update_id", "track_id", "artist_id", "song_hotness", "measured_at",
                                             F.greatest("measured_at", "received_at").alias("known_at")))
    # Rows at the same moment: measurements (event 0) first, since only what was known earlier counts for them.
    hour, order = F.floor(F.unix_seconds("at") / 3600), ["at", "event"]

    def repeated(rows: DataFrame, *moments: tuple[Column, int, int]) -> DataFrame:
        """Each row once for each moment, with its time ``at``, its ``event`` and the measurements ``n`` it adds."""
        return rows.select("*", F.inline(F.array(*[F.struct(at.alias("at"), F.lit(event).alias("event"), F.lit(n).alias("n")) for at, event, n in moments])))

    def with_last(rows: DataFrame, chunk: Column | None) -> DataFrame:
        moments = repeated(rows, (F.col("measured_at"), 0, 0), (F.col("known_at"), 1, 1))
        learned = F.when(F.col("event") == 1, F.struct("measured_at", "update_id", "song_hotness"))
        found = running_max(moments, ["track_id"], chunk, order, learned, "last").where("event = 0")
        return found.select(*rows.columns, F.col("last.song_hotness").alias("last_hotness"))

    def with_artist(rows: DataFrame, chunk: Column | None) -> DataFrame:
        expires = F.col("measured_at") + F.expr(f"INTERVAL {memory_days} DAYS")
        moments = (repeated(rows, (F.col("measured_at"), 0, 0), (F.col("known_at"), 1, 1), (expires, 1, -1))
                   .where((F.col("event") == 0) | (F.col("known_at") < expires)))
        exact = F.col("song_hotness").cast("decimal(28,18)")  # sums of decimals leave nothing behind when values expire
        summed = running_sums(moments, ["artist_id"], chunk, order, {
            "artist_measurements": F.col("n"), "artist_total": F.when(F.col("n") > 0, exact).when(F.col("n") < 0, -exact)}).where("event = 0")
        mean = F.when(F.col("artist_measurements") > 0, F.col("artist_total").cast("double") / F.col("artist_measurements"))
        return summed.select("update_id", "track_id", "measured_at", "song_hotness", "last_hotness", "artist_measurements", mean.alias("artist_mean"))

    known, partitions = valid, int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for key, add in (("track_id", with_last), ("artist_id", with_artist)):
        usual, large = large_apart(known, [key])
        # Each measurement is shuffled once, before it is repeated for its moments.
        known = reliable_checkpoint(add(usual.repartition(partitions, key), None).unionByName(add(large, hour)))
    features = tracks.select("track_id", *[F.when(C.valid_feature(f) & (F.abs(f) < float("inf")), F.col(f)).alias(f)
                                           for f in ("loudness", "tempo", "duration")])
    return (spread_join(known, features, "track_id", "update_id")
            .select("update_id", "track_id", "measured_at", "song_hotness", "loudness", "tempo", "duration", "last_hotness",
                    "artist_measurements", "artist_mean"))


def hotness_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A table for learning to predict song hotness without looking into the future.

    Each run writes the table's next version in ``out_dir``, by default a new folder under the
    checkpoint folder.
    """
    tracks = distinct_tracks(tables.song_info(spark, data_dir), "loudness", "tempo", "duration")
    return write_next(training_rows(tables.hotness_updates(spark, data_dir), tracks), out_dir or work_dir(spark, "hotness_training"))


HOTNESS_TRAINING_SET_SQL = f"""
WITH m AS MATERIALIZED (SELECT DISTINCT * FROM hotness_updates WHERE {_VALID} AND song_hotness > 0 AND song_hotness <= 1),
s AS (SELECT DISTINCT track_id, CASE WHEN isfinite(loudness) AND loudness < 0 THEN loudness END AS loudness,
             CASE WHEN isfinite(tempo) AND tempo > 0 THEN tempo END AS tempo,
             CASE WHEN isfinite(duration) AND duration > 0 THEN duration END AS duration FROM song_info),
t AS (SELECT m.update_id, arg_max(k.song_hotness, (k.measured_at, k.update_id)) AS last_hotness FROM m
      JOIN m k ON k.track_id = m.track_id AND k.measured_at < m.measured_at AND k.received_at < m.measured_at GROUP BY ALL),
a AS (SELECT m.update_id, count(*) AS n, avg(k.song_hotness) AS mean FROM m
      JOIN m k ON k.artist_id = m.artist_id AND k.measured_at < m.measured_at AND k.received_at < m.measured_at
                  AND k.measured_at >= m.measured_at - INTERVAL {MEMORY_DAYS} DAY GROUP BY ALL)
SELECT m.update_id, m.track_id, m.measured_at, m.song_hotness, s.loudness, s.tempo, s.duration, t.last_hotness,
       coalesce(a.n, 0) AS artist_measurements, a.mean AS artist_mean
FROM m JOIN s USING (track_id) LEFT JOIN t USING (update_id) LEFT JOIN a USING (update_id)
"""
