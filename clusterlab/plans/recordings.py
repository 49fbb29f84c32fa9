"""Jobs that compare the catalogue's tracks with each other: same recordings, similar sound, medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.operators.cleaning import distinct_tracks, valid_loudness, valid_tracks
from clusterlab.operators.hot_keys import spread_join
from clusterlab.operators.indexing import bucketize, value_buckets
from clusterlab.operators.neighbours import nearest_neighbours
from clusterlab.operators.ordered import carry_forward, large_apart, running_total
from clusterlab.plans.sqltext import VALID_SQL, distinct_tracks_sql
from clusterlab.session import reliable_checkpoint
from clusterlab.sources import tables

SAME_LENGTH_SECONDS = 2
SIMILAR = 10
SOUND = ("loudness", "tempo", "duration")


def in_ranges(df: DataFrame, value: str) -> DataFrame:
    """``df`` with ``bucket``, the range of ``value`` out of about one for each shuffle partition."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bucketize(df, value, value_buckets(df, value, buckets))


# ------------------------------------------------------------------ the same recording twice

def recordings(tracks: DataFrame, gap: float = SAME_LENGTH_SECONDS) -> DataFrame:
    """Group tracks of one ``artist`` and ``title`` whose lengths follow each other closely.

    Along the order of duration, a track more than ``gap`` seconds longer than the one before it
    starts a new recording. Returns ``track_id``, ``recording_id`` (its smallest track_id) and
    ``tracks`` for recordings of two tracks and more.
    """
    keys, order, minute = ["artist", "title"], ["duration", "track_id"], F.floor(F.col("duration") / 60)

    def followers(rows: DataFrame, chunk: Column | None) -> DataFrame:
        """The tracks that don't start a recording, each with the one that starts theirs."""
        follows = carry_forward(rows, keys, chunk, order, F.col("duration"), "previous")
        starts = F.col("previous").isNull() | (F.col("duration") - F.col("previous") > gap)
        marked = carry_forward(follows, keys, chunk, order, F.when(starts, F.col("track_id")), "first_track", current=True)
        return marked.where(F.col("first_track").isNotNull() & ~F.col("track_id").eqNullSafe(F.col("first_track"))).select("track_id", "first_track")

    usual, large = large_apart(reliable_checkpoint(tracks), keys)
    later = reliable_checkpoint(followers(usual, None).unionByName(followers(large, minute)))
    groups = later.groupBy("first_track").agg(F.min("track_id").alias("least"), F.count(F.lit(1)).alias("followers")).select(
        "first_track", F.least("first_track", "least").alias("recording_id"), (F.col("followers") + 1).alias("tracks"))
    return (spread_join(later, groups, "first_track", "track_id").select("track_id", "recording_id", "tracks")
            .unionByName(groups.withColumnRenamed("first_track", "track_id")))


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that are the same recording under different ids: same artist and title, nearly the same length."""
    white = F.lit(" \t\r\n")
    title = F.lower(F.btrim(F.regexp_replace("title", "[ \t\r\n]+", " "), white))
    finite = C.positive("duration") & (F.col("duration") < float("inf"))
    tracks = valid_tracks(tables.song_info(spark, data_dir), finite, "artist_id", "title", "duration")
    named = tracks.select("track_id", F.btrim("artist_id", white).alias("artist"), title.alias("title"), "duration")
    return recordings(named.where((F.length("artist") > 0) & (F.length("title") > 0)))


DUPLICATE_RECORDINGS_SQL = r"""
WITH t AS (SELECT DISTINCT track_id, trim(artist_id, E' \t\r\n') AS artist, duration,
                  lower(trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), E' \t\r\n')) AS title
           FROM song_info WHERE duration IS NOT NULL AND isfinite(duration) AND duration > 0),
g AS (SELECT *, coalesce(duration - lag(duration) OVER o > 2, TRUE) AS starts FROM t WHERE artist <> '' AND title <> ''
      WINDOW o AS (PARTITION BY artist, title ORDER BY duration, track_id)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY artist, title ORDER BY duration, track_id) AS part FROM g)
SELECT track_id, recording_id, tracks FROM (
  SELECT track_id, min(track_id) OVER r AS recording_id, count(*) OVER r AS tracks FROM n WINDOW r AS (PARTITION BY artist, title, part))
WHERE tracks > 1
"""


# ------------------------------------------------------------------ neighbours by sound

def similar_by_sound(tracks: DataFrame, k: int = SIMILAR) -> DataFrame:
    """The ``k`` tracks nearest to each in scaled loudness, tempo and duration; exact.

    Of tracks with equal sound only the ``k + 1`` smallest ids can be anyone's neighbour, so only
    they are searched; all others of such a crowd get its ``k`` smallest ids, at distance 0.
    """
    stats = tracks.agg(*[f(c).alias(f"{n}_{c}") for c in SOUND for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    # Adding 0.0 turns a negative zero into zero, so that equal places are equal keys.
    scaled = [((F.col(c) - stats[f"mean_{c}"]) / stats[f"spread_{c}"] + 0.0 if stats[f"spread_{c}"] else F.lit(0.0)).alias(c) for c in SOUND]
    points = reliable_checkpoint(tracks.select("track_id", F.struct(*scaled).alias("place")))
    number = F.row_number().over(Window.partitionBy("place").orderBy("track_id"))
    first = reliable_checkpoint(points.withColumn("number", number).where(F.col("number") <= k + 1))
    searched = nearest_neighbours(first.select("track_id", "place.*"), "track_id", list(SOUND), k)
    crowds = first.where(F.col("number") <= k).groupBy("place").agg(F.sort_array(F.collect_list("track_id")).alias("ids"))
    rest = reliable_checkpoint(points.join(first.select("track_id"), "track_id", "left_anti"))
    answered = (spread_join(rest, crowds, "place", "track_id").select("track_id", F.posexplode("ids"))
                .select("track_id", (F.col("pos") + 1).alias("rank"), F.col("col").alias("neighbour_id"), F.lit(0.0).alias("distance")))
    return searched.unionByName(answered)


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every track with valid sound features, the ten tracks that sound most like it."""
    finite = F.greatest(*[F.abs(c) for c in SOUND]) < float("inf")
    usable = C.negative("loudness") & C.positive("tempo") & C.positive("duration") & finite
    return similar_by_sound(reliable_checkpoint(valid_tracks(tables.song_info(spark, data_dir), usable, *SOUND)))


def nearest_by_value(points: DataFrame, value: str) -> DataFrame:
    """For each track, the other track with the nearest ``value``, ties by id: ``nearest_id`` and ``distance``.

    Works on distinct values with their two smallest ids. Values are sorted in ranges, and a
    range gets the last value before it and the first behind it.
    """
    number = F.row_number().over(Window.partitionBy(value).orderBy("track_id"))
    values = (points.withColumn("_n", number).where(F.col("_n") <= 2).groupBy(value)
              .agg(F.min("track_id").alias("first"), F.max("track_id").alias("second")))
    values = reliable_checkpoint(in_ranges(reliable_checkpoint(values), value))
    here = F.struct(value, "first")
    found = carry_forward(values, [], F.col("bucket"), [value], here, "below")
    found = carry_forward(found, [], -F.col("bucket"), [-F.col(value)], here, "above")
    other = F.least(*[F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(value) - F.col(f"{side}.{value}")).alias("distance"),
                                                               F.col(f"{side}.first").alias("id"))) for side in ("below", "above")])
    joined = spread_join(points, found.select(value, "first", "second", other.alias("other")), value, "track_id")
    alone = F.col("first") == F.col("second")
    nearest = F.when(alone, F.col("other.id")).when(F.col("track_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return (joined.select("track_id", value, nearest.alias("nearest_id"), F.when(alone, F.col("other.distance")).otherwise(0.0).alias("distance"))
            .where(F.col("nearest_id").isNotNull()))


def nearest_loudness_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every track with valid loudness, the other track nearest to it in loudness."""
    return nearest_by_value(reliable_checkpoint(valid_loudness(tables.song_info(spark, data_dir))), "loudness")


NEAREST_LOUDNESS_TRACK_SQL = f"""
WITH p AS MATERIALIZED ({distinct_tracks_sql("loudness", VALID_SQL["loudness"])}),
v AS (SELECT loudness, min(track_id) AS first, (list_sort(list(track_id)))[2] AS second FROM p GROUP BY loudness),
n AS (SELECT *, lag(loudness) OVER o AS low, lag(first) OVER o AS low_id, lead(loudness) OVER o AS high, lead(first) OVER o AS high_id
      FROM v WINDOW o AS (ORDER BY loudness)),
c AS (SELECT p.track_id, p.loudness, CASE WHEN p.track_id = n.first THEN n.second ELSE n.first END AS nearest_id, 0.0::DOUBLE AS distance
      FROM p JOIN n USING (loudness) WHERE n.second IS NOT NULL
      UNION ALL SELECT first, loudness, low_id, loudness - low FROM n WHERE second IS NULL AND low IS NOT NULL
      UNION ALL SELECT first, loudness, high_id, high - loudness FROM n WHERE second IS NULL AND high IS NOT NULL)
SELECT track_id, loudness, nearest_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY distance, nearest_id) AS rn FROM c) WHERE rn = 1
"""


# ------------------------------------------------------------------ medians over the years

def group_medians(counted: DataFrame, keys: list[str]) -> DataFrame:
    """The exact median of ``value`` in each group, from rows of distinct values with their number ``n``.

    The two middle ranks are looked up in running totals, so no group is gathered in one task.
    """
    ranged = reliable_checkpoint(in_ranges(counted, "value"))
    upto = running_total(ranged, keys, F.col("bucket"), ["value"], "upto", F.col("n"))
    totals = ranged.groupBy(*keys).agg(F.sum("n").alias("total"))
    match = [upto[k].eqNullSafe(totals[k]) for k in keys]
    rows = upto.join(totals, match).select(*[upto[k] for k in keys], "value", "n", "upto", "total")
    middle = [F.floor((F.col("total") + i) / 2) for i in (1, 2)]
    hits = sum(((F.col("upto") >= m) & (F.col("upto") - F.col("n") < m)).cast("int") for m in middle)
    return rows.withColumn("hits", hits).where("hits > 0").groupBy(*keys).agg((F.sum(F.col("value") * F.col("hits")) / 2).alias("median"))


def sound_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median loudness, tempo and duration of each release year and each decade (year is null)."""
    tracks = reliable_checkpoint(distinct_tracks(tables.song_info(spark, data_dir).where("year > 0"), "year", *SOUND))
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    periods = F.explode(F.array(F.col("year"), F.lit(None).cast("int"))).alias("year")  # each row for its year and its decade
    valid = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(C.valid_feature(c), F.col(c)).alias("value")) for c in SOUND])
    values = (tracks.select("year", F.inline(valid)).where(F.col("value").isNotNull())
              .groupBy("year", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    counted = (values.select(decade, periods, "feature", "value", "n")
               .groupBy("decade", "year", "feature", "value").agg(F.sum("n").alias("n")))
    medians = group_medians(reliable_checkpoint(counted), ["decade", "year", "feature"]).groupBy("decade", "year").agg(
        *[F.max(F.when(F.col("feature") == c, F.col("median"))).alias(f"median_{c}") for c in SOUND])
    sizes = tracks.groupBy("year").agg(F.count(F.lit(1)).alias("tracks")).select(decade, periods, "tracks").groupBy("decade", "year").agg(
        F.sum("tracks").alias("tracks"))
    match = (sizes["decade"] == medians["decade"]) & sizes["year"].eqNullSafe(medians["year"])
    return sizes.join(medians, match, "left").select(sizes["decade"], sizes["year"], "tracks", *[f"median_{c}" for c in SOUND])


SOUND_BY_YEAR_SQL = f"""
WITH t AS (SELECT DISTINCT track_id, year, loudness, tempo, duration FROM song_info WHERE year > 0)
SELECT CAST(year // 10 * 10 AS INTEGER) AS decade, year, count(*) AS tracks,
       {", ".join(f"median({c}) FILTER (WHERE {VALID_SQL[c]}) AS median_{c}" for c in SOUND)}
FROM t GROUP BY GROUPING SETS ((year // 10 * 10), (year // 10 * 10, year))
"""
