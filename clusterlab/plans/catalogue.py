"""Catalogue jobs: validity filters, data-quality reports, top lists and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.operators import cleaning as CL
from clusterlab.operators import ranking as R
from clusterlab.plans.sqltext import STRICT_HOTNESS_SQL, VALID_SQL, distinct_tracks_sql
from clusterlab.sources import tables

TOP_N = 40
AUDIO_FEATURES = ("loudness", "duration", "tempo")
TOP_FEATURES = ("loudness", "duration", "tempo", "song_hotness")


def _songs(spark, data_dir):
    return tables.song_info(spark, data_dir)


# ------------------------------------------------------------------ validity filters

def valid_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose loudness is a usable negative number."""
    return CL.valid_loudness(_songs(spark, data_dir))


def valid_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose tempo is a usable positive number."""
    return CL.valid_tempo(_songs(spark, data_dir))


def valid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose duration is a usable positive number."""
    return CL.valid_duration(_songs(spark, data_dir))


def valid_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with both hotness values present (no range check)."""
    return CL.valid_hotness(_songs(spark, data_dir))


def valid_combined_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with both hotness values in (0, 1]."""
    return CL.valid_combined_hotness(_songs(spark, data_dir))


def valid_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song rows fit for artist analysis."""
    return CL.valid_artists(_songs(spark, data_dir))


def known_familiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with a known artist familiarity."""
    return CL.known_familiarity(_songs(spark, data_dir))


VALID_LOUDNESS_SQL = distinct_tracks_sql("loudness", VALID_SQL["loudness"])
VALID_TEMPO_SQL = distinct_tracks_sql("tempo", VALID_SQL["tempo"])
VALID_DURATION_SQL = distinct_tracks_sql("duration", VALID_SQL["duration"])
VALID_HOTNESS_SQL = distinct_tracks_sql("artist_hotness, song_hotness", VALID_SQL["song_hotness"])
VALID_COMBINED_HOTNESS_SQL = distinct_tracks_sql("artist_hotness, song_hotness", STRICT_HOTNESS_SQL)
VALID_ARTISTS_SQL = distinct_tracks_sql(
    "trim(artist_id) AS artist_id, trim(artist_name) AS artist_name, artist_familiarity",
    "artist_familiarity IS NOT NULL AND NOT isnan(artist_familiarity) AND artist_familiarity > 0 "
    "AND artist_hotness IS NOT NULL AND NOT isnan(artist_hotness) "
    "AND length(trim(artist_id)) > 0 AND length(trim(artist_name)) > 0")
KNOWN_FAMILIARITY_SQL = distinct_tracks_sql(
    "artist_id, artist_familiarity", "artist_familiarity IS NOT NULL AND NOT isnan(artist_familiarity)")


# ------------------------------------------------------------------ quality reports

def duplicate_track_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks delivered more than once, with their number of rows."""
    return (_songs(spark, data_dir).groupBy("track_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_TRACK_REPORT_SQL = ("SELECT track_id, count(*) AS copies FROM song_info GROUP BY track_id "
                              "HAVING count(*) > 1")


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists delivered under two or more distinct trimmed names."""
    s = _songs(spark, data_dir).select(F.trim("artist_id").alias("artist_id"), F.trim("artist_name").alias("name"))
    named = s.filter((F.length("artist_id") > 0) & (F.length("name") > 0)).distinct()
    return (named.groupBy("artist_id").agg(F.sort_array(F.collect_list("name")).alias("names"))
            .withColumn("n_names", F.size("names").cast("int")).filter(F.col("n_names") >= 2))


ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, list_sort(list(name)) AS names, CAST(count(*) AS INTEGER) AS n_names
FROM (SELECT DISTINCT trim(artist_id) AS artist_id, trim(artist_name) AS name FROM song_info
      WHERE length(trim(artist_id)) > 0 AND length(trim(artist_name)) > 0)
GROUP BY artist_id HAVING count(*) >= 2
"""


def familiarity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose tracks carry two or more distinct familiarity values.

    Distinct values, minimum and maximum do not depend on track copies, so the catalogue
    is aggregated without de-duplicating tracks.
    """
    s = _songs(spark, data_dir).filter(C.present("artist_familiarity")).select("artist_id", "artist_familiarity")
    pairs = s.distinct()
    return (pairs.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("values"), F.min("artist_familiarity").alias("min_familiarity"),
                 F.max("artist_familiarity").alias("max_familiarity"))
            .filter(F.col("values") >= 2))


FAMILIARITY_CONFLICTS_SQL = """
SELECT artist_id, count(DISTINCT artist_familiarity) AS "values", min(artist_familiarity) AS min_familiarity,
       max(artist_familiarity) AS max_familiarity
FROM song_info WHERE artist_familiarity IS NOT NULL AND NOT isnan(artist_familiarity)
GROUP BY artist_id HAVING count(DISTINCT artist_familiarity) >= 2
"""

QUALITY_COLUMNS = ("duration", "loudness", "tempo", "artist_familiarity", "artist_hotness", "song_hotness")


def catalogue_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: tracks whose value is null, NaN, out of range, or valid."""
    tracks = CL.distinct_tracks(_songs(spark, data_dir), *QUALITY_COLUMNS)
    aggs = []
    for c in QUALITY_COLUMNS:
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"{c}__nulls"),
                 F.count_if(col.isNotNull() & F.isnan(col)).alias(f"{c}__nans"),
                 F.count_if(C.present(c) & ~C.in_range(c)).alias(f"{c}__out"),
                 F.count_if(C.present(c) & C.in_range(c)).alias(f"{c}__valid")]
    wide = tracks.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__nans").alias("nans"), F.col(f"{c}__out").alias("out_of_range"),
                        F.col(f"{c}__valid").alias("valid")) for c in QUALITY_COLUMNS]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _quality_sql() -> str:
    rng = {"duration": "{c} > 0", "loudness": "{c} < 0", "tempo": "{c} > 0",
           "artist_familiarity": "{c} > 0 AND {c} <= 1", "artist_hotness": "{c} > 0 AND {c} <= 1",
           "song_hotness": "{c} > 0 AND {c} <= 1"}
    parts = []
    for c in QUALITY_COLUMNS:
        ok = rng[c].format(c=c)
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE isnan({c})) AS nans, "
            f"count(*) FILTER (WHERE NOT isnan({c}) AND NOT ({ok})) AS out_of_range, "
            f"count(*) FILTER (WHERE NOT isnan({c}) AND ({ok})) AS valid FROM t")
    cols = ", ".join(QUALITY_COLUMNS)
    return f"WITH t AS (SELECT DISTINCT track_id, {cols} FROM song_info)\n" + "\nUNION ALL\n".join(parts)


CATALOGUE_QUALITY_REPORT_SQL = _quality_sql()


# ------------------------------------------------------------------ top lists

def top_songs_by_feature(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` highest tracks of each feature, ties by track_id."""
    pts = R.feature_points(_songs(spark, data_dir), list(TOP_FEATURES))
    return R.top_per_group(pts, "feature", "value", "track_id", n).select("feature", "rank", "track_id", "value")


def _top_sql(feature: str, n: int = TOP_N) -> str:
    return (f"SELECT '{feature}' AS feature, CAST(row_number() OVER (ORDER BY v DESC, track_id) AS INTEGER) AS rank, "
            f"track_id, v AS value FROM ({distinct_tracks_sql(f'{feature} AS v', VALID_SQL[feature])}) "
            f"ORDER BY v DESC, track_id LIMIT {n}")


TOP_SONGS_BY_FEATURE_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_top_sql(f)})" for f in TOP_FEATURES)


def _combined_points(songs: DataFrame) -> DataFrame:
    strict = songs.filter(C.strict_hotness())
    return strict.select("track_id", F.lit("combined").alias("feature"),
                         ((F.col("artist_hotness") + F.col("song_hotness")) / 2).alias("value"))


def _overlaps(lists: DataFrame, reference: str, features) -> DataFrame:
    ref = lists.filter(F.col("feature") == reference).select("track_id")
    hits = (lists.filter(F.col("feature").isin(list(features))).join(ref, "track_id", "left_semi")
            .groupBy("feature").agg(F.count(F.lit(1)).alias("overlap")))
    spark = lists.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(hits, "feature", "left").select("feature", F.coalesce("overlap", F.lit(0)).cast("bigint")
                                                       .alias("overlap"))


def top_songs_overlap(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """For loudness, duration and tempo: how many top tracks are also top by song hotness."""
    pts = R.feature_points(_songs(spark, data_dir), list(TOP_FEATURES))
    lists = R.top_per_group(pts, "feature", "value", "track_id", n)
    return _overlaps(lists, "song_hotness", AUDIO_FEATURES)


def top_songs_combined_overlap(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """For four features: how many top tracks are also top by combined strict hotness."""
    songs = _songs(spark, data_dir)
    pts = R.feature_points(songs, list(TOP_FEATURES)).unionByName(_combined_points(songs))
    lists = R.top_per_group(pts, "feature", "value", "track_id", n)
    return _overlaps(lists, "combined", TOP_FEATURES)


def _overlap_sql(features, reference_sql: str) -> str:
    parts = [f"SELECT '{f}' AS feature, CAST((SELECT count(*) FROM ({_top_sql(f)}) a "
             f"WHERE a.track_id IN (SELECT track_id FROM ({reference_sql}))) AS BIGINT) AS overlap" for f in features]
    return "\nUNION ALL\n".join(parts)


TOP_SONGS_OVERLAP_SQL = _overlap_sql(AUDIO_FEATURES, _top_sql("song_hotness"))
_COMBINED_TOP_SQL = (f"SELECT track_id FROM (SELECT DISTINCT track_id, (artist_hotness + song_hotness) / 2 AS v "
                     f"FROM song_info WHERE {STRICT_HOTNESS_SQL}) ORDER BY v DESC, track_id LIMIT {TOP_N}")
TOP_SONGS_COMBINED_OVERLAP_SQL = _overlap_sql(TOP_FEATURES, _COMBINED_TOP_SQL)


# ------------------------------------------------------------------ feature statistics

def feature_hotness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of loudness, tempo and duration with song hotness."""
    tracks = CL.distinct_tracks(_songs(spark, data_dir), "loudness", "tempo", "duration", "song_hotness")
    rows = []
    for f in ("loudness", "tempo", "duration"):
        ok = C.valid_feature(f) & C.present("song_hotness")
        fv = F.when(ok, F.col(f))
        hv = F.when(ok, F.col("song_hotness"))
        rows += [F.count_if(ok).alias(f"{f}__n"), F.corr(fv, hv).alias(f"{f}__r"),
                 F.var_pop(fv).alias(f"{f}__vf"), F.var_pop(hv).alias(f"{f}__vh")]
    wide = tracks.agg(*rows)
    entries = []
    for f in ("loudness", "tempo", "duration"):
        usable = (F.col(f"{f}__n") >= 2) & (F.col(f"{f}__vf") > 0) & (F.col(f"{f}__vh") > 0)
        entries.append(F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("pairs"),
                                F.when(usable, F.col(f"{f}__r")).alias("correlation")))
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


FEATURE_HOTNESS_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count(*) AS pairs, CASE WHEN count(*) >= 2 AND var_pop(v) > 0 AND var_pop(h) > 0 "
    f"THEN corr(v, h) END AS correlation FROM ({distinct_tracks_sql(f'{f} AS v, song_hotness AS h', VALID_SQL[f])} "
    f"AND song_hotness IS NOT NULL AND NOT isnan(song_hotness))" for f in ("loudness", "tempo", "duration"))


def songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: tracks with known familiarity, and the familiarity of its lowest track_id."""
    return R.songs_per_artist(CL.known_familiarity(_songs(spark, data_dir)))


SONGS_PER_ARTIST_SQL = f"""
SELECT artist_id, count(*) AS songs, arg_min(artist_familiarity, track_id) AS familiarity
FROM ({KNOWN_FAMILIARITY_SQL}) GROUP BY artist_id
"""
