"""Typed readers for the catalogue tables.

Each table is read with an explicit schema, so nothing is inferred and a reader only
ever sees the columns a query selects (Parquet column pruning and filter pushdown apply).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SONG_INFO = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("time_signature", T.IntegerType()),
    T.StructField("artist_familiarity", T.DoubleType()),
    T.StructField("artist_hotness", T.DoubleType()),
    T.StructField("song_hotness", T.DoubleType()),
])

SONG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ARTIST_TERMS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("term_freq", T.DoubleType()),
    T.StructField("term_weight", T.DoubleType()),
])

SIMILAR_ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("similar_id", T.StringType()),
])

HOTNESS_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("song_hotness", T.DoubleType()),
    T.StructField("artist_hotness", T.DoubleType()),
    T.StructField("artist_familiarity", T.DoubleType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CLUSTER_SEEDS = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

SCHEMAS = {
    "song_info": SONG_INFO,
    "song_lines": SONG_LINES,
    "artist_terms": ARTIST_TERMS,
    "similar_artists": SIMILAR_ARTISTS,
    "hotness_updates": HOTNESS_UPDATES,
    "cluster_seeds": CLUSTER_SEEDS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one catalogue table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def song_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_info")


def song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_lines")


def artist_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artist_terms")


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "similar_artists")


def hotness_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotness_updates")


def cluster_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_seeds")
