"""Text and file sinks for clustering results.

Typed results are written as Parquet first and the text folders are derived from that
table, so the text lines and the returned rows come from one computation. Every writer
refuses a folder that already exists rather than replacing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _num(c: str):
    return F.col(c).cast("string")


def write_assignments(assigned: DataFrame, text_dir: str, table_dir: str) -> None:
    """Write ``track_id,(x,y),cluster_id`` lines, one per track, plus the typed table."""
    assigned.write.parquet(table_dir)
    typed = assigned.sparkSession.read.parquet(table_dir)
    line = F.concat(F.col("track_id"), F.lit(",("), _num("artist_hotness"), F.lit(","),
                    _num("song_hotness"), F.lit("),"), F.col("cluster_id").cast("string"))
    typed.select(line.alias("value")).write.text(text_dir)


def write_centroids(spark: SparkSession, centroids: dict, text_dir: str) -> None:
    """Write ``(x,y),cluster_id`` lines, one per surviving centroid."""
    rows = [(int(cid), float(x), float(y)) for cid, (x, y) in sorted(centroids.items())]
    df = spark.createDataFrame(rows, "cluster_id int, x double, y double")
    line = F.concat(F.lit("("), _num("x"), F.lit(","), _num("y"), F.lit("),"), F.col("cluster_id").cast("string"))
    df.coalesce(1).select(line.alias("value")).write.text(text_dir)


def read_assignments(spark: SparkSession, text_dir: str) -> DataFrame:
    """Parse assignment lines back into ``(track_id, artist_hotness, song_hotness, cluster_id)``."""
    pattern = r"^(.*),\(([^,]*),([^)]*)\),(-?[0-9]+)$"
    t = spark.read.text(text_dir)
    return t.select(F.regexp_extract("value", pattern, 1).alias("track_id"),
                    F.regexp_extract("value", pattern, 2).cast("double").alias("artist_hotness"),
                    F.regexp_extract("value", pattern, 3).cast("double").alias("song_hotness"),
                    F.regexp_extract("value", pattern, 4).cast("int").alias("cluster_id"))


def read_centroids(spark: SparkSession, text_dir: str) -> DataFrame:
    pattern = r"^\(([^,]*),([^)]*)\),(-?[0-9]+)$"
    t = spark.read.text(text_dir)
    return t.select(F.regexp_extract("value", pattern, 3).cast("int").alias("cluster_id"),
                    F.regexp_extract("value", pattern, 1).cast("double").alias("x"),
                    F.regexp_extract("value", pattern, 2).cast("double").alias("y"))


def write_index_value_folders(df: DataFrame, out_dir: str, group_col: str, idx_col: str, value_col: str) -> None:
    """One folder per ``group_col`` value (``group_col=N``) of headerless ``idx,value`` lines.

    Every task writes its own file into each folder, so a group with most of the rows is shared out.
    """
    (df.select(group_col, F.concat(F.col(idx_col).cast("string"), F.lit(","),
                                   F.col(value_col).cast("string")).alias("value"))
     .write.partitionBy(group_col).text(out_dir))


def read_index_value_folders(spark: SparkSession, out_dir: str, group_col: str, idx_col: str,
                             value_col: str) -> DataFrame:
    t = spark.read.text(out_dir)
    parts = F.split("value", ",")
    return t.select(F.col(group_col).cast("int").alias(group_col),
                    F.get(parts, 0).cast("bigint").alias(idx_col),
                    F.get(parts, 1).cast("double").alias(value_col))
