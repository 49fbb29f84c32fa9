"""Top-k lists, per-artist counts and popularity.

Top-k lists use ``dense_rank`` filters so Spark plans a per-partition group limit before
the shuffle: only the leading rows of each partition travel, however large the table.
Copies of a track share the same rank, so the catalogue needs no de-duplication first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.functions import columns as C


def top_per_group(points: DataFrame, group_col: str, value_col: str, key_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest value per group, ties by ``key_col``; rank 1..n.

    Rows equal in (group, key) are treated as copies of one row.
    """
    order = Window.partitionBy(group_col).orderBy(F.desc(value_col), F.asc(key_col))
    leading = (points.withColumn("_dr", F.dense_rank().over(order)).filter(F.col("_dr") <= n)
               .drop("_dr").dropDuplicates([group_col, key_col]))
    return leading.withColumn("rank", F.row_number().over(order).cast("int"))


def songs_per_artist(known: DataFrame) -> DataFrame:
    """Tracks with known familiarity per artist, and the familiarity of its lowest track_id."""
    return (known.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("songs"),
                 F.min_by("artist_familiarity", "track_id").alias("familiarity")))


def similar_artist_count(pairs: DataFrame) -> DataFrame:
    """Entries each artist lists (repeats count)."""
    return pairs.groupBy("artist_id").agg(F.count(F.lit(1)).alias("similar"))


def artist_popularity(songs_per: DataFrame, similar_count: DataFrame) -> DataFrame:
    """familiarity x songs x similar, for artists present in both inputs."""
    j = songs_per.join(similar_count, "artist_id", "inner")
    return j.select("artist_id", "familiarity", "songs", "similar",
                    (F.col("familiarity") * F.col("songs") * F.col("similar")).alias("popularity"))


def top_n(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans a top-k (no global sort); the ranking window then
    only sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def feature_points(songs: DataFrame, features: list[str], key: str = "track_id") -> DataFrame:
    """Raw rows unpivoted to valid ``(track_id, feature, value)``; copies are not removed."""
    cols = {f for f in features} | ({"artist_hotness"} if "song_hotness" in features else set())
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), C.valid_feature(f).alias("ok"))
               for f in features]
    return (songs.select(key, *sorted(cols)).select(key, F.explode(F.array(*entries)).alias("p"))
            .select(key, "p.feature", "p.value", "p.ok").filter("ok").drop("ok"))
