"""Joins in which a few keys hold a large share of the rows.

Rows of a frequent key are dealt into parts, and the rows on the other side are copied to each
part. The list of frequent keys is broadcast and has at most ``HOT_KEYS`` rows, so any key
missing from it holds less than that fraction of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 10_000
ROWS_TOGETHER = 10_000


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """The most frequent keys with more than ``ROWS_TOGETHER`` rows, and their number of parts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > ROWS_TOGETHER)
            .orderBy(F.desc("_rows"), key).limit(HOT_KEYS)
            .select(key, F.ceil(F.col("_rows") / ROWS_TOGETHER).cast("int").alias("_parts")))


def _with_part(df: DataFrame, hot: DataFrame, key: str, part: Column, name: str) -> DataFrame:
    return df.join(F.broadcast(hot), key, "left").withColumn(name, part).drop("_parts")


def deal(df: DataFrame, hot: DataFrame, key: str, spread: str, name: str = "_part") -> DataFrame:
    """Put each row into one part of its key, by a hash of ``spread``."""
    return _with_part(df, hot, key, F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1))).cast("int"), name)


def copy(df: DataFrame, hot: DataFrame, key: str, name: str = "_part") -> DataFrame:
    """Repeat each row for every part of its key."""
    return _with_part(df, hot, key, F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)), name)


def spread_join(left: DataFrame, right: DataFrame, key: str, left_spread: str, right_spread: str | None = None) -> DataFrame:
    """Inner join on ``key``, with frequent keys of ``left`` (and of ``right``, if it names a column to spread by) dealt out.

    Both inputs are read once more to count their keys, so pass them as written or cached.
    """
    hot = hot_keys(left, key)
    left, right, keys = deal(left, hot, key, left_spread), copy(right, hot, key), [key, "_part"]
    if right_spread:
        hot = hot_keys(right.where(F.col("_part") == 0), key)
        left, right = copy(left, hot, key, "_other_part"), deal(right, hot, key, right_spread, "_other_part")
        keys.append("_other_part")
    return left.join(right, keys).drop("_part", "_other_part")
