"""Work along an order inside groups of any size.

A window over a whole group sorts it in one task. So a large group is cut into chunks along its
order: each chunk has its own window, and one small row per chunk carries over what the chunks
before it hold. ``chunk`` must rise with the order; a group may have as many chunks as fit one
task, and a chunk as many rows. Carrying over costs several shuffles of the rows, so for groups
that fit one task pass None as ``chunk``; :func:`large_apart` tells the two kinds of groups apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clusterlab.operators.hot_keys import HOT_KEYS

ROWS_IN_WINDOW = 2_000


def large_apart(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of groups that fit one window, and those of groups with more than ``ROWS_IN_WINDOW`` rows.

    Rows are counted by a hash of their keys, which is short; a small group with the hash of a
    large one goes with it. ``df`` is read three times, so pass it as written or cached.
    """
    coded = df.withColumn("_code", F.xxhash64(*keys))
    large = (coded.groupBy("_code").count().where(F.col("count") > ROWS_IN_WINDOW)
             .orderBy(F.desc("count"), "_code").limit(HOT_KEYS).select("_code"))
    large = F.broadcast(large)  # at most HOT_KEYS rows; any group missing from it holds less than that fraction of all
    return coded.join(large, "_code", "left_anti").drop("_code"), coded.join(large, "_code", "left_semi").drop("_code")


def _with_chunks(df: DataFrame, keys: list[str], chunk: Column, carried: Column, add: Callable[[WindowSpec], Column]) -> DataFrame:
    """Each row with ``_before``: ``carried`` (an aggregate of a chunk, then named ``_held``) over all earlier chunks of its group."""
    parted = df.withColumn("_chunk", chunk)
    chunks = parted.groupBy(*keys, "_chunk").agg(carried.alias("_held"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_chunk").alias("_c"),
                           add(earlier).alias("_before"))
    match = F.col("_chunk").eqNullSafe(F.col("_c"))
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return parted.join(before, match).drop("_c", *[f"_k{i}" for i in range(len(keys))])


def carry_forward(df: DataFrame, keys: list[str], chunk: Column | None, order: list[str | Column], value: Column, name: str,
                  current: bool = False) -> DataFrame:
    """Add the last non-null ``value`` of the rows before each row in its group, as ``name``.

    With ``current``, the row's own value comes first. ``order`` must be unique in a group, and
    rises; pass negated columns to look the other way.
    """
    rows, end = df.withColumn("_value", value), 0 if current else -1
    if chunk is None:
        group = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return rows.withColumn(name, F.last("_value", ignorenulls=True).over(group)).drop("_value")
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    found = _with_chunks(rows, keys, chunk, F.max_by("_value", place), lambda w: F.last("_held", ignorenulls=True).over(w))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return (found.withColumn(name, F.coalesce(F.last("_value", ignorenulls=True).over(local), "_before"))
            .drop("_value", "_before", "_chunk"))


def running_total(df: DataFrame, keys: list[str], chunk: Column, order: list[str | Column], name: str,
                  weight: Column | None = None) -> DataFrame:
    """Add the sum of ``weight`` up to and with each row of its group; without a weight, the row's number from 1."""
    rows = df.withColumn("_weight", F.lit(1) if weight is None else weight)
    found = _with_chunks(rows, keys, chunk, F.sum("_weight"), lambda w: F.sum("_held").over(w))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (found.withColumn(name, (F.sum("_weight").over(local) + F.coalesce("_before", F.lit(0))).cast("long"))
            .drop("_weight", "_before", "_chunk"))


def running_sums(df: DataFrame, keys: list[str], chunk: Column | None, order: list[str | Column], sums: dict[str, Column]) -> DataFrame:
    """Add several sums, by name, over the rows of each row's group up to and with the row itself; null adds nothing."""
    names = list(sums)
    rows = df.withColumns({f"_of_{n}": F.coalesce(value, F.lit(0)) for n, value in sums.items()})
    if chunk is None:
        group = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns({n: F.sum(f"_of_{n}").over(group) for n in names}).drop(*[f"_of_{n}" for n in names])
    held = F.struct(*[F.sum(f"_of_{n}").alias(n) for n in names])
    found = _with_chunks(rows, keys, chunk, held, lambda w: F.struct(*[F.sum(f"_held.{n}").over(w).alias(n) for n in names]))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (found.withColumns({n: F.sum(f"_of_{n}").over(local) + F.coalesce(f"_before.{n}", F.lit(0)) for n in names})
            .drop("_before", "_chunk", *[f"_of_{n}" for n in names]))


def running_max(df: DataFrame, keys: list[str], chunk: Column | None, order: list[str | Column], value: Column, name: str) -> DataFrame:
    """Add the greatest ``value`` of the rows of each row's group up to and with the row itself, as ``name``."""
    if chunk is None:
        return df.withColumn(name, F.max(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    found = _with_chunks(df.withColumn("_value", value), keys, chunk, F.max("_value"), lambda w: F.max("_held").over(w))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return found.withColumn(name, F.greatest(F.max("_value").over(local), "_before")).drop("_value", "_before", "_chunk")
