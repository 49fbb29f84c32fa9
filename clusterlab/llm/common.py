"""Helpers shared by the corpus operators: reading, batching, hashing, distributed numbering."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """A vocabulary file in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by more columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


_HELD: dict[str, tuple[str, Any]] = {}


def kept_in_worker(kind: str, key: str, make: Callable[[], Any]) -> Any:
    """An object that a Python worker keeps between tasks: made anew, in place of others, for a new key."""
    if _HELD.get(kind, ("",))[0] != key:
        free_kept()
        _HELD[kind] = (key, make())
    return _HELD[kind][1]


def free_kept() -> None:
    """Drop what an earlier operator left in this worker and hand its memory back to the system."""
    _HELD.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]


def runs_by_size(sizes: list[int], most_bytes: int, most_items: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Cut a list into consecutive runs of bounded total size; a larger item runs alone."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > most_bytes or i - start >= most_items):
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def text_runs(column: pa.Array, most_bytes: int, most_items: int = 1 << 30) -> Iterator[list[bytes]]:
    """The texts of an Arrow column as UTF-8, in runs of bounded total size; null counts as empty."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    for a, b in runs_by_size(sizes, most_bytes, most_items):
        yield utf8(column.slice(a, b - a))


def batch_runs(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive rows of a batch with their texts as UTF-8, in runs of bounded total size; null counts as empty."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for a, b in runs_by_size(sizes, most_bytes):
        part = batch.slice(a, b - a)
        yield part, utf8(part.column(column))


def word_values(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit word that starts at every byte (the last seven are left out)."""
    if len(data) < 8:
        return np.empty(0, np.uint64)
    return np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1)).copy().view(np.uint64).ravel()


def numbered(df: DataFrame, groups: list[str], order: list[str | Column], name: str, spread: Column,
             buckets: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    A group is dealt into ``buckets`` parts by the hash ``spread``. Each part numbers its own
    rows, and the counts of the parts before it (one small row per group and part) are added.
    """
    parted = df.withColumn("_part", F.pmod(spread, F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                       F.col("_part").alias("_gpart"), "_before"))
    local = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    match = F.col("_part") == F.col("_gpart")
    for i, g in enumerate(groups):
        match = match & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (parted.withColumn("_local", local).join(offsets, match)
            .withColumn(name, F.col("_before") + F.col("_local") - 1)
            .drop("_part", "_gpart", "_before", "_local", *[f"_g{i}" for i in range(len(groups))]))
