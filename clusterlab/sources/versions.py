"""Tables kept as numbered versions: a new one is written in full before readers turn to it.

A job that stops while writing leaves the last whole version in force, and no file that someone
may be reading is replaced. A version is whole once Spark's ``_SUCCESS`` marker lies in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _versions(spark: SparkSession, table_dir: str, inside: str = "") -> list[int]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/version=*{inside}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(str(f.getPath()).rsplit("version=", 1)[1].split("/")[0]) for f in found]


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest whole version of a table, or None before the first."""
    whole = _versions(spark, table_dir, "/_SUCCESS")
    return spark.read.parquet(f"{table_dir}/version={max(whole)}") if whole else None


def write_next(df: DataFrame, table_dir: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as the next version and return it as read back; it may read the current one."""
    path = f"{table_dir}/version={max(_versions(df.sparkSession, table_dir), default=0) + 1}"
    df.write.format(file_format).save(path)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(path)


def read_or_write(spark: SparkSession, table_dir: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The newest whole version of a table; without one, the rows of ``make`` written as the first."""
    found = read_latest(spark, table_dir)
    return write_next(make(), table_dir) if found is None else found
