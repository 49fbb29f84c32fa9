"""Whiten embeddings: uncorrelated components of unit variance, by repeated orthogonalisation.

The centred rows are orthogonalised in three passes. Each pass sums their Gram matrix over all
tasks, factors it by Cholesky with a small shift, and the next pass solves the rows against that
triangle. The product of the triangles is the R factor of the centred rows; its singular vectors
are the components. Forming the covariance itself would lose half of the digits.

Components are fitted to each distinct vector once, so copies don't pull them. Vectors are
compared as whole numbers, 64 to a unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common
from clusterlab.llm.word_table import ranges
from clusterlab.session import persisted

COMPONENTS = 16
PASSES = 3
_SCALE, _SHIFT = 64, 1_000_000
_LARGEST = 2.0 ** 40
_LEAST_SPREAD = 1e-6  # of the largest component's; below it lies rounding, not variance


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: the fitted vectors' number, sums and components."""

    n: int
    sums: np.ndarray  # of the fitted vectors as whole numbers, by dimension
    projection: np.ndarray  # dimension by component, already over the component's spread
    explained: np.ndarray  # share of all variance, by component
    identity_error: float = 0.0

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ self.projection


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return rows - sums / n


def whole_numbers(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold a usable vector, and these vectors as whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dimension)
    matrix = values[ranges((np.cumsum(sizes) - sizes)[rows], sizes[rows])].reshape(-1, dimension)
    usable = (np.abs(matrix) < _LARGEST).all(axis=1)  # false for NaN, which also stands for null
    return rows[usable], np.floor(_SCALE * matrix[usable]).astype(np.int64) + _SHIFT


def _summed(fitted: DataFrame, dimension: int, cells: int, part) -> np.ndarray:
    """``part(rows)``, an array of ``cells`` numbers, added up over all rows of all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, dimension)
            total = total + part(rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(cells), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    kind = "long" if part(np.zeros((0, dimension), np.int64)).dtype.kind == "i" else "double"
    sums = fitted.mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(cells, np.int64 if kind == "long" else np.float64)
    for row in sums.collect():
        out[row["cell"]] = row["value"]
    return out


def _cholesky(gram: np.ndarray) -> np.ndarray:
    """The upper triangle R with R'R = gram plus a shift just large enough to exist."""
    shift = np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def distinct_vectors(df: DataFrame, vector: str, dimension: int) -> DataFrame:
    """Each usable vector once, as the bytes of its whole numbers."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch.column(0), dimension)[1]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["x"])

    return df.select(vector).mapInArrow(convert, "x binary").distinct()


def fit(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn up to ``components`` components from each distinct vector once; None without any variance.

    Vectors that are null, hold null, NaN, infinite or huge entries (2^40 and more), or have
    another length than most vectors take no part. The driver holds square matrices of the
    dimension, whatever the number of rows.
    """
    sizes = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if sizes is None:
        return None
    d = sizes["d"]
    fitted = persisted(distinct_vectors(df, vector, d))
    try:
        if not (n := fitted.count()):
            return None
        sums = _summed(fitted, d, d, lambda rows: rows.sum(axis=0))
        triangles: list[np.ndarray] = []

        def gram(rows: np.ndarray) -> np.ndarray:
            left = centred(rows, n, sums)
            for triangle in triangles:
                left = np.linalg.solve(triangle.T, left.T).T
            return left.T @ left

        whole = np.eye(d)
        for _ in range(PASSES):
            found = _summed(fitted, d, d * d, gram).reshape(d, d)
            if not triangles:
                total = np.trace(found)
                if total <= 0:
                    return None
            triangles.append(_cholesky(found))
            whole = triangles[-1] @ whole
        _, spread, directions = np.linalg.svd(whole)
        kept = min(components, int((spread > _LEAST_SPREAD * spread[0]).sum()))
        model = Whitening(n, sums, directions[:kept].T * np.sqrt(n) / spread[:kept], spread[:kept] ** 2 / total)

        def products(rows: np.ndarray) -> np.ndarray:
            white = model.whiten(rows)
            return white.T @ white

        error = np.abs(_summed(fitted, d, kept * kept, products).reshape(kept, kept) / n - np.eye(kept)).max()
        return Whitening(n, sums, model.projection, model.explained, float(error))
    finally:
        fitted.unpersist()


def deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The squared distance of each vector from the mean, both times ``n``; null beyond 63 bits."""
    rough = np.square(n * rows.astype(float) - sums).sum(axis=1)
    fits = (rough < 2.0 ** 62) & (n * np.abs(rows).max(axis=1, initial=0).astype(float) < 2.0 ** 62)
    exact = np.square(n * np.where(fits[:, None], rows, 0) - np.where(fits[:, None], sums, 0)).sum(axis=1)
    return pa.array(exact, mask=~fits)


def whitened_rows(df: DataFrame, vector: str, model: Whitening | None) -> DataFrame:
    """One row for each usable vector and component, with the other columns of ``df``.

    Adds ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``, in place of columns of those names. Without a model, or without a
    usable vector, no rows.
    """
    added = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    kept = df.drop(vector, *(part.split()[0] for part in added.split(", ")))
    schema = common.schema_with(kept, added)
    if model is None:
        return df.sparkSession.createDataFrame([], schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.explained)
        for batch in batches:
            index, rows = whole_numbers(batch.column(batch.num_columns - 1), len(model.sums))
            part = batch.take(pa.array(np.repeat(index, k)))
            values = [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(part), model.n)),
                      deviations(rows, model.n, model.sums).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                      pa.array(model.whiten(rows).ravel()), pa.array(np.tile(model.explained, len(rows))),
                      pa.array(np.full(len(part), model.identity_error))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *values], schema.names)

    return df.select(*kept.columns, vector).mapInArrow(add, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding."""
    rows = common.table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return whitened_rows(rows, "embedding", fit(rows, "embedding"))
