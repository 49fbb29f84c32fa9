"""Whitened components against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clusterlab.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def made_up_vectors(rng, count: int, dimension: int) -> np.ndarray:
    """Vectors whose dimensions are mixed and differ in spread by a factor of a thousand."""
    return rng.normal(size=(count, dimension)) * np.geomspace(1, 1000, dimension) @ np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]


def test_components_match_an_eigendecomposition(spark, tmp_path):
    vectors = made_up_vectors(np.random.default_rng(3), 400, 20).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), None) for i in range(300)]  # copies count once
    odd = [None, [], [1.0] * 19, [None] + [1.0] * 19, [math.nan] * 20, [math.inf] + [0.0] * 19, [3e38] + [0.0] * 19]
    rows += [(2000 + i, v, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 700 * 16

    x = np.floor(64 * np.array([r[1] for r in rows[:700]])).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    spread = (fitted - sums / n).T @ (fitted - sums / n) / n
    values, directions = np.linalg.eigh(spread)
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    want = (x - sums / n) @ directions / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(700, 16)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-6)
    assert np.allclose(found["explained"].to_numpy().reshape(700, 16), values / np.trace(spread), rtol=1e-6)
    assert found["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 16).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_directions_without_variance_are_left_out(spark):
    flat = np.random.default_rng(4).normal(size=(200, 3)) @ np.random.default_rng(5).integers(-3, 4, (3, 3)) * 1.0
    vectors = [[a, b, c, 7.0, a] for a, b, c in (np.round(flat * 64) / 64).tolist()]  # one constant, one repeated dimension
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMA)
    model = whitening.fit(df, "embedding")
    assert model.projection.shape == (5, 3) and model.identity_error < 1e-9
    assert model.explained.sum() == pytest.approx(1)


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        found = whitening.whitened_rows(df, "embedding", whitening.fit(df, "embedding"))
        assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]


def test_deviations_beyond_a_long_are_null():
    rows, sums = np.array([[10, 1], [2 ** 40, 1]]), np.array([20, 2])
    assert whitening.deviations(rows, 4, sums).to_pylist() == [20 ** 2 + 2 ** 2, None]
