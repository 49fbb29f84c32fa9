"""Least-squares regression from aggregated normal equations, and a hotness classifier.

The regression needs one pass for the cross-product sums (p x p values, combined
map-side) and one for the residuals; only the small matrix reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, target: str, features: list[str]) -> dict:
    """Ordinary least squares with an intercept; returns coefficients, R^2 and row count."""
    cols = [F.lit(1.0)] + [F.col(f) for f in features]
    names = ["intercept"] + list(features)
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(target).alias("sy"), F.sum(F.col(target) * F.col(target)).alias("syy")]
    for i in range(p):
        aggs.append(F.sum(cols[i] * F.col(target)).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    r = df.agg(*aggs).first()
    n = int(r["n"] or 0)
    out = {"rows": float(n)}
    if n == 0:
        return out
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = r[f"xy{i}"]
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = r[f"xx{i}_{j}"]
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    pred = cols[0] * F.lit(float(beta[0]))
    for c, b in zip(cols[1:], beta[1:]):
        pred = pred + c * F.lit(float(b))
    mean_y = r["sy"] / n
    res = df.agg(F.sum((F.col(target) - pred) * (F.col(target) - pred)).alias("sse"),
                 F.sum((F.col(target) - F.lit(mean_y)) * (F.col(target) - F.lit(mean_y))).alias("sst")).first()
    for name, b in zip(names, beta):
        out[name] = float(b)
    sst = res["sst"] or 0.0
    out["r_squared"] = float(1.0 - res["sse"] / sst) if sst > 0 else None
    return out


def train_classifier(train: DataFrame, features: list[str], label: str, seed: int = 7):
    """Standardised logistic regression (Spark ML) on the given feature columns."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [VectorAssembler(inputCols=features, outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="_features", labelCol=label, maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages).fit(train)
