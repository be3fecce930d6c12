"""Principal components of standardised numeric columns.

The correlation matrix is one aggregation of sums and cross-product sums
(p(p+3)/2 values however many rows there are); only its p x p
eigen-decomposition runs on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """Pearson correlation matrix of ``cols`` over rows where all are non-null, and the row count."""
    rows = df
    for c in cols:
        rows = rows.filter(F.col(c).isNotNull())
    x = [F.col(c).cast("double") for c in cols]
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"q{i}_{j}") for i in range(p) for j in range(i, p)]
    r = rows.agg(*aggs).first()
    n = r["n"]
    mean = np.array([(r[f"s{i}"] or 0.0) / n for i in range(p)]) if n else np.zeros(p)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = ((r[f"q{i}_{j}"] or 0.0) - n * mean[i] * mean[j]) / (n - 1) if n > 1 else math.nan
            cov[i, j] = cov[j, i] = v
    sd = np.sqrt(np.diag(cov))
    return cov / np.outer(sd, sd), n


def principal_components(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Loadings per (component, variable) with eigenvalue and explained share; largest |loading| positive."""
    corr, _ = correlation_matrix(df, cols)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    p = len(cols)
    out = []
    for k, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        for c, loading in zip(cols, v):
            out.append((k, c, float(loading), float(vals[idx]), float(vals[idx] / p)))
    return df.sparkSession.createDataFrame(
        out, "component int, variable string, loading double, eigenvalue double, explained double")
