"""Standardization and first principal axis of a few metric columns.

Fitting is one aggregate pass: means, population deviations and the
population covariances of the raw metrics over complete rows. The
covariance of the z-scores follows by dividing by the deviations, and the
eigendecomposition of that small k x k matrix runs on the driver. Applying
the fit is a projection with literal coefficients, shuffle-free.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class AxisFit:
    """Fitted state of the standardize-then-project transform."""

    columns: list[str]
    means: list[float]
    stddevs: list[float]
    loadings: list[float]
    eigenvalues: list[float]
    n_rows: int

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> AxisFit:
        return AxisFit(**json.loads(text))

    @property
    def explained(self) -> float:
        total = sum(self.eigenvalues)
        return self.eigenvalues[0] / total if total > 0 else float("nan")


def complete(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def fit_axis(df: DataFrame, columns: Sequence[str], anchor: int = 0) -> AxisFit:
    """Fit z-scoring and the first principal axis over rows where all ``columns`` are non-null.

    Deviations are population deviations; a constant column standardizes to 0.
    The axis is the unit eigenvector of the largest eigenvalue of the z-score
    covariance, signed so the loading on ``columns[anchor]`` is not negative.
    """
    cols = list(columns)
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [
        F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)
    ]
    row = df.where(complete(cols)).agg(*aggs).first()
    n = int(row["n"])
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(k)]
    sds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(k)]
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c{i}_{j}"]
            if v is None or sds[i] == 0 or sds[j] == 0:
                val = 0.0
            else:
                val = float(v) / (sds[i] * sds[j])
            cov[i, j] = cov[j, i] = val
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    top = vectors[:, order[0]]
    if top[anchor] < 0:
        top = -top
    return AxisFit(
        columns=cols,
        means=means,
        stddevs=sds,
        loadings=[float(x) for x in top],
        eigenvalues=[float(x) for x in values],
        n_rows=n,
    )


def zscore(fit: AxisFit, i: int) -> Column:
    """z-score of ``fit.columns[i]``; 0 for a constant column, null for a null value."""
    c = F.col(fit.columns[i])
    if fit.stddevs[i] == 0:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c - F.lit(fit.means[i])) / F.lit(fit.stddevs[i])


def project(fit: AxisFit, missing: Sequence[str] = ()) -> Column:
    """Dot product of a row's z-scores with the fitted axis.

    Null when any column is null, except columns named in ``missing``, whose
    null counts as the mean (z = 0).
    """
    total = None
    for i, c in enumerate(fit.columns):
        z = zscore(fit, i)
        if c in missing:
            z = F.coalesce(z, F.lit(0.0))
        term = z * F.lit(fit.loadings[i])
        total = term if total is None else total + term
    return total
