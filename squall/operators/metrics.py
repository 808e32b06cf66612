"""Regression error metrics as aggregates over (label, prediction) rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _r2(sse: Column, sst: Column, constant: Column) -> Column:
    # R2 = 1 - SSE/SST; with equal labels, whose SST may round to above 0, it is 1 for a perfect fit, else 0.
    return (
        F.when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """n_test, rmse and r2 per group of ``by`` (or one row over all rows).

    SST is taken about each group's own label mean: a first aggregate gives
    the means (one row per group), joined back by the group key.
    """
    y, p = F.col(label), F.col(prediction)
    by = list(by)
    base = df.select(*by, y.alias("__y"), p.alias("__p"))
    if by:
        means = base.groupBy(*by).agg(F.avg("__y").alias("__ybar"))
        with_mean = base.join(means, by)
        ybar = F.col("__ybar")
    else:
        mean = base.agg(F.avg("__y")).first()[0]
        with_mean = base
        ybar = F.lit(mean if mean is not None else 0.0)
    err = F.col("__y") - F.col("__p")
    dev = F.col("__y") - ybar
    agg = with_mean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("__sse"),
        F.sum(dev * dev).alias("__sst"),
        (F.min("__y") == F.max("__y")).alias("__constant"),
    )
    return agg.select(
        *by,
        F.col("n_test"),
        F.sqrt(F.col("__sse") / F.col("n_test")).alias("rmse"),
        _r2(F.col("__sse"), F.col("__sst"), F.col("__constant")).alias("r2"),
    )
