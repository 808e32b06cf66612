"""Category indicators and feature alignment for model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def categories(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of a low-cardinality column (fitted state)."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def indicator_name(prefix: str, value: str) -> str:
    return f"{prefix}_{value}"


def one_hot_columns(column: str, values: Sequence[str], prefix: str) -> dict[str, Column]:
    """One 0/1 double per category; a value outside ``values`` (or null) is all zeros."""
    c = F.col(column)
    return {
        indicator_name(prefix, v): F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
        for v in values
    }


def align_features(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` then ``names`` in order; a name the input lacks becomes 0.0.

    Extra input columns are dropped; a kept column that is also a feature
    appears once, as the feature.
    """
    present = set(df.columns)
    cols = [F.col(k) for k in keep if k not in set(names)]
    for n in names:
        cols.append(F.col(n).cast("double").alias(n) if n in present else F.lit(0.0).alias(n))
    return df.select(*cols)
