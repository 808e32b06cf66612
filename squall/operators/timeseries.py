"""Operators over keyed hourly time series: rows unique on (key, ts).

Every window is partitioned by the series key, so one series is one sorted
run inside a task and all lags and trailing means over one key share a
single exchange and sort. Operations defined over the global order of all
series (the fill that crosses from one key into the next) are done per key
and fixed up from a one-row-per-key carry table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.times import epoch_seconds


def hourly_mean(df: DataFrame, key: str, ts: str, columns: Sequence[str]) -> DataFrame:
    """Null-skipping mean of ``columns`` per (key, ts); rows with a null key or ts are dropped.

    Partial aggregation runs before the shuffle, so a hot key costs one
    combined row per task, not one row per input line.
    """
    return (
        df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key, ts)
        .agg(*[F.avg(c).cast("double").alias(c) for c in columns])
    )


def _series_window(key: str, ts: str):
    return Window.partitionBy(key).orderBy(ts)


def forward_fill(
    df: DataFrame, key: str, ts: str, columns: Sequence[str], scope: str = "key"
) -> DataFrame:
    """Replace each null by the latest earlier non-null value of the same column.

    scope='key' fills within each series only; leading nulls of a series stay.
    scope='global' follows the order (key, ts) over all series, so a series'
    leading nulls take the last values of the series before it. The global
    carry is computed from one row per key, never by moving all rows into one
    partition. No rows are added.
    """
    if scope not in ("key", "global"):
        raise ValueError("scope must be 'key' or 'global'")
    w = _series_window(key, ts).rowsBetween(Window.unboundedPreceding, 0)
    within = {c: F.last(c, ignorenulls=True).over(w) for c in columns}
    if scope == "key":
        return df.withColumns(within)

    # Last non-null value of each column per key (max_by skips null orderings).
    last_per_key = df.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ts))).alias(c) for c in columns]
    )
    # One row per key: carry the latest value of earlier keys. This window runs
    # over the small per-key table only.
    earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_key.select(
        key, *[F.last(c, ignorenulls=True).over(earlier).alias(f"__carry_{c}") for c in columns]
    )
    filled = df.withColumns(within).join(carry, key, "left")
    return filled.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"__carry_{c}")) for c in columns}
    ).drop(*[f"__carry_{c}" for c in columns])


def lag_features(
    df: DataFrame, key: str, ts: str, columns: Sequence[str], offsets: Sequence[int] = (1, 3)
) -> DataFrame:
    """``<c>_lag<n>``: the value n rows earlier in the same series (rows, not hours)."""
    w = _series_window(key, ts)
    return df.withColumns(
        {f"{c}_lag{n}": F.lag(c, n).over(w) for c in columns for n in offsets}
    )


def rolling_means(
    df: DataFrame, key: str, ts: str, columns: Sequence[str], sizes: Sequence[int] = (6, 12)
) -> DataFrame:
    """``<c>_roll<n>``: mean of non-null values over the current row and n-1 rows before it."""
    base = _series_window(key, ts)
    return df.withColumns(
        {
            f"{c}_roll{n}": F.avg(c).over(base.rowsBetween(-(n - 1), 0))
            for c in columns
            for n in sizes
        }
    )


def time_window_features(
    df: DataFrame,
    key: str,
    ts: str,
    columns: Sequence[str],
    lag_hours: Sequence[int] = (1, 3),
    roll_hours: Sequence[int] = (6, 12),
) -> DataFrame:
    """Lags and trailing means measured in clock hours instead of rows.

    ``<c>_lag<n>h`` is the series value at exactly ts - n hours (null when that
    hour has no row); ``<c>_roll<n>h`` is the mean of non-null values with
    timestamp in (ts - n hours, ts].
    """
    sec = "__epoch_s"
    out = df.withColumn(sec, epoch_seconds(ts))
    base = Window.partitionBy(key).orderBy(sec)
    cols: dict[str, Column] = {}
    for c in columns:
        for n in lag_hours:
            cols[f"{c}_lag{n}h"] = F.first(c).over(base.rangeBetween(-3600 * n, -3600 * n))
        for n in roll_hours:
            cols[f"{c}_roll{n}h"] = F.avg(c).over(base.rangeBetween(-(3600 * n - 1), 0))
    return out.withColumns(cols).drop(sec)


def gaps(df: DataFrame, key: str, ts: str, step_seconds: int = 3600) -> DataFrame:
    """Runs of missing steps between consecutive rows of each series.

    One row per pair of consecutive rows more than one step apart: the first
    and last missing step and their count. Nothing before the first or after
    the last row of a series counts.
    """
    w = _series_window(key, ts)
    prev = F.lag(ts).over(w)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds))
    with_prev = df.select(key, ts, prev.alias("__prev"))
    diff = epoch_seconds(ts) - epoch_seconds("__prev")
    return (
        with_prev.where(F.col("__prev").isNotNull() & (diff > step_seconds))
        .select(
            F.col(key),
            (F.col("__prev") + step).alias("gap_start"),
            (F.col(ts) - step).alias("gap_end"),
            (F.floor(diff / step_seconds) - 1).cast("long").alias("missing_hours"),
        )
    )
