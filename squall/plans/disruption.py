"""The disruption index: hourly outcomes condensed onto their first principal axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall import config
from squall.operators.pca import AxisFit, complete, fit_axis, project, zscore

Z_NAMES = ("z_arr_delay", "z_cancelled", "z_diverted")


def fit(outcomes: DataFrame) -> AxisFit:
    """Means, population deviations and the oriented first axis over complete hours."""
    return fit_axis(outcomes, config.OUTCOMES, anchor=0)


def standardized(outcomes: DataFrame, axis: AxisFit) -> DataFrame:
    """z-scores of the three metrics for hours with all three present."""
    return outcomes.where(complete(config.OUTCOMES)).select(
        "airport_code",
        "timestamp",
        *[zscore(axis, i).alias(z) for i, z in enumerate(Z_NAMES)],
    )


def apply_index(outcomes: DataFrame, axis: AxisFit, fill_mean: bool = False) -> DataFrame:
    """Add ``Disruption_Index``: null when the mean delay is missing, unless ``fill_mean``,
    which scores such hours with a delay z-score of 0."""
    missing = ("avg_arr_delay",) if fill_mean else ()
    return outcomes.withColumn(config.LABEL, project(axis, missing))


def index_table(outcomes: DataFrame, fill_mean: bool = False) -> tuple[DataFrame, AxisFit]:
    axis = fit(outcomes)
    out = apply_index(outcomes, axis, fill_mean).select(
        "airport_code", "timestamp", *config.OUTCOMES, config.LABEL
    )
    return out, axis


def loadings(spark: SparkSession, axis: AxisFit) -> DataFrame:
    """One row per metric: loading, top two eigenvalues, explained share and rows fitted."""
    ev1 = axis.eigenvalues[0]
    ev2 = axis.eigenvalues[1] if len(axis.eigenvalues) > 1 else None
    rows = [
        (m, axis.loadings[i], ev1, ev2, axis.explained, axis.n_rows)
        for i, m in enumerate(axis.columns)
    ]
    return spark.createDataFrame(
        rows,
        "metric string, loading double, eigenvalue1 double, eigenvalue2 double, "
        "explained double, n_rows bigint",
    )


def airport_ranking(index: DataFrame) -> DataFrame:
    """Mean index per airport, most disrupted first; airports without an index rank last.

    The ranking window runs over one row per airport.
    """
    per_airport = index.groupBy("airport_code").agg(
        F.avg(config.LABEL).alias("mean_index"),
        F.count(config.LABEL).alias("hours"),
    )
    order = Window.orderBy(F.col("mean_index").desc_nulls_last(), F.col("airport_code").asc())
    return per_airport.withColumn("rank", F.row_number().over(order).cast("int"))


def daily_summary(index: DataFrame) -> DataFrame:
    """Per airport and day: indexed hours, mean and worst index, and the (earliest) worst hour."""
    scored = index.where(F.col(config.LABEL).isNotNull())
    worst = F.min_by(
        F.col("timestamp"), F.struct((-F.col(config.LABEL)).alias("v"), F.col("timestamp"))
    )
    return scored.groupBy("airport_code", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(config.LABEL).alias("mean_index"),
        F.max(config.LABEL).alias("max_index"),
        worst.alias("worst_hour"),
    )


def worst_hours(index: DataFrame, n: int = 10) -> DataFrame:
    """The n most disrupted hours per airport, ties by earlier hour.

    Ranked inside each airport's window; a hub airport's hours are bounded by
    the hours of the period, not by its flights.
    """
    w = Window.partitionBy("airport_code").orderBy(
        F.col(config.LABEL).desc(), F.col("timestamp").asc()
    )
    return (
        index.where(F.col(config.LABEL).isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(
            "airport_code",
            "rank",
            "timestamp",
            config.LABEL,
            "avg_arr_delay",
            "percent_cancelled",
        )
    )
