"""Model features: calendar, lags and trailing means, the join to the label, and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import icao_to_iata
from squall.functions.times import calendar_columns
from squall.operators.encoding import indicator_name, one_hot_columns
from squall.operators.split import positional_split
from squall.operators.timeseries import lag_features, rolling_means, time_window_features
from squall.plans.weather import strip_k

KEYS = ("airport_code", "timestamp")

TRAINING_COLUMNS = (
    list(KEYS)
    + list(config.MEASURES)
    + list(config.CALENDAR)
    + config.lag_feature_names()
    + config.roll_feature_names()
    + list(config.OUTCOMES)
    + [config.LABEL]
)

AIRPORT_PREFIX = "airport"


def calendar(hourly: DataFrame) -> DataFrame:
    """Hour, month and Monday-0 weekday of every hourly row, keyed by the three-letter code."""
    return strip_k(hourly).select(*KEYS, *[c.alias(n) for n, c in calendar_columns("timestamp").items()])


def lags(hourly: DataFrame) -> DataFrame:
    return strip_k(
        lag_features(hourly, "airport_code", "timestamp", config.LAG_COLUMNS, config.LAG_OFFSETS)
    )


def rolling(hourly: DataFrame) -> DataFrame:
    return strip_k(
        rolling_means(hourly, "airport_code", "timestamp", config.ROLL_COLUMNS, config.ROLL_SIZES)
    )


def time_windows(hourly: DataFrame) -> DataFrame:
    """Lags and trailing means in clock hours, for wind speed and precipitation."""
    return strip_k(
        time_window_features(
            hourly, "airport_code", "timestamp", ("wind_speed_ms", "precip_depth_mm")
        )
    )


def weather_features(hourly: DataFrame) -> DataFrame:
    """Hourly weather with calendar, lag and trailing-mean columns.

    Computed over every weather row before any join, so hours without flights
    still feed the lags and means. Lags and means share one window
    partitioning, hence one exchange and one sort. They run by the original
    code, so that 'KABC' and 'ABC' never share a series.
    """
    df = hourly.withColumns(calendar_columns("timestamp"))
    df = lag_features(df, "airport_code", "timestamp", config.LAG_COLUMNS, config.LAG_OFFSETS)
    df = rolling_means(df, "airport_code", "timestamp", config.ROLL_COLUMNS, config.ROLL_SIZES)
    return strip_k(df)


def join_outcomes(features: DataFrame, index: DataFrame) -> DataFrame:
    """Inner equi-join on (airport_code, timestamp); each side has one row per key."""
    return features.join(index, list(KEYS), "inner")


def complete_rows(df: DataFrame, columns: Sequence[str] = TRAINING_COLUMNS) -> DataFrame:
    return df.select(*columns).na.drop("any")


def training_table(joined: DataFrame) -> DataFrame:
    """Training rows: the listed columns, rows with a null in any of them dropped."""
    return complete_rows(joined)


def one_hot_long(training: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One row per training row and category: feature name and 0/1 value."""
    indicators = one_hot_columns("airport_code", categories, AIRPORT_PREFIX)
    pairs = F.array(
        *[F.struct(F.lit(n).alias("feature"), v.alias("value")) for n, v in indicators.items()]
    )
    return training.select(*KEYS, F.inline(pairs))


def interaction_columns() -> dict:
    """wind x snow, temperature x rain, visibility x fog; null when either factor is."""
    return {n: F.col(a) * F.col(b) for n, (a, b) in config.INTERACTIONS.items()}


def feature_list(categories: Sequence[str], interactions: bool = False) -> list[str]:
    """Model inputs in order: 31 numeric features, the three interactions when
    switched on, then one indicator per airport."""
    extra = list(config.INTERACTIONS) if interactions else []
    return config.numeric_feature_names() + extra + [
        indicator_name(AIRPORT_PREFIX, c) for c in sorted(categories)
    ]


# Feature sets a model can be trained on: all, or only one side of what may explain disruption.
FEATURE_SETS = ("all", "context", "weather")


def feature_subset(names: Sequence[str], categories: Sequence[str], feature_set: str) -> list[str]:
    """Those of ``names`` in a set: 'context' is calendar and airport, 'weather' all the others."""
    context = {*config.CALENDAR, *(indicator_name(AIRPORT_PREFIX, c) for c in categories)}
    if feature_set == "all":
        return list(names)
    return [n for n in names if (n in context) == (feature_set == "context")]


def feature_names_table(spark: SparkSession, categories: Sequence[str]) -> DataFrame:
    numeric = config.numeric_feature_names()
    rows = [
        (i + 1, name, "numeric" if i < len(numeric) else "airport")
        for i, name in enumerate(feature_list(categories))
    ]
    return spark.createDataFrame(rows, "position int, feature string, kind string")


def row_drops(joined: DataFrame) -> DataFrame:
    """Per airport: joined hours, kept training rows, and why the others were dropped."""
    keep = F.lit(True)
    for c in TRAINING_COLUMNS:
        keep = keep & F.col(c).isNotNull()
    lag3 = F.lit(False)
    for c in config.LAG_COLUMNS:
        lag3 = lag3 | F.col(f"{c}_lag3").isNull()
    return (
        joined.groupBy("airport_code")
        .agg(
            F.count(F.lit(1)).alias("joined"),
            F.count_if(keep).alias("kept"),
            F.count_if(F.col(config.LABEL).isNull()).alias("null_label"),
            F.count_if(lag3).alias("null_lag"),
        )
        .select(
            "airport_code",
            "joined",
            "kept",
            (F.col("joined") - F.col("kept")).alias("dropped"),
            "null_label",
            "null_lag",
        )
    )


def completeness(
    targets: DataFrame,
    hourly: DataFrame,
    outcomes: DataFrame,
    joined: DataFrame,
    training: DataFrame,
) -> DataFrame:
    """Per target airport: hours at each stage, zero when none. Each count is
    aggregated to one row per airport before the joins."""
    base = targets.select(icao_to_iata("icao").alias("airport_code")).distinct()
    counts = [
        strip_k(hourly).groupBy("airport_code").agg(F.count(F.lit(1)).alias("weather_hours")),
        outcomes.groupBy("airport_code").agg(
            F.count(F.lit(1)).alias("flight_hours"),
            F.count_if(F.col("avg_arr_delay").isNull()).alias("null_delay_hours"),
        ),
        joined.groupBy("airport_code").agg(F.count(F.lit(1)).alias("joined_hours")),
        training.groupBy("airport_code").agg(F.count(F.lit(1)).alias("training_rows")),
    ]
    out = base
    for c in counts:
        out = out.join(c, "airport_code", "left")
    names = ["weather_hours", "flight_hours", "null_delay_hours", "joined_hours", "training_rows"]
    return out.select(
        "airport_code", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def ordered_split(training: DataFrame, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Rows numbered by (airport_code, timestamp); the first floor(f n) train.

    This holds out the alphabetically last airports, not the latest hours.
    """
    return positional_split(training, list(KEYS), F.col("airport_code"), fraction)


def time_ordered_split(training: DataFrame, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Rows numbered by (timestamp, airport_code); the latest hours of all airports are held out."""
    return positional_split(
        training, ["timestamp", "airport_code"], F.to_date("timestamp"), fraction
    )


def split(training: DataFrame, order: str = "position", fraction: float = config.TRAIN_FRACTION):
    if order == "position":
        return ordered_split(training, fraction)
    if order == "time":
        return time_ordered_split(training, fraction)
    raise ValueError("order must be 'position' or 'time'")
