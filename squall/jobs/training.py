"""Feature, training-table and split jobs. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import icao_to_iata
from squall.functions.scores import minmax_score
from squall.functions.times import floor_hour
from squall.jobs.flights import staged_outcomes
from squall.jobs.weather import hourly_from_tables, staged_means
from squall.operators.encoding import categories as distinct_values
from squall.operators.pca import complete
from squall.plans import disruption, features, flights, weather
from squall.plans.targets import airport_code_map
from squall.sources.tables import Tables, table_path
from squall.workspace import Workspace

# Input tables the joined weather and outcome rows are built from.
TRAINING_INPUTS = ("flights", "airport_targets", "weather_files", "weather_reports")


@dataclass
class Prepared:
    tables: Tables
    hourly: DataFrame
    outcomes: DataFrame
    index: DataFrame
    axis: object
    joined: DataFrame


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Hourly weather, the disruption index and their join, which is stored once per version of its inputs."""
    t = Tables(spark, data_dir)
    hourly = hourly_from_tables(t)
    outcomes = staged_outcomes(spark, data_dir)
    index, axis = disruption.index_table(outcomes)
    joined = Workspace(spark, data_dir).stage(
        lambda: features.join_outcomes(features.weather_features(hourly), index),
        "weather_outcomes",
        [table_path(data_dir, name) for name in TRAINING_INPUTS],
    )
    return Prepared(t, hourly, outcomes, index, axis, joined)


def training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The stored training table and the airport categories of the joined table.

    The table is written once to the workspace and read back, so model
    fitting and scoring start from stored rows instead of re-running the
    windows and joins.
    """
    ws = Workspace(spark, data_dir)
    inputs = [table_path(data_dir, n) for n in TRAINING_INPUTS]
    prepared: list[Prepared] = []

    def joined() -> DataFrame:
        if not prepared:
            prepared.append(prepare(spark, data_dir))
        return prepared[0].joined

    # Categories are the airports of the joined table, before incomplete rows drop.
    cats = ws.stage(
        lambda: joined().select("airport_code").distinct(), "join_airports", inputs
    )
    stored = ws.stage(lambda: features.training_table(joined()), "training_table", inputs)
    return stored, distinct_values(cats, "airport_code")


JOIN_COLUMNS = (
    "airport_code",
    "timestamp",
    "wind_speed_ms",
    "visibility_m",
    "precip_depth_mm",
    "avg_arr_delay",
    "percent_cancelled",
    "percent_diverted",
    config.LABEL,
)


def weather_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir).joined.select(*JOIN_COLUMNS)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)[0]


def airport_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    table, cats = training_rows(spark, data_dir)
    return features.one_hot_long(table, cats)


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_names_table(spark, training_rows(spark, data_dir)[1])


def training_row_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.row_drops(prepare(spark, data_dir).joined)


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    training = features.training_table(p.joined)
    return features.completeness(p.tables.airport_targets, p.hourly, p.outcomes, p.joined, training)


def hourly_join_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and month, hours that the join of weather and flights keeps and loses."""
    p = prepare(spark, data_dir)
    sides = {
        "weather_hours": p.hourly.withColumn("airport_code", icao_to_iata("airport_code")),
        "flight_hours": p.outcomes,
        "matched_hours": p.joined,
    }
    hours = None
    for side, rows in sides.items():
        month = F.trunc(F.to_date("timestamp"), "month").alias("month")
        own = rows.select("airport_code", month, *(F.lit(int(side == c)).cast("long").alias(c) for c in sides))
        hours = own if hours is None else hours.unionByName(own)
    counts = hours.groupBy("airport_code", "month").agg(*(F.sum(c).alias(c) for c in sides))
    return counts.withColumns(
        {
            "flights_without_weather": F.col("flight_hours") - F.col("matched_hours"),
            "weather_without_flights": F.col("weather_hours") - F.col("matched_hours"),
        }
    )


def _split(spark: SparkSession, data_dir: str, order: str) -> DataFrame:
    table, _ = training_rows(spark, data_dir)
    return features.split(table, order)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir, "position").select(
        "airport_code", "timestamp", "row_number", "is_train"
    )


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir, "time").select(
        "airport_code", "timestamp", "row_number", "is_train"
    )


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored 0-100 by the train label range, each row's own index standing in
    for a prediction."""
    rows = _split(spark, data_dir, "position")
    r = rows.where("is_train").agg(F.min(config.LABEL), F.max(config.LABEL)).first()
    lo = float(r[0]) if r[0] is not None else 0.0
    hi = float(r[1]) if r[1] is not None else 0.0
    return rows.where(~F.col("is_train")).select(
        "airport_code",
        "timestamp",
        F.col(config.LABEL).alias("value"),
        minmax_score(config.LABEL, lo, hi).alias("score"),
    )


def disruption_index_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index fitted on training hours only and applied to every hour."""
    p = prepare(spark, data_dir)
    split_rows = features.split(features.training_table(p.joined), "position")
    train_keys = split_rows.where("is_train").select(
        "airport_code", "timestamp", F.lit(True).alias("__train")
    )
    marked = p.outcomes.join(train_keys, ["airport_code", "timestamp"], "left")
    is_fit = F.coalesce(F.col("__train"), F.lit(False)) & complete(config.OUTCOMES)
    marked = marked.withColumn("is_fit", is_fit)
    axis = disruption.fit(marked.where("is_fit"))
    return disruption.apply_index(marked, axis).select(
        "airport_code", "timestamp", "is_fit", config.LABEL
    )


def _utc_outcomes(t: Tables) -> DataFrame:
    """Hourly outcomes by departure hour in UTC."""
    departures = flights.departure_times(flights.carrier_flights(t.flights, t.airport_targets))
    zones = airport_code_map(t.airport_targets).select(
        F.col("iata").alias("ORIGIN"), "time_zone"
    )
    utc = departures.join(zones, "ORIGIN", "inner").withColumn(
        "departure", F.convert_timezone(F.col("time_zone"), F.lit("UTC"), F.col("departure"))
    ).withColumn("departure_hour", floor_hour("departure"))
    return flights.hourly_outcomes(utc)


def timezone_aligned_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure hours converted from each airport's local zone to UTC before the join.

    Local times in a daylight-saving gap or overlap take the offset in force
    before the change.
    """
    t = Tables(spark, data_dir)
    inputs = [table_path(data_dir, n) for n in ("flights", "airport_targets")]
    outcomes = Workspace(spark, data_dir).stage(lambda: _utc_outcomes(t), "hourly_outcomes_utc", inputs)
    index, _ = disruption.index_table(outcomes)
    hourly = weather.strip_k(hourly_from_tables(t))
    return hourly.join(index, ["airport_code", "timestamp"], "inner").select(
        "airport_code",
        "timestamp",
        "wind_speed_ms",
        "precip_depth_mm",
        "avg_arr_delay",
        config.LABEL,
    )


def wind_disruption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean index and cancelled share by 5 m/s wind band over joined airport-hours."""
    joined = prepare(spark, data_dir).joined
    band = (F.floor(F.col("wind_speed_ms") / 5) * 5).cast("double")
    return (
        joined.where(F.col("wind_speed_ms").isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg(config.LABEL).alias("mean_index"),
            F.avg("percent_cancelled").alias("mean_cancelled"),
        )
    )


def weather_condition_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    means = weather.strip_k(staged_means(p.tables))
    return weather.condition_hours(means, p.index)
