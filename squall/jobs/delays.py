"""Jobs on where delays come from. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.jobs.flights import daily_disruption_summary, flight_departure_times
from squall.jobs.weather import decoded_weather_reports
from squall.plans import delays
from squall.sources.tables import Tables


def departure_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last weather report before each study-carrier departure, to set delays against what was known then."""
    departures, reports = (job(spark, data_dir) for job in (flight_departure_times, decoded_weather_reports))
    return delays.departure_weather(departures, Tables(spark, data_dir).airport_targets, reports)


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late flights traced back to where their aircraft's lateness began, to tell inherited delay from local."""
    return delays.knock_on_delays(Tables(spark, data_dir).flights)


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each airport's delays spread through the study carrier's network, also by way of others."""
    return delays.delay_influence(Tables(spark, data_dir).flights)


def disruption_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates on which an airport's usual disruption changed, to decide which months still suit training."""
    return delays.level_shifts(daily_disruption_summary(spark, data_dir))
