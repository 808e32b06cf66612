"""Flight and disruption jobs. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.plans import disruption, flights
from squall.plans.targets import airport_code_map as _code_map
from squall.sources.tables import Tables, table_path
from squall.workspace import Workspace


def _carrier(t: Tables) -> DataFrame:
    return flights.carrier_flights(t.flights, t.airport_targets)


def _departures(t: Tables) -> DataFrame:
    return flights.departure_times(_carrier(t))


def _outcomes(t: Tables) -> DataFrame:
    return flights.hourly_outcomes(_departures(t))


def staged_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly outcomes written once to the workspace and read back.

    Fitting the index and applying it both read this hourly table, so the
    flight records are scanned and aggregated once per version of the input
    files, not once per pass or per job.
    """
    ws = Workspace(spark, data_dir)
    inputs = [table_path(data_dir, n) for n in ("flights", "airport_targets")]
    return ws.stage(lambda: _outcomes(Tables(spark, data_dir)), "hourly_outcomes", inputs)


def disruption_table(spark: SparkSession, data_dir: str, fill_mean: bool = False):
    """(index DataFrame, fitted axis) over the study carrier's hourly outcomes."""
    return disruption.index_table(staged_outcomes(spark, data_dir), fill_mean=fill_mean)


def airport_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target ICAO codes with the three-letter codes flight records use."""
    return _code_map(Tables(spark, data_dir).airport_targets)


def carrier_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-carrier flights from target airports, written to the workspace and returned."""
    ws = Workspace(spark, data_dir)
    return ws.write(_carrier(Tables(spark, data_dir)), "carrier_flights")


def flight_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _departures(Tables(spark, data_dir))


def flight_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose departure cannot be formed; written apart from the clean flights."""
    ws = Workspace(spark, data_dir)
    bad = flights.quarantine(_carrier(Tables(spark, data_dir)))
    return ws.write(bad, "flight_quarantine")


def hourly_flight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(Tables(spark, data_dir))


def monthly_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.monthly_operations(_departures(Tables(spark, data_dir)))


def carrier_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return flights.carrier_share(t.flights, t.airport_targets)


def duplicate_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.duplicate_audit(Tables(spark, data_dir).flights)


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.delay_quantiles(_departures(Tables(spark, data_dir)))


def standardized_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = staged_outcomes(spark, data_dir)
    return disruption.standardized(outcomes, disruption.fit(outcomes))


def disruption_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = staged_outcomes(spark, data_dir)
    return disruption.loadings(spark, disruption.fit(outcomes))


def disruption_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index per airport-hour; the table and its fitted state are stored."""
    ws = Workspace(spark, data_dir)
    index, axis = disruption_table(spark, data_dir)
    ws.write_text(axis.to_json(), "disruption_fit")
    return ws.write(index, "disruption_index")


def disruption_index_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = disruption_table(spark, data_dir, fill_mean=True)
    return index


def airport_disruption_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = disruption_table(spark, data_dir)
    return disruption.airport_ranking(index)


def daily_disruption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = disruption_table(spark, data_dir)
    return disruption.daily_summary(index)


def worst_disruption_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = disruption_table(spark, data_dir)
    return disruption.worst_hours(index)
