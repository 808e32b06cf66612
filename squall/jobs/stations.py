"""Station and fetch-planning jobs. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.plans import stations, weather
from squall.sources.tables import Tables
from squall.workspace import Workspace


def _catalog(t: Tables) -> DataFrame:
    return stations.station_catalog(t.station_history, t.airport_targets)


def _first(t: Tables) -> DataFrame:
    return stations.first_available(stations.station_years(_catalog(t)), t.archive_listing)


def _manifest(t: Tables) -> DataFrame:
    return stations.manifest(_first(t), t.weather_files)


def station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_ids(Tables(spark, data_dir).station_history)


def target_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stations.target_stations(t.station_history, t.airport_targets)


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target stations with padded ids, written to the workspace (replacing any earlier one).

    A missing catalogue stops the job with a message naming the path.
    """
    return Workspace(spark, data_dir).write(_catalog(Tables(spark, data_dir)), "station_catalog")


def station_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stations.station_years(_catalog(Tables(spark, data_dir)))
    return rows.select("icao", "station_id", "year", "source_path", "target")


def pending_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = stations.not_downloaded(stations.station_years(_catalog(t)), t.weather_files)
    return rows.select("icao", "station_id", "year", "source_path", "target")


def first_available_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return _first(Tables(spark, data_dir))


def weather_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year files still to fetch, written to the workspace for the fetch job."""
    return Workspace(spark, data_dir).write(_manifest(Tables(spark, data_dir)), "weather_manifest")


def fetch_volume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stations.fetch_volume(_manifest(t), t.archive_listing)


def airport_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    audit = weather.file_audit(t.weather_files, t.weather_reports)
    return stations.coverage(t.airport_targets, _catalog(t), _first(t), t.weather_files, audit)


def station_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each target airport keeps the same station from one study year to the next."""
    return stations.continuity(_first(Tables(spark, data_dir)))


def backup_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other station with a weather file, to stand in where an airport's own is absent or thin."""
    t = Tables(spark, data_dir)
    return stations.backups(t.station_history, t.airport_targets, t.archive_listing)
