"""Landing jobs. Each takes (spark, data_dir), lands what is new, and changes nothing when run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.plans import landing
from squall.sources.tables import Tables, table_path
from squall.workspace import Workspace, files_signature


def weather_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every weather file's last readable fetch, each with its place in the file."""
    folder = Workspace(spark, data_dir).path("landed", "weather")
    return landing.land_fetches(spark, Tables(spark, data_dir).weather_fetches, folder)


def flight_archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and landed of every monthly archive.

    What is kept depends on the target airports, so another list of them starts a table of its own.
    """
    t = Tables(spark, data_dir)
    targets = files_signature(spark, [table_path(data_dir, "airport_targets")])
    folder = Workspace(spark, data_dir).path("landed", f"flights-{targets}")
    return landing.land_archives(spark, t.flights, t.airport_targets, folder)
