"""Incremental weather jobs. Each takes (spark, data_dir) and returns the maintained table.

Calling a job loads the files of ``weather_files`` not loaded before (or
re-fetched since) as one batch; calling it again with no new files changes
nothing. The state lives in the workspace, so a stopped job resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.plans import incremental
from squall.sources.tables import Tables
from squall.workspace import Workspace


def ingest_files(
    spark: SparkSession, folder: str, files: DataFrame, reports: DataFrame
) -> DataFrame:
    """Load a batch of files into the state under ``folder``; return the filled hourly table
    (global fill, as the cleaned hourly table)."""
    sums = incremental.ingest(spark, folder, files, reports)
    return incremental.hourly_from_sums(sums, scope="global")


def weather_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ws = Workspace(spark, data_dir)
    hourly = ingest_files(spark, ws.path("incremental", "ingest"), t.weather_files, t.weather_reports)
    return ws.write(hourly, "incremental", "hourly_weather")


def merge_files(
    spark: SparkSession, folder: str, files: DataFrame, reports: DataFrame
) -> DataFrame:
    return incremental.merge(spark, folder, files, reports)


def hourly_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ws = Workspace(spark, data_dir)
    return merge_files(spark, ws.path("incremental", "merge"), t.weather_files, t.weather_reports)
