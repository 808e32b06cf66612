"""Dashboard jobs over scored history. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.plans import reports
from squall.sources.files import read_written_csv, write_csv
from squall.sources.tables import Tables
from squall.workspace import Workspace


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).score_history


def history_severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.severity_bands(_history(spark, data_dir))


def mean_score_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_by_airport(_history(spark, data_dir))


def mean_score_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_by_hour(_history(spark, data_dir))


def score_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airports(_history(spark, data_dir))


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(_history(spark, data_dir))


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored history as a headed CSV table (replacing any earlier one) and
    return what a reader of that CSV gets back."""
    ws = Workspace(spark, data_dir)
    target = ws.path("exports", "predictions_csv")
    rows = reports.export_rows(_history(spark, data_dir))
    write_csv(rows, target)
    return read_written_csv(spark, target, reports.EXPORT_SCHEMA)
