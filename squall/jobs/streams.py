"""Streaming jobs: hourly tables kept up to date as records arrive.

Each takes (spark, data_dir), streams the input table's files to the end,
and returns the maintained table. Progress and versions live in the
workspace, so calling it again only processes new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.plans import flights, storms, weather
from squall.sources.tables import SCHEMAS, Tables, table_path
from squall.streaming.hourly import file_stream, latest, means_from_sums, run_to_end, sums_and_counts
from squall.workspace import Workspace, hadoop_path

KEYS = ("airport_code", "timestamp")
#: Sums are kept for each file of the input, so that those of a replaced file stop counting.
KEPT = (*KEYS, "input_file")


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table as a file stream, whether it is one Parquet file or a folder of them; ``input_file`` is each row's file."""
    path = table_path(data_dir, name)
    p, fs = hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        stream = file_stream(spark, path, SCHEMAS[name])
    else:
        stream = file_stream(spark, data_dir.rstrip("/"), SCHEMAS[name], name_glob=f"{name}.parquet")
    return stream.select("*", F.col("_metadata.file_path").alias("input_file"))


def _kept(spark: SparkSession, data_dir: str, name: str, aggregated: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Streams the input's new files into ``aggregated`` and returns its rows for the files that the input still has."""
    base = Workspace(spark, data_dir).path("streams", folder)
    run_to_end(aggregated, f"{base}/table", f"{base}/checkpoint", keys)
    present = spark.read.parquet(table_path(data_dir, name)).select(F.col("_metadata.file_path").alias("input_file")).distinct()
    return latest(spark, f"{base}/table", keys).join(present, "input_file", "left_semi")


def _maintained(spark: SparkSession, data_dir: str, name: str, sums: DataFrame, folder: str) -> DataFrame:
    own = _kept(spark, data_dir, name, sums, folder, KEPT)
    return own.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in own.columns if c not in KEPT))


def flight_outcome_sums(stream: DataFrame, targets: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    also = tuple(k for k in keys if k not in KEYS)
    departures = flights.departure_times(flights.carrier_flights(stream, targets, also=also), also=also)
    renamed = departures.select(
        F.col("ORIGIN").alias("airport_code"),
        F.col("departure_hour").alias("timestamp"),
        "ARR_DELAY",
        "CANCELLED",
        "DIVERTED",
        *also,
    )
    return sums_and_counts(renamed, keys, ["ARR_DELAY", "CANCELLED", "DIVERTED"])


def flight_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly study-carrier outcomes per airport, maintained from a stream of flight records.

    When an archive is landed again, its earlier rows stop counting.
    """
    stream = _table_stream(spark, data_dir, "flights")
    sums = flight_outcome_sums(stream, Tables(spark, data_dir).airport_targets, KEPT)
    table = _maintained(spark, data_dir, "flights", sums, "flight_outcomes_by_file")
    means = means_from_sums(table, KEYS, ["ARR_DELAY", "CANCELLED", "DIVERTED"])
    return means.select(
        *KEYS,
        F.col("ARR_DELAY").alias("avg_arr_delay"),
        F.col("CANCELLED").alias("percent_cancelled"),
        F.col("DIVERTED").alias("percent_diverted"),
    )


def weather_measure_sums(stream: DataFrame, files: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Running sums per airport-hour of decoded lines from accepted files (stream-static join)."""
    lines = weather.accepted_lines(files, stream)
    hours = weather.with_hour(weather.decode(lines, also=tuple(k for k in keys if k not in KEYS)))
    return sums_and_counts(hours, keys, config.MEASURES)


def weather_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled hourly weather means per airport, maintained from a stream of report lines.

    When a file is landed again, its earlier lines stop counting.
    """
    stream = _table_stream(spark, data_dir, "weather_reports")
    sums = weather_measure_sums(stream, Tables(spark, data_dir).weather_files, KEPT)
    return means_from_sums(_maintained(spark, data_dir, "weather_reports", sums, "weather_hourly_by_file"), KEYS, config.MEASURES)


def storm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm spells per airport, maintained from a stream of report lines.

    The stream keeps the stormy times of each file, so a late line joins the spells on both sides of
    it, and a file landed again replaces its own.
    """
    stream = _table_stream(spark, data_dir, "weather_reports")
    lines = weather.accepted_lines(Tables(spark, data_dir).weather_files, stream)
    times = storms.stormy_times(lines, also=("input_file",))
    kept = _kept(spark, data_dir, "weather_reports", times, "stormy_times", ("airport_code", "report_time", "input_file"))
    return storms.spells(
        kept.groupBy("airport_code", "report_time").agg(
            F.sum("reports").alias("reports"),
            *(F.max(c).alias(c) for c in ("max_wind_ms", "had_thunder", "had_snow")),
            F.min("min_visibility_m").alias("min_visibility_m"),
        )
    )
