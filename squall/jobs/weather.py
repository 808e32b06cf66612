"""Weather jobs. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.operators.timeseries import gaps
from squall.plans import features, weather
from squall.sources.tables import Tables, schema_fields, table_path
from squall.workspace import Workspace


def _lines(t: Tables) -> DataFrame:
    return weather.accepted_lines(t.weather_files, t.weather_reports)


def means_from_tables(t: Tables) -> DataFrame:
    return weather.hourly_means(weather.decode(_lines(t)))


def staged_means(t: Tables) -> DataFrame:
    """Hourly means written once to the workspace and read back; the fill reads
    them twice (per-airport pass and the carry between airports)."""
    ws = Workspace(t.spark, t.data_dir)
    inputs = [table_path(t.data_dir, n) for n in ("weather_files", "weather_reports")]
    return ws.stage(lambda: means_from_tables(t), "hourly_weather_means", inputs)


def hourly_from_tables(t: Tables) -> DataFrame:
    """The cleaned hourly table (global fill), computed from the raw tables."""
    return weather.fill(staged_means(t), scope="global")


def weather_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected weather files with reasons; the report is stored."""
    t = Tables(spark, data_dir)
    audit = weather.file_audit(t.weather_files, t.weather_reports)
    return Workspace(spark, data_dir).write(audit, "weather_file_audit")


def weather_report_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.report_airports(_lines(Tables(spark, data_dir)))


def decoded_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.decode(_lines(Tables(spark, data_dir)))


def hourly_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return means_from_tables(Tables(spark, data_dir))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gap-filled row per observed airport-hour, written to the workspace."""
    return Workspace(spark, data_dir).write(
        hourly_from_tables(Tables(spark, data_dir)), "hourly_weather"
    )


def weather_fill_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.fill(staged_means(Tables(spark, data_dir)), scope="key")


def decoded_weather_strict_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.strict_precip_hours(_lines(Tables(spark, data_dir)))


def weather_sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.sentinel_audit(_lines(Tables(spark, data_dir)))


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    raw = [c for c, _ in schema_fields("weather_reports")]
    ok = weather.accepted_files(t.weather_files).select("file_name")
    lines = t.weather_reports.join(ok, "file_name", "left_semi").withColumn(
        "airport_code", F.substring_index("file_name", "_", 1)
    )
    return weather.duplicate_reports(lines, raw)


def late_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines earlier than a line before them in the same file.

    A line's position is its ``line_no`` where the table has one, as landed files do.
    Without it, it is the line's place in the stored table, taken right at the
    scan: ids grow with the file offset within each input split.
    """
    t = Tables(spark, data_dir)
    stored = spark.read.parquet(table_path(data_dir, "weather_reports"))
    numbered = "line_no" in stored.columns
    position = F.col("line_no").cast("long") if numbered else F.monotonically_increasing_id()
    ordered = stored.select("file_name", "DATE", position.alias("position"))
    ok = weather.accepted_files(t.weather_files).select("file_name")
    lines = ordered.join(ok, "file_name", "left_semi").withColumn(
        "airport_code", F.substring_index("file_name", "_", 1)
    )
    return weather.late_reports(lines)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps(hourly_from_tables(Tables(spark, data_dir)), "airport_code", "timestamp")


def weather_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.interaction_features(hourly_from_tables(Tables(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar(hourly_from_tables(Tables(spark, data_dir)))


def weather_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = features.lags(hourly_from_tables(Tables(spark, data_dir)))
    return lagged.select("airport_code", "timestamp", *config.lag_feature_names())


def weather_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    rolled = features.rolling(hourly_from_tables(Tables(spark, data_dir)))
    return rolled.select("airport_code", "timestamp", *config.roll_feature_names())


def weather_time_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.time_windows(hourly_from_tables(Tables(spark, data_dir)))
    cols = [
        f"{c}_{k}"
        for c in ("wind_speed_ms", "precip_depth_mm")
        for k in ("lag1h", "lag3h", "roll6h", "roll12h")
    ]
    return out.select("airport_code", "timestamp", *cols)


def weather_hour_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's hours that have a weather row, per airport: thin reporting
    shows up here before it thins the training table."""
    return weather.monthly_coverage(staged_means(Tables(spark, data_dir)))


def fill_carry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours of each airport and measure the cleaned hourly table fills with
    values carried over from the previous airport in (airport, hour) order."""
    return weather.fill_carry(staged_means(Tables(spark, data_dir)))
