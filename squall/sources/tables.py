"""Declared schemas of the input tables and a loader that enforces them.

Each input is a Parquet table named ``<data_dir>/<name>.parquet``. The loader
selects the declared columns by name and casts them to the declared types,
so a later stage never depends on column order or on inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SCHEMAS: dict[str, str] = {
    "station_history": (
        "USAF string, WBAN string, STATION_NAME string, CTRY string, STATE string, "
        "ICAO string, LAT double, LON double, ELEV_M double, BEGIN string, END string"
    ),
    "airport_targets": "icao string, time_zone string, added_at timestamp_ntz",
    "archive_listing": "path string, size_bytes bigint, last_modified timestamp_ntz",
    "weather_files": (
        "file_name string, station_id string, year int, header array<string>, "
        "n_lines int, fetched_at timestamp_ntz"
    ),
    "weather_reports": (
        "file_name string, STATION string, DATE string, SOURCE string, REPORT_TYPE string, "
        "CALL_SIGN string, QUALITY_CONTROL string, TMP string, WND string, VIS string, "
        "DEW string, CIG string, AA1 string, AW1 string, REM string"
    ),
    "weather_fetches": "fetch_id bigint, file_name string, fetched_at timestamp_ntz, lines array<string>",
    "flights": (
        "file_name string, FL_DATE string, OP_UNIQUE_CARRIER string, TAIL_NUM string, "
        "OP_CARRIER_FL_NUM int, ORIGIN string, DEST string, CRS_DEP_TIME int, DEP_TIME int, "
        "DEP_DELAY double, TAXI_OUT double, TAXI_IN double, ARR_TIME int, ARR_DELAY double, "
        "CANCELLED double, CANCELLATION_CODE string, DIVERTED double, CRS_ELAPSED_TIME double, "
        "ACTUAL_ELAPSED_TIME double, DISTANCE double, CARRIER_DELAY double, "
        "WEATHER_DELAY double, NAS_DELAY double, LATE_AIRCRAFT_DELAY double"
    ),
    "scenarios": (
        "scenario_id bigint, airport_code string, month int, hour int, day_of_week int, "
        "temp_c double, wind_speed_ms double, visibility_m double, precip_depth_mm double, "
        "is_snow boolean, is_thunder boolean, is_fog boolean"
    ),
    "score_history": (
        "timestamp string, airport_code string, Raw_Prediction double, Final_Score_0_100 double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_fields(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared table schema."""
    out = []
    depth = 0
    field = ""
    for ch in SCHEMAS[name] + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            col, typ = field.strip().split(" ", 1)
            out.append((col, typ.strip()))
            field = ""
        else:
            field += ch
    return out


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name, cast to the declared types.

    A declared column the input lacks becomes a typed null, as a file without
    an optional column reads as null on all its rows.
    """
    present = set(df.columns)
    cols = []
    for col, typ in schema_fields(name):
        if col in present:
            cols.append(F.col(col).cast(typ).alias(col))
        else:
            cols.append(F.lit(None).cast(typ).alias(col))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; a missing input stops with a message."""
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table '{name}' not found at {path}") from exc
        raise
    return conform(df, name)


class Tables:
    """Lazily loaded input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
