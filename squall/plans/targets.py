"""The allow-list of target airports and filters by it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.codes import icao_to_iata


def airport_code_map(targets: DataFrame) -> DataFrame:
    """icao, iata (one leading 'K' removed) and time_zone of every target airport."""
    return targets.select("icao", icao_to_iata("icao").alias("iata"), "time_zone")


def keep_targets(df: DataFrame, column: str, targets: DataFrame, code: Column) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a target code exactly.

    The distinct codes become an IN filter, which reaches the Parquet scan. There
    is at most one for each airport of the world, however many records there are.
    """
    codes = targets.select(code.alias("code")).where("code IS NOT NULL").distinct().collect()
    return df.where(F.col(column).isin(sorted(r.code for r in codes)))


def keep_target_iata(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    return keep_targets(df, column, targets, icao_to_iata("icao"))


def keep_target_icao(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    return keep_targets(df, column, targets, F.col("icao"))
