"""Storm spells: stormy reports of an airport that follow each other closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.times import epoch_seconds, parse_report_time
from squall.plans import weather

#: Wind speed above which a report is stormy without snow or thunder.
STORMY_WIND_MS = 15.0
#: Hours without a stormy report that end a spell.
CALM_HOURS = 6


def stormy_times(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Per airport and report time (and ``also``): the stormy lines and what they add to a spell.

    Mergeable, so a stream can keep it up to date in any order of arrival.
    """
    decoded = weather.decode(lines, also=tuple(also)).withColumn("report_time", parse_report_time("DATE"))
    stormy = (F.col("is_thunder") == 1) | (F.col("is_snow") == 1) | (F.col("wind_speed_ms") > STORMY_WIND_MS)
    return (
        decoded.where(stormy & F.col("report_time").isNotNull())
        .groupBy("airport_code", "report_time", *also)
        .agg(
            F.count("*").alias("reports"),
            F.max("wind_speed_ms").alias("max_wind_ms"),
            F.min("visibility_m").alias("min_visibility_m"),
            F.max(F.col("is_thunder") == 1).alias("had_thunder"),
            F.max(F.col("is_snow") == 1).alias("had_snow"),
        )
    )


def spells(times: DataFrame) -> DataFrame:
    """Stormy times less than ``CALM_HOURS`` apart joined into spells, however many lie between."""
    in_order = Window.partitionBy("airport_code").orderBy("report_time")
    gap = epoch_seconds("report_time") - F.lag(epoch_seconds("report_time")).over(in_order)
    numbered = times.withColumn("begins", F.coalesce(gap >= CALM_HOURS * 3600, F.lit(True)).cast("int")).withColumn(
        "spell", F.sum("begins").over(in_order)
    )
    return (
        numbered.groupBy("airport_code", "spell")
        .agg(
            F.min("report_time").alias("started"),
            F.max("report_time").alias("ended"),
            F.sum("reports").alias("reports"),
            F.max("max_wind_ms").alias("max_wind_ms"),
            F.min("min_visibility_m").alias("min_visibility_m"),
            F.max("had_thunder").alias("had_thunder"),
            F.max("had_snow").alias("had_snow"),
        )
        .drop("spell")
    )
