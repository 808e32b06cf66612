"""Station catalogue and the plan of weather files to fetch.

Deciding which station-year files to fetch is a set of joins over the
catalogue, the remote archive listing and the files already present, so the
plan is computed in one job however many stations and years there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import (
    airport_from_file_name,
    padded_wban,
    source_path,
    station_id,
    target_file,
)
from squall.plans.targets import keep_target_icao


def station_ids(history: DataFrame) -> DataFrame:
    return history.select("USAF", "WBAN", "ICAO", station_id("USAF", "WBAN").alias("station_id"))


def target_stations(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Catalogue rows whose ICAO equals a target code exactly (case and spaces matter)."""
    return keep_target_icao(history, "ICAO", targets)


def station_catalog(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Target stations with the padded WBAN and the combined station id; repeats stay."""
    return target_stations(history, targets).select(
        F.col("USAF").alias("usaf"),
        padded_wban("WBAN").alias("wban"),
        F.col("ICAO").alias("icao"),
        F.col("STATION_NAME").alias("station_name"),
        station_id("USAF", "WBAN").alias("station_id"),
    )


def _years(years: Sequence[int]):
    return F.explode(F.array(*[F.lit(int(y)) for y in years]))


def station_years(catalog: DataFrame, years: Sequence[int] = config.STUDY_YEARS) -> DataFrame:
    """Every distinct target station paired with each study year, with source and target names.

    The year list is exploded on each station row, so no join is needed.
    """
    stations = catalog.groupBy("icao", "station_id").agg(
        F.min(F.struct("usaf", "wban")).alias("__id")
    )
    return stations.select(
        "icao",
        "station_id",
        F.col("__id.usaf").alias("usaf"),
        F.col("__id.wban").alias("wban"),
        _years(years).alias("year"),
    ).select(
        "icao",
        "station_id",
        "year",
        source_path("year", "station_id").alias("source_path"),
        target_file("icao", "year").alias("target"),
        "usaf",
        "wban",
    )


def not_downloaded(station_year: DataFrame, files: DataFrame) -> DataFrame:
    present = files.select(F.col("file_name").alias("target"))
    return station_year.join(present, "target", "left_anti")


def first_available(station_year: DataFrame, listing: DataFrame) -> DataFrame:
    """Per (icao, year): the available station with the smallest (usaf, wban), and the count
    of available candidates."""
    available = station_year.join(
        listing.select(F.col("path").alias("source_path")), "source_path", "left_semi"
    )
    return available.groupBy("icao", "year").agg(
        F.min(F.struct("usaf", "wban", "station_id", "source_path")).alias("__win"),
        F.count_distinct("station_id").alias("candidates"),
    ).select(
        "icao",
        "year",
        F.col("__win.station_id").alias("station_id"),
        F.col("__win.source_path").alias("source_path"),
        "candidates",
    )


def manifest(first: DataFrame, files: DataFrame) -> DataFrame:
    """Files still to fetch: the chosen station per airport-year, minus targets already present."""
    with_target = first.withColumn("target", target_file("icao", "year"))
    return not_downloaded(with_target, files).select(
        "icao", "year", "station_id", "source_path", "target"
    )


def fetch_volume(manifest_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per year: files to fetch, their total bytes and the latest modification time."""
    sized = manifest_rows.join(
        listing.withColumnRenamed("path", "source_path"), "source_path", "inner"
    )
    return sized.groupBy("year").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.max(F.col("last_modified").cast("timestamp_ntz")).alias("latest_modified"),
    )


def coverage(
    targets: DataFrame,
    catalog: DataFrame,
    first: DataFrame,
    files: DataFrame,
    audit: DataFrame,
    years: Sequence[int] = config.STUDY_YEARS,
) -> DataFrame:
    """Per target airport: stations, available station-years, files present and accepted."""
    base = targets.select("icao").distinct()
    stations = catalog.groupBy("icao").agg(F.count_distinct("station_id").alias("stations"))
    available = (
        first.where(F.col("year").isin([int(y) for y in years]))
        .groupBy("icao")
        .agg(F.count_distinct("year").alias("available_years"))
    )
    status = files.select("file_name").where(F.col("file_name").contains("_")).join(
        audit.select("file_name", "status"), "file_name", "left"
    )
    present = status.groupBy(airport_from_file_name("file_name").alias("icao")).agg(
        F.count(F.lit(1)).alias("files_present"),
        F.count_if(F.col("status") == "accepted").alias("accepted_files"),
    )
    out = base
    for c in (stations, available, present):
        out = out.join(c, "icao", "left")
    names = ["stations", "available_years", "files_present", "accepted_files"]
    return out.select(
        "icao", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def continuity(first: DataFrame) -> DataFrame:
    """Per airport and year: the chosen station, the previous available year's station,
    and whether it changed (a switch breaks the hourly series features run over)."""
    w = Window.partitionBy("icao").orderBy("year")
    previous = F.lag("station_id").over(w)
    return first.select(
        "icao", "year", "station_id", previous.alias("previous_station_id")
    ).withColumn(
        "changed",
        F.coalesce(F.col("station_id") != F.col("previous_station_id"), F.lit(False)),
    )


EARTH_KM = 6371.0


def distances_km(stations: np.ndarray, airports: np.ndarray) -> np.ndarray:
    """Great-circle distances between rows of latitude and longitude in degrees, one row for each station."""
    (lat, lon), (to_lat, to_lon) = (np.radians(x.astype(float)).T for x in (stations, airports))
    half = np.sin((lat[:, None] - to_lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(to_lat) * np.sin((lon[:, None] - to_lon) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))


def backups(
    history: DataFrame, targets: DataFrame, listing: DataFrame, years: Sequence[int] = config.STUDY_YEARS
) -> DataFrame:
    """Per target airport and year, the nearest station with a weather file that isn't its own.

    Each task measures its stations against all target airports, of which there is at most one for
    each airport of the world, and sends on the nearest one for each. An airport whose stations have no
    position, or a year without other files, has nulls. Distances are rounded to metres; ties go to
    the smaller station id.
    """
    catalog = station_catalog(history, targets).select("icao", "station_id").distinct()
    placed = history.where("LAT IS NOT NULL AND LON IS NOT NULL").select(station_id("USAF", "WBAN").alias("station_id"), "LAT", "LON").distinct()
    offered = placed.withColumn("year", _years(years)).withColumn("path", source_path("year", "station_id")).join(listing.select("path"), "path", "left_semi")
    airports = catalog.join(placed, "station_id").select("icao", "LAT", "LON").distinct().toPandas().sort_values("icao", ignore_index=True)
    own = catalog.groupBy("station_id").agg(F.collect_set("icao").alias("icaos")).toPandas().set_index("station_id")["icaos"].to_dict()
    names, first = np.unique(airports["icao"].to_numpy(str), return_index=True)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year, some in batch.sort_values("station_id").groupby("year") if len(names) else ():
                far = np.minimum.reduceat(distances_km(some[["LAT", "LON"]].to_numpy(), airports[["LAT", "LON"]].to_numpy()), first, axis=1)
                far = far.round(3)
                for i, station in enumerate(some["station_id"]):
                    far[i, np.isin(names, list(own.get(station, ())))] = np.inf
                best = far.argmin(0)
                found = pd.DataFrame({"icao": names, "year": year, "distance_km": far.min(0), "station_id": some["station_id"].to_numpy()[best]})
                yield found[np.isfinite(found["distance_km"])]

    found = (
        offered.select("station_id", "LAT", "LON", "year")
        .mapInPandas(nearest, "icao string, year int, distance_km double, station_id string")
        .groupBy("icao", "year")
        .agg(F.min(F.struct("distance_km", "station_id")).alias("best"))
    )
    first_choice = first_available(station_years(station_catalog(history, targets), years), listing).select("icao", "year", F.lit(True).alias("own"))
    return (
        targets.select("icao", _years(years).alias("year"))
        .join(found, ["icao", "year"], "left")
        .join(first_choice, ["icao", "year"], "left")
        .select(
            "icao", "year", F.coalesce("own", F.lit(False)).alias("own_available"), F.col("best.station_id").alias("station_id"),
            F.when(F.col("best").isNotNull(), source_path("year", "best.station_id")).alias("source_path"), F.col("best.distance_km").alias("distance_km"),
        )
    )
