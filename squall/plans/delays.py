"""Where delays come from: the weather at departure, earlier legs, other airports, and lasting shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import icao_to_iata
from squall.functions.times import epoch_seconds, parse_report_time
from squall.operators.asof import attach_latest
from squall.operators.levels import level_starts
from squall.plans.flights import with_departure

#: Minutes from which an arrival counts as late.
LATE_MINUTES = 15
#: Share of influence that follows delays; the rest is spread evenly.
FOLLOWED = 0.85
#: Days that a disruption level lasts at least.
SHORTEST_LEVEL = 7


def departure_weather(departures: DataFrame, targets: DataFrame, decoded: DataFrame) -> DataFrame:
    """Every departure with the last weather report of its airport at or before it, however old.

    Reports are in UTC, so local departure times are converted by the airport's zone. Lines of the
    same airport and time are averaged, nulls skipped; measures missing there stay null.
    """
    zones = targets.groupBy(icao_to_iata("icao").alias("ORIGIN")).agg(F.min_by("time_zone", "icao").alias("time_zone"))
    flights = departures.join(zones, "ORIGIN", "left").select(
        "ORIGIN",
        "departure",
        F.convert_timezone(F.col("time_zone"), F.lit("UTC"), F.col("departure")).alias("departure_utc"),
        "ARR_DELAY",
        "CANCELLED",
        "DIVERTED",
    )
    reports = (
        decoded.select(icao_to_iata("airport_code").alias("ORIGIN"), parse_report_time("DATE").alias("report_time"), *config.MEASURES)
        .where("report_time IS NOT NULL")
        .groupBy("ORIGIN", "report_time")
        .agg(*[F.avg(m).alias(m) for m in config.MEASURES])
    )
    age = (epoch_seconds("departure_utc") - epoch_seconds("report_time")) / 60.0
    return attach_latest(flights, reports, "ORIGIN", "departure_utc", "report_time").select(
        "ORIGIN", "departure", "departure_utc", "report_time", age.alias("report_age_minutes"), *config.MEASURES, "ARR_DELAY", "CANCELLED", "DIVERTED"
    )


def knock_on_delays(flights: DataFrame, carrier: str = config.STUDY_CARRIER) -> DataFrame:
    """Late legs by the airport where their aircraft's lateness began and the airport they left from.

    A late leg inherits its lateness if the aircraft's leg just before it on that day was late and
    ended where this one starts; else it is a source. Cancelled flights and those without a tail
    number or departure time are no legs, and a record filed twice is one.
    """
    flown = flights.where((F.col("OP_UNIQUE_CARRIER") == carrier) & (F.col("CANCELLED") == 0) & F.col("TAIL_NUM").isNotNull())
    leg = ["TAIL_NUM", "departure", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST"]
    legs = with_departure(flown).where("departure IS NOT NULL").groupBy(*leg).agg(F.max("ARR_DELAY").alias("delay"))
    day = Window.partitionBy("TAIL_NUM", F.to_date("departure")).orderBy(*leg[1:])
    late = F.coalesce(F.col("delay") >= LATE_MINUTES, F.lit(False))
    chained = (
        legs.withColumn("late", late)
        .withColumn("inherited", F.col("late") & F.coalesce(F.lag("late").over(day) & (F.lag("DEST").over(day) == F.col("ORIGIN")), F.lit(False)))
        .withColumn("begins", F.when(F.col("late") & ~F.col("inherited"), F.col("ORIGIN")))
        .withColumn("source", F.last("begins", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return (
        chained.where("late")
        .groupBy(F.col("source").alias("source_airport"), F.col("ORIGIN").alias("airport_code"))
        .agg(F.count("*").alias("late_legs"), F.count_if("inherited").alias("inherited_legs"), F.sum("delay").alias("delay_minutes"))
    )


def delay_influence(flights: DataFrame, carrier: str = config.STUDY_CARRIER) -> DataFrame:
    """How far each airport's delays spread: it is influential if it sends much of what influential airports receive.

    Delays are summed by pair of airports in Spark. That table has one row for each route at most,
    however many flights there are; the scores are then iterated on it until they stand still.
    Without delays there are no rows.
    """
    late = flights.where((F.col("OP_UNIQUE_CARRIER") == carrier) & (F.col("ARR_DELAY") > 0))
    routes = late.groupBy("ORIGIN", "DEST").agg(F.sum("ARR_DELAY").alias("minutes")).toPandas()
    airports, ends = np.unique(routes[["ORIGIN", "DEST"]].to_numpy(str), return_inverse=True)
    sender, receiver = ends.reshape(-1, 2).T
    n, minutes = len(airports), routes["minutes"].to_numpy(float)
    sent, received = (np.bincount(side, minutes, n) for side in (sender, receiver))
    share = minutes / received[receiver]
    score, before = np.full(n, 1 / max(n, 1)), np.zeros(n)
    while np.abs(score - before).sum() > 1e-14:
        before = score
        passed = np.bincount(sender, share * score[receiver], n) + score[received == 0].sum() / n
        score = (1 - FOLLOWED) / n + FOLLOWED * passed
        score /= score.sum()
    rows = list(zip(airports.tolist(), score.tolist(), sent.tolist(), received.tolist()))
    return flights.sparkSession.createDataFrame(rows, "airport_code string, influence double, sent_minutes double, received_minutes double")


def level_shifts(daily: DataFrame, shortest: int = SHORTEST_LEVEL) -> DataFrame:
    """The lasting levels of each airport's daily mean index, and when each began and ended.

    Every airport is one series with a value for each day that has one, cut by ``level_starts``.
    """

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        starts = level_starts(days["mean_index"].to_numpy(float), shortest)
        level = np.searchsorted(starts, np.arange(len(days)), side="right")
        found = days.groupby(level).agg(first_day=("day", "first"), last_day=("day", "last"), days=("day", "size"), mean_index=("mean_index", "mean"))
        found.insert(0, "level", found.index)
        found.insert(0, "airport_code", days["airport_code"].iloc[0])
        return found

    return daily.select("airport_code", "day", "mean_index").groupBy("airport_code").applyInPandas(
        levels, "airport_code string, level int, first_day date, last_day date, days long, mean_index double"
    )
