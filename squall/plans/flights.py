"""Flight records: carrier filter, departure times, hourly outcomes and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import archive_month
from squall.functions.times import (
    floor_hour,
    hhmm_valid,
    parse_flight_date,
    scheduled_departure,
)
from squall.operators.rows import row_digest
from squall.plans.targets import keep_target_iata


def carrier_flights(
    flights: DataFrame,
    targets: DataFrame,
    carrier: str = config.STUDY_CARRIER,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """The study carrier's flights departing from target airports, seven columns (and ``also``) as given.

    Both predicates reach the Parquet scan; repeated and late rows stay.
    """
    kept = flights.where(F.col("OP_UNIQUE_CARRIER") == F.lit(carrier))
    kept = keep_target_iata(kept, "ORIGIN", targets)
    return kept.select(*config.FLIGHT_COLUMNS, *also)


def with_departure(flights: DataFrame) -> DataFrame:
    """Add the parsed flight date and the scheduled departure (null when either is bad)."""
    date = parse_flight_date("FL_DATE")
    return flights.withColumn("__date", date).withColumn(
        "departure", scheduled_departure(F.col("__date"), "CRS_DEP_TIME")
    )


def departure_times(carrier: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Flights with a valid scheduled departure and its hour (and the columns ``also``); others are left out."""
    return (
        with_departure(carrier)
        .where(F.col("departure").isNotNull())
        .select(
            "ORIGIN",
            "departure",
            floor_hour("departure").alias("departure_hour"),
            "ARR_DELAY",
            "CANCELLED",
            "DIVERTED",
            *also,
        )
    )


def quarantine(carrier: DataFrame) -> DataFrame:
    """Flights whose departure cannot be formed, with the reason.

    'bad_date' when the date parses in neither format, else 'null_time' for a
    missing time, else 'bad_time' (hour above 23 or minute above 59; 2400 is valid).
    """
    reason = (
        F.when(F.col("__date").isNull(), F.lit("bad_date"))
        .when(F.col("CRS_DEP_TIME").isNull(), F.lit("null_time"))
        .when(~hhmm_valid("CRS_DEP_TIME"), F.lit("bad_time"))
    )
    return (
        with_departure(carrier)
        .where(F.col("departure").isNull())
        .select("FL_DATE", "ORIGIN", "CRS_DEP_TIME", reason.alias("reason"))
    )


def hourly_outcomes(departures: DataFrame) -> DataFrame:
    """Mean arrival delay and cancelled and diverted shares per origin and departure hour.

    Shares are fractions 0 to 1. The mean delay skips nulls and is null when
    every flight of the hour lacks one. The aggregate is partial before the
    shuffle, so a hub airport costs one combined row per task.
    """
    return departures.groupBy(
        F.col("ORIGIN").alias("airport_code"), F.col("departure_hour").alias("timestamp")
    ).agg(
        F.avg("ARR_DELAY").alias("avg_arr_delay"),
        F.avg("CANCELLED").alias("percent_cancelled"),
        F.avg("DIVERTED").alias("percent_diverted"),
    )


def monthly_operations(departures: DataFrame) -> DataFrame:
    """Flights, cancellation and diversion rates and mean delay per origin and month."""
    month = F.trunc(F.to_date("departure"), "month")
    return departures.groupBy(F.col("ORIGIN").alias("airport_code"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("CANCELLED").alias("cancel_rate"),
        F.avg("DIVERTED").alias("divert_rate"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
    )


def carrier_share(
    flights: DataFrame, targets: DataFrame, carrier: str = config.STUDY_CARRIER
) -> DataFrame:
    """Per target origin: all departures, the carrier's and its share."""
    at_targets = keep_target_iata(flights.select("ORIGIN", "OP_UNIQUE_CARRIER"), "ORIGIN", targets)
    return (
        at_targets.groupBy(F.col("ORIGIN").alias("airport_code"))
        .agg(
            F.count(F.lit(1)).alias("all_flights"),
            F.count_if(F.col("OP_UNIQUE_CARRIER") == F.lit(carrier)).alias("carrier_flights"),
        )
        .withColumn("share", F.col("carrier_flights") / F.col("all_flights"))
    )


def duplicate_audit(flights: DataFrame) -> DataFrame:
    """Per archive: rows, exact repeats, rows filed after their month, and unparseable dates.

    Repeats are counted by grouping on a digest of every column, so no full row is
    shuffled and identical rows meet as one counted group.
    """
    date = parse_flight_date("FL_DATE")
    late = F.coalesce(F.trunc(date, "month") < archive_month("file_name"), F.lit(False))
    rows = flights.select(
        "file_name",
        row_digest(flights.columns).alias("__row"),
        late.alias("__late"),
        date.isNull().alias("__bad"),
    )
    groups = rows.groupBy("file_name", "__row", "__late", "__bad").agg(F.count(F.lit(1)).alias("__n"))

    def total(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("__n")).otherwise(0))

    return groups.groupBy("file_name").agg(
        F.sum("__n").alias("rows"),
        (F.sum("__n") - F.count(F.lit(1))).alias("repeated"),
        total("__late").alias("late"),
        total("__bad").alias("bad_date"),
    )


def delay_quantiles(departures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay per origin.

    ``percentile_approx`` keeps a mergeable sketch per task, so the shuffle
    carries sketches, not delays, and a hub airport is no hot spot.
    """
    q = F.percentile_approx("ARR_DELAY", [0.5, 0.9, 0.99], accuracy)
    return (
        departures.where(F.col("ARR_DELAY").isNotNull())
        .groupBy(F.col("ORIGIN").alias("airport_code"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "airport_code",
            "n",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )
