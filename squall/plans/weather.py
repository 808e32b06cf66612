"""Weather files and report lines: validation, decoding, hourly means and fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import airport_from_file_name, icao_to_iata
from squall.functions.times import epoch_seconds, floor_hour, parse_report_time
from squall.functions.weather import (
    decoded_measures,
    is_sentinel,
    is_unparsed,
    packed_field,
)
from squall.operators.rows import row_digest
from squall.operators.timeseries import forward_fill, hourly_mean

PACKED_COLUMNS = ("TMP", "DEW", "WND", "VIS", "CIG", "AA1", "AW1")


def _names(names) -> Column:
    return F.array(*[F.lit(n) for n in names])


def _absent(names) -> Column:
    """Those of ``names`` missing from the file's header, in the given order."""
    return F.filter(_names(names), lambda x: ~F.array_contains(F.col("header"), x))


def file_status(files: DataFrame) -> DataFrame:
    """Accept or reject every weather file by its header, with the reason.

    Rejected: 'unreadable' when the header is missing; 'missing:<names>' when a
    required column is absent. Depends on the file table only.
    """
    missing = _absent(config.REQUIRED_WEATHER_COLUMNS)
    header_null = F.col("header").isNull()
    status = F.when(header_null | (F.size(missing) > 0), F.lit("rejected")).otherwise(
        F.lit("accepted")
    )
    reason = F.when(header_null, F.lit("unreadable")).when(
        F.size(missing) > 0, F.concat(F.lit("missing:"), F.array_join(missing, ","))
    )
    optional = F.when(header_null, F.array().cast("array<string>")).otherwise(
        _absent(config.OPTIONAL_WEATHER_COLUMNS)
    )
    return files.select(
        "file_name",
        "header",
        airport_from_file_name("file_name").alias("airport_code"),
        status.alias("status"),
        reason.alias("reason"),
        optional.alias("missing_optional"),
    )


def file_audit(files: DataFrame, reports: DataFrame) -> DataFrame:
    """File status with its report line count.

    Line counts are aggregated per file before the join, so the report table
    is never joined row by row.
    """
    counts = reports.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_reports"))
    return file_status(files).join(counts, "file_name", "left").select(
        "file_name",
        "airport_code",
        "status",
        "reason",
        F.coalesce(F.col("n_reports"), F.lit(0)).cast("long").alias("n_reports"),
        "missing_optional",
    )


def accepted_files(files: DataFrame) -> DataFrame:
    """file_name and header of accepted files (one row per file)."""
    return file_status(files).where(F.col("status") == "accepted").select("file_name", "header")


def accepted_lines(files: DataFrame, reports: DataFrame) -> DataFrame:
    """Report lines of accepted files, with ``airport_code`` from the file name.

    Packed cells are matched by column name: a column absent from the file's
    header is null on every line of that file. The accepted-file table has one
    row per file, so the planner can broadcast it by its measured size.
    """
    ok = accepted_files(files)
    lines = reports.join(ok, "file_name")
    by_header = {
        c: F.when(F.array_contains(F.col("header"), F.lit(c)), F.col(c))
        for c in ("DATE",) + PACKED_COLUMNS
    }
    return lines.withColumns(by_header).withColumn(
        "airport_code", airport_from_file_name("file_name")
    ).drop("header")


def report_airports(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "airport_code", "DATE", *PACKED_COLUMNS)


def decode(lines: DataFrame, marker_as_missing: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Ten numeric measures per line (and the columns ``also``); DATE stays text."""
    measures = decoded_measures(marker_as_missing)
    return lines.select(
        "file_name",
        "airport_code",
        "DATE",
        *[measures[m].alias(m) for m in config.MEASURES],
        *also,
    )


def with_hour(decoded: DataFrame) -> DataFrame:
    """Add the report hour; lines whose DATE does not parse are dropped."""
    return decoded.withColumn("timestamp", floor_hour(parse_report_time("DATE"))).where(
        F.col("timestamp").isNotNull()
    )


def hourly_means(decoded: DataFrame) -> DataFrame:
    """Mean of each measure per airport-hour, nulls skipped; flags become fractions."""
    return hourly_mean(with_hour(decoded), "airport_code", "timestamp", config.MEASURES)


def fill(means: DataFrame, scope: str = "global") -> DataFrame:
    """Forward fill of every measure in (airport, hour) order.

    scope='global' carries values from one airport into the next, as the
    project's cleaned table does; scope='key' fills within each airport only.
    """
    return forward_fill(means, "airport_code", "timestamp", config.MEASURES, scope=scope)


def strict_precip_hours(lines: DataFrame) -> DataFrame:
    """Hourly precipitation with the 9999 marker as missing, and the count of marker lines."""
    measures = decoded_measures(marker_as_missing=True)
    decoded = lines.select(
        "airport_code",
        "DATE",
        measures["precip_depth_mm"].alias("precip_depth_mm"),
        F.coalesce(packed_field("AA1", 1) == F.lit(9999.0), F.lit(False)).alias("__marker"),
    )
    return with_hour(decoded).groupBy("airport_code", "timestamp").agg(
        F.avg("precip_depth_mm").alias("precip_depth_mm"),
        F.count_if(F.col("__marker")).alias("precip_marker_lines"),
    )


def sentinel_audit(lines: DataFrame) -> DataFrame:
    """Per file and packed field: lines, null cells, missing markers and unparseable cells.

    One aggregate per file over all fields at once; the per-field rows come
    from unpivoting that small per-file result.
    """
    aggs = [F.count(F.lit(1)).alias("lines")]
    for f in PACKED_COLUMNS:
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"{f}__null"),
            F.count_if(is_sentinel(f)).alias(f"{f}__sentinel"),
            F.count_if(is_unparsed(f)).alias(f"{f}__unparsed"),
        ]
    per_file = lines.groupBy("file_name").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__null").alias("null_cells"),
                F.col(f"{f}__sentinel").alias("sentinel"),
                F.col(f"{f}__unparsed").alias("unparsed"),
            )
            for f in PACKED_COLUMNS
        ]
    )
    return per_file.select("file_name", "lines", F.inline(rows)).select(
        "file_name", "field", "lines", "null_cells", "sentinel", "unparsed"
    )


def duplicate_reports(lines: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Airport-hours with two or more lines: line count, distinct lines and report types."""
    hours = lines.withColumn("timestamp", floor_hour(parse_report_time("DATE"))).where(
        F.col("timestamp").isNotNull()
    )
    return (
        hours.groupBy("airport_code", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(row_digest(raw_columns)).alias("distinct_lines"),
            F.array_sort(F.collect_set("REPORT_TYPE")).alias("report_types"),
        )
        .where(F.col("lines") >= 2)
    )


def late_reports(lines_in_order: DataFrame) -> DataFrame:
    """Lines whose time is earlier than a line that came before them in the same file.

    ``lines_in_order`` carries ``position``, the line's place in its file.
    ``minutes_late`` is how far the line's time trails the latest earlier one.
    """
    ts = parse_report_time("DATE")
    w = Window.partitionBy("file_name").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_latest = lines_in_order.select(
        "file_name", "airport_code", "position", "DATE", ts.alias("report_time")
    ).withColumn("latest_before", F.max("report_time").over(w))
    late = with_latest.where(F.col("report_time") < F.col("latest_before"))
    minutes = (epoch_seconds("latest_before") - epoch_seconds("report_time")) / 60.0
    return late.withColumn("minutes_late", minutes)


def strip_k(df: DataFrame) -> DataFrame:
    """Weather keyed by ICAO re-keyed by the three-letter code flight records use."""
    return df.withColumn("airport_code", icao_to_iata("airport_code"))


def interaction_features(hourly: DataFrame) -> DataFrame:
    """wind x snow, temperature x rain and visibility x fog; null when either factor is."""
    products = {n: F.col(a) * F.col(b) for n, (a, b) in config.INTERACTIONS.items()}
    return strip_k(hourly).select(
        "airport_code", "timestamp", *[c.alias(n) for n, c in products.items()]
    )


def condition_hours(means_iata: DataFrame, index: DataFrame) -> DataFrame:
    """Per airport and condition: observed hours with the condition and their mean index."""
    joined = means_iata.join(
        index.select("airport_code", "timestamp", config.LABEL),
        ["airport_code", "timestamp"],
        "left",
    )
    conditions = ("fog", "rain", "snow", "thunder")
    aggs = []
    for c in conditions:
        present = F.coalesce(F.col(f"is_{c}") > 0, F.lit(False))
        aggs += [
            F.count_if(present).alias(f"{c}__hours"),
            F.avg(F.when(present, F.col(config.LABEL))).alias(f"{c}__mean"),
        ]
    per_airport = joined.groupBy("airport_code").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("condition"),
                F.col(f"{c}__hours").alias("hours"),
                F.col(f"{c}__mean").alias("mean_index"),
            )
            for c in conditions
        ]
    )
    return per_airport.select("airport_code", F.inline(rows))


def monthly_coverage(means: DataFrame) -> DataFrame:
    """Per airport and month: observed hours and their share of the month's hours."""
    month = F.trunc(F.to_date("timestamp"), "month")
    hours_in_month = F.dayofmonth(F.last_day("month")) * 24
    return (
        means.groupBy("airport_code", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("observed_hours"))
        .withColumn("share", F.col("observed_hours") / hours_in_month)
    )


def fill_carry(means: DataFrame) -> DataFrame:
    """Per airport and measure: hours whose value the cross-airport fill took from an
    earlier airport (null under the per-airport fill, filled under the global one)."""
    keys = ["airport_code", "timestamp"]
    per_key = fill(means, scope="key").select(
        *keys, *[F.col(m).alias(f"{m}__key") for m in config.MEASURES]
    )
    both = fill(means, scope="global").join(per_key, keys)
    aggs = [
        F.count_if(F.col(f"{m}__key").isNull() & F.col(m).isNotNull()).alias(m)
        for m in config.MEASURES
    ]
    per_airport = both.groupBy("airport_code").agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("carried_hours")) for m in config.MEASURES]
    )
    return per_airport.select("airport_code", F.inline(rows))
