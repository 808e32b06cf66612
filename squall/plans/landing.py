"""Landing files that arrive as table rows: each once, newer ones replacing older ones.

Every source file has a folder of its own in the landed table. A log of what has been
taken in is written last, so what a stopped run left undone is landed again, to the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.plans.flights import carrier_flights
from squall.sources.files import replace_files
from squall.workspace import path_exists

LINE_CELLS = (*config.REQUIRED_WEATHER_COLUMNS, *config.OPTIONAL_WEATHER_COLUMNS)
FETCH_LOG = "fetch_id bigint, file_name string, fetched_at timestamp_ntz, status string, reason string"
LINES = "file_name string, line_no int, fetch_id bigint, " + ", ".join(f"{c} string" for c in LINE_CELLS)
ARCHIVE_LOG = "file_name string, rows_read bigint, rows_landed bigint"


def logged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a log lists so far; nothing if it was never written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def cells(line: Column) -> Column:
    """The cells of a comma-separated line, without the double quotes that may enclose them.

    Within quotes a doubled quote stands for one.
    """
    # With a comma before each cell, empty ones are found at both ends of the line too.
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(',("(?:[^"]|"")*"|[^,"]*)'), F.lit(1))
    inner = lambda c: F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda c: F.when(c.startswith('"'), inner(c)).otherwise(c))


def fetch_status(fetches: DataFrame) -> DataFrame:
    """Each fetch with its status and, if rejected, the reason: no lines, or required columns missing."""
    header = cells(F.get("lines", F.lit(0)))
    required = F.array(*(F.lit(c) for c in config.REQUIRED_WEATHER_COLUMNS))
    missing = F.array_except(required, header)
    reason = F.when(header.isNull(), F.lit("unreadable")).when(
        F.size(missing) > 0, F.concat(F.lit("missing:"), F.array_join(missing, ","))
    )
    status = F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return fetches.select("fetch_id", "file_name", "fetched_at", status.alias("status"), reason.alias("reason"))


def fetched_lines(fetches: DataFrame) -> DataFrame:
    """Every line of the fetches with its cells matched by the fetch's own header.

    The header is line 0. It is kept, so that a file without data lines also replaces earlier ones.
    """
    # The header is taken first: beside the explosion, every line would carry all lines of its file.
    headed = fetches.select("file_name", "fetch_id", cells(F.get("lines", F.lit(0))).alias("header"), "lines")
    numbered = headed.select("file_name", "fetch_id", "header", F.posexplode("lines").alias("line_no", "line")).where("line IS NOT NULL")
    split = numbered.withColumn("cells", cells(F.col("line")))

    def cell(name: str) -> Column:
        place = (F.array_position("header", F.lit(name)) - 1).cast("int")
        return F.nullif(F.get("cells", place), F.lit("")).alias(name)

    return split.select("file_name", "line_no", "fetch_id", *(cell(c) for c in LINE_CELLS))


def land_fetches(spark: SparkSession, fetches: DataFrame, folder: str) -> DataFrame:
    """Land fetches not taken in before; returns the data lines of each file's last accepted fetch.

    ``<folder>/log`` lists every fetch with its status and the reason of a rejection. A rejected
    fetch leaves its file's lines as they are.
    """
    log, table = f"{folder}/log", f"{folder}/lines"
    known = logged(spark, log, FETCH_LOG)
    new = fetch_status(fetches.join(known.select("fetch_id"), "fetch_id", "left_anti")).cache()
    try:
        if not new.isEmpty():
            last = (
                known.unionByName(new)
                .where("status = 'accepted'")
                .groupBy("file_name")
                .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last"))
                .select("last.fetch_id")
            )
            wanted = last.join(new.select("fetch_id"), "fetch_id", "left_semi")
            replace_files(fetched_lines(fetches.join(wanted, "fetch_id", "left_semi")), table)
            new.write.mode("append").parquet(log)
    finally:
        new.unpersist()
    return logged(spark, table, LINES).where("line_no > 0")


def land_archives(spark: SparkSession, flights: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Land the study carrier's flights of archives not taken in before; returns the log of all archives.

    ``<folder>/flights`` holds the landed rows. The log counts each archive's rows and the landed ones.
    """
    log, table = f"{folder}/log", f"{folder}/flights"
    names = flights.select("file_name").distinct().join(logged(spark, log, ARCHIVE_LOG), "file_name", "left_anti").cache()
    try:
        if not names.isEmpty():
            new = flights.join(names, "file_name", "left_semi")
            replace_files(carrier_flights(new, targets, also=("file_name",)), table)
            landed = logged(spark, table, "file_name string").groupBy("file_name").agg(F.count("*").alias("rows_landed"))
            read = new.groupBy("file_name").agg(F.count("*").alias("rows_read"))
            counts = read.join(landed, "file_name", "left").select(
                "file_name", "rows_read", F.coalesce("rows_landed", F.lit(0)).cast("long").alias("rows_landed")
            )
            counts.write.mode("append").parquet(log)
    finally:
        names.unpersist()
    return logged(spark, log, ARCHIVE_LOG)
