"""Incremental maintenance of the hourly weather table as files arrive or are re-fetched.

State is kept as mergeable partial sums per (file, airport, hour). A load decodes
only files that are new or were fetched again, and writes only what they bring, as a
batch of its own; a ledger says which batch holds a file's current sums.

* ingest: the sums of all files by hour.
* merge: the filled table, of which a batch rewrites only the airports whose files changed.

The table that makes a batch count is written last, so a job stopped mid-way
loads the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import airport_from_file_name
from squall.plans import weather
from squall.sources import batches
from squall.streaming.hourly import means_from_sums

KEYS = ["airport_code", "timestamp"]


def partial_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Sum and non-null count of each decoded measure per key."""
    hours = weather.with_hour(weather.decode(lines))
    aggs = []
    for c in config.MEASURES:
        aggs += [F.sum(c).cast("double").alias(f"{c}__sum"), F.count(c).alias(f"{c}__n")]
    return hours.groupBy(*keys).agg(*aggs)


def collapse_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial sums that share a key."""
    aggs = []
    for c in config.MEASURES:
        aggs += [F.sum(f"{c}__sum").alias(f"{c}__sum"), F.sum(f"{c}__n").alias(f"{c}__n")]
    return df.groupBy(*keys).agg(*aggs)


def new_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Files not yet loaded, or re-fetched since they were (a later fetched_at)."""
    if ledger is None:
        return files
    seen = ledger.select("file_name", F.col("fetched_at").alias("__seen_at"))
    return (
        files.join(seen, "file_name", "left")
        .where(F.col("__seen_at").isNull() | (F.col("fetched_at") > F.col("__seen_at")))
        .drop("__seen_at")
    )


def ledger_rows(batch_files: DataFrame) -> DataFrame:
    return weather.file_status(batch_files).join(
        batch_files.select("file_name", "fetched_at"), "file_name"
    ).select("file_name", "fetched_at", "status")


def load(
    spark: SparkSession, folder: str, files: DataFrame, reports: DataFrame, done: list[int]
) -> int | None:
    """Store sums and ledger of the files that the batches ``done`` lack; the new batch's number, if any."""
    ledger = None
    if done:
        ledger = batches.newest(batches.read(spark, f"{folder}/ledger", done), ["file_name"])
    batch_files = new_files(files, ledger).cache()
    try:
        if done and batch_files.isEmpty():
            return None
        number = done[-1] + 1 if done else 0
        own = reports.join(batch_files.select("file_name"), "file_name", "left_semi")
        sums = partial_sums(weather.accepted_lines(batch_files, own), ["file_name", *KEYS])
        batches.write(sums, f"{folder}/sums", number)
        batches.write(ledger_rows(batch_files), f"{folder}/ledger", number)
        return number
    finally:
        batch_files.unpersist()


def current_sums(spark: SparkSession, folder: str, done: list[int]) -> DataFrame:
    """Each file's sums from the last batch that loaded it, which may have found no lines."""
    last = batches.read(spark, f"{folder}/ledger", done).groupBy("file_name").agg(F.max("batch").alias("batch"))
    return batches.read(spark, f"{folder}/sums", done).join(last, ["file_name", "batch"], "left_semi")


def ingest(spark: SparkSession, folder: str, files: DataFrame, reports: DataFrame) -> DataFrame:
    """Load new and re-fetched files into the sums kept for each file; return the sums by hour."""
    done = batches.complete(spark, f"{folder}/ledger")
    number = load(spark, folder, files, reports, done)
    if number is not None:
        done.append(number)
    return collapse_sums(current_sums(spark, folder, done), KEYS)


def hourly_from_sums(sums: DataFrame, scope: str) -> DataFrame:
    return weather.fill(means_from_sums(sums, KEYS, config.MEASURES), scope=scope)


def merge(spark: SparkSession, folder: str, files: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert new and re-fetched files; return the filled hourly table (per-airport fill).

    Only the airports whose files changed are computed and written again.
    """
    done = batches.complete(spark, f"{folder}/filled")
    number = load(spark, folder, files, reports, done)
    airport = airport_from_file_name("file_name").alias("airport_code")
    if number is not None:
        done.append(number)
        changed = batches.read(spark, f"{folder}/ledger", [number]).select(airport).distinct()
        sums = current_sums(spark, folder, done).join(changed, "airport_code", "left_semi")
        batches.write(hourly_from_sums(collapse_sums(sums, KEYS), "key"), f"{folder}/filled", number)
    last = batches.read(spark, f"{folder}/ledger", done).groupBy(airport).agg(F.max("batch").alias("batch"))
    filled = batches.read(spark, f"{folder}/filled", done)
    return filled.join(last, ["airport_code", "batch"], "left_semi").drop("batch")
