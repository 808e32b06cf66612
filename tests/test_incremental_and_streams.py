"""Streams, incremental loads and merges end where the one-shot batch jobs end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from squall import config
from squall.jobs import incremental as inc
from squall.jobs.weather import hourly_from_tables, means_from_tables
from squall.plans import flights, weather
from squall.sources.tables import SCHEMAS, Tables
from squall.streaming.hourly import file_stream, latest, means_from_sums, run_to_end

from .compare import rows_of, same_rows

KEYS = ["airport_code", "timestamp"]


def _same(a, b, cols):
    ra = rows_of(a.toPandas(), cols)
    rb = rows_of(b.toPandas(), cols)
    assert same_rows(ra, rb)


def test_incremental_ingest_in_batches_equals_batch(spark, sf001, scratch):
    t = Tables(spark, sf001)
    files = t.weather_files
    order = [r.file_name for r in files.orderBy("fetched_at", "file_name").collect()]
    folder = os.path.join(scratch, "ingest")
    cut = [order[: len(order) // 3], order[: 2 * len(order) // 3], order]
    for names in cut:
        out = inc.ingest_files(spark, folder, files.where(F.col("file_name").isin(names)), t.weather_reports)
    expected = hourly_from_tables(t)
    cols = KEYS + list(config.MEASURES)
    _same(out.select(*cols), expected.select(*cols), cols)
    again = inc.ingest_files(spark, folder, files, t.weather_reports)
    _same(again.select(*cols), expected.select(*cols), cols)


def test_merge_refetch_and_rerun(spark, sf001, scratch):
    t = Tables(spark, sf001)
    files = t.weather_files
    folder = os.path.join(scratch, "merge")
    first = inc.merge_files(spark, folder, files, t.weather_reports)
    # A later fetch of every file with the same lines must not change the table.
    refetched = files.withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 day"))
    second = inc.merge_files(spark, folder, refetched, t.weather_reports)
    expected = weather.fill(means_from_tables(t), scope="key")
    cols = KEYS + list(config.MEASURES)
    _same(first.select(*cols), expected.select(*cols), cols)
    _same(second.select(*cols), expected.select(*cols), cols)
    third = inc.merge_files(spark, folder, refetched, t.weather_reports)
    assert third.count() == expected.count()


def test_flight_stream_in_shuffled_batches_with_restart(spark, sf001, scratch):
    t = Tables(spark, sf001)
    source = os.path.join(scratch, "flights_in")
    # Split the table into several files in random order to arrive as separate batches.
    t.flights.orderBy(F.rand(7)).repartition(6).write.parquet(source)
    base = os.path.join(scratch, "flight_stream")
    from squall.jobs.streams import flight_outcome_sums

    def run():
        stream = file_stream(spark, source, SCHEMAS["flights"], max_files_per_trigger=2)
        run_to_end(flight_outcome_sums(stream, t.airport_targets), f"{base}/table", f"{base}/ckpt", KEYS)

    run()
    run()  # a restart with nothing new must change nothing
    table = means_from_sums(latest(spark, f"{base}/table", KEYS), KEYS, ["ARR_DELAY", "CANCELLED", "DIVERTED"])
    got = table.select(
        *KEYS,
        F.col("ARR_DELAY").alias("avg_arr_delay"),
        F.col("CANCELLED").alias("percent_cancelled"),
        F.col("DIVERTED").alias("percent_diverted"),
    )
    expected = flights.hourly_outcomes(
        flights.departure_times(flights.carrier_flights(t.flights, t.airport_targets))
    )
    cols = KEYS + ["avg_arr_delay", "percent_cancelled", "percent_diverted"]
    assert got.count() == got.select(*KEYS).distinct().count()
    _same(got.select(*cols), expected.select(*cols), cols)
