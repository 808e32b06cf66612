"""Files that arrive as rows land once, in whatever batches, and newer fetches replace older ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from squall.jobs import landing as jobs
from squall.plans import landing
from squall.plans.flights import carrier_flights
from squall.sources.tables import SCHEMAS, Tables


def _lines(df):
    return sorted((r.file_name, r.line_no, r.fetch_id, r.DATE, r.TMP, r.DEW) for r in df.collect())


def test_fetches_replace_their_file_and_rejected_ones_do_not(spark, scratch):
    # Made-up weather lines: quoted cells with commas, empty cells at both ends, a null line.
    first = ['"DEW","DATE","TMP","WND","VIS"', ',"d1","+0056,1",w,', None, '"","d2",,,v']
    rows = [
        (1, "KABC_2023.csv", 1, first),
        (2, "KABC_2023.csv", 2, None),
        (3, "KABC_2023.csv", 3, ["DATE,TMP,VIS", "x,y,z"]),
        (4, "KDEF_2023.csv", 3, ["DATE,TMP,WND,VIS", "d3,t,w,v"]),
        (5, "KDEF_2023.csv", 4, ["DATE,TMP,WND,VIS"]),
    ]
    fetches = spark.createDataFrame(rows, "fetch_id long, file_name string, day int, lines array<string>").select(
        "fetch_id", "file_name", F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(day)").alias("fetched_at"), "lines"
    )
    abc = [("KABC_2023.csv", 1, 1, "d1", "+0056,1", None), ("KABC_2023.csv", 3, 1, "d2", None, None)]
    other = [("KDEF_2023.csv", 1, 4, "d3", "t", None)]
    assert _lines(landing.land_fetches(spark, fetches.where("fetch_id <= 4"), scratch)) == abc + other
    # The last fetch holds no data lines, which leaves its file without any.
    for _ in range(2):
        assert _lines(landing.land_fetches(spark, fetches, scratch)) == abc
    log = spark.read.parquet(os.path.join(scratch, "log"))
    assert log.count() == 5
    assert {r.fetch_id: r.reason for r in log.where("status = 'rejected'").collect()} == {2: "unreadable", 3: "missing:WND"}


def test_landed_lines_equal_the_reports_of_the_last_fetch(spark, sf001):
    landed = jobs.weather_file_landing(spark, sf001)
    reports = spark.read.parquet(os.path.join(sf001, "weather_reports.parquet"))
    both = landed.select("file_name", "DATE", "TMP", "WND", "VIS")
    assert both.count() > 0
    accepted = reports.join(both.select("file_name").distinct(), "file_name", "left_semi").select(*both.columns)
    assert both.exceptAll(accepted).isEmpty() and accepted.exceptAll(both).isEmpty()


def test_archives_land_once_in_any_batches(spark, sf001, scratch):
    t = Tables(spark, sf001)
    names = [r.file_name for r in t.flights.select("file_name").distinct().orderBy(F.desc("file_name")).collect()]
    landing.land_archives(spark, t.flights.where(F.col("file_name").isin(names[:2])), t.airport_targets, scratch)
    for _ in range(2):
        log = landing.land_archives(spark, t.flights, t.airport_targets, scratch)
        assert {r.file_name: r.rows_read for r in log.collect()} == {
            r.file_name: r["count"] for r in t.flights.groupBy("file_name").count().collect()
        }
        assert log.count() == len(names)
        expected = carrier_flights(t.flights, t.airport_targets)
        kept = spark.read.schema(SCHEMAS["flights"]).parquet(os.path.join(scratch, "flights")).select(*expected.columns)
        assert log.agg(F.sum("rows_landed")).first()[0] == kept.count() == expected.count()
        assert kept.exceptAll(expected).isEmpty()
