"""Value rules that once went wrong, on small made-up rows."""

from __future__ import annotations

import datetime
import io
import os
import zipfile

from pyspark.sql import functions as F

from squall.functions.times import parse_iso_time
from squall.functions.weather import packed_field
from squall.operators.metrics import regression_metrics
from squall.plans import incremental
from squall.sources import files


def test_only_plain_decimal_numbers_are_read(spark):
    rows = spark.createDataFrame([(t,) for t in ("5d", "12F", "0x1p3", "NaN", "+0056", "-1.5", "1e2")], "c string")
    assert [r[0] for r in rows.select(packed_field("c", 0)).collect()] == [None, None, None, None, 56.0, -1.5, 100.0]


def test_long_fractions_keep_their_row(spark):
    rows = spark.createDataFrame([("2023-01-02T03:04:05.123456789",)], "c string")
    assert rows.select(parse_iso_time("c")).first()[0] == datetime.datetime(2023, 1, 2, 3, 4, 5, 123456)


def test_r2_of_equal_labels_is_zero(spark):
    rows = spark.createDataFrame([(0.1, 0.2)] * 3, "y double, p double")
    assert regression_metrics(rows, "y", "p").first()["r2"] == 0.0


def test_csv_keeps_microseconds(spark, scratch):
    moment = datetime.datetime(2023, 1, 2, 3, 4, 5, 678901)
    files.write_csv(spark.createDataFrame([(moment,)], "t timestamp_ntz"), f"{scratch}/out")
    assert spark.read.option("header", True).csv(f"{scratch}/out").first()[0] == "2023-01-02T03:04:05.678901"


def test_every_csv_of_an_archive_is_read(spark, scratch):
    header = "FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,CRS_DEP_TIME,ARR_DELAY,CANCELLED,DIVERTED\n"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("a.csv", header + "2023-01-01,WN,ABC,900,1,0,0\n")
        archive.writestr("b.csv", header + "2023-01-02,WN,ABC,900,2,0,0\n")
    with open(os.path.join(scratch, "T_ONTIME_REPORTING_2023_1.zip"), "wb") as out:
        out.write(packed.getvalue())
    assert files.parse_flight_archives(spark, scratch).where("error IS NULL").count() == 2


def test_a_file_fetched_again_replaces_its_lines(spark, scratch):
    def loaded(temperature, day):
        one = spark.createDataFrame(
            [("KABC_2023.csv", "1", 2023, ["DATE", "TMP", "WND", "VIS"], 1, datetime.datetime(2024, 1, day))],
            "file_name string, station_id string, year int, header array<string>, n_lines int, fetched_at timestamp_ntz",
        )
        cells = {"DATE": "2023-01-01T00:00:00", "TMP": temperature, "WND": "270,1,N,0046,1", "VIS": "016093,1,9,9"}
        lines = spark.createDataFrame([("KABC_2023.csv",)], "file_name string").withColumns(
            {c: F.lit(cells.get(c)).cast("string") for c in ("DATE", "TMP", "WND", "VIS", "DEW", "CIG", "AA1", "AW1")}
        )
        return incremental.hourly_from_sums(incremental.ingest(spark, scratch, one, lines), "key").first()["temp_c"]

    assert loaded("+0100,1", 1) == 10.0
    assert loaded("+0200,1", 2) == 20.0
