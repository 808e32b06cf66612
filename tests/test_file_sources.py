"""Raw CSV and ZIP sources: per-file headers, rejected files, and exact round trips."""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from squall.sources import files as raw
from squall.sources.tables import Tables, read_table

from .compare import rows_of, same_rows


def _write_weather_csvs(spark, data_dir: str, folder: str) -> None:
    """Write each weather file of the table as a CSV with its own header."""
    os.makedirs(folder, exist_ok=True)
    t = Tables(spark, data_dir)
    reports = t.weather_reports.toPandas()
    for f in t.weather_files.toPandas().itertuples():
        path = os.path.join(folder, f.file_name)
        if f.header is None:
            # Made-up damaged download: bytes that are not text.
            with open(path, "wb") as out:
                out.write(b"\xff\xfe\x00\x9c broken \xff")
            continue
        rows = reports[reports.file_name == f.file_name]
        rows[list(f.header)].to_csv(path, index=False)


def test_weather_csvs_round_trip(spark, sf001, scratch):
    folder = os.path.join(scratch, "weather_raw")
    _write_weather_csvs(spark, sf001, folder)
    parsed = raw.parse_weather_files(spark, folder).cache()
    landed = raw.weather_reports_table(parsed)
    original = Tables(spark, sf001).weather_reports
    cols = original.columns
    assert same_rows(rows_of(landed.toPandas(), cols), rows_of(original.toPandas(), cols))
    files = raw.weather_files_table(parsed).select("file_name", "header", "n_lines")
    expected = Tables(spark, sf001).weather_files.select("file_name", "header", "n_lines")
    assert same_rows(
        rows_of(files.toPandas(), ["file_name", "header", "n_lines"]),
        rows_of(expected.toPandas(), ["file_name", "header", "n_lines"]),
    )


def test_empty_weather_file_is_reported(spark, scratch):
    folder = os.path.join(scratch, "with_empty")
    os.makedirs(folder)
    # Made-up zero-byte download next to a good file.
    open(os.path.join(folder, "KDEN_2024.csv"), "wb").close()
    pd.DataFrame({"DATE": ["2022-01-01T00:10:00"], "TMP": ["+0056,1"], "WND": ["270,1,N,0046,1"],
                  "VIS": ["016093,1,9,9"]}).to_csv(os.path.join(folder, "KATL_2022.csv"), index=False)
    files = {r.file_name: r for r in raw.weather_files_table(raw.parse_weather_files(spark, folder)).collect()}
    assert files["KDEN_2024.csv"].header is None and files["KDEN_2024.csv"].n_lines == 0
    assert files["KATL_2022.csv"].header == ["DATE", "TMP", "WND", "VIS"]


def test_weather_files_read_by_their_own_headers(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    # Made-up files: reordered columns, no DEW, and no TMP.
    pd.DataFrame({"VIS": ["016093,1,9,9"], "DATE": ["2022-01-01T00:10:00"], "TMP": ["+0056,1"],
                  "WND": ["270,1,N,0046,1"], "DEW": ["-0011,1"]}).to_csv(
        os.path.join(folder, "KDEN_2022.csv"), index=False)
    pd.DataFrame({"DATE": ["2022-01-01T00:10:00"], "TMP": ["+0100,1"], "WND": ["270,1,N,0046,1"],
                  "VIS": ["016093,1,9,9"]}).to_csv(os.path.join(folder, "KATL_2022.csv"), index=False)
    pd.DataFrame({"DATE": ["2022-01-01T00:10:00"], "WND": ["270,1,N,0046,1"],
                  "VIS": ["016093,1,9,9"]}).to_csv(os.path.join(folder, "KBOS_2022.csv"), index=False)
    parsed = raw.parse_weather_files(spark, folder)
    lines = {r.file_name: r for r in raw.weather_reports_table(parsed).collect()}
    assert lines["KDEN_2022.csv"].TMP == "+0056,1" and lines["KDEN_2022.csv"].VIS == "016093,1,9,9"
    assert lines["KATL_2022.csv"].DEW is None
    from squall.plans import weather

    audit = {r.file_name: r for r in weather.file_status(raw.weather_files_table(parsed)).collect()}
    assert audit["KBOS_2022.csv"].reason == "missing:TMP"
    assert audit["KATL_2022.csv"].status == "accepted"


def _zip_bytes(frame: pd.DataFrame, member: str = "data.csv") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(member, frame.to_csv(index=False))
    return buf.getvalue()


def test_flight_archives_round_trip_and_rejects(spark, sf001, scratch):
    folder = os.path.join(scratch, "archives")
    os.makedirs(folder)
    flights = Tables(spark, sf001).flights.toPandas()
    for name, part in flights.groupby("file_name"):
        body = part.drop(columns=["file_name"]).convert_dtypes()
        with open(os.path.join(folder, name), "wb") as out:
            out.write(_zip_bytes(body))
    # Made-up broken downloads: random bytes, and an archive without the needed columns.
    with open(os.path.join(folder, "T_ONTIME_REPORTING_2099_1.zip"), "wb") as out:
        out.write(b"not a zip archive")
    with open(os.path.join(folder, "T_ONTIME_REPORTING_2099_2.zip"), "wb") as out:
        out.write(_zip_bytes(pd.DataFrame({"X": [1]})))
    open(os.path.join(folder, "T_ONTIME_REPORTING_2099_3.zip"), "wb").close()
    target = os.path.join(scratch, "landed")
    rejects = raw.land_flight_archives(spark, folder, target)
    assert sorted(r.file_name for r in rejects.collect()) == [
        "T_ONTIME_REPORTING_2099_1.zip", "T_ONTIME_REPORTING_2099_2.zip",
        "T_ONTIME_REPORTING_2099_3.zip",
    ]
    landed = read_table(spark, target, "flights")
    original = Tables(spark, sf001).flights
    cols = original.columns
    # A CSV cell cannot tell empty text from a missing value; both land as null.
    blank_is_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in original.dtypes]
    assert same_rows(
        rows_of(landed.select(*blank_is_null).toPandas(), cols),
        rows_of(original.select(*blank_is_null).toPandas(), cols),
    )


def test_only_needed_columns_are_read(spark, scratch):
    folder = os.path.join(scratch, "narrow")
    os.makedirs(folder)
    frame = pd.DataFrame({"FL_DATE": ["2022-01-05"], "OP_UNIQUE_CARRIER": ["WN"], "ORIGIN": ["DEN"],
                          "CRS_DEP_TIME": [5], "ARR_DELAY": [10.0], "CANCELLED": [0.0],
                          "DIVERTED": [0.0], "TAIL_NUM": ["N1"]})
    with open(os.path.join(folder, "T_ONTIME_REPORTING_2022_1.zip"), "wb") as out:
        out.write(_zip_bytes(frame))
    parsed = raw.parse_flight_archives(spark, folder)
    row = raw.flights_table(parsed).first()
    assert row.TAIL_NUM is None and row.CRS_DEP_TIME == 5 and row.ORIGIN == "DEN"
    assert parsed.where(F.col("error").isNotNull()).count() == 0


def test_headed_csv_round_trip(spark, sf001, scratch):
    path = os.path.join(scratch, "stations_csv")
    original = Tables(spark, sf001).station_history
    raw.write_csv(original, path)
    back = raw.scan_csv(spark, path, "station_history")
    cols = original.columns
    blank_is_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in original.dtypes]
    assert same_rows(
        rows_of(back.select(*blank_is_null).toPandas(), cols),
        rows_of(original.select(*blank_is_null).toPandas(), cols),
    )


def test_missing_catalogue_stops_with_a_message(spark, scratch):
    import pytest

    from squall.jobs import stations

    with pytest.raises(FileNotFoundError, match="station_history"):
        stations.station_catalog(spark, scratch)
