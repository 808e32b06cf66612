"""Raw files land once, changed ones replace their rows, and bad cells never stop a landing."""

from __future__ import annotations

import os
import zipfile

from squall.jobs.streams import flight_outcomes_stream, storm_spells, weather_hourly_stream
from squall.jobs.weather import late_weather_reports
from squall.plans.landing import cells, fetched_lines
from pyspark.sql import functions as F

from squall.sources import files
from squall.sources.tables import read_table


def _archive(folder: str, month: int, lines: list[str], when: int) -> None:
    path = os.path.join(folder, f"T_ONTIME_REPORTING_2022_{month}.zip")
    header = "FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,CRS_DEP_TIME,ARR_DELAY,CANCELLED,DIVERTED"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("data.csv", "\n".join([header, *lines]))
    os.utime(path, (when, when))


def _flights(spark, data_dir):
    rows = read_table(spark, data_dir, "flights").orderBy("FL_DATE", "ORIGIN").collect()
    return [(r.ORIGIN, r.CRS_DEP_TIME, r.ARR_DELAY) for r in rows]


def _parts(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_archives_are_added_and_replaced(spark, scratch):
    raw, data = os.path.join(scratch, "raw"), os.path.join(scratch, "data")
    os.makedirs(raw)
    # Made-up flights, with a number too large for an integer and a missing value spelled out.
    _archive(raw, 1, ["2022-01-01,WN,DEN,930.0,5,0,0", "2022-01-02,WN,ATL,99999999999,nan,0,0"], 1_700_000_000)
    assert files.land_flight_archives(spark, raw, data).count() == 0
    assert _flights(spark, data) == [("DEN", 930, 5.0), ("ATL", None, None)]

    before = _parts(os.path.join(data, "flights.parquet"))
    _archive(raw, 2, ["2022-02-01,WN,LAS,1200,7,0,0"], 1_700_000_000)
    files.land_flight_archives(spark, raw, data)
    assert before < _parts(os.path.join(data, "flights.parquet"))
    assert _flights(spark, data) == [("DEN", 930, 5.0), ("ATL", None, None), ("LAS", 1200, 7.0)]

    _archive(raw, 1, ["2022-01-01,WN,DEN,930,6,0,0"], 1_700_000_100)
    files.land_flight_archives(spark, raw, data)
    assert _flights(spark, data) == [("DEN", 930, 6.0), ("LAS", 1200, 7.0)]


def test_an_empty_archive_is_reported_when_nothing_else_is_new(spark, scratch):
    raw, data = os.path.join(scratch, "raw"), os.path.join(scratch, "data")
    os.makedirs(raw)
    assert files.land_flight_archives(spark, raw, data).count() == 0
    open(os.path.join(raw, "T_ONTIME_REPORTING_2022_3.zip"), "wb").close()
    assert [r.error for r in files.land_flight_archives(spark, raw, data).collect()] == ["empty file"]


def test_late_reports_follow_line_numbers(spark, scratch):
    raw, data = os.path.join(scratch, "raw"), os.path.join(scratch, "data")
    os.makedirs(raw)
    # Made-up reports: the third line is older than the second.
    lines = ["STATION,DATE,TMP,WND,VIS,DEW"]
    lines += [f"7256500300,2022-01-01T{t}:00,\"+0056,1\",\"270,1,N,0046,1\",\"016093,1,9,9\",\"-0011,1\""
              for t in ("01:00", "03:00", "02:30", "04:00")]
    with open(os.path.join(raw, "KDEN_2022.csv"), "w") as out:
        out.write("\n".join(lines))
    files.land_weather_files(spark, raw, data)
    # Stored rows in another order give the same answer.
    table = os.path.join(data, "weather_reports.parquet")
    turned = os.path.join(scratch, "turned")
    spark.read.parquet(table).orderBy("DATE").write.parquet(os.path.join(turned, "weather_reports.parquet"))
    spark.read.parquet(os.path.join(data, "weather_files.parquet")).write.parquet(
        os.path.join(turned, "weather_files.parquet"))
    for folder in (data, turned):
        late = late_weather_reports(spark, folder).collect()
        assert [(r.position, r.DATE, r.minutes_late) for r in late] == [(3, "2022-01-01T02:30:00", 30.0)]


def test_csv_output_keeps_blank_text_and_nulls_apart(spark, scratch):
    schema = "a string, b double"
    rows = [("", 1.0), (None, None), (" x,\"y\" ", 2.5)]
    path = os.path.join(scratch, "out")
    files.write_csv(spark.createDataFrame(rows, schema), path)
    back = files.read_written_csv(spark, path, schema).collect()
    assert {tuple(r) for r in back} == set(rows)


def _weather_file(folder: str, name: str, temperatures: list[int], when: int) -> None:
    """A made-up weather file with a report for each hour."""
    lines = ["STATION,DATE,TMP,WND,VIS"]
    lines += [f"7256500300,2022-01-01T{h:02}:00:00,\"+{t:04},1\",\"270,1,N,0046,1\",\"016093,1,9,9\"" for h, t in enumerate(temperatures)]
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write("\n".join(lines))
    os.utime(path, (when, when))


def test_a_file_fetched_again_replaces_its_lines_also_by_none(spark, scratch):
    raw, data = os.path.join(scratch, "raw"), os.path.join(scratch, "data")
    os.makedirs(raw)
    temperatures = lambda: [(r.airport_code, r.temp_c) for r in weather_hourly_stream(spark, data).orderBy("airport_code", "timestamp").collect()]
    _weather_file(raw, "KDEN_2022.csv", [10, 20], 1_700_000_000)
    _weather_file(raw, "KATL_2022.csv", [30], 1_700_000_000)
    files.land_weather_files(spark, raw, data)
    assert temperatures() == [("KATL", 3.0), ("KDEN", 1.0), ("KDEN", 2.0)]
    _weather_file(raw, "KDEN_2022.csv", [50], 1_700_000_100)
    files.land_weather_files(spark, raw, data)
    assert temperatures() == [("KATL", 3.0), ("KDEN", 5.0)]
    _weather_file(raw, "KDEN_2022.csv", [], 1_700_000_200)
    files.land_weather_files(spark, raw, data)
    assert [r.file_name for r in read_table(spark, data, "weather_reports").collect()] == ["KATL_2022.csv"]
    assert temperatures() == [("KATL", 3.0)]


def test_a_replaced_archive_counts_once_in_the_stream(spark, scratch):
    raw, data = os.path.join(scratch, "raw"), os.path.join(scratch, "data")
    os.makedirs(raw)
    spark.sql("SELECT 'KDEN' AS icao, 'America/Denver' AS time_zone, now() AS added_at").write.parquet(f"{data}/airport_targets.parquet")
    for delay, when in ((10, 1_700_000_000), (30, 1_700_000_100)):  # made-up flight, corrected later
        _archive(raw, 1, [f"2022-01-01,WN,DEN,930,{delay},0,0"], when)
        files.land_flight_archives(spark, raw, data)
        assert [r.avg_arr_delay for r in flight_outcomes_stream(spark, data).collect()] == [delay]


def test_an_archive_with_one_incomplete_file_is_left_out_whole(spark, scratch):
    raw, data = os.path.join(scratch, "raw"), os.path.join(scratch, "data")
    os.makedirs(raw)
    _archive(raw, 1, ["2022-01-01,WN,DEN,930,5,0,0"], 1_700_000_000)
    with zipfile.ZipFile(os.path.join(raw, "T_ONTIME_REPORTING_2022_1.zip"), "a") as archive:
        archive.writestr("more.csv", "FL_DATE,OP_UNIQUE_CARRIER,ORIGIN\n2022-01-02,WN,DEN")
    errors = [r.error for r in files.land_flight_archives(spark, raw, data).collect()]
    assert len(errors) == 1 and "more.csv: CRS_DEP_TIME,ARR_DELAY,CANCELLED,DIVERTED" in errors[0]
    assert not _parts(f"{data}/flights.parquet")


def test_quoted_cells_may_hold_quotes_and_commas(spark):
    line = '1,"he said ""a,b"" ok",5,,"",x'
    found = spark.createDataFrame([(line,)], "line string").select(cells(F.col("line"))).first()[0]
    assert found == ["1", 'he said "a,b" ok', "5", "", "", "x"]


def test_a_late_file_joins_two_storm_spells(spark, scratch):
    raw, data = os.path.join(scratch, "raw"), os.path.join(scratch, "data")
    os.makedirs(raw)

    def spells_after(name: str, hours: list[int]) -> list[tuple]:
        # Made-up reports with a wind of 20 m/s.
        lines = [f'2022-01-01T{h:02}:00:00,"+0010,1","270,1,N,0200,1","009000,1,9,9"' for h in hours]
        with open(os.path.join(raw, name), "w") as out:
            out.write("\n".join(["DATE,TMP,WND,VIS", *lines]))
        files.land_weather_files(spark, raw, data)
        return [(r.started.hour, r.ended.hour, r.reports) for r in storm_spells(spark, data).orderBy("started").collect()]

    assert spells_after("KDEN_2022.csv", [2, 4, 10, 15]) == [(2, 4, 2), (10, 15, 2)]
    assert spells_after("KDEN_late.csv", [7, 7]) == [(2, 15, 6)]


def test_lines_of_a_long_file_do_not_carry_the_whole_file(spark):
    # A made-up fetch of 20,000 lines; if each carried all others, they would take some 20 GB.
    lines = "concat(array('DATE,TMP,WND,VIS'), transform(sequence(1, 20000), i -> concat(i, ',\"+0010,1\",\"270,1,N,0046,1\",016093')))"
    fetches = spark.range(1).selectExpr("id AS fetch_id", "'KDEN_2022.csv' AS file_name", f"{lines} AS lines")
    rows = fetched_lines(fetches).where("line_no > 0")
    assert rows.selectExpr("count(*)", "sum(int(DATE))", "max(WND)").first() == (20_000, 200_010_000, "270,1,N,0046,1")
