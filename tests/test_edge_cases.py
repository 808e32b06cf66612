"""Hand-worked edge cases: decoding, fill, lags, departures, splits, PCA, metrics, scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from squall import config
from squall.functions.codes import icao_to_iata, station_id
from squall.functions.scores import bounded_score, minmax_score, severity_band
from squall.functions.weather import weather_flags
from squall.operators.encoding import one_hot_columns
from squall.operators.metrics import regression_metrics
from squall.operators.pca import fit_axis, project
from squall.operators.split import positional_split
from squall.operators.timeseries import forward_fill, gaps
from squall.plans import features, flights, scenarios, weather

# Made-up weather lines of one file, covering sentinels, junk and a missing hour.
WEATHER_LINES = [
    ("KDEN_2022.csv", "2022-01-01T00:10:00", "+0056,1", "-0011,1", "270,1,N,0046,1",
     "016093,1,9,9", "01200,1,9,N", "01,0025,9,1", "61,1"),
    ("KDEN_2022.csv", "2022-01-01T00:53:00", "+9999,9", "+9999,9", "999,9,9,9999,9",
     "999999,9,9,9", "99999,9,9,9", None, None),
    ("KDEN_2022.csv", "2022-01-01T01:53:00", "+1000,1", "+1001,1", "000,1,N,1000,1",
     "100000,1,9,9", "22000,1,9,N", "01,9999,9,9", "90,1"),
    ("KDEN_2022.csv", "2022-01-01T03:53:00", "junk", None, "270,1", "100001,1,9,9",
     None, "01", "09,1"),
]
LINE_SCHEMA = (
    "file_name string, DATE string, TMP string, DEW string, WND string, VIS string, "
    "CIG string, AA1 string, AW1 string"
)


@pytest.fixture()
def lines(spark):
    df = spark.createDataFrame(WEATHER_LINES, LINE_SCHEMA)
    return df.withColumn("airport_code", F.substring_index("file_name", "_", 1))


def test_decoded_measures(lines):
    rows = weather.decode(lines).orderBy("DATE").collect()
    first, second, third, fourth = rows
    assert (first.temp_c, first.dew_point_c, first.wind_speed_ms) == (5.6, -1.1, 4.6)
    assert (first.visibility_m, first.ceiling_m, first.precip_depth_mm) == (16093, 1200, 2.5)
    assert (first.is_rain, first.is_fog, first.is_snow, first.is_thunder) == (1, 0, 0, 0)
    assert second.temp_c is None and second.wind_speed_ms is None and second.visibility_m is None
    assert second.ceiling_m == 30000 and second.precip_depth_mm == 0
    assert third.temp_c == 100 and third.dew_point_c is None and third.wind_speed_ms == 100
    assert third.visibility_m == 100000 and third.precip_depth_mm == pytest.approx(999.9)
    assert third.is_thunder == 1
    assert fourth.temp_c is None and fourth.wind_speed_ms is None and fourth.visibility_m is None
    assert fourth.ceiling_m is None and fourth.precip_depth_mm == 0
    assert (fourth.is_fog, fourth.is_rain, fourth.is_snow, fourth.is_thunder) == (0, 0, 0, 0)


def test_hourly_fill_lags_and_rolling(lines):
    means = weather.hourly_means(weather.decode(lines))
    filled = weather.fill(means, scope="global").orderBy("timestamp").collect()
    assert [r.timestamp.hour for r in filled] == [0, 1, 3]
    h0, h1, h3 = filled
    assert h0.ceiling_m == 15600 and h0.precip_depth_mm == 1.25 and h0.is_rain == 0.5
    assert h1.dew_point_c == -1.1 and h1.is_thunder == 1
    assert h3.temp_c == 100 and h3.wind_speed_ms == 100 and h3.visibility_m == 100000
    assert h3.precip_depth_mm == 0 and h3.is_thunder == 0
    feats = features.weather_features(weather.fill(means)).orderBy("timestamp").collect()
    last = feats[-1]
    assert last.airport_code == "DEN"
    assert last.wind_speed_ms_lag1 == 100 and last.wind_speed_ms_lag3 is None
    assert last.wind_speed_ms_roll6 == pytest.approx(68.2)


def test_strict_precip_marks_missing(lines):
    rows = {r.timestamp.hour: r for r in weather.strict_precip_hours(lines).collect()}
    assert rows[1].precip_depth_mm is None and rows[1].precip_marker_lines == 1
    assert rows[0].precip_depth_mm == 1.25


def test_weather_flag_bounds(spark):
    codes = [9, 10, 49, 50, 69, 70, 79, 80, 84, 85, 89, 90]
    expected = ["none", "fog", "fog", "rain", "rain", "snow", "snow", "rain", "rain",
                "snow", "snow", "thunder"]
    df = spark.createDataFrame([(f"{c:02d},1",) for c in codes], "AW1 string")
    flags = weather_flags("AW1")
    rows = df.select(*[v.alias(k) for k, v in flags.items()]).collect()
    got = []
    for r in rows:
        on = [k[3:] for k in ("is_fog", "is_rain", "is_snow", "is_thunder") if r[k] == 1]
        got.append(on[0] if on else "none")
    assert got == expected


# Made-up flight rows: valid, cancelled, diverted, 2400, bad minute, bad date,
# another carrier and another origin.
FLIGHTS = [
    ("2022-01-05", "WN", "DEN", 5, 10.0, 0.0, 0.0),
    ("2022-01-05", "WN", "DEN", 45, None, 1.0, 0.0),
    ("2022-01-05", "WN", "DEN", 830, None, 0.0, 1.0),
    ("2022-01-05", "WN", "DEN", 2400, -6.0, 0.0, 0.0),
    ("2022-01-05", "WN", "DEN", 1275, 3.0, 0.0, 0.0),
    ("junk", "WN", "DEN", 900, 3.0, 0.0, 0.0),
    ("2022-01-05", "AA", "DEN", 900, 3.0, 0.0, 0.0),
    ("2022-01-05", "WN", "JFK", 900, 3.0, 0.0, 0.0),
    ("1/5/2022 12:00:00 AM", "WN", "DEN", 1015, 4.0, 0.0, 0.0),
    ("2022-01-05", "WN", "DEN", None, 4.0, 0.0, 0.0),
]
FLIGHT_SCHEMA = (
    "FL_DATE string, OP_UNIQUE_CARRIER string, ORIGIN string, CRS_DEP_TIME int, "
    "ARR_DELAY double, CANCELLED double, DIVERTED double"
)


def test_departures_and_hourly_outcomes(spark):
    # Made-up target airport for the made-up flights above.
    targets = spark.createDataFrame([("KDEN", "America/Denver")], "icao string, time_zone string")
    carrier = flights.carrier_flights(spark.createDataFrame(FLIGHTS, FLIGHT_SCHEMA), targets)
    assert carrier.count() == 8
    deps = flights.departure_times(carrier).orderBy("departure").collect()
    assert [str(r.departure) for r in deps] == [
        "2022-01-05 00:05:00", "2022-01-05 00:45:00", "2022-01-05 08:30:00",
        "2022-01-05 10:15:00", "2022-01-05 23:59:00",
    ]
    reasons = sorted(r.reason for r in flights.quarantine(carrier).collect())
    assert reasons == ["bad_date", "bad_time", "null_time"]
    hourly = {r.timestamp.hour: r for r in flights.hourly_outcomes(flights.departure_times(carrier)).collect()}
    assert (hourly[0].avg_arr_delay, hourly[0].percent_cancelled, hourly[0].percent_diverted) == (10, 0.5, 0)
    assert hourly[8].avg_arr_delay is None and hourly[8].percent_diverted == 1
    assert hourly[23].avg_arr_delay == -6


def test_station_id_and_codes(spark):
    # Made-up station ids and airport codes.
    df = spark.createDataFrame(
        [("724460", "3947", "KATL"), ("999999", "123456", "KKAB"), ("1", None, "ABC")],
        "u string, w string, i string",
    )
    rows = df.select(station_id("u", "w").alias("s"), icao_to_iata("i").alias("c")).collect()
    assert [r.s for r in rows] == ["72446003947", "999999123456", None]
    assert [r.c for r in rows] == ["ATL", "KAB", "ABC"]


def test_fill_global_and_per_key(spark):
    df = spark.createDataFrame(
        [("A", 1, None), ("A", 2, 1.0), ("A", 3, None), ("B", 1, None), ("B", 2, 2.0)],
        "k string, t int, v double",
    )
    glob = forward_fill(df, "k", "t", ["v"], scope="global").orderBy("k", "t").collect()
    assert [r.v for r in glob] == [None, 1.0, 1.0, 1.0, 2.0]
    per = forward_fill(df, "k", "t", ["v"], scope="key").orderBy("k", "t").collect()
    assert [r.v for r in per] == [None, 1.0, 1.0, None, 2.0]
    again = forward_fill(forward_fill(df, "k", "t", ["v"]), "k", "t", ["v"]).orderBy("k", "t")
    assert [r.v for r in again.collect()] == [r.v for r in per]


def test_positional_split(spark):
    rows = [(k, t) for k, n in (("A", 4), ("B", 4), ("C", 2)) for t in range(n)]
    df = spark.createDataFrame(rows, "k string, t int")
    out = positional_split(df, ["k", "t"], F.col("k")).orderBy("row_number").collect()
    assert [r.row_number for r in out] == list(range(1, 11))
    assert [r.k for r in out if not r.is_train] == ["C", "C"]
    by_time = positional_split(df, ["t", "k"], F.col("t")).collect()
    train_t = max(r.t for r in by_time if r.is_train)
    test_t = min(r.t for r in by_time if not r.is_train)
    assert train_t <= test_t and sum(r.is_train for r in by_time) == 8


def test_principal_axis_small_case(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0), (10.0, 0.5, 0.0), (20.0, 1.0, 0.0)], "a double, b double, c double"
    )
    fit = fit_axis(df, ["a", "b", "c"])
    assert fit.loadings == pytest.approx([math.sqrt(0.5), math.sqrt(0.5), 0.0], abs=1e-9)
    idx = sorted(r[0] for r in df.select(project(fit)).collect())
    assert idx == pytest.approx([-math.sqrt(3), 0.0, math.sqrt(3)], abs=1e-9)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r.n_test == 3 and r.rmse == pytest.approx(1.154701, abs=1e-6) and r.r2 == pytest.approx(-1)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, p double")
    assert regression_metrics(const, "y", "p").first().r2 == 1.0


def test_scores_and_bands(spark):
    df = spark.createDataFrame([(-3.0,), (1.0,), (5.0,), (9.0,), (None,)], "raw double")
    g = bounded_score("raw")
    rows = df.select(g.alias("g"), severity_band(g).alias("b")).collect()
    assert [r.g for r in rows] == [0.0, 30.0, 70.0, 100.0, None]
    assert [r.b for r in rows] == ["smooth", "moderate", "severe", "severe", None]
    mm = spark.createDataFrame([(-2.0,), (1.0,), (5.0,)], "v double")
    assert [r[0] for r in mm.select(minmax_score("v", -1.0, 3.0)).collect()] == [-25.0, 50.0, 150.0]


def test_scenario_features_and_unknown_airport(spark):
    # Made-up what-if inputs: one full scenario and one with missing values.
    df = spark.createDataFrame(
        [(1, "DEN", 1, 14, 2, 15.0, 5.0, 1000.0, 2.0, True, False, True),
         (2, None, 1, 14, 2, None, 5.0, 1000.0, None, None, None, None)],
        "scenario_id bigint, airport_code string, month int, hour int, day_of_week int, "
        "temp_c double, wind_speed_ms double, visibility_m double, precip_depth_mm double, "
        "is_snow boolean, is_thunder boolean, is_fog boolean",
    )
    rows = scenarios.scenario_features(df).orderBy("scenario_id").collect()
    a, b = rows
    assert (a.is_rain, a.dew_point_c, a.ceiling_m, a.is_snow, a.is_fog) == (0.0, 13.0, 500.0, 1.0, 1.0)
    assert a.wind_speed_ms_lag3 == 5.0 and a.precip_depth_mm_roll12 == 2.0
    assert b.dew_point_c is None and b.is_rain is None and b.ceiling_m == 30000.0
    assert b.is_snow == 0.0
    hot = spark.createDataFrame([("JFK",), (None,)], "airport_code string").select(
        *one_hot_columns("airport_code", ["ATL", "DEN"], "airport").values()
    )
    assert [tuple(r) for r in hot.collect()] == [(0.0, 0.0), (0.0, 0.0)]


def test_gaps(spark):
    from datetime import datetime

    df = spark.createDataFrame(
        [("A", datetime(2022, 1, 1, 0)), ("A", datetime(2022, 1, 1, 1)), ("A", datetime(2022, 1, 1, 5))],
        "k string, ts timestamp_ntz",
    )
    r = gaps(df, "k", "ts").first()
    assert (r.gap_start.hour, r.gap_end.hour, r.missing_hours) == (2, 4, 3)


def test_feature_order():
    names = features.feature_list(["DEN", "ATL"])
    assert names[:10] == list(config.MEASURES)
    assert names[10:13] == ["hour", "month", "day_of_week"]
    assert names[13:15] == ["wind_speed_ms_lag1", "wind_speed_ms_lag3"]
    assert names[23:25] == ["wind_speed_ms_roll6", "wind_speed_ms_roll12"]
    assert names[31:] == ["airport_ATL", "airport_DEN"]


def test_fill_carry_counts_hours_taken_from_the_previous_airport(spark):
    from datetime import datetime

    # Made-up hourly means: airport KBBB starts with missing values.
    base = {m: None for m in config.MEASURES}
    rows = []
    for code, hour, temp in (("KAAA", 0, 1.0), ("KAAA", 1, None), ("KBBB", 0, None), ("KBBB", 1, None),
                             ("KBBB", 2, 5.0)):
        r = dict(base, airport_code=code, timestamp=datetime(2022, 1, 1, hour), temp_c=temp)
        rows.append(r)
    schema = "airport_code string, timestamp timestamp_ntz, " + ", ".join(
        f"{m} double" for m in config.MEASURES
    )
    means = spark.createDataFrame(
        [tuple(r[c] for c in ["airport_code", "timestamp", *config.MEASURES]) for r in rows], schema
    )
    got = {
        (r.airport_code, r.measure): r.carried_hours
        for r in weather.fill_carry(means).collect()
    }
    assert got[("KBBB", "temp_c")] == 2
    assert got[("KAAA", "temp_c")] == 0
    assert got[("KBBB", "wind_speed_ms")] == 0
