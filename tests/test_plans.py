"""Physical plans: predicates reach the Parquet scan and the core jobs stay on the JVM."""

from __future__ import annotations

from squall.jobs import flights, training, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(flights.flight_departure_times(spark, sf001))
    assert "PushedFilters" in plan
    assert "EqualTo(OP_UNIQUE_CARRIER,WN)" in plan
    assert "In(ORIGIN" in plan


def test_core_jobs_run_without_python(spark, sf001):
    for df in (
        weather.decoded_weather_reports(spark, sf001),
        flights.disruption_index(spark, sf001),
        training.weather_outcome_join(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_series_windows_are_partitioned_by_airport(spark, sf001):
    plan = _plan(weather.weather_lag_features(spark, sf001))
    assert "Window" in plan
    assert "hashpartitioning(airport_code" in plan


def test_hourly_rollup_aggregates_before_the_shuffle(spark, sf001):
    # A hub airport can hold a third of all flights; partial aggregation means
    # each task ships one combined row per airport-hour, not every flight.
    plan = _plan(flights.hourly_flight_outcomes(spark, sf001))
    assert "partial_avg" in plan
    assert plan.index("partial_avg") > plan.index("Exchange")
