"""Laws for jobs without a fixed answer: approximate quantiles, model outputs, zones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from squall.jobs import flights as flight_jobs
from squall.jobs.model import trained_model
from squall.operators.metrics import regression_metrics
from squall.plans import model, scenarios


def test_delay_quantiles_within_rank_tolerance(spark, sf001):
    approx = {r.airport_code: r for r in flight_jobs.delay_quantiles_approx(spark, sf001).collect()}
    delays = (
        flight_jobs.flight_departure_times(spark, sf001)
        .where(F.col("ARR_DELAY").isNotNull())
        .groupBy("ORIGIN")
        .agg(F.sort_array(F.collect_list("ARR_DELAY")).alias("v"))
        .collect()
    )
    assert set(approx) == {r.ORIGIN for r in delays}
    for r in delays:
        values, n = r.v, len(r.v)
        got = approx[r.ORIGIN]
        assert got.n == n
        for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


@pytest.fixture(scope="module")
def small_run(spark, sf001):
    # Few trees keep the test quick; the laws do not depend on the tree count.
    return trained_model(spark, sf001, params=model.TreeParams(trees=5, checkpoint_interval=-1))


def test_model_outputs_obey_their_laws(spark, small_run):
    split_rows = small_run.split_rows()
    n_test = split_rows.where(~F.col("is_train")).count()
    preds = small_run.predictions()
    assert preds.count() == n_test
    m = regression_metrics(preds, "label", "Raw_Prediction").first()
    assert m.n_test == n_test and m.rmse >= 0 and m.r2 <= 1
    shares = [v for _, v in model.importance(small_run.model, small_run.spec.features)]
    assert all(v >= 0 for v in shares) and sum(shares) == pytest.approx(1.0)
    assert len(shares) == len(small_run.spec.features)
    lo, hi = small_run.spec.label_low, small_run.spec.label_high
    row = preds.where(F.col("Raw_Prediction").isNotNull()).first()
    assert row.Final_Score_0_100 == pytest.approx((row.Raw_Prediction - lo) / (hi - lo) * 100)


def test_scenario_grid_and_bands(spark, small_run):
    grid = scenarios.wind_grid(spark, small_run.spec.categories)
    scored = scenarios.score(
        scenarios.scenario_features(grid), small_run.model, small_run.spec, ["airport_code", "wind_speed_ms"]
    ).collect()
    assert len(scored) == 8 * len(small_run.spec.categories)
    for r in scored:
        assert 0 <= r.score <= 100
        assert r.band == ("smooth" if r.score < 30 else "moderate" if r.score < 70 else "severe")


def test_zone_conversion_takes_the_earlier_offset(spark):
    df = spark.sql(
        "select timestamp_ntz'2023-03-12 02:30:00' as gap, "
        "timestamp_ntz'2023-11-05 01:30:00' as repeated, "
        "timestamp_ntz'2023-07-01 12:00:00' as summer"
    )
    tz = F.lit("America/New_York")
    r = df.select(
        *[F.convert_timezone(tz, F.lit("UTC"), F.col(c)).alias(c) for c in df.columns]
    ).first()
    assert str(r.gap) == "2023-03-12 07:30:00"
    assert str(r.repeated) == "2023-11-05 05:30:00"
    assert str(r.summer) == "2023-07-01 16:00:00"


def test_residuals_by_airport_cover_the_test_rows(spark, small_run):
    preds = small_run.predictions()
    metrics = regression_metrics(preds, "label", "Raw_Prediction", by=["airport_code"])
    total = sum(r.n_test for r in metrics.collect())
    assert total == preds.count()


def test_interaction_switch_reaches_training_and_scoring(spark, sf001):
    run = trained_model(
        spark, sf001, params=model.TreeParams(trees=3, checkpoint_interval=-1), interactions=True
    )
    assert run.spec.features[31:34] == ["wind_x_snow", "temp_x_rain", "vis_x_fog"]
    grid = scenarios.wind_grid(spark, run.spec.categories[:1])
    rows = scenarios.score(
        scenarios.scenario_features(grid), run.model, run.spec, ["airport_code", "wind_speed_ms"]
    ).collect()
    assert len(rows) == 8 and all(r.raw is not None for r in rows)
