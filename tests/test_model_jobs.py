"""The model jobs on a model of few trees, and the runner that resumes and reruns steps."""

from __future__ import annotations

import functools
import json
import os
import shutil

import pytest

from squall import config
from squall.jobs import model as jobs
from squall.jobs import refresh, runner
from squall.jobs.weather import hourly_from_tables
from squall.plans import features, model
from squall.plans.targets import keep_target_iata
from squall.sources.tables import SCHEMAS, Tables


@pytest.fixture()
def few_trees(monkeypatch):
    monkeypatch.setattr(model, "TreeParams", functools.partial(model.TreeParams, trees=2, depth=3))


def test_jobs_work_alike_on_trees_from_histograms(spark, sf001, monkeypatch):
    params = functools.partial(model.TreeParams, trees=3, depth=2)
    monkeypatch.setattr(model, "TreeParams", params)
    monkeypatch.setattr(model, "OWN_TRAINER_ROWS", 0)
    checked = jobs.model_reload_check(spark, sf001)
    assert checked.count() > 0 and checked.where("NOT same").count() == 0
    sets = {r.feature_set: r for r in jobs.weather_variance_share(spark, sf001).collect()}
    assert set(sets) == set(features.FEATURE_SETS) and all(r.rmse > 0 for r in sets.values())
    names = {r.feature for r in jobs.feature_importance(spark, sf001).collect()}
    assert len(names) == sets["all"].n_features


def test_ranges_follow_from_the_earlier_half_and_hold_most_of_the_later(spark, sf001, few_trees):
    rows = jobs.predicted_score_ranges(spark, sf001).toPandas().sort_values(["timestamp", "airport_code"])
    m = len(rows) // 2
    assert rows["is_calibration"].tolist() == [True] * m + [False] * (len(rows) - m)
    errors = sorted((rows["actual"] - rows["predicted"])[:m])
    low, high = errors[max(1, (m + 1) // 20) - 1], errors[min(m, -(-19 * (m + 1) // 20)) - 1]
    assert rows["low"].tolist() == pytest.approx((rows["predicted"] + low).tolist())
    assert rows["high"].tolist() == pytest.approx((rows["predicted"] + high).tolist())
    assert (rows["covered"] == ((rows["low"] <= rows["actual"]) & (rows["actual"] <= rows["high"]))).all()
    assert 0.75 < rows["covered"][m:].mean() <= 1
    run = jobs.trained_model(spark, sf001)
    assert json.loads(run.workspace.read_text(run.folder, "range_margins"))["margins"] == pytest.approx([low, high])


def test_known_and_unknown_hours_cover_the_weather_once(spark, sf001, few_trees):
    keys = ["airport_code", "timestamp"]
    unlabelled = jobs.score_unlabelled_hours(spark, sf001)
    assert unlabelled.where("raw IS NULL OR band IS NULL").isEmpty()
    hours = features.weather_features(hourly_from_tables(Tables(spark, sf001))).na.drop("any", subset=config.numeric_feature_names())
    covered = unlabelled.select(*keys).unionAll(jobs.score_all_hours(spark, sf001).select(*keys))
    at_targets = keep_target_iata(hours, "airport_code", Tables(spark, sf001).airport_targets).select(*keys)
    assert unlabelled.count() > 0
    assert covered.exceptAll(at_targets).isEmpty() and at_targets.exceptAll(covered).isEmpty()


def test_only_a_better_model_replaces_the_one_in_service(spark, sf001, few_trees):
    rows = {r.model: r for r in refresh.refresh_disruption_model(spark, sf001).collect()}
    n = jobs.training_rows(spark, sf001)[0].count()
    assert (rows["current"].n_train, rows["new"].n_train) == (n * 6 // 10, n * 8 // 10)
    assert rows["current"].n_test == rows["new"].n_test == n - n * 8 // 10
    assert rows["new"].in_service == (rows["new"].rmse < rows["current"].rmse) != rows["current"].in_service
    new = jobs.trained_model(spark, sf001, order="time")
    state = refresh.in_service(new.workspace)
    assert state["won"] == new.folder and (state["folder"] == new.folder) == rows["new"].in_service
    assert state["features"] == new.spec.features
    assert {r.model: r for r in refresh.refresh_disruption_model(spark, sf001).collect()} == rows
    assert refresh.in_service(new.workspace) == state


def test_feature_sets_split_the_features(spark, sf001, few_trees):
    rows = {r.feature_set: r for r in jobs.weather_variance_share(spark, sf001).collect()}
    assert rows["context"].n_features + rows["weather"].n_features == rows["all"].n_features
    assert rows["all"].r2_loss == 0
    assert all(r.r2_loss == pytest.approx(rows["all"].r2 - r.r2) for r in rows.values())


def test_time_split_reports_every_airport_and_all(spark, sf001, few_trees):
    rows = {r.airport_code: r.n_test for r in jobs.time_split_evaluation(spark, sf001).collect()}
    assert rows.pop("ALL") == sum(rows.values())


def test_runner_resumes_and_reruns_what_changed(spark, sf001, scratch, few_trees, monkeypatch):
    data = os.path.join(scratch, "tables")
    os.makedirs(data)
    for name in SCHEMAS:
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))

    def stopped(spark, data_dir):
        raise RuntimeError("stopped")

    steps = runner.STEPS
    monkeypatch.setattr(runner, "STEPS", (*steps[:3], (steps[3][0], stopped, steps[3][2]), *steps[4:]))
    with pytest.raises(RuntimeError, match="stopped"):
        runner.run_all_steps(spark, data)
    monkeypatch.setattr(runner, "STEPS", steps)

    def statuses():
        return [r.status for r in runner.run_all_steps(spark, data).orderBy("step").collect()]

    assert statuses() == ["skipped"] * 3 + ["ran"] * 3
    assert statuses() == ["skipped"] * 6
    os.utime(os.path.join(data, "flights.parquet"), (1_700_000_000, 1_700_000_000))
    assert statuses() == ["skipped"] * 3 + ["ran"] * 3
