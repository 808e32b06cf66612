"""Replacing the model in service once newer hours show that another one predicts better."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.jobs.model import ModelRun, trained_model
from squall.jobs.training import training_rows
from squall.operators.metrics import regression_metrics
from squall.plans import model
from squall.sources import batches
from squall.workspace import Workspace

#: Shares of all hours, earliest first, that the current and the new model learn from.
CURRENT_FRACTION, NEW_FRACTION = 0.6, config.TRAIN_FRACTION


def in_service(ws: Workspace) -> dict | None:
    """The model in service: its ``folder``, ordered ``features`` and the comparison it ``won``."""
    table = ws.path("in_service")
    known = batches.complete(ws.spark, table)
    return json.loads(batches.read(ws.spark, table, known[-1:]).first()["value"]) if known else None


def put_in_service(ws: Workspace, run: ModelRun, won: str | None) -> None:
    """Name ``run`` as the model in service. Each change is written under a new number and counts once
    it is complete, so a stopped job leaves the earlier model in service."""
    table = ws.path("in_service")
    text = json.dumps({"folder": run.folder, "features": run.spec.features, "won": won})
    number = max(batches.complete(ws.spark, table), default=-1) + 1
    batches.write(ws.spark.createDataFrame([(text,)], "value string"), table, number)


def refresh_disruption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model that knows the newest hours with the current one, and keep the better in service.

    Hours are ordered by time. The current model learned from the first 60 %, the new one from the
    first 80 %, and both predict the rest. The new model enters service only if its error is
    lower. Models are stored per version of their inputs, so without new data nothing is trained
    or changed.
    """
    training_rows(spark, data_dir)  # stored once, before both read it
    with ThreadPoolExecutor(2) as pool:  # trainings are many short Spark jobs
        current, new = pool.map(lambda f: trained_model(spark, data_dir, order="time", fraction=f), (CURRENT_FRACTION, NEW_FRACTION))
    ws = new.workspace
    if in_service(ws) is None:
        put_in_service(ws, current, None)
    latest = new.split_rows().where(~F.col("is_train"))
    rows = []
    for name, run in (("current", current), ("new", new)):
        scored = model.predict(run.model, latest, run.spec.features, "predicted", run.spec.categories)
        measured = regression_metrics(scored, config.LABEL, "predicted").first()
        rows.append((name, run.split_rows().where("is_train").count(), measured["n_test"], measured["rmse"], measured["r2"]))
    errors = [r[3] for r in rows]
    better = None not in errors and errors[1] < errors[0]
    if in_service(ws)["won"] != new.folder:
        put_in_service(ws, new if better else current, new.folder)
    table = [(*r, (r[0] == "new") == better) for r in rows]
    return spark.createDataFrame(table, "model string, n_train long, n_test long, rmse double, r2 double, in_service boolean")
