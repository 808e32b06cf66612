"""Past hours of similar weather against a plain comparison of all pairs, on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from squall.plans import similar


def test_nearest_hours_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 16)
    monkeypatch.setattr(similar, "SLICE", 7)
    pick = random.Random(5)
    measures = ", ".join(f"{m} double" for m in similar.COMPARED)
    weather = lambda: [float(pick.randrange(12)), pick.random() * 9, float(pick.randrange(4)), 0.0, *(float(pick.random() < 0.2) for _ in range(4))]
    hours = [(a, datetime(2022, 1, 1) + timedelta(hours=i), *weather()) for a, n in (("DEN", 400), ("ATL", 6)) for i in range(n)]
    asked = [(i, pick.choice(["DEN", "ATL", "den", None]), *(None if pick.random() < 0.1 else v for v in weather())) for i in range(60)]
    columns = list(zip(*(h[2:] for h in hours)))
    mean = [sum(c) / len(c) for c in columns]
    spread = [(sum((v - m) ** 2 for v in c) / len(c)) ** 0.5 for c, m in zip(columns, mean)]
    expected = set()
    for scenario, airport, *values in asked:
        found = sorted(
            (round(sum(((v - w) / d) ** 2 for v, w, d in zip(values, own, spread) if v is not None and d) ** 0.5, 6), when)
            for code, when, *own in hours if code == airport
        )
        expected |= {(scenario, rank, when, distance) for rank, (distance, when) in enumerate(found[:10], 1)}
    scenarios = spark.createDataFrame(asked, f"scenario_id long, airport_code string, {measures}")
    past = spark.createDataFrame(hours, f"airport_code string, timestamp timestamp_ntz, {measures}")
    nearest = similar.nearest_hours(scenarios, past)
    assert {(r["scenario_id"], r["rank"], r["timestamp"], r["distance"]) for r in nearest.collect()} == expected


def test_pairs_never_leave_a_task(spark):
    measures = [F.rand(i).alias(m) for i, m in enumerate(similar.COMPARED)]
    hours = spark.range(50).select(F.lit("DEN").alias("airport_code"), F.expr("timestamp_ntz'2022-01-01' + make_interval(0, 0, 0, 0, int(id))").alias("timestamp"), *measures)
    scenarios = spark.range(40).select(F.col("id").alias("scenario_id"), F.lit("DEN").alias("airport_code"), *measures)
    plan = similar.nearest_hours(scenarios, hours)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
