"""Where delays come from: as-of weather, chains of late legs, influence and level shifts."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import numpy as np
import pytest

from squall.jobs import delays as jobs
from squall.jobs.flights import daily_disruption_summary
from squall.operators.asof import attach_latest
from squall.operators.levels import level_starts
from squall.plans import delays


def test_the_latest_event_is_found_across_days(spark):
    pick = random.Random(2)
    at = lambda: datetime.datetime(2024, 1, pick.randint(1, 9), pick.randint(0, 23), pick.choice((0, 30)))
    events = {(pick.choice("ab"), at()): i for i in range(25)}
    rows = [(i, pick.choice("abc"), at()) for i in range(300)] + [(-1, None, at()), (-2, "a", None)]
    found = attach_latest(
        spark.createDataFrame(rows, "n int, key string, time timestamp_ntz"),
        spark.createDataFrame([(k, t, i) for (k, t), i in events.items()], "key string, at timestamp_ntz, value int"),
        "key", "time", "at",
    )
    expected = {n: max(((t, v) for (k, t), v in events.items() if k == key and time and t <= time), default=(None, None)) for n, key, time in rows}
    assert {r["n"]: (r["at"], r["value"]) for r in found.collect()} == expected


@pytest.mark.parametrize("seed", range(6))
def test_levels_equal_the_best_of_all_cuts(seed):
    random_numbers = np.random.default_rng(seed)
    n = int(random_numbers.integers(1, 22))
    x = random_numbers.standard_normal(n) + 3 * (np.arange(n) > n // 2)
    cut_cost = 2 * np.mean(np.diff(x) ** 2) / 2 * np.log(n) if n > 1 else 0
    possible = (c for k in range(n // 3 + 1) for c in combinations(range(3, n - 2), k))
    fits = [c for c in possible if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))] or [()]
    cost = lambda c: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip((0, *c), (*c, n))) + len(c) * cut_cost
    assert level_starts(x, 3) == [0, *min(fits, key=lambda c: (round(cost(c), 9), len(c), c))]


def test_a_constant_series_is_one_level():
    assert level_starts(np.full(60, 0.1), 7) == [0]


def test_level_shifts_cover_every_day(spark, sf001):
    daily = daily_disruption_summary(spark, sf001).toPandas()
    found = jobs.disruption_level_shifts(spark, sf001).toPandas().sort_values(["airport_code", "level"])
    assert found.groupby("airport_code")["days"].sum().to_dict() == daily.groupby("airport_code").size().to_dict()
    assert (found["first_day"] <= found["last_day"]).all()
    assert (found.groupby("airport_code")["level"].max() == found.groupby("airport_code").size()).all()


def test_influence_solves_its_equation(spark, sf001):
    found = jobs.airport_delay_influence(spark, sf001).toPandas().set_index("airport_code")
    flights = spark.read.parquet(f"{sf001}/flights.parquet").where("OP_UNIQUE_CARRIER = 'WN' AND ARR_DELAY > 0").toPandas()
    minutes = flights.pivot_table("ARR_DELAY", "ORIGIN", "DEST", "sum", fill_value=0).reindex(index=found.index, columns=found.index, fill_value=0).to_numpy()
    n, received = len(found), minutes.sum(0)
    shares = np.where(received > 0, minutes / np.where(received > 0, received, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))
    assert np.allclose(found["influence"], expected, atol=1e-12) and np.isclose(found["influence"].sum(), 1)
    assert np.allclose(found["sent_minutes"], minutes.sum(1)) and np.allclose(found["received_minutes"], received)
    assert delays.delay_influence(spark.read.parquet(f"{sf001}/flights.parquet").limit(0)).count() == 0


def test_lateness_is_traced_to_where_it_began(spark):
    leg = lambda tail, day, time, n, a, b, delay, cancelled=0.0: ("WN", tail, f"2024-01-0{day}", time, n, a, b, delay, cancelled)
    rows = [  # made-up days of two aircraft
        leg("N1", 1, 600, 1, "A", "B", 20.0), leg("N1", 1, 600, 1, "A", "B", 5.0), leg("N1", 1, 800, 2, "B", "C", 30.0), leg("N1", 1, 1000, 3, "C", "D", 15.0),
        leg("N1", 1, 1200, 4, "E", "F", 40.0), leg("N1", 1, 1400, 5, "F", "G", None), leg("N1", 1, 1600, 6, "G", "A", 16.0), leg("N1", 2, 600, 7, "A", "B", 50.0),
        leg("N2", 1, 700, 8, "A", "B", 60.0, 1.0), leg("N2", 1, 900, 9, "B", "C", 14.9), leg(None, 1, 900, 9, "B", "C", 99.0),
    ]
    names = "OP_UNIQUE_CARRIER string, TAIL_NUM string, FL_DATE string, CRS_DEP_TIME int, OP_CARRIER_FL_NUM int, ORIGIN string, DEST string, ARR_DELAY double, CANCELLED double"
    found = {tuple(r) for r in delays.knock_on_delays(spark.createDataFrame(rows, names)).collect()}
    assert found == {("A", "A", 2, 0, 70.0), ("A", "B", 1, 1, 30.0), ("A", "C", 1, 1, 15.0), ("E", "E", 1, 0, 40.0), ("G", "G", 1, 0, 16.0)}
