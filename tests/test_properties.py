"""Properties: order and partitioning never change results; the index is centred with the
top eigenvalue as its variance; splits are disjoint and complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from squall import config
from squall.plans import disruption, features, flights, weather
from squall.sources.tables import Tables

from .compare import rows_of, same_rows


def _shuffled(df, parts: int, seed: int):
    return df.orderBy(F.rand(seed)).repartition(parts)


@pytest.mark.parametrize("parts,seed", [(1, 1), (7, 2), (13, 3)])
def test_hourly_weather_independent_of_input_order(spark, sf001, parts, seed):
    t = Tables(spark, sf001)

    def build(reports):
        lines = weather.accepted_lines(t.weather_files, reports)
        return weather.fill(weather.hourly_means(weather.decode(lines)), scope="global")

    cols = ["airport_code", "timestamp", *config.MEASURES]
    base = rows_of(build(t.weather_reports).select(*cols).toPandas(), cols)
    again = rows_of(build(_shuffled(t.weather_reports, parts, seed)).select(*cols).toPandas(), cols)
    assert same_rows(base, again)


def test_split_independent_of_input_order(spark, sf001):
    t = Tables(spark, sf001)
    outcomes = flights.hourly_outcomes(
        flights.departure_times(flights.carrier_flights(t.flights, t.airport_targets))
    )
    cols = ["airport_code", "timestamp", "row_number", "is_train"]
    base = features.ordered_split(outcomes).select(*cols)
    again = features.ordered_split(_shuffled(outcomes, 5, 9)).select(*cols)
    assert same_rows(rows_of(base.toPandas(), cols), rows_of(again.toPandas(), cols))
    rows = base.collect()
    n = len(rows)
    assert sorted(r.row_number for r in rows) == list(range(1, n + 1))
    assert sum(r.is_train for r in rows) == (n * 4) // 5


def test_index_is_centred_with_top_eigenvalue_as_variance(spark, sf001):
    t = Tables(spark, sf001)
    outcomes = flights.hourly_outcomes(
        flights.departure_times(flights.carrier_flights(t.flights, t.airport_targets))
    )
    index, axis = disruption.index_table(outcomes)
    stats = index.where(F.col(config.LABEL).isNotNull()).agg(
        F.avg(config.LABEL).alias("m"), F.var_pop(config.LABEL).alias("v")
    ).first()
    assert stats.m == pytest.approx(0.0, abs=1e-9)
    assert stats.v == pytest.approx(axis.eigenvalues[0], rel=1e-9)
    assert axis.loadings[0] >= 0
    assert sum(x * x for x in axis.loadings) == pytest.approx(1.0)
