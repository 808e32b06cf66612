"""Trees from histograms are those that Spark's own trainer finds."""

from __future__ import annotations

import gc

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.operators import boosting
from squall.plans import model

AIRPORTS = ["AAA", "BBB", "CCC", "DDD"]
COLUMNS = ["x", "y", "z"]
FEATURES = COLUMNS + [f"airport_{a}" for a in AIRPORTS]
PARAMS = model.TreeParams(trees=5, depth=3, checkpoint_interval=2)


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: the label follows all columns, and x only at one airport.
    rng = np.random.default_rng(7)
    x, y, z, noise = rng.normal(size=(4, 3000))
    at = rng.integers(0, 5, 3000)
    label = np.sin(2 * y) + np.round(z) + 3 * x * (at == 2) + 0.1 * noise
    codes = [[*AIRPORTS, "EEE"][i] for i in at]  # EEE is no category of the model
    table = list(zip(x.tolist(), y.tolist(), np.round(z).tolist(), codes, label.tolist()))
    return spark.createDataFrame(table, "x double, y double, z double, airport_code string, label double").cache()


def test_long_tables_get_the_trees_of_sparks_trainer(rows, monkeypatch):
    expected = model.train(rows, FEATURES, "label", PARAMS, AIRPORTS)
    monkeypatch.setattr(model, "OWN_TRAINER_ROWS", 1000)
    found = model.train(rows, FEATURES, "label", PARAMS, AIRPORTS)
    assert found.getNumTrees == expected.getNumTrees == 5 and found.numFeatures == len(FEATURES)
    both = model.predict(found, model.predict(expected, rows, FEATURES, "p", AIRPORTS), FEATURES, "q", AIRPORTS)
    assert both.agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0] < 1e-9
    shares = [dict(model.importance(m, FEATURES)) for m in (found, expected)]
    assert shares[0] == pytest.approx(shares[1], abs=1e-3)


def test_a_pass_gathers_one_sum_per_category(rows):
    """A thousand airports cost a thousand sums a node, not a thousand more columns of bins."""
    table = rows.select("x", "airport_code", "label")
    cuts = [boosting.cut_points(np.arange(100.0), 32)]
    names = [f"A{i:03d}" for i in range(999)] + ["CCC"]
    tree = boosting.Tree()
    tree.add(1, 0)
    sums = boosting._sums(boosting._blocks(table, cuts, names, 5), tree, [0], 5, 1, len(names))
    assert sums.shape == (2, 1, 32 + 1 + 1000)
    assert sums[0, 0, :32].sum() == sums[0, 0, 32:].sum() == 3000
    assert sums[0, 0, -1] == rows.where("airport_code = 'CCC'").count()


def test_rows_without_a_label_are_refused(rows):
    with pytest.raises(Exception, match="no label"):
        boosting._blocks(rows.select("x", "airport_code", F.lit(None).cast("double")), [np.zeros(1)], [], 5).count()


def test_workers_dont_search_their_imports_after_every_pass(rows):
    blocks = boosting._blocks(rows.select("x", "airport_code", "label"), [np.zeros(1)], AIRPORTS, 5)
    tree = boosting.Tree()
    tree.add(1, 0)
    boosting._sums(blocks, tree, [0], 5, 1, len(AIRPORTS))
    workers = rows.sparkSession.sparkContext.parallelize(range(16), 16)
    assert max(workers.map(lambda _: gc.get_freeze_count()).collect()) > 1000
