"""The boosted-tree model learns planted signal and predicts the same after reloading."""

from __future__ import annotations

import os

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from squall.operators.metrics import regression_metrics
from squall.plans import model


def test_model_beats_mean_and_survives_reload(spark, scratch):
    # Made-up rows: the label is a noisy step function of x, y is noise.
    rows = spark.range(0, 2000).select(
        (F.col("id") % 97 / 10.0).alias("x"),
        (F.col("id") % 13).cast("double").alias("y"),
    ).withColumn("label", F.when(F.col("x") > 5, 2.0).otherwise(-1.0) + F.col("y") / 100.0)
    train = rows.sample(False, 0.8, 1)
    test = rows.subtract(train)
    params = model.TreeParams(trees=10, depth=3, checkpoint_interval=-1)
    trees = model.train(train, ["x", "y"], "label", params)
    scored = model.predict(trees, test, ["x", "y"], "p")
    mean = train.agg(F.avg("label")).first()[0]
    base = regression_metrics(test.withColumn("p", F.lit(mean)), "label", "p").first().rmse
    fit = regression_metrics(scored, "label", "p").first().rmse
    assert fit < base / 2
    path = os.path.join(scratch, "trees")
    trees.write().overwrite().save(path)
    again = model.predict(GBTRegressionModel.load(path), test, ["x", "y"], "q")
    joined = scored.join(again.select("x", "y", "q"), ["x", "y"]).where(F.col("p") != F.col("q"))
    assert joined.count() == 0


def test_predictions_null_when_input_missing(spark):
    rows = spark.createDataFrame([(float(i), float(i % 2)) for i in range(50)], "x double, label double")
    trees = model.train(rows, ["x"], "label", model.TreeParams(trees=3, depth=2, checkpoint_interval=-1))
    with_null = spark.createDataFrame([(None,), (3.0,)], "x double")
    got = [r.p for r in model.predict(trees, with_null, ["x"], "p").collect()]
    assert got[0] is None and got[1] is not None


def test_training_partitions_follow_row_count():
    assert model.training_partitions(0) == 1
    assert model.training_partitions(10_000) == 1
    assert model.training_partitions(250_000) == 3
    assert model.training_partitions(10**9) == 10_000


def test_training_input_is_resized(spark):
    rows = spark.range(0, 1000).select(F.col("id").cast("double").alias("x")).repartition(50)
    assert model.sized_for_training(rows).rdd.getNumPartitions() == 1


def test_training_rows_are_dealt_evenly_to_all_cores(spark):
    assert model.training_partitions(130_000, cores=12) == 12
    assert model.training_partitions(2_000_000, cores=12) == 20
    cores = spark.sparkContext.defaultParallelism
    n = cores * model.LEAST_ROWS
    # Made-up rows of which one partition holds nearly all.
    rows = spark.range(0, n, 1, 1).unionByName(spark.range(0, cores, 1, cores))
    sizes = [r["count"] for r in model.sized_for_training(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == cores and max(sizes) < 1.1 * min(sizes)
