"""Boosted-tree model of the disruption index: train, save, load, score and evaluate.

The feature specification (names and order, including the airport
indicators fixed at training) is stored beside the model, so scoring aligns
any input to the exact training order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall import config
from squall.functions.scores import minmax_score
from squall.operators import boosting
from squall.operators.encoding import indicator_name

FEATURES_COL = "__features"


@dataclass
class TreeParams:
    """Gradient-boosted regression trees, squared error, no tuning or early stopping."""

    trees: int = config.GBT_TREES
    learning_rate: float = config.GBT_LEARNING_RATE
    depth: int = config.GBT_DEPTH
    seed: int = config.GBT_SEED
    max_bins: int = 32
    checkpoint_interval: int = 25


# Training rows per input partition, at most and at least: each boosting level is one Spark job over
# every partition, so many small partitions cost more in scheduling than they save.
ROWS_PER_PARTITION = 100_000
LEAST_ROWS = 10_000

# Up to this many rows Spark's own trainer is faster. Its time grows with rows times features, and
# every airport is a feature; beyond, the same trees are found from histograms.
OWN_TRAINER_ROWS = 200_000


def training_partitions(n_rows: int, cores: int = 1) -> int:
    """Partitions for ``n_rows`` training rows: one per ROWS_PER_PARTITION, at least 1.

    Fewer than ``cores`` only if they would hold less than LEAST_ROWS each.
    """
    return max(-(-max(n_rows, 1) // ROWS_PER_PARTITION), min(cores, n_rows // LEAST_ROWS))


def sized_for_training(rows: DataFrame) -> DataFrame:
    """``rows`` spread over as many partitions as their count calls for.

    Every level of every tree waits for the largest partition. So where all are worked on at once,
    the rows are dealt out evenly.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = training_partitions(rows.count(), cores)
    if 1 < parts <= cores or parts > rows.rdd.getNumPartitions():
        return rows.repartition(parts)
    return rows.coalesce(parts)


@dataclass
class ModelSpec:
    """What scoring needs besides the trees."""

    features: list[str]
    categories: list[str]
    label_low: float
    label_high: float
    fingerprint: str = ""
    params: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> ModelSpec:
        return ModelSpec(**json.loads(text))


def without_indicators(features: Sequence[str], airports: Sequence[str]) -> list[str]:
    """The features that are columns of their own, in order."""
    indicators = {indicator_name("airport", a) for a in airports}
    return [f for f in features if f not in indicators]


def assemble(df: DataFrame, features: Sequence[str], airports: Sequence[str] = ()) -> DataFrame:
    """Vector of ``features`` in the given order; nulls are kept as NaN and masked later.

    The indicators of ``airports``, which come last, are one sparse vector formed from
    ``airport_code``, not a column each. A code outside ``airports``, or null, sets none.
    """
    numeric = without_indicators(features, airports)
    inputs = list(numeric)
    df = df.withColumns({f: F.col(f).cast("double") for f in numeric})
    if airports:
        index = StringIndexerModel.from_labels(
            sorted(airports), inputCol="airport_code", outputCol="__airport", handleInvalid="keep"
        )
        indexed = index.transform(df)
        # The last category stands for all unknown codes; dropping it leaves them without an indicator.
        encoder = OneHotEncoder(inputCols=["__airport"], outputCols=["__airports"], dropLast=True)
        df = encoder.fit(indexed).transform(indexed).drop("__airport")
        inputs.append("__airports")
    assembler = VectorAssembler(inputCols=inputs, outputCol=FEATURES_COL, handleInvalid="keep")
    return assembler.transform(df).drop("__airports")


def all_present(features: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def train(
    train_rows: DataFrame,
    features: Sequence[str],
    label: str,
    params: TreeParams,
    airports: Sequence[str] = (),
) -> GBTRegressionModel:
    """Fit the trees. Spark's squared-error gradient is twice the residual, so its
    step size is half the learning rate of a residual-fitting booster.

    What the trees leave to explain is checkpointed every ``checkpoint_interval`` trees
    (to the session's checkpoint folder), so a lost executor never replays the
    whole boosting lineage. Node-id caching is off: at depth 6 it costs more
    than it saves. The input is first spread over a number of partitions set
    by its row count, whatever the session's shuffle settings.
    """
    gbt = GBTRegressor(
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol="__prediction",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate / 2.0,
        seed=params.seed,
        maxBins=params.max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        lossType="squared",
        checkpointInterval=params.checkpoint_interval,
        cacheNodeIds=False,
    )
    if train_rows.count() > OWN_TRAINER_ROWS:
        numeric = without_indicators(features, airports)
        return boosting.fit(gbt, train_rows, numeric, "airport_code" if airports else None, airports)
    return gbt.fit(assemble(sized_for_training(train_rows), features, airports))


def predict(
    model: GBTRegressionModel, df: DataFrame, features: Sequence[str], out: str, airports: Sequence[str] = ()
) -> DataFrame:
    """Add prediction ``out``; null where any model input is null."""
    scored = model.transform(assemble(df, features, airports))
    return scored.withColumn(
        out, F.when(all_present(without_indicators(features, airports)), F.col("__prediction"))
    ).drop(FEATURES_COL, "__prediction")


def label_range(train_rows: DataFrame, label: str) -> tuple[float, float]:
    row = train_rows.agg(F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    lo = float(row["lo"]) if row["lo"] is not None else 0.0
    hi = float(row["hi"]) if row["hi"] is not None else 0.0
    return lo, hi


def final_score(raw: str, spec: ModelSpec) -> Column:
    return minmax_score(raw, spec.label_low, spec.label_high)


def importance(model: GBTRegressionModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Each feature's share of total split gain over all trees (sums to 1)."""
    vec = model.featureImportances.toArray()
    return [(f, float(vec[i]) if i < len(vec) else 0.0) for i, f in enumerate(features)]
