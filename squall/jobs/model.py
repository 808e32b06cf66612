"""Model jobs: train, evaluate, explain, reload and score. Each takes (spark, data_dir).

Training is the expensive step, so every trained model is stored in a folder
of its own, named by its settings, the library version and a signature of its
input files (names, sizes, modification times). A later job over unchanged
inputs loads it instead of training again, and a stopped training leaves
earlier models as they were.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import __version__, config
from squall.jobs.training import TRAINING_INPUTS, prepare, training_rows
from squall.operators.metrics import regression_metrics
from squall.plans import features, model, ranges, reports, scenarios, similar
from squall.plans.targets import keep_target_iata
from squall.sources.files import write_csv
from squall.sources.tables import Tables, table_path
from squall.workspace import Workspace, files_signature


# Models loaded in this process, keyed by (application, trees folder, fingerprint):
# loading 500 trees takes seconds, and several jobs score with the same model.
_LOADED: dict[tuple[str, str, str], GBTRegressionModel] = {}
_LOADED_MAX = 4


def _remember(spark: SparkSession, path: str, fingerprint: str, trees: GBTRegressionModel) -> None:
    if len(_LOADED) >= _LOADED_MAX:
        _LOADED.pop(next(iter(_LOADED)))
    _LOADED[(spark.sparkContext.applicationId, path, fingerprint)] = trees


def _load_trees(spark: SparkSession, path: str, fingerprint: str) -> GBTRegressionModel:
    key = (spark.sparkContext.applicationId, path, fingerprint)
    if key not in _LOADED:
        _remember(spark, path, fingerprint, GBTRegressionModel.load(path))
    return _LOADED[key]


@dataclass
class ModelRun:
    model: GBTRegressionModel
    spec: model.ModelSpec
    folder: str
    workspace: Workspace

    def predictions(self) -> DataFrame:
        return self.workspace.read(self.folder, "predictions")

    def split_rows(self) -> DataFrame:
        return self.workspace.read(self.folder, "split_rows")


def model_version(
    spark: SparkSession,
    data_dir: str,
    order: str = "position",
    params: model.TreeParams | None = None,
    interactions: bool = False,
    feature_set: str = "all",
    fraction: float = config.TRAIN_FRACTION,
) -> tuple[str, str]:
    """Folder and fingerprint of the model for these inputs and settings, trained or not."""
    inputs = [table_path(data_dir, name) for name in TRAINING_INPUTS]
    settings = f"{order}|{asdict(params or model.TreeParams())}|{interactions}|{feature_set}|{fraction}"
    fingerprint = f"{__version__}|{files_signature(spark, inputs)}|{settings}"
    return f"model_{order}/{hashlib.sha1(fingerprint.encode()).hexdigest()[:16]}", fingerprint


def trained_model(
    spark: SparkSession,
    data_dir: str,
    order: str = "position",
    params: model.TreeParams | None = None,
    interactions: bool = False,
    feature_set: str = "all",
    fraction: float = config.TRAIN_FRACTION,
) -> ModelRun:
    """The model of the disruption index for the given split order, trained if needed.

    Saved: the trees, the spec (features in order, airport categories, train
    label range, fingerprint), the split rows, the test predictions and metrics.
    The spec is written last, so a stopped run never leaves a usable half-model.
    ``interactions`` adds the three weather interaction features to the inputs;
    ``feature_set`` restricts the inputs to one of ``features.FEATURE_SETS``;
    the first ``fraction`` of the rows in split order train.
    """
    params = params or model.TreeParams()
    ws = Workspace(spark, data_dir)
    folder, fp = model_version(spark, data_dir, order, params, interactions, feature_set, fraction)
    text = ws.read_text(folder, "spec")
    if text is not None:
        trees = _load_trees(spark, ws.path(folder, "trees"), fp)
        return ModelRun(trees, model.ModelSpec.from_json(text), folder, ws)

    table, cats = training_rows(spark, data_dir)
    if interactions:
        table = table.withColumns(features.interaction_columns())
    feats = features.feature_subset(features.feature_list(cats, interactions), cats, feature_set)
    if feature_set == "weather":
        cats = []

    split_rows = ws.write(features.split(table, order, fraction), folder, "split_rows")
    train_rows = split_rows.where("is_train")
    lo, hi = model.label_range(train_rows, config.LABEL)
    trees = model.train(train_rows, feats, config.LABEL, params, cats)
    trees.write().overwrite().save(ws.path(folder, "trees"))
    _remember(spark, ws.path(folder, "trees"), fp, trees)
    spec = model.ModelSpec(feats, cats, lo, hi, fp, asdict(params))

    test = split_rows.where(~F.col("is_train"))
    scored = model.predict(trees, test, feats, "Raw_Prediction", cats)
    preds = scored.select(
        "timestamp",
        "airport_code",
        "Raw_Prediction",
        model.final_score("Raw_Prediction", spec).alias("Final_Score_0_100"),
        F.col(config.LABEL).alias("label"),
    )
    stored = ws.write(preds, folder, "predictions")
    ws.write(regression_metrics(stored, "label", "Raw_Prediction"), folder, "metrics")
    ws.write_text(spec.to_json(), folder, "spec")
    return ModelRun(trees, spec, folder, ws)


def train_disruption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the model trained on the positional split."""
    run = trained_model(spark, data_dir)
    return run.predictions().drop("label")


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = trained_model(spark, data_dir)
    return run.workspace.read(run.folder, "metrics")


def predicted_scores_by_airport_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted score per airport and hour of day, over the trained model's held-out rows."""
    return reports.mean_by_airport_and_hour(trained_model(spark, data_dir).predictions())


def prediction_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model's predictions by airport and by hour of day; all of them are written as CSV."""
    run = trained_model(spark, data_dir)
    predictions = run.predictions()
    write_csv(reports.export_rows(predictions), run.workspace.path("exports", "model_predictions_csv"))
    return reports.dashboard_views(predictions)


def score_unlabelled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disruption predicted from weather for target airports' hours whose outcome isn't known,
    such as hours whose flight records aren't published yet."""
    run = trained_model(spark, data_dir)
    p = prepare(spark, data_dir)
    labelled = p.index.where(F.col(config.LABEL).isNotNull()).select(*features.KEYS)
    hours = keep_target_iata(features.weather_features(p.hourly), "airport_code", p.tables.airport_targets)
    unlabelled = hours.join(labelled, list(features.KEYS), "left_anti")
    complete = unlabelled.where(model.all_present(config.numeric_feature_names()))
    return scenarios.score(complete, run.model, run.spec, list(features.KEYS))


def weather_variance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the variation in disruption weather explains beyond calendar and airport.

    The same model is trained on all features, on calendar and airport alone, and on weather
    alone; ``r2_loss`` is what each set explains less than all. The three trainings are many
    short Spark jobs, so they run side by side.
    """
    training_rows(spark, data_dir)  # stored once, before the three read it

    def measured(feature_set: str) -> tuple:
        run = trained_model(spark, data_dir, feature_set=feature_set)
        row = run.workspace.read(run.folder, "metrics").first()
        return feature_set, len(run.spec.features), row["n_test"], row["rmse"], row["r2"]

    with ThreadPoolExecutor(len(features.FEATURE_SETS)) as pool:
        rows = list(pool.map(measured, features.FEATURE_SETS))
    table = spark.createDataFrame(rows, "feature_set string, n_features int, n_test long, rmse double, r2 double")
    return table.withColumn("r2_loss", F.lit(rows[0][-1]).cast("double") - F.col("r2"))


def predicted_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out prediction with a range that should hold the true disruption nine times in ten.

    The earlier half of the held-out hours sets the margins, the later half checks them. Margins and
    the share of checking rows inside their range are stored beside the model, for scoring new
    hours and scenarios.
    """
    run = trained_model(spark, data_dir)
    rows = ranges.calibration_split(
        run.predictions().select("airport_code", "timestamp", F.col("label").alias("actual"), F.col("Raw_Prediction").alias("predicted"))
    )
    margins = ranges.error_margins(rows.where("is_calibration"), "actual", "predicted")
    found = run.workspace.write(ranges.with_ranges(rows, margins, "actual", "predicted"), run.folder, "ranges")
    covered = found.where("NOT is_calibration").agg(F.avg(F.col("covered").cast("double"))).first()[0]
    run.workspace.write_text(json.dumps({"margins": margins, "covered_share": covered}), run.folder, "range_margins")
    return found.select("airport_code", "timestamp", "is_calibration", "actual", "predicted", "low", "high", "covered")


def time_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the model trained on the time-ordered split, per airport and overall."""
    run = trained_model(spark, data_dir, order="time")
    preds = run.predictions()
    per_airport = regression_metrics(preds, "label", "Raw_Prediction", by=["airport_code"])
    overall = regression_metrics(preds, "label", "Raw_Prediction").select(
        F.lit("ALL").alias("airport_code"), "n_test", "rmse", "r2"
    )
    return per_airport.unionByName(overall)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = trained_model(spark, data_dir)
    rows = model.importance(run.model, run.spec.features)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    out = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(out, "feature string, importance double, rank int")


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the model loaded from storage against those written at training."""
    run = trained_model(spark, data_dir)
    # Loaded from storage on purpose, not taken from the in-process cache.
    reloaded = GBTRegressionModel.load(run.workspace.path(run.folder, "trees"))
    spec = model.ModelSpec.from_json(run.workspace.read_text(run.folder, "spec"))
    test = run.split_rows().where(~F.col("is_train"))
    # Reorder the input columns to show the stored feature order is what counts.
    shuffled = test.select(*reversed(test.columns))
    after = model.predict(reloaded, shuffled, spec.features, "after", spec.categories).select(
        "airport_code", "timestamp", "after"
    )
    before = run.predictions().select(
        "airport_code", "timestamp", F.col("Raw_Prediction").alias("before")
    )
    return before.join(after, ["airport_code", "timestamp"], "inner").select(
        "airport_code",
        "timestamp",
        "before",
        "after",
        F.col("before").eqNullSafe(F.col("after")).alias("same"),
    )


def score_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training-table airport-hour scored with the saved model."""
    run = trained_model(spark, data_dir)
    spec = run.spec
    scored = model.predict(run.model, run.split_rows(), spec.features, "Raw_Prediction", spec.categories)
    return scored.select(
        "airport_code",
        "timestamp",
        "is_train",
        "Raw_Prediction",
        model.final_score("Raw_Prediction", spec).alias("Final_Score_0_100"),
    )


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every what-if scenario scored with the saved model and banded."""
    run = trained_model(spark, data_dir)
    feats = scenarios.scenario_features(Tables(spark, data_dir).scenarios)
    return scenarios.score(feats, run.model, run.spec, ["scenario_id", "airport_code"])


def scenario_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind-speed sweep 0..35 m/s for every model airport, other inputs at defaults."""
    run = trained_model(spark, data_dir)
    grid = scenarios.wind_grid(spark, run.spec.categories)
    feats = scenarios.scenario_features(grid)
    return scenarios.score(feats, run.model, run.spec, ["airport_code", "wind_speed_ms"])


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every what-if scenario (steady weather for twelve hours)."""
    return scenarios.scenario_features(Tables(spark, data_dir).scenarios)


def similar_past_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every what-if scenario the ten past hours at its airport with the most similar weather,
    and how disrupted they really were."""
    outcomes = ["avg_arr_delay", "percent_cancelled", config.LABEL]
    past = training_rows(spark, data_dir)[0].select(*features.KEYS, *similar.COMPARED, *outcomes)
    found = similar.nearest_hours(scenario_features(spark, data_dir), past)
    return found.select("scenario_id", "rank", "airport_code", "timestamp", "distance", *outcomes)


def model_residuals_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport among the held-out rows: count, mean residual (label minus prediction),
    RMSE and R2 of the trained model, to show where weather explains least."""
    preds = trained_model(spark, data_dir).predictions()
    resid = preds.withColumn("__r", F.col("label") - F.col("Raw_Prediction"))
    bias = resid.groupBy("airport_code").agg(F.avg("__r").alias("mean_residual"))
    metrics = regression_metrics(preds, "label", "Raw_Prediction", by=["airport_code"])
    return metrics.join(bias, "airport_code").select(
        "airport_code", "n_test", "mean_residual", "rmse", "r2"
    )
