"""What-if scenarios: inputs turned into model features and scored in bulk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.functions.scores import bounded_score, severity_band
from squall.operators.encoding import align_features
from squall.plans.features import interaction_columns
from squall.plans.model import ModelSpec, predict, without_indicators

SCENARIO_FEATURE_COLUMNS = (
    ["scenario_id", "airport_code"]
    + list(config.MEASURES)
    + list(config.CALENDAR)
    + config.lag_feature_names()
    + config.roll_feature_names()
)

# Ceiling assumed in fog and otherwise, in metres; dew point assumed below temperature.
FOG_CEILING_M = 500.0
CLEAR_CEILING_M = 30000.0
DEW_POINT_SPREAD_C = 2.0


def scenario_features(scenarios: DataFrame) -> DataFrame:
    """Model features of each scenario, assuming the weather held steady for twelve hours.

    Switches become 1.0/0.0 (null counts as false). Rain is implied by
    precipitation without snow; dew point is temperature minus 2; the ceiling
    is 500 m in fog, else 30000 m. Every lag and trailing mean equals the
    current value. Nulls in numeric inputs pass through.
    """
    snow = F.coalesce(F.col("is_snow"), F.lit(False))
    fog = F.coalesce(F.col("is_fog"), F.lit(False))
    thunder = F.coalesce(F.col("is_thunder"), F.lit(False))
    precip = F.col("precip_depth_mm").cast("double")
    base = {
        "temp_c": F.col("temp_c").cast("double"),
        "dew_point_c": F.col("temp_c").cast("double") - F.lit(DEW_POINT_SPREAD_C),
        "wind_speed_ms": F.col("wind_speed_ms").cast("double"),
        "visibility_m": F.col("visibility_m").cast("double"),
        "ceiling_m": F.when(fog, F.lit(FOG_CEILING_M)).otherwise(F.lit(CLEAR_CEILING_M)),
        "precip_depth_mm": precip,
        "is_fog": fog.cast("double"),
        "is_rain": F.when(precip.isNull(), F.lit(None).cast("double"))
        .when((precip > 0) & ~snow, F.lit(1.0))
        .otherwise(F.lit(0.0)),
        "is_snow": snow.cast("double"),
        "is_thunder": thunder.cast("double"),
        "hour": F.col("hour").cast("int"),
        "month": F.col("month").cast("int"),
        "day_of_week": F.col("day_of_week").cast("int"),
    }
    steady = {}
    for c in config.LAG_COLUMNS:
        for n in config.LAG_OFFSETS:
            steady[f"{c}_lag{n}"] = base[c]
    for c in config.ROLL_COLUMNS:
        for n in config.ROLL_SIZES:
            steady[f"{c}_roll{n}"] = base[c]
    cols = {**base, **steady}
    return scenarios.select(
        "scenario_id", "airport_code", *[cols[n].alias(n) for n in SCENARIO_FEATURE_COLUMNS[2:]]
    )


def score(features: DataFrame, model, spec: ModelSpec, keep: Sequence[str]) -> DataFrame:
    """raw prediction, 0-100 gauge score and severity band of each feature row.

    Airport indicators follow the model's categories: an unknown, lower-case
    or null code sets none. Model features the row lacks are 0.
    """
    # Interactions are always formed; alignment drops them for a model trained without.
    numeric = without_indicators(spec.features, spec.categories)
    aligned = align_features(features.withColumns(interaction_columns()), numeric, keep=keep)
    scored = predict(model, aligned, spec.features, "raw", spec.categories)
    gauge = bounded_score("raw")
    return scored.select(*keep, "raw", gauge.alias("score"), severity_band(gauge).alias("band"))


def wind_grid(
    spark: SparkSession, airports: Sequence[str], speeds=(0, 35, 5)
) -> DataFrame:
    """Scenario rows: every airport with wind speeds start..stop by step, other inputs at defaults."""
    start, stop, step = speeds
    d = config.SCENARIO_DEFAULTS
    base = spark.createDataFrame([(a,) for a in airports], "airport_code string")
    speeds_col = F.sequence(F.lit(start), F.lit(stop), F.lit(step))
    swept = base.select("airport_code", F.explode(speeds_col).alias("__wind"))
    return swept.select(
        F.lit(None).cast("bigint").alias("scenario_id"),
        "airport_code",
        F.lit(d["month"]).alias("month"),
        F.lit(d["hour"]).alias("hour"),
        F.lit(d["day_of_week"]).alias("day_of_week"),
        F.lit(d["temp_c"]).alias("temp_c"),
        F.col("__wind").cast("double").alias("wind_speed_ms"),
        F.lit(d["visibility_m"]).alias("visibility_m"),
        F.lit(d["precip_depth_mm"]).alias("precip_depth_mm"),
        F.lit(d["is_snow"]).alias("is_snow"),
        F.lit(d["is_thunder"]).alias("is_thunder"),
        F.lit(d["is_fog"]).alias("is_fog"),
    )
