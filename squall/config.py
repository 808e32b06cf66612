"""Defaults shared by training and scoring, so the two cannot drift apart."""

from __future__ import annotations

# Carrier whose operations are studied.
STUDY_CARRIER = "WN"

# Years of station weather files to fetch.
STUDY_YEARS = (2022, 2023, 2024)

# The ten hourly weather measures, in feature order.
MEASURES = (
    "temp_c",
    "dew_point_c",
    "wind_speed_ms",
    "visibility_m",
    "ceiling_m",
    "precip_depth_mm",
    "is_fog",
    "is_rain",
    "is_snow",
    "is_thunder",
)
FLAGS = ("is_fog", "is_rain", "is_snow", "is_thunder")

# Calendar features derived from the hour timestamp.
CALENDAR = ("hour", "month", "day_of_week")

# Lagged measures and their row offsets: <c>_lag1, <c>_lag3.
LAG_COLUMNS = ("wind_speed_ms", "visibility_m", "precip_depth_mm", "is_thunder", "is_snow")
LAG_OFFSETS = (1, 3)

# Trailing-mean measures and their window sizes in rows: <c>_roll6, <c>_roll12.
ROLL_COLUMNS = ("wind_speed_ms", "precip_depth_mm", "is_snow", "is_thunder")
ROLL_SIZES = (6, 12)

# Optional interaction features: name -> (measure, flag) whose product it is.
INTERACTIONS = {
    "wind_x_snow": ("wind_speed_ms", "is_snow"),
    "temp_x_rain": ("temp_c", "is_rain"),
    "vis_x_fog": ("visibility_m", "is_fog"),
}

# Hourly flight outcome metrics condensed into the disruption index.
OUTCOMES = ("avg_arr_delay", "percent_cancelled", "percent_diverted")
LABEL = "Disruption_Index"

# Required and optional packed columns of a weather file.
REQUIRED_WEATHER_COLUMNS = ("DATE", "TMP", "WND", "VIS")
OPTIONAL_WEATHER_COLUMNS = ("DEW", "CIG", "AA1", "AW1")

# The seven columns read from each flight archive.
FLIGHT_COLUMNS = (
    "FL_DATE",
    "OP_UNIQUE_CARRIER",
    "ORIGIN",
    "CRS_DEP_TIME",
    "ARR_DELAY",
    "CANCELLED",
    "DIVERTED",
)

# Boosted-tree settings: 500 trees, learning rate 0.05, depth 6, seed 42.
GBT_TREES = 500
GBT_LEARNING_RATE = 0.05
GBT_DEPTH = 6
GBT_SEED = 42
TRAIN_FRACTION = 0.8

# Fixed 0-100 dashboard scale for raw predictions and its severity bands.
GAUGE_LOW = -2.0
GAUGE_HIGH = 8.0
BAND_MODERATE_AT = 30.0
BAND_SEVERE_AT = 70.0

# What-if scenario defaults (month, hour, weekday, weather, switches).
SCENARIO_DEFAULTS = {
    "month": 1,
    "hour": 14,
    "day_of_week": 2,
    "temp_c": 15.0,
    "wind_speed_ms": 5.0,
    "visibility_m": 10000.0,
    "precip_depth_mm": 0.0,
    "is_snow": False,
    "is_thunder": False,
    "is_fog": False,
}


def lag_feature_names() -> list[str]:
    return [f"{c}_lag{n}" for c in LAG_COLUMNS for n in LAG_OFFSETS]


def roll_feature_names() -> list[str]:
    return [f"{c}_roll{n}" for c in ROLL_COLUMNS for n in ROLL_SIZES]


def numeric_feature_names() -> list[str]:
    """The 31 non-airport model inputs, in model order."""
    return list(MEASURES) + list(CALENDAR) + lag_feature_names() + roll_feature_names()
