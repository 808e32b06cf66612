"""Score scales and severity bands for predictions of the disruption index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall import config


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bounded_score(
    raw: Column | str, low: float = config.GAUGE_LOW, high: float = config.GAUGE_HIGH
) -> Column:
    """Fixed dashboard scale: (raw - low) / (high - low) * 100, clipped to 0..100; null stays null."""
    s = (_c(raw) - F.lit(low)) / F.lit(high - low) * 100.0
    return F.when(s < 0, F.lit(0.0)).when(s > 100, F.lit(100.0)).otherwise(s)


def severity_band(score: Column | str) -> Column:
    """'smooth' below 30, 'moderate' below 70, else 'severe'; null stays null."""
    s = _c(score)
    return (
        F.when(s < config.BAND_MODERATE_AT, F.lit("smooth"))
        .when(s < config.BAND_SEVERE_AT, F.lit("moderate"))
        .when(s.isNotNull(), F.lit("severe"))
    )


def minmax_score(value: Column | str, low: float, high: float) -> Column:
    """Training-label scale: (value - low) / (high - low) * 100, unclipped; a zero range divides by 1."""
    span = high - low
    if span == 0:
        span = 1.0
    return (_c(value) - F.lit(low)) / F.lit(span) * 100.0
