"""Ranges around predictions, from the errors on held-out rows set aside for that."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.split import positional_split

#: One in so many true values may lie below a range, and as many above it.
OUTSIDE = 20


def calibration_split(predictions: DataFrame) -> DataFrame:
    """Marks the earlier half of ``predictions``, by time and airport, with ``is_calibration``; the later half checks."""
    marked = positional_split(predictions, ["timestamp", "airport_code"], F.to_date("timestamp"), 0.5, flag_col="is_calibration")
    return marked.drop("row_number")


def error_margins(calibration: DataFrame, actual: str, predicted: str) -> tuple[float, float] | None:
    """What to add to a prediction for the lower and the upper end of its range; None without rows.

    These are errors of the calibration rows at fixed places from both ends of their order,
    which new values of the same kind exceed as rarely as ``OUTSIDE`` says, whatever the model.
    """
    errors = calibration.select((F.col(actual) - F.col(predicted)).alias("error"))
    m = errors.count()
    if not m:
        return None
    lower, upper = max(1, (m + 1) // OUTSIDE), min(m, -((1 - OUTSIDE) * (m + 1) // OUTSIDE))
    # Half a place back, so that rounding can't reach the next one.
    at = lambda place: F.expr(f"percentile_disc({(place - 0.5) / m!r}) WITHIN GROUP (ORDER BY error)")
    return tuple(errors.agg(at(lower), at(upper)).first())


def with_ranges(rows: DataFrame, margins: tuple[float, float] | None, actual: str, predicted: str) -> DataFrame:
    """Adds ``low``, ``high`` and ``covered``: whether the actual value lies between them, ends included."""
    low, high = ((F.col(predicted) + F.lit(m)).cast("double") for m in margins or (None, None))
    return rows.withColumns({"low": low, "high": high}).withColumn("covered", F.col(actual).between(F.col("low"), F.col("high")))
