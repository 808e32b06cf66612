"""Positional train/test split over a global row order, without a single-partition sort.

Rows are numbered 1..n in the order of ``order_cols``; the first floor(f * n)
train and the rest test. The global numbering is assembled from a bucket
column that is a monotone prefix of the order (the series key for
(key, ts) order, the day for (ts, key) order): rows are numbered inside each
bucket, and a one-row-per-bucket table supplies the count of all earlier
buckets. Only that small table is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positional_split(
    df: DataFrame,
    order_cols: Sequence[str],
    bucket: Column,
    fraction: float = 0.8,
    row_number_col: str = "row_number",
    flag_col: str = "is_train",
) -> DataFrame:
    """Add ``row_number`` (1..n in ``order_cols`` order) and ``is_train`` (row <= floor(f n)).

    ``bucket`` must be non-decreasing along ``order_cols``.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = counts.select(
        b,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(everything).alias("__total"),
    )
    within = Window.partitionBy(b).orderBy(*order_cols)
    numbered = with_bucket.withColumn("__rn", F.row_number().over(within)).join(offsets, b)
    rn = (F.col("__rn") + F.col("__offset")).cast("long")
    # floor(f * n) in exact integer arithmetic.
    ratio = Fraction(fraction).limit_denominator(10**6)
    cut = (F.col("__total") * F.lit(ratio.numerator)).cast("long") / F.lit(ratio.denominator)
    cut = F.floor(cut)
    return numbered.withColumns(
        {row_number_col: rn, flag_col: rn <= cut}
    ).drop(b, "__rn", "__offset", "__total")
