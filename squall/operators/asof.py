"""As-of join: each row with the latest event at or before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_latest(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str) -> DataFrame:
    """Every row of ``rows``, with the columns of the latest event of its key at or before ``time``.

    ``events`` has one row per key and ``event_time``. Rows and events meet in windows of one key
    and day, so a busy key is dealt over as many tasks as it has days; a row before its day's
    first event takes the last one of earlier days from a table with one row per key and
    day. Rows without an earlier event, or without a key or time, keep nulls.
    """
    own, added = [c for c in rows.columns if c != key], [c for c in events.columns if c != key]
    of_event = F.struct(*added)
    row_type, event_type = (df.select(F.struct(*c).alias("s")).schema["s"].dataType for df, c in ((rows, own), (events, added)))

    def side(df: DataFrame, at: str, is_row: bool, row: Column, event: Column) -> DataFrame:
        return df.select(key, F.col(at).alias("__at"), F.lit(is_row).alias("__is_row"), row.cast(row_type).alias("__row"), event.cast(event_type).alias("__event"))

    both = (
        side(rows, time, True, F.struct(*own), F.lit(None))
        .unionByName(side(events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()), event_time, False, F.lit(None), of_event))
        .withColumn("__day", F.to_date("__at"))
    )
    # An event sorts before a row of the same time.
    so_far = Window.partitionBy(key, "__day").orderBy("__at", "__is_row").rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("__event", F.last("__event", ignorenulls=True).over(so_far)).where("__is_row")
    earlier_days = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy(key, "__day")
        .agg(F.max_by("__event", F.when(~F.col("__is_row"), F.col("__at"))).alias("__last"))
        .select(key, "__day", F.last("__last", ignorenulls=True).over(earlier_days).alias("__carried"))
    )
    return (
        matched.join(carried, [key, "__day"], "left")
        .withColumn("__event", F.coalesce("__event", "__carried"))
        .select(key, *(F.col(f"__row.{c}").alias(c) for c in own), *(F.col(f"__event.{c}").alias(c) for c in added))
    )
