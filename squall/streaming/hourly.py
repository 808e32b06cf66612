"""Continuously maintained hourly tables.

Input rows arrive as a file stream in any order, late rows included. A
stateful streaming aggregation keeps running sums and counts per
(airport, hour); each micro-batch emits the keys it changed (update mode),
and these rows alone are written, under the batch's number. Readers take the
newest row of each key. A restarted query replays from its checkpoint: a batch
that runs again rewrites its own rows, so none are lost or counted twice, and no
airport-hour is ever duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.sources import batches

# Every so many batches one holds the whole table, so that readers never go further back.
WHOLE_EVERY = 100


def latest(
    spark: SparkSession, table_dir: str, keys: Sequence[str], before: int | None = None
) -> DataFrame | None:
    """The table after its newest batch (older than ``before`` when given), or None."""
    numbers = [n for n in batches.complete(spark, table_dir) if before is None or n < before]
    if not numbers:
        return None
    whole = max((n for n in numbers if n % WHOLE_EVERY == 0), default=0)
    return batches.newest(batches.read(spark, table_dir, [n for n in numbers if n >= whole]), keys)


def upsert_sink(table_dir: str, keys: Sequence[str]):
    """foreachBatch function: store the rows of changed keys."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % WHOLE_EVERY == 0:
            before = latest(batch.sparkSession, table_dir, keys, before=batch_id)
            if before is not None:
                numbered = before.withColumn("batch", F.lit(0)).unionByName(batch.withColumn("batch", F.lit(1)))
                batch = batches.newest(numbered, keys)
        batches.write(batch, table_dir, batch_id)

    return write


def file_stream(
    spark: SparkSession, folder: str, schema: str, name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` (optionally only those matching ``name_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(aggregated: DataFrame, table_dir: str, checkpoint_dir: str, keys: Sequence[str]) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``."""
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert_sink(table_dir, keys))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def sums_and_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Running sum and non-null count of each column per key (mergeable state)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs += [F.sum(c).alias(f"{c}__sum"), F.count(c).alias(f"{c}__n")]
    return df.groupBy(*keys).agg(*aggs)


def means_from_sums(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Mean of each column from its sum and count; null when no value was seen."""
    return df.select(
        *keys,
        *[
            F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__sum").cast("double") / F.col(f"{c}__n"))
            .alias(c)
            for c in columns
        ],
    )
