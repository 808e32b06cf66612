"""Tables that grow by numbered batches, each written once in a folder of its own.

A batch counts once its success marker is there, so one that was interrupted is simply
written again. Readers take all rows with their ``batch`` number and keep the newest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.workspace import list_dirs, path_exists


def batch_path(table: str, number: int) -> str:
    return f"{table}/batch={number}"


def complete(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the batches that were written to the end, in order."""
    names = [n for n in list_dirs(spark, table) if n.startswith("batch=")]
    return sorted(int(n[6:]) for n in names if path_exists(spark, f"{table}/{n}/_SUCCESS"))


def write(rows: DataFrame, table: str, number: int) -> None:
    rows.write.mode("overwrite").parquet(batch_path(table, number))


def read(spark: SparkSession, table: str, numbers: Sequence[int]) -> DataFrame:
    """The rows of these batches, with their ``batch`` number."""
    return spark.read.option("basePath", table).parquet(*(batch_path(table, n) for n in numbers))


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each of ``keys`` the row of the highest ``batch``."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last"))
    return last.select(*keys, "last.*")
