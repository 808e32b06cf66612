"""Helpers shared by the corpus operators: shared storage, Arrow slices and ASCII words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from squall.workspace import workspace_root

#: Bytes that separate words: space and the five ASCII controls from tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    Cuts the lineage, so that a lost executor costs a re-read and not a recomputation.
    Without ``compression``, the session's own codec is used.
    """
    folder = f"{workspace_root(df.sparkSession)}/squall/llm/{uuid.uuid4().hex}"
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def slices(
    batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that the texts of each hold at most ``most_bytes``.

    A longer text comes alone. This bounds what a task holds beside the text itself.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]
