"""Comparing whole rows by a digest instead of by all their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that equal rows share and others don't.

    Spark's hashes pass over nulls, so which columns are null is hashed as well.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.struct(
        F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*reversed(columns), nulls).alias("b")
    )
