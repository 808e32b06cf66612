"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.common import byte_texts, slices, stored
from squall.llm.components import components

HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
BLOCK = 50_000
#: Fingerprints that may share a segment's value before they are linked by whole fingerprints.
CROWD = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text; a bit is 1 if more than half the shingles have it."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long) of every row; null and wordless texts have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t, shingle_words) for t in byte_texts(batch.column("text"))]
            yield pa.record_batch([batch.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def _segments(rows: DataFrame, balls: bool) -> DataFrame:
    """Each ``fingerprint`` under the ``value`` of either 32-bit ``segment``; with ``balls``, also under all one bit away."""
    low, high = F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned("fingerprint", 32)
    halves = rows.select("fingerprint", F.posexplode(F.array(low, high)).alias("segment", "value"))
    if not balls:
        return halves
    flips = F.explode(F.lit([0, *(1 << bit for bit in range(32))]).cast("array<bigint>")).alias("flip")
    return halves.select("*", flips).select("fingerprint", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))


def _links_of_crowd(rows: DataFrame) -> DataFrame:
    """Links among fingerprints of which very many share a segment.

    Each is entered whole and with every single bit flipped. Two that differ in one or two bits
    share an entry, which holds 65 at most; its members are linked in a chain.
    """
    flips = F.explode(F.lit([0, *(1 << bit for bit in range(63)), -(1 << 63)]).cast("array<bigint>")).alias("flip")
    entries = rows.select("fingerprint", flips).withColumn("entry", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    before = F.lag("fingerprint").over(Window.partitionBy("entry").orderBy("fingerprint"))
    return entries.select(F.col("fingerprint").alias("a"), before.alias("b"))


def links(distinct: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at two bits or fewer.

    Of two such fingerprints, one of the two segments differs in one bit at most. So each
    looks up all values within one bit of its own in the table of that segment, and the whole
    distance to every match is verified. A value that more than ``crowd`` fingerprints share, as
    large groups of near copies do, is left out of the tables, so that no group expands into all
    its pairs. Such a value's fingerprints are still linked to others by looking those up, and
    among themselves by whole fingerprints.
    """
    tables = _segments(distinct, balls=False)
    crowded = stored(tables.groupBy("segment", "value").count().where(F.col("count") > crowd).select("segment", "value"))
    table = tables.join(crowded, ["segment", "value"], "left_anti").withColumnRenamed("fingerprint", "b")
    matches = _segments(distinct, balls=True).withColumnRenamed("fingerprint", "a").join(table, ["segment", "value"]).select("a", "b")
    crowds = tables.join(crowded, ["segment", "value"], "left_semi").select("fingerprint").distinct()
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2
    return matches.unionByName(_links_of_crowd(crowds)).where(near & (F.col("a") != F.col("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows are linked when their fingerprints differ in two bits or fewer; ``component_id`` is
    the smallest key reachable over links. Rows with equal texts, null texts or equal keys stay
    rows of their own. A null key never names a component unless all its rows have none.
    """
    rows = stored(fingerprints(docs, shingle_words, key, text).select(F.col(key).alias("key"), "fingerprint"))
    groups = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    found = components(links(groups.select("fingerprint")))
    placed = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = placed.join(named, "component").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
