"""Drawing the documents that resemble a target collection, by importance resampling.

Words are hashed into buckets. A bucket gains by how much more frequent it is in the target than in
the documents, and a document weighs the sum of its words' gains. A random Gumbel term by document
turns the highest scores into a draw without replacement. The highest scores are found by
quickselect over the stored scores, so only the documents drawn are ever sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from squall.llm.common import byte_texts, slices, stored

BUCKETS = 10_000
#: Keys that are sampled to choose the next pivots from, at any size of the table.
SAMPLED_KEYS = 10_000
#: How far the pivots lie from the expected place, in sampled keys: five standard deviations or more.
MARGIN = 250

#: A-Z becomes lower case, all other ASCII but digits and letters a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of a batch of texts in order, and each text's number of words."""
    words = [t.translate(_PLAIN).split() for t in byte_texts(batch.column("text"))]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter((crc32(w) for own in words for w in own), np.uint32, int(counts.sum())) % BUCKETS, counts


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket; every task sends one row for each of its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(_buckets(batch)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    summed = docs.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in summed.collect():
        out[bucket] = n
    return out


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents, rounded down."""
    all_docs, all_target = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1) * all_docs / ((s + 1) * all_target))) for s, t in zip(docs.tolist(), target.tolist())])


def weighed(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_features`` (words) and ``weight`` (their summed gains) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, counts = _buckets(batch)
            sums = np.concatenate(([0], np.cumsum(gain[buckets])))
            ends = np.cumsum(counts)
            yield pa.record_batch(
                [batch.column("key"), pa.array(counts), pa.array(sums[ends] - sums[ends - counts])], ["key", "n_features", "weight"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_features long, weight long")


def chance(seed: str, key: Column) -> Column:
    """Thousandths of a Gumbel variate that follows from ``seed`` and the key, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2**32)))


def _literal(row: Row, types: dict[str, str]) -> Column:
    return F.struct(*(F.lit(row[name]).cast(kind).alias(name) for name, kind in types.items()))


def kth_row(rows: DataFrame, order: list[str], k: int) -> Row:
    """The ``k``-th row (from 1) by the columns ``order``, which no two rows may share in all.

    Each round takes two random keys a little before and after the expected place, counts
    exactly how many rows lie before, between and after them, and goes on in the part that holds
    the k-th. A round leaves a few hundredths of the rows, until all that remain fit the sample.
    """
    types = {f.name: f.dataType.simpleString() for f in rows.select(*order).schema.fields}
    key = F.struct(*order)
    rows = rows.select(*order)
    left = rows.count()
    while True:
        sample = rows.orderBy(F.xxhash64(F.lit(left), *order)).limit(SAMPLED_KEYS).orderBy(*order).collect()
        if left <= len(sample):
            return sample[k - 1]
        place = k * len(sample) // left
        low, high = (_literal(sample[min(max(place + m, 0), len(sample) - 1)], types) for m in (-MARGIN, MARGIN))
        before, between = rows.agg(F.count_if(key < low), F.count_if((key >= low) & (key <= high))).first()
        if k <= before:
            rows, left = rows.where(key < low), before
        elif k <= before + between:
            rows, left, k = rows.where((key >= low) & (key <= high)), between, k - before
        else:
            rows, left, k = rows.where(key > high), left - before - between, k - before - between


def _ranked(drawn: DataFrame, order: list[str]) -> DataFrame:
    """``drawn`` with ``rank`` from 1 by ``order``: sorted in ranges, whose sizes tell where each range begins."""
    placed = stored(drawn.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = dict(placed.groupBy(part.cast("int")).count().collect())
    begins = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]).tolist()
    begin = F.element_at(F.lit(begins), part.cast("int") + 1)
    return placed.withColumn("rank", (begin + F.col("place").bitwiseAND(2**33 - 1) + 1).cast("long")).drop("place")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: str = "2024", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred (rounded down) are drawn:
    those with the highest scores, ranked from 1; the others' rank is null. Ties go to the smaller
    key, a null key last, and rows equal in both to the one stored first. A null text has no words
    and weight 0; a null key counts as empty in the draw. Without documents there are no rows, and
    without a target all buckets are smoothed alike.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = stored(
        weighed(docs, gain, key, text)
        .withColumn("score", F.col("weight") + chance(seed, F.col("key")))
        .select("*", (-F.col("score")).alias("_down"), F.col("key").isNull().alias("_last"), F.monotonically_increasing_id().alias("_row"))
    )
    order = ["_down", "_last", "key", "_row"]
    columns = [F.col("key").alias(key), "n_features", "weight", "score", "rank"]
    enough = F.col("n_features") >= least_words
    wanted = scored.where(enough).count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(*columns)
    last = _literal(kth_row(scored.where(enough), order, wanted), {f.name: f.dataType.simpleString() for f in scored.select(*order).schema.fields})
    drawn = enough & (F.struct(*order) <= last)
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored.where(drawn), order).select(*columns).unionByName(rest.select(*columns))
