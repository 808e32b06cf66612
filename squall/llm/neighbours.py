"""Nearest neighbours of many query vectors by inverted lists and adaptive dimension scans.

Vectors are dealt to lists by their nearest centre. A query probes the lists whose centres
are closest. In a list, vectors are rotated and laid out in blocks of dimensions; after
each block the partial distance estimates the whole one, and a hypothesis test drops the
vectors that are almost surely farther than the best found. What is left is measured
exactly, on the original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that centres are fitted on, vectors a list should hold, and lists at most.
FITTED, PER_LIST, MOST_LISTS = 20_000, 400, 4096
#: Share of true neighbours that the probed lists should hold, the queries it is measured on, and lists probed at least.
RECALL, MEASURED, PROBED_LEAST = 0.96, 500, 12
#: Vectors of a list, and queries of a list, that meet in one group; longer lists are split.
CHUNK, ASKED = 10_000, 10_000
#: Dimensions read between two tests, and how many deviations beyond the best a vector is dropped at.
STEP, CERTAINTY = 16, 2.1


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)


@dataclass
class Lists:
    """Centres, the rotation, and how many lists a query probes."""

    centres: np.ndarray
    rotation: np.ndarray
    probed: int


def fit(sample: np.ndarray, total: int, k: int = 10, rounds: int = 8, seed: int = 3) -> Lists:
    """Centres by k-means on a sample of ``total`` vectors, and the probes that find the ``k`` nearest.

    Vectors of the sample are searched for in full; as many lists are probed as hold ``RECALL`` of
    what that finds. Clustered vectors need few lists, shapeless ones most. Neighbours
    in a sample lie farther away than in the whole table, so this errs towards more lists.
    """
    random = np.random.default_rng(seed)
    distinct = np.unique(sample, axis=0)
    wanted = int(np.clip(total // PER_LIST, 1, min(MOST_LISTS, len(distinct))))
    centres = distinct[random.choice(len(distinct), wanted, replace=False)]
    for _ in range(rounds):
        near = _distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        sizes = np.bincount(near, minlength=wanted)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    picked = random.choice(len(distinct), min(MEASURED, len(distinct)), replace=False)
    apart = _distances(distinct[picked], distinct)
    apart[np.arange(len(picked)), picked] = np.inf
    nearest_found = apart.argsort(1)[:, : min(k, len(distinct) - 1)]
    lists = _distances(distinct, centres).argmin(1)
    places = _distances(distinct[picked], centres).argsort(1).argsort(1)
    needed = np.take_along_axis(places, lists[nearest_found], 1) + 1
    probed = int(np.quantile(needed, RECALL, method="higher")) if needed.size else 1
    return Lists(centres, rotation, max(PROBED_LEAST, probed))


def scan(vectors: np.ndarray, blocks: np.ndarray, keys: np.ndarray, query: np.ndarray, turned: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and exact distances of the ``k`` nearest of a list's vectors, ties to the smaller key.

    ``blocks`` holds the rotated vectors by dimension.
    """
    width = len(blocks)
    left = np.flatnonzero(keys != own)
    exact = lambda some: np.sqrt(((vectors[some] - query) ** 2).sum(1))
    if len(left) > 4 * k:
        first = ((blocks[:STEP, left] - turned[:STEP, None]) ** 2).sum(0)
        likely = left[np.argpartition(first, k - 1)[:k]]
        limit = exact(likely).max() ** 2 * (1 + 1e-9)
        partial, read = first, min(STEP, width)
        while read < width:
            keep = partial * width / read <= limit * (1 + CERTAINTY / np.sqrt(read)) ** 2
            left, partial = left[keep], partial[keep]
            partial = partial + ((blocks[read : read + STEP, left] - turned[read : read + STEP, None]) ** 2).sum(0)
            read += STEP
        left = left[partial <= limit * (1 + 1e-6)]
    found = exact(left)
    order = np.lexsort((keys[left], found))[:k]
    return keys[left][order], found[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance, of each query's nearest.

    Both tables hold ``key`` and ``vector``. A vector with the query's own key is no candidate.
    Rows with a null key, and vectors that are null, zero, hold nulls or non-finite numbers, or have
    another length than most, take no part. Equal distances go to the smaller key. Repeated rows of a vector are
    candidates each; equal queries are answered once, and a key with several vectors gets a ranking for each. An empty table gives no rows. A list that many
    vectors fill or many queries probe is split, and every part of the one meets every part of the other.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        typed = rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return typed.where(F.col("key").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (t.where(F.size("vector") == sizes["size"]) for t in (rows, asked))
    asked = asked.distinct().withColumn("mark", F.xxhash64("vector"))
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(FITTED).toPandas()["vector"]
    lists = fit(np.stack(sample.to_numpy()), sizes["count"], k)
    shared = spark.sparkContext.broadcast(lists)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _distances(matrix(batch.column("vector")), shared.value.centres).argmin(1)
                yield pa.record_batch([*batch.columns, pa.array(near, pa.int32())], ["key", "vector", "list"])

    dealt = rows.mapInArrow(deal, "key long, vector array<double>, list int")
    counts = np.zeros(len(lists.centres), np.int64)
    for r in dealt.groupBy("list").count().collect():
        counts[r["list"]] = r["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = _distances(matrix(batch.column("vector")), shared.value.centres).argsort(1)
            # Past the probed lists a query goes on until it has seen several times k vectors.
            seen = counts[order].cumsum(1) - counts[order]
            take = (np.arange(order.shape[1]) < shared.value.probed) | (seen <= 4 * k)
            query, place = np.nonzero(take & (counts[order] > 0))
            picked = batch.take(pa.array(query))
            yield pa.record_batch([*picked.columns, pa.array(order[query, place], pa.int32())], ["key", "vector", "mark", "list"])

    wanted = asked.mapInArrow(probe, "key long, vector array<double>, mark long, list int")
    asking = np.zeros(len(counts), np.int64)
    for r in wanted.groupBy("list").count().collect():
        asking[r["list"]] = r["count"]

    def parts(sizes: np.ndarray, most: int) -> Column:
        return F.element_at(F.lit(np.maximum(1, -(-sizes // most)).tolist()), F.col("list") + 1)

    def split(rows: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
        """Each row in one part of its own kind, and beside every part of the other."""
        placed = rows.withColumn(own, F.pmod(F.xxhash64("key", "vector"), own_parts).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), (other_parts - 1).cast("int"))))

    chunks, turns = parts(counts, CHUNK), parts(asking, ASKED)
    there = split(dealt, "chunk", chunks, "turn", turns).groupBy("list", "chunk", "turn")
    wanted = split(wanted, "turn", turns, "chunk", chunks).groupBy("list", "chunk", "turn")

    def search(there: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if there.num_rows and wanted.num_rows:
            values, questions = (matrix(t.column("vector").combine_chunks()) for t in (there, wanted))
            keys = there.column("key").to_numpy()
            blocks = np.ascontiguousarray((values @ shared.value.rotation).T)
            turned = questions @ shared.value.rotation
            for own, mark, query, t in zip(wanted.column("key").to_pylist(), wanted.column("mark").to_pylist(), questions, turned):
                ids, distances = scan(values, blocks, keys, query, t, own, k)
                found.append((np.full(len(ids), own), np.full(len(ids), mark), ids, distances))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, float)]
        return pa.table(columns, ["query_id", "mark", "vec_id", "score"])

    found = there.cogroup(wanted).applyInArrow(search, "query_id long, mark long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "mark").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
