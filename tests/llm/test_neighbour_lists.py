"""Nearest neighbours over many lists, split lists and odd rows, against brute force."""

import numpy as np
import pytest

from squall.llm import neighbours


def table_of(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")


def nearest_plainly(vectors, query, k=10):
    apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
    return [int(i) for i in np.lexsort((np.arange(len(vectors)), apart)) if i != query][:k]


def recall(spark, vectors):
    table = table_of(spark, vectors)
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    asked = range(0, len(vectors), 100)
    return np.mean([len(set(found[q]) & set(nearest_plainly(vectors, q))) / 10 for q in asked])


@pytest.mark.parametrize("clusters", [0, 60])
def test_recall_over_many_lists(spark, monkeypatch, clusters):
    monkeypatch.setattr(neighbours, "PER_LIST", 80)
    random = np.random.default_rng(7)
    vectors = random.standard_normal((8000, 32))
    if clusters:
        vectors = vectors * 0.3 + random.standard_normal((clusters, 32))[random.integers(0, clusters, 8000)]
    assert recall(spark, vectors) >= 0.9


def test_clustered_vectors_need_few_lists():
    random = np.random.default_rng(8)
    shapeless = random.standard_normal((8000, 32))
    clustered = shapeless * 0.1 + random.standard_normal((80, 32))[random.integers(0, 80, 8000)]
    assert neighbours.fit(clustered, 40_000).probed < neighbours.fit(shapeless, 40_000).probed / 2


def test_split_lists_and_queries_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 50)
    monkeypatch.setattr(neighbours, "ASKED", 3)
    vectors = np.random.default_rng(9).standard_normal((600, 20))
    vectors[100:300] = vectors[100]  # a third of all rows are copies
    assert recall(spark, vectors) == 1


def test_odd_rows(spark):
    vectors = np.eye(4)[[0, 0, 1, 2]] * [[1], [2], [1], [1]]
    table = table_of(spark, [*vectors, vectors[0], np.zeros(4), np.array([np.nan, 1, 1, 1]), vectors[1]], [0, 1, 2, 3, 0, 5, 6, 1])
    rows = neighbours.nearest(table.selectExpr("*", "0 AS score", "1 AS list"), table.where("vec_id = 0"), k=3).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in rows] == [(1, 1, 1), (2, 1, 1), (3, 2, 2**0.5)]
    assert neighbours.nearest(table.limit(0), table).count() == 0
    assert neighbours.nearest(table, table.limit(0)).count() == 0
