"""What each quality filter removes beside the others, in every order they can be applied in.

Documents are counted once by which filters they fail. Each part's counts form a tensor with one
axis for each filter; summing it over pass, fail or both along every axis gives what any order of
the filters keeps and removes at any step, without filtering the documents again.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.common import stored

#: What an axis adds up: documents that pass, those that fail, or all.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself.

    A: it has under 100 words. B: under 80 in 100 words are distinct. C: over 10 in 100 characters
    are capitals from A to Z. D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key``, ``part`` and a column for each of the filters A to E, true where the document fails it.

    E fails a text that a document with a smaller key has too. The texts are read once; only digests
    of them are compared. A null text counts as empty and a null part as the empty string. A document
    without a key isn't compared, so it passes E.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    found = stored(
        rows.select("key", "part", *(c.alias(name) for name, c in text_failures(whole).items()), F.unhex(F.sha2(whole, 256)).alias("digest"))
    )
    # Looked up by text and key, so that the copies of a text don't meet in one task.
    first = found.groupBy("digest").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    return found.join(first, ["digest", "key"], "left").select("key", "part", "A", "B", "C", "D", F.expr("key IS NOT NULL AND first IS NULL").alias("E"))


def _selected(counts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """``counts`` (a value, then an axis for each filter) summed as each row of ``selectors`` (row, filter, 2) says."""
    axes = range(2, counts.ndim + 1)
    operands = [x for i, axis in enumerate(axes) for x in (selectors[:, i], [0, axis])]
    return np.einsum(counts, [1, *axes], *operands, [0, 1], optimize="greedy")


def steps(counts: np.ndarray, filters: str) -> pd.DataFrame:
    """One row for each order of the filters and each step, from one part's counts.

    ``counts`` holds the documents, those known to be good and those known to be toxic, each by which
    filters they fail.
    """
    orders = list(permutations(range(len(filters))))
    at = np.argsort(orders, axis=1)[:, None, :]  # each filter's place in the order
    step = np.arange(len(filters))[None, :, None]
    choose = lambda before, here, after: np.where(
        (at < step)[..., None], before, np.where((at == step)[..., None], here, after)
    ).reshape(-1, len(filters), 2)
    kept = _selected(counts, choose(PASS, PASS, ALL))
    removed = _selected(counts, choose(PASS, FAIL, ALL))
    failing = _selected(counts, choose(ALL, FAIL, ALL))
    alone = _selected(counts, choose(PASS, FAIL, PASS))
    which = np.array(orders).ravel()
    shapley = np.zeros(len(filters), np.int64)
    np.add.at(shapley, which, removed[:, 0])
    return pd.DataFrame(
        {
            "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
            "kept": kept[:, 0],
            "removed": removed[:, 0],
            "redundant": failing[:, 0] - removed[:, 0],
            "unique_fails": alone[:, 0],
            "good_lost": removed[:, 1],
            "toxic_lost": removed[:, 2],
            "shapley": shapley[which],
        }
    )


def interactions(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE", key: str = "doc_id") -> DataFrame:
    """For every part, order of the filters and step: what the step keeps and removes.

    ``failed`` has ``key``, ``part`` and a boolean column for each filter, ``labels`` the columns
    ``key``, ``quality`` and ``toxic``. ``removed`` counts what this step takes out, ``redundant`` what its filter
    would have taken out had an earlier one not, ``unique_fails`` what fails this filter only,
    ``good_lost`` and ``toxic_lost`` the removed with quality 1 and toxic 1, and ``shapley`` what the filter
    removes over all orders. A key labelled more than once counts as good or toxic if any label
    says so. Without documents there are no parts and no rows.
    """
    known = (
        labels.groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
        .where("good OR toxic")
    )
    cell = sum((F.col(name).cast("int") * 2 ** (len(filters) - 1 - i) for i, name in enumerate(filters)), F.lit(0))
    cells = (
        failed.join(known, "key", "left")
        .groupBy("part", cell.alias("cell"))
        .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )

    def run(own: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 2 ** len(filters)), np.int64)
        counts[:, own["cell"]] = own[["documents", "good", "toxic"]].to_numpy().T
        found = steps(counts.reshape(3, *[2] * len(filters)), filters)
        found.insert(0, "part", own["part"].iloc[0])
        return found

    numbers = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return cells.groupBy("part").applyInPandas(run, f"part string, filter_order string, step int, {', '.join(f'{n} long' for n in numbers)}")
