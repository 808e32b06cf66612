"""Language identification of whole texts by a bidirectional recurrent network over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.byte_gru import Labeller, trained
from squall.llm.common import slices

UNDETERMINED = "und"
#: Labelled documents of each language, and distinct words of these, that a model is fitted on.
DOCS_PER_LANGUAGE = 400
WORDS_PER_LANGUAGE = 60_000
#: Parts in which a label's rows are ranked, one after the other, until all are in one.
PARTS = (1024, 32, 1)
#: Distinct words whose labels a task remembers before it starts anew.
REMEMBERED = 500_000

_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")


def has_letter(text: Column) -> Column:
    """Whether a text has a letter as ``predict`` needs one; null for a null text."""
    return text.rlike(r"\p{L}")


def _lettered(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER_OR_NUMBER.finditer(text))


def _first(rows: DataFrame, most: int, name: str, *order: Column | str) -> DataFrame:
    """The first ``most`` rows of each label.

    Ranked in ever fewer parts of each label, by a hash of column ``name``, so that no task
    ranks all rows of a language.
    """
    for parts in PARTS:
        place = F.row_number().over(Window.partitionBy("label", F.pmod(F.hash(name), F.lit(parts))).orderBy(*order))
        rows = rows.withColumn("place", place).where(F.col("place") <= most)
    return rows.drop("place")


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> Labeller | None:
    """Fits the network on a bounded sample of the labelled rows.

    The sample holds up to ``DOCS_PER_LANGUAGE`` whole documents of each label, chosen by a
    hash of their keys, and of these the label's ``WORDS_PER_LANGUAGE`` most frequent words, so
    no language crowds out another. Rows without a text or label teach nothing; without any
    labelled row there is no model.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(text).alias("text")).where(
        "label IS NOT NULL AND text IS NOT NULL"
    )
    chosen = _first(rows.select("key", "label"), DOCS_PER_LANGUAGE, "key", F.xxhash64("key"), "key")
    counts = (
        rows.join(F.broadcast(chosen.distinct()), ["key", "label"], "left_semi")
        .select("label", F.explode(F.split("text", "[ \\t-\\r]+")).alias("word"))
        .where("word != ''")
        .groupBy("label", "word")
        .count()
    )
    words = sorted(_first(counts, WORDS_PER_LANGUAGE, "word", F.desc("count"), F.xxhash64("word"), "word").collect())
    if not words:
        return None
    return trained([w["word"].encode() for w in words], [w["label"] for w in words], [w["count"] for w in words])


def predict(docs: DataFrame, model: Labeller | None, key: str = "doc_id", text: str = "text", also: dict[str, Column] | None = None) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row, and the columns ``also`` names.

    Every byte of every word gets probabilities; a document's are their geometric mean over
    all positions, scaled to sum to 1. A null text, one without a letter, or any text when
    there is no model, is ``und`` with score 0. Each distinct word is labelled once per task.
    """
    also = also or {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[bytes, int] = {}
        sums = np.zeros((0, len(model.classes) if model else 0), np.float32)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            usable = [bool(model and t and _lettered(t)) for t in texts]
            words = [t.encode().split() if u else [] for t, u in zip(texts, usable)]
            languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if any(usable):
                if len(ids) > REMEMBERED:
                    ids, sums = {}, sums[:0]
                new = list(set().union(*words) - ids.keys())
                ids.update(zip(new, range(len(ids), len(ids) + len(new))))
                if new:
                    sums = np.concatenate((sums, model.word_sums(new)))
                for i, own in enumerate(words):
                    if own:
                        total = sums[list(map(ids.__getitem__, own))].sum(0, dtype=float) / sum(map(len, own))
                        chances = np.exp(total - total.max())
                        best = int(chances.argmax())
                        languages[i], scores[i] = model.classes[best], float(chances[best] / chances.sum())
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(languages), pa.array(scores, pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"],
            )

    rows = docs.select(F.col(text).alias("text"), F.col(key).alias("key"), *(c.alias(f"also_{n}") for n, c in also.items()))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    found = rows.mapInArrow(run, f"{schema}, lang_pred string, score double")
    return found.select(F.col("key").alias(key), *(F.col(f"also_{n}").alias(n) for n in also), "lang_pred", "score")
