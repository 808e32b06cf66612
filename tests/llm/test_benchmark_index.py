"""The benchmark index against BM25 scores worked out passage by passage."""

import math
import random
from collections import Counter

import pytest

from squall.llm import decontaminate
from squall.llm.decontaminate import CELL, K1, THRESHOLD, B, Index, words_of


def scored_plainly(items, texts):
    """Text, start, item and score of every passage and piece, by the formula alone."""
    pieces = [(i, w[a : a + CELL]) for i, (_, t) in enumerate(items) if (w := words_of(t.encode())) for a in range(0, len(w), CELL)]
    mean = sum(len(w) for _, w in pieces) / len(pieces)
    held = Counter(t for _, w in pieces for t in set(w))
    for item, piece in pieces:
        share = {}
        for term, n in Counter(piece).items():
            idf = math.log(1 + (len(pieces) - held[term] + 0.5) / (held[term] + 0.5))
            share[term] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(piece) / mean))
        for t, words in enumerate(texts):
            for start in range(0, len(words), CELL):
                here = set(words[start : start + 2 * CELL])
                yield t, start, item, sum(s for term, s in share.items() if term in here) / sum(share.values())


@pytest.mark.parametrize("at_once", [1, 1 << 21])
@pytest.mark.parametrize("unread", [0.0, 0.1, 0.9])
def test_retrieves_all_above_the_threshold(monkeypatch, at_once, unread):
    monkeypatch.setattr(decontaminate, "AT_ONCE", at_once)
    monkeypatch.setattr(decontaminate, "UNREAD", unread)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    items = [(i, " ".join(rng.choices(words, weights, k=rng.choice([3, 20, 150])))) for i in range(60)]
    texts = [[], [b"unseen"] * 70]
    for i in range(40):
        text = rng.choices(words, weights, k=rng.choice([1, CELL, 300]))
        text[5:5] = items[i][1].split()[: rng.choice([10, 200])]
        texts.append([w.encode() for w in text])
    wanted = {row[:3]: row[3] for row in scored_plainly(items, texts) if row[3] >= THRESHOLD}
    found = {}
    for *place, score in Index(items).candidates(texts):
        found[tuple(place)] = max(score, found.get(tuple(place), 0))
    assert len(wanted) > 40
    assert found.keys() == wanted.keys()


def test_repeated_rows_long_texts_and_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "INDEXED", 8)
    rng = random.Random(6)
    items = [(i, " ".join(f"q{rng.randrange(3000)}" for _ in range(30)) + "? " + f"answer{i} is here") for i in range(40)]
    filler = " ".join(f"f{rng.randrange(500)}" for _ in range(200_000))
    docs = spark.createDataFrame(
        [(1, f"{filler} {items[3][1]} {filler}", "x"), (2, items[9][1], "x"), (2, items[9][1], "x"), (None, items[7][1], "y"), (4, None, "y"), (5, "", "y")],
        "doc_id long, text string, item_id string",
    )
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = sorted((r["doc_id"] or 0, r["item_id"]) for r in decontaminate.leaks(docs, benchmark).collect())
    assert found == [(0, 7), (1, 3), (2, 9), (2, 9)]


def test_all_items_empty(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert decontaminate.leaks(docs, spark.createDataFrame([(1, "")], "item_id long, text string")).count() == 0
