"""Finding benchmark items inside training documents.

Benchmark items form a BM25 inverted index: a posting list for each term, cut into blocks with
their highest impact. Every passage of every document is a query for all items
above a threshold. Scores are divided by what an item scores against itself, so one threshold fits
all. Block-max WAND leaves out whatever cannot reach it, and what does is verified word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import byte_texts, slices

K1, B = 1.2, 0.75
#: Words of half a passage; passages overlap by half.
CELL = 64
#: Pieces of items that share a block, and about how many an index holds; larger benchmarks take several passes.
BLOCK, INDEXED = 8, 20_000
#: Share of an item's own score a passage must reach to be verified.
THRESHOLD = 0.6
#: Share of the threshold that a passage's longest posting lists may add up to unread.
UNREAD = 0.1
#: Blocks of posting lists that are added up at once.
AT_ONCE = 1 << 21
#: Words in a shingle, and the share of words in common shingles that question and answer need.
SHINGLE, OVERLAP = 5, 0.8

# Punctuation separates words, so that quotes with other marks are still found.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_PLAIN).split()


def parts_of(text: str) -> tuple[list[bytes], int]:
    """An item's words, and how many of them are the question: all but the last sentence or line."""
    cut = [m.end() for m in re.finditer(r"[.?!:]\s+|\n", text.rstrip())]
    words = words_of(text.encode())
    question = len(words_of(text[: cut[-1]].encode())) if cut else len(words)
    return words, question or len(words)


class Index:
    """Posting lists of terms, commonest first, in blocks of ``BLOCK`` pieces.

    ``lists`` points to a term's blocks, ``blocks`` names them, ``keys`` finds one by term and block,
    ``highest`` has their largest impact and ``postings`` points to their ``pieces`` and ``impacts``.
    """

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.items = [(key, *parts) for key, text in items if (parts := parts_of(text or ""))[0]]
        # An item longer than half a passage is indexed in pieces, each of which can retrieve it.
        self.entries = [(i, w[a : a + CELL]) for i, (_, w, _) in enumerate(self.items) for a in range(0, len(w), CELL)]
        shares = Counter(t for _, w in self.entries for t in set(w))
        self.terms = {t: i for i, (t, _) in enumerate(shares.most_common())}
        counts = [Counter(w) for _, w in self.entries]
        piece = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        term = np.fromiter((self.terms[t] for c in counts for t in c), np.int64, len(piece))
        times = np.fromiter((n for c in counts for n in c.values()), float, len(piece))
        held = np.bincount(term, minlength=len(shares))
        length = np.array([len(w) for _, w in self.entries], float)
        idf = np.log(1 + (len(counts) - held + 0.5) / (held + 0.5))
        impact = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[piece] / max(1.0, length.sum() / max(1, len(counts)))))
        impact /= np.bincount(piece, impact, len(counts))[piece]
        order = np.lexsort((piece, term))
        term, self.pieces, self.impacts = term[order], piece[order], impact[order]
        opens = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(self.pieces // BLOCK, prepend=-1))
        self.postings = np.append(opens, len(term))
        self.blocks = self.pieces[opens] // BLOCK
        self.highest = np.maximum.reduceat(self.impacts, opens) if len(opens) else self.impacts
        self.width = int(self.blocks.max(initial=0)) + 1
        self.keys = term[opens] * self.width + self.blocks
        self.lists = np.searchsorted(term[opens], np.arange(len(shares) + 1))
        self.tops = np.maximum.reduceat(self.highest, self.lists[:-1]) if len(opens) else self.highest

    def candidates(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word of the passage, item and score wherever the score reaches the threshold."""
        sizes = np.array([len(t) for t in texts])
        ids = np.fromiter((i for t in texts for i in map(self.terms.get, t, repeat(-1))), np.int64, sizes.sum())
        cells = -(-sizes // CELL)
        text = np.repeat(np.arange(len(texts)), cells)
        cell = np.arange(len(text)) - np.repeat(np.cumsum(cells) - cells, cells)
        of = np.repeat(np.arange(len(text)), np.minimum(CELL, sizes[text] - cell * CELL))
        of, ids = of[ids >= 0], ids[ids >= 0]
        second = cell[of] > 0  # such a word is also in the passage that began a cell earlier
        wide = len(self.terms) + 1
        passage, term = np.divmod(np.unique(np.concatenate((of * wide + ids, (of[second] - 1) * wide + ids[second]))), wide)
        for p, terms, block in self._promising(passage, term):
            for piece, score in self._pivots(terms, block):
                yield int(text[p]), int(cell[p]) * CELL, self.entries[piece][0], score

    def _promising(self, passage: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Passage, its terms and a block, wherever the block's highest impacts reach the threshold.

        A passage's longest lists stay unread while their maxima add up to little; blocks found
        in the others must reach the threshold with that sum added.
        """
        if not len(passage):
            return
        opens = np.flatnonzero(np.diff(passage, prepend=-1))
        ends = np.append(opens[1:], len(passage))
        sums = np.cumsum(self.tops[term])
        own = np.repeat(np.arange(len(opens)), ends - opens)
        before = sums[opens] - self.tops[term[opens]]
        read = sums - before[own] > THRESHOLD * UNREAD
        unread = np.bincount(own, np.where(read, 0, self.tops[term]))
        read &= (sums[ends - 1] - before >= THRESHOLD - 1e-9)[own]
        size = np.where(read, self.lists[term + 1] - self.lists[term], 0)
        cost = np.cumsum(np.bincount(own, size) + self.width)
        first = 0
        while first < len(opens):
            last = max(first + 1, int(np.searchsorted(cost, (cost[first - 1] if first else 0) + AT_ONCE, side="right")))
            some = np.arange(opens[first], ends[last - 1])
            some = some[size[some] > 0]
            n = size[some]
            at = np.repeat(self.lists[term[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            bounds = np.bincount(np.repeat(own[some] - first, n) * self.width + self.blocks[at], self.highest[at], (last - first) * self.width)
            bounds = bounds.reshape(-1, self.width)
            for p, block in zip(*(x.tolist() for x in np.nonzero((bounds > 0) & (bounds + unread[first:last, None] >= THRESHOLD - 1e-9)))):
                yield int(passage[opens[first + p]]), term[opens[first + p] : ends[first + p]], block
            first = last

    def _pivots(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """The pieces of a block that reach the threshold, and their scores, by WAND.

        Lists are kept in the order of the piece they stand at. The pivot is the first piece at which
        the maxima of the lists up to it reach the threshold; none before it can.
        """
        keys = terms * self.width + block
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        at = at[self.keys[at] == keys]
        if self.highest[at].sum() < THRESHOLD - 1e-9:
            return
        cursors = [[int(self.pieces[a]), a, b, h] for a, b, h in zip(self.postings[at].tolist(), self.postings[at + 1].tolist(), self.highest[at].tolist())]
        while cursors:
            cursors.sort()
            reached, pivot = 0.0, None
            for piece, _, _, highest in cursors:
                reached += highest
                if reached >= THRESHOLD - 1e-9:
                    pivot = piece
                    break
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = sum(float(self.impacts[c[1]]) for c in cursors if c[0] == pivot)
                if score >= THRESHOLD:
                    yield pivot, score
                pivot += 1
            for c in cursors:
                while c[0] < pivot:
                    c[1] += 1
                    c[0] = int(self.pieces[c[1]]) if c[1] < c[2] else len(self.entries)
            cursors = [c for c in cursors if c[1] < c[2]]

    def overlaps(self, item: int, words: list[bytes], start: int) -> tuple[float, float]:
        """Shares of the question's and the answer's words in shingles found around a passage."""
        _, own, question = self.items[item]
        size = min(SHINGLE, len(own))
        near = words[max(0, start - len(own)) : start + 2 * CELL + len(own)]
        there = set(zip(*(near[i:] for i in range(size))))
        covered = np.zeros(len(own), bool)
        for i, shingle in enumerate(zip(*(own[i:] for i in range(size)))):
            if shingle in there:
                covered[i : i + size] = True
        answer = covered[question:]
        return float(covered[:question].mean()), float(answer.mean()) if len(answer) else 1.0


def leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``key``, ``item_key``, ``score``, ``question_overlap``, ``answer_overlap``, ``first_word``.

    One row for each document and benchmark item found in it, at its best passage. Null and
    empty texts hold nothing; items without a word are never found; repeated rows of either
    table give repeated results, and of a document's passages that score alike the one with more of the
    question, then of the answer, then the later counts. A benchmark of more than about ``INDEXED`` pieces of
    items is split by hash and every part searched in a pass of its own, so no index outgrows a task.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_key).alias("key"), F.col(item_text).alias("text"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), items.schema["key"].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, score double, question_overlap double, answer_overlap double, first_word long"
    names = [part.split()[0] for part in schema.split(", ")]
    pieces = F.sum(1 + F.coalesce(F.octet_length("text"), F.lit(0)) / (2 * CELL))  # a word and its space take two bytes or more
    passes = max(1, math.ceil((items.agg(pieces).first()[0] or 0) / INDEXED))
    found = None
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(passes)) == part)
        shared = spark.sparkContext.broadcast(Index([tuple(r) for r in own.orderBy("key", "text").collect()]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in slices(batches, "text", 1 << 19):
                texts = [words_of(t) for t in byte_texts(batch.column("text"))]
                best = defaultdict(lambda: (0.0,))
                for t, start, item, score in index.candidates(texts):
                    question, answer = index.overlaps(item, texts[t], start)
                    if question >= OVERLAP and answer >= OVERLAP:
                        best[t, item] = max(best[t, item], (score, question, answer, start))
                if best:
                    of = batch.column("key").take(pa.array([t for t, _ in best]))
                    items = pa.array([index.items[i][0] for _, i in best])
                    yield pa.record_batch([of, items, *map(pa.array, zip(*best.values()))], names)

        one = rows.mapInArrow(run, schema)
        found = one if found is None else found.unionByName(one)
    return found.withColumnsRenamed({"key": key, "item": item_key})
