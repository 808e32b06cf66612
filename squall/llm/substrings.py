"""Removing passages that documents repeat: seeds from winnowing, extended both ways.

A window is a run of ``length`` words of one document. Each window names an anchor:
the word sequence of ``ANCHOR`` words in it with the smallest hash, the last
if tied. Equal windows name equal anchors at equal places, so occurrences of repeated
text meet when they are dealt by anchor. From each anchor the match is extended to
the left and right over the windows that name it, by comparing window hashes; the windows
found anywhere else join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import SPACES, slices

#: Words in an anchor.
ANCHOR = 8
#: Bytes kept of a window's hash, the lowest bit as a mark; windows are compared only under the same 64-bit anchor.
KEPT = 6

_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE, _WORD_BASE = (int(x) | 5 for x in _RANDOM.integers(0, 2**63, 2))
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as many as were ever asked for."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, 2**64))
        self.made = [np.ones(1, np.uint64)] * 2

    def __call__(self, n: int) -> list[np.ndarray]:
        if len(self.made[0]) < n:
            repeated = (np.full(n + n // 4, b, np.uint64) for b in self.bases)
            self.made = [np.concatenate((np.ones(1, np.uint64), np.cumprod(b, dtype=np.uint64))) for b in repeated]
        return [m[:n] for m in self.made]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a column of texts in order, and the number of words of each row."""
    binary = texts.cast(pa.large_binary()) if pa.types.is_large_string(texts.type) else texts.cast(pa.binary())
    values = [(x or b"") + b"\n" for x in binary.to_pylist()]
    data = np.frombuffer(b"".join(values), np.uint8)
    sizes = [len(x) for x in values]
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _byte_powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers, dtype=np.uint64)))
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    counts = np.diff(np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes)))))
    return hashes, counts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    powers, inverse = _word_powers(len(words))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)))
    n = len(words) - length + 1
    return _mixed((sums[length:] - sums[:-length]) * inverse[:n])


def last_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values the index of its smallest, the last if tied."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] <= values[left], right, left)
        size += step
    return best


def seeds(rows: DataFrame, length: int) -> DataFrame:
    """Per anchor: the document, its first window and the packed hashes of the windows that name it.

    Windows that recur within a slice of texts are found before anything is dealt, so a
    passage in a third of all documents reaches its anchor's task once a slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words, counts = word_hashes(batch.column("text"))
            whole = run_hashes(words, length)
            if not len(whole):
                continue
            anchors = run_hashes(words, ANCHOR)
            chosen = last_smallest(anchors, length - ANCHOR + 1)
            row = np.repeat(np.arange(len(counts)), counts)
            first = np.cumsum(counts) - counts
            valid = np.flatnonzero(row[: len(whole)] == row[length - 1 :])
            if not len(valid):
                continue
            order = np.argsort(whole[valid], kind="stable")
            opens = np.flatnonzero(np.diff(whole[valid][order], prepend=whole[valid][order[:1]] + np.uint64(1)))
            counts_of = np.diff(opens, append=len(order))
            again = np.zeros(len(valid), bool)
            again[order] = np.repeat(counts_of > 1, counts_of)
            if again.any():
                told = valid[again]
                cuts = np.flatnonzero((np.diff(told, prepend=-2) != 1) | np.diff(row[told], prepend=-1))
                of, last = row[told[cuts]], np.append(cuts[1:], len(told)) - 1
                yield seed_rows(batch, of, None, told[cuts] - first[of], told[last] + 1 - first[of], None)
            # Of windows found in this slice more than once, one goes on, marked as told already.
            once = np.sort(order[opens])
            valid, again = valid[once], again[once]
            chosen = chosen[valid]
            cuts = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(valid, prepend=-2) != 1))
            of = row[valid[cuts]]
            marked = whole[valid] & ~np.uint64(1) | again
            packed = np.ascontiguousarray(marked.view(np.uint8).reshape(-1, 8)[:, :KEPT])
            offsets = np.append(cuts, len(valid)).astype(np.int32) * KEPT
            windows = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            yield seed_rows(batch, of, anchors[chosen[cuts]].view(np.int64), valid[cuts] - first[of], None, windows)

    return rows.select("key", "check", "text").mapInArrow(
        run, "anchor long, key long, check int, start long, stop long, windows binary"
    )


def seed_rows(
    batch: pa.RecordBatch, of: np.ndarray, anchor: np.ndarray | None, start: np.ndarray, stop: np.ndarray | None, windows: pa.Array | None
) -> pa.RecordBatch:
    """Seeds, or without ``anchor`` runs known to be repeated, which are dealt by document."""
    key, check = (batch.column(c).take(pa.array(of)) for c in ("key", "check"))
    return pa.record_batch(
        [
            key if anchor is None else pa.array(anchor), key, check, pa.array(start),
            pa.array(start * 0 if stop is None else stop),
            pa.nulls(len(of), pa.binary()) if windows is None else windows,
        ],
        ["anchor", "key", "check", "start", "stop", "windows"],
    )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of seeds sorted by anchor: runs ``start`` to ``stop`` of first words of windows found elsewhere.

    An anchor's seeds can go on from batch to batch. What is carried over is one window of
    each kind, so memory follows the distinct windows of one anchor, not its copies.
    """
    names = ("anchor", "key", "check", "start", "hash", "told")
    carried = [np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int64, np.uint64, bool)]
    for batch in batches:
        known = batch.filter(pc.is_null(batch.column("windows")))
        if known.num_rows:
            yield known.select(["key", "check", "start", "stop"])
        batch = batch.filter(pc.is_valid(batch.column("windows")))
        if not batch.num_rows:
            continue
        anchor, key, check, start = (batch.column(i).to_numpy() for i in range(4))
        shared = np.concatenate((anchor[1:] == anchor[:-1], [True]))
        shared[1:] |= anchor[1:] == anchor[:-1]
        shared[0] |= bool(len(carried[0])) and carried[0][0] == anchor[0]
        rows = np.flatnonzero(shared)
        packed = batch.column("windows").take(pa.array(rows))
        sizes = np.array([len(x) for x in packed.to_pylist()]) // KEPT
        flat = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, KEPT)
        hashes = np.zeros((len(flat), 8), np.uint8)
        hashes[:, :KEPT] = flat
        marked = hashes.view(np.uint64).ravel()
        each = np.repeat(rows, sizes)
        place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        new = (anchor[each], key[each], check[each], place, marked & ~np.uint64(1), (marked & np.uint64(1)).astype(bool))
        table = dict(zip(names, (np.concatenate(pair) for pair in zip(carried, new))))
        order = np.lexsort((table["hash"], table["anchor"]))
        a, h = table["anchor"][order], table["hash"][order]
        opens = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (h[1:] != h[:-1]))))
        counts = np.diff(opens, append=len(order))
        again = np.zeros(len(order), bool)
        again[order] = np.repeat((counts > 1) | np.logical_or.reduceat(table["told"][order], opens), counts)
        tell = np.flatnonzero(again & ~table["told"])
        if len(tell):
            k, c, p = (table[n][tell] for n in ("key", "check", "start"))
            cut = np.flatnonzero(np.concatenate(([True], (k[1:] != k[:-1]) | (c[1:] != c[:-1]) | (p[1:] != p[:-1] + 1))))
            last = np.append(cut[1:], len(tell)) - 1
            yield pa.record_batch([pa.array(k[cut]), pa.array(c[cut]), pa.array(p[cut]), pa.array(p[last] + 1)], ["key", "check", "start", "stop"])
        table["told"] = again
        kept = order[opens]
        kept = kept[table["anchor"][kept] == anchor[-1]]
        carried = [table[n][kept] for n in names]


def without_repeats(
    docs: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text", also: tuple[str, ...] = ()
) -> DataFrame:
    """Every row's ``key``, the columns ``also`` names, ``n_words``, ``n_removed`` and ``kept``: its text without repeats.

    Each word inside a run of ``length`` words that also starts anywhere else, in the same
    text or another, is removed, the first occurrence included. ``kept`` joins the other
    words by one space. Null texts count as empty; texts shorter than ``length`` words are
    kept whole. Repeated rows repeat each other's text. Documents are
    told apart by hashes of key and text, so null or repeated keys do no harm.
    """
    others = tuple(c for c in also if c != text)  # the text goes along anyway
    rows = docs.select(
        F.col(key).alias("id"),
        F.col(text).alias("text"),
        F.xxhash64(key, text).alias("key"),
        F.hash(text, key).alias("check"),
        *(F.col(c).alias(f"also_{c}") for c in others),
    )
    dealt = seeds(rows, length).repartition("anchor").sortWithinPartitions("anchor")
    runs = (
        dealt.mapInArrow(_repeated, "key long, check int, start long, stop long")
        .groupBy("key", "check")
        .agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for t, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words = (t or "").encode().split()
                cover = np.zeros(len(words) + 1, np.int32)
                for x in found or ():
                    cover[x["start"]] += 1
                    cover[x["stop"] + length - 1] -= 1
                gone = np.cumsum(cover[:-1]) > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            yield pa.record_batch(
                [
                    *([batch.column("text")] if text in also else []), *batch.columns[2:],
                    pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                [*names, "n_words", "n_removed", "kept"],
            )

    joined = rows.join(runs, ["key", "check"], "left").select("text", "runs", "id", *(f"also_{c}" for c in others))
    fields = [(f.name, f.dataType.simpleString()) for f in joined.schema.fields[2:]]
    fields = [*([(f"also_{text}", "string")] if text in also else []), *fields]
    names = [name for name, _ in fields]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in fields)
    cleaned = joined.mapInArrow(run, f"{schema}, n_words long, n_removed long, kept string")
    return cleaned.select(F.col("id").alias(key), *(F.col(f"also_{c}").alias(c) for c in also), "n_words", "n_removed", "kept")
