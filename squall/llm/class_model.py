"""Scoring texts with a class-based bigram model whose classes come from exchange clustering.

Frequent words, and the rest of the vocabulary by word ending, are first exchanged between
classes as long as the likelihood of the class bigrams rises. In distributed rounds every other
word then moves to the class that its own neighbours make most likely. A token then has the probability of its
class after the class before it, times its own probability within its class.
Counts cover every training text; words too many to hold in a task are counted and looked up
by joins.

Tokens are the ASCII lower-case words between ASCII white space, then one end of text, which
counts as a word of its own and also stands before the first word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import byte_texts, slices, stored

#: The end of a text, which no word can be.
END = ""
CLASSES = 40
#: Words and word endings that clustering starts from, and bytes in an ending.
CLUSTERED_WORDS, CLUSTERED_ENDINGS, ENDING = 600, 300, 3
#: Rounds in which all other words are exchanged at most.
ROUNDS = 2
#: Words whose neighbours are sent on at once.
SENT_WORDS = 50_000
#: Most frequent words whose figures every task holds.
HELD_WORDS = 100_000
#: Added to every count, with one more word for all that training never saw.
ADDED = 0.1


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts of ``docs(text)``, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            seen: Counter = Counter()
            for text in byte_texts(batch.column("text")):
                seen.update(text.lower().split())
            seen[END.encode()] = batch.num_rows
            yield pa.record_batch([pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Items:
    """What clustering starts from: frequent words by themselves, other words by their ending, item 0 for the rest."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    def __len__(self) -> int:
        return 1 + len(self.words) + len(self.endings)

    def of(self, words: list[bytes]) -> np.ndarray:
        found = ((self.words.get(w), w) for w in words)
        return np.fromiter((self.endings.get(w[-ENDING:], 0) if i is None else i for i, w in found), np.int64, len(words))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


@dataclass
class Classes:
    """The class of every word: its item's, unless ``hashes`` (sorted) has the word with one of its own.

    A word takes nine bytes here, so that tasks can hold the whole vocabulary.
    """

    items: Items
    of_item: np.ndarray
    hashes: np.ndarray
    own: np.ndarray

    def find(self, hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The classes of words known by hash and item; fastest if the hashes are sorted."""
        found = self.of_item[items]
        if len(self.hashes) and len(hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = np.where(self.hashes[at] == hashes, self.own[at], found)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return self.find(_hashes(words), self.items.of(words))


def numbered(docs: DataFrame, items: Items) -> DataFrame:
    """The texts as numbers, stored, so that clustering can go over them again without splitting them into words.

    A row is a slice of texts: the sorted ``hashes`` of its distinct words, their ``items``, and the
    ``places`` of all its tokens among them. Its last token is an end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            known: defaultdict[bytes, int] = defaultdict()
            known.default_factory = known.__len__
            tokens = chain.from_iterable((*text.lower().split(), b"") for text in byte_texts(batch.column("text")))
            places = np.fromiter(map(known.__getitem__, tokens), np.int32)
            words = list(known)
            hashes = _hashes(words)
            order = np.argsort(hashes)
            moved = np.empty(len(order), np.int32)
            moved[order] = np.arange(len(order))
            columns = hashes[order], shared.value.of(words)[order].astype(np.int16), moved[places]
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in columns], ["hashes", "items", "places"])

    return stored(docs.select("text").mapInArrow(run, "hashes binary, items binary, places binary"), compression="zstd")


def _numbers(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for row in zip(*batch.columns):
        yield tuple(np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, (np.int64, np.int16, np.int32)))


def bigrams_of(texts: DataFrame, classes: Classes | None = None, size: int = CLASSES) -> np.ndarray:
    """How often one class (or one of ``size`` items) follows another, over all ``numbered`` texts."""
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for hashes, items, places in chain.from_iterable(map(_numbers, batches)):
            of = items if shared.value is None else shared.value.find(hashes, items)
            after = of.astype(np.int64)[places]
            # The last token is an end, which also stands before the first.
            total += np.bincount(np.roll(after, 1) * size + after, minlength=size * size)
        pairs = np.flatnonzero(total)
        if len(pairs):
            yield pa.record_batch([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    summed = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[summed["pair"].to_numpy(np.int64)] = summed["n"]
    return out.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def likelihood(pairs: np.ndarray) -> float:
    """The log-likelihood of class bigrams, less what no exchange changes."""
    return float(_xlogx(pairs).sum() - _xlogx(pairs.sum(0)).sum() - _xlogx(pairs.sum(1)).sum())


def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """The class of each item, after moving items one by one to where the likelihood is highest."""
    size = len(bigrams)
    weight = bigrams.sum(0) + bigrams.sum(1)
    ranked = np.argsort(-weight, kind="stable")
    of = np.empty(size, np.int64)
    of[ranked] = np.arange(size) % classes
    member = np.eye(classes)[of]
    counts = member.T @ bigrams @ member
    for _ in range(sweeps):
        moves = 0
        for w in ranked:
            if not weight[w]:
                break
            old, itself = of[w], bigrams[w, w]
            member[w] = 0
            after, before = bigrams[w] @ member, bigrams[:, w] @ member
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= itself
            gain = (_xlogx(counts + after) - _xlogx(counts)).sum(1) + (_xlogx(counts.T + before) - _xlogx(counts.T)).sum(1)
            own = counts.diagonal()
            gain += _xlogx(own + after + before + itself) + _xlogx(own) - _xlogx(own + after) - _xlogx(own + before)
            for side, more in ((counts.sum(1), after.sum() + itself), (counts.sum(0), before.sum() + itself)):
                gain -= _xlogx(side + more) - _xlogx(side)
            new = int(gain.argmax())
            member[w, new] = 1
            of[w] = new
            counts[new] += after
            counts[:, new] += before
            counts[new, new] += itself
            moves += new != old
        if not moves:
            break
    return of


def neighbours(texts: DataFrame, classes: Classes) -> DataFrame:
    """``word`` (a hash), ``class`` and ``beside`` of all but the starting words, for each slice of ``numbered`` texts.

    ``beside`` has two bytes for each time the word occurs: the class after it, and ``CLASSES`` plus
    the class before it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, items, places in chain.from_iterable(map(_numbers, batches)):
            own = shared.value.find(hashes, items).astype(np.uint8)
            of = own[places]
            moving = np.flatnonzero(((items == 0) | (items > len(shared.value.items.words)))[places])
            word = places[moving].astype(np.min_scalar_type(len(hashes) << 8)) << 8
            # The last token is an end, which also stands before the first.
            sides = np.concatenate((word | np.roll(of, -1)[moving], word | (np.roll(of, 1)[moving] + CLASSES)))
            sides.sort()
            word = sides >> 8
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else moving
            for i in range(0, len(starts), SENT_WORDS):
                first = np.append(starts, len(word))[i : i + SENT_WORDS + 1]
                beside = sides[first[0] : first[-1]].astype(np.uint8)
                offsets = (first - first[0]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(beside)])
                some = word[first[:-1]]
                yield pa.record_batch([pa.array(hashes[some]), pa.array(own[some].astype(np.int8)), packed], ["word", "class", "beside"])

    return texts.mapInArrow(run, "word long, class byte, beside binary")


def exchanged(texts: DataFrame, classes: Classes, pairs: np.ndarray) -> Classes:
    """The classes after each word but the starting ones moved to where its neighbours are likeliest.

    ``pairs`` counts the bigrams of ``classes``. A word is weighed against them as they are, so all
    words can move at once; from its own class it is taken out first.
    """

    log = lambda x: np.log(np.maximum(x, 0) + ADDED)
    around = np.concatenate((pairs, pairs.T), 1)
    both = log(around).T
    sums = np.stack((pairs.sum(1), pairs.sum(0)), 1)

    def moved(words: np.ndarray, old: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        total = seen[:, :CLASSES].sum(1)
        gain = seen @ both - np.outer(total, log(sums).sum(1))
        word, side = np.nonzero(seen)
        n = seen[word, side]
        stays = np.bincount(word, n * log(around[old[word], side] - n), len(old))
        gain[np.arange(len(old)), old] = stays - total * log(sums[old] - total[:, None]).sum(1)
        return pa.record_batch([pa.array(words), pa.array(gain.argmax(1).astype(np.int8))], ["word", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word's slices follow each other, also from batch to batch; only their sum is held.
        last: tuple[np.ndarray, ...] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            words, beside = batch.column("word").to_numpy(), batch.column("beside")
            opens = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            owner = np.repeat(np.repeat(np.arange(len(opens)), np.diff(opens, append=len(words))), pc.binary_length(beside))
            side = np.frombuffer(b"".join(beside.to_pylist()), np.uint8)
            seen = np.bincount(owner * 2 * CLASSES + side, minlength=len(opens) * 2 * CLASSES).reshape(len(opens), -1).astype(float)
            own = words[opens], batch.column("class").to_numpy()[opens], seen
            if last is not None and last[0][0] == words[0]:
                seen[0] += last[2][0]
            elif last is not None:
                yield moved(*last)
            last = tuple(x[-1:].copy() for x in own)
            if len(opens) > 1:
                yield moved(*(x[:-1] for x in own))
        if last is not None:
            yield moved(*last)

    dealt = neighbours(texts, classes).repartition("word").sortWithinPartitions("word")
    found = dealt.mapInArrow(run, "word long, class byte").toArrow()
    hashes, own = (found.column(c).to_numpy() for c in ("word", "class"))
    order = np.argsort(hashes)
    return Classes(classes.items, classes.of_item, hashes[order], own[order])


@dataclass
class ClassModel:
    """A fitted model. ``counts`` is the stored table of all words; the rest fits in a task."""

    counts: DataFrame
    classes: Classes
    tokens: int
    distinct: int
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


def train(docs: DataFrame, text: str = "text") -> ClassModel:
    """Fits the model to every row of ``docs``; a null text counts as empty."""
    rows = docs.select(F.col(text).alias("text"))
    counts = stored(word_counts(rows))
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    frequent = [r["word"].encode() for r in counts.orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).collect()]
    endings: Counter = Counter()

    def by_ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = set(frequent)
        for batch in batches:
            seen: Counter = Counter()
            for word, n in zip(byte_texts(batch.column("word")), batch.column("n").to_pylist()):
                if word not in own:
                    seen[word[-ENDING:]] += n
            yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(seen.values(), pa.int64())], ["ending", "n"])

    common = counts.mapInArrow(by_ending, "ending binary, n long").groupBy("ending").agg(F.sum("n").alias("n"))
    endings = [bytes(r["ending"]) for r in common.orderBy(F.desc("n"), "ending").limit(CLUSTERED_ENDINGS).collect()]
    items = Items(
        {w: i for i, w in enumerate(frequent, 1)}, {e: i for i, e in enumerate(endings, 1 + len(frequent))}
    )
    texts = numbered(rows, items)
    bigrams = bigrams_of(texts, size=len(items))
    class_of = exchange(bigrams)
    member = np.eye(CLASSES)[class_of]
    pairs = member.T @ bigrams @ member
    classes = Classes(items, class_of, np.zeros(0, np.int64), np.zeros(0, np.int8))
    for _ in range(ROUNDS if distinct > len(frequent) else 0):
        moved = exchanged(texts, classes, pairs)
        after = bigrams_of(texts, moved)
        if likelihood(after) <= likelihood(pairs):
            break
        classes, pairs = moved, after
    share = (pairs.sum(0) + ADDED) / (pairs.sum() + ADDED * CLASSES)
    transitions = np.log10((pairs + share) / (pairs.sum(1, keepdims=True) + 1))

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = shared.value.of(byte_texts(batch.column("word")))
            yield pa.record_batch([pa.array(own, pa.int32()), batch.column("n")], ["class", "n"])

    totals = np.zeros((2, CLASSES))
    shared = docs.sparkSession.sparkContext.broadcast(classes)
    for r in counts.mapInArrow(by_class, "class int, n long").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[:, r["class"]] = r["n"], r["words"]
    return ClassModel(counts, classes, tokens or 0, distinct, transitions, *totals)


def score(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    ``score`` is the text's log10 probability under the model, ``base_score`` that under
    word frequencies alone; ``n_known`` counts tokens seen in training. Null texts count as
    empty and consist of their end. Repeated rows and keys stay apart.
    """
    held = model.counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toPandas()
    words = [w.encode() for w in held["word"]]
    n = held["n"].to_numpy(float)
    classes = model.classes.of(words)
    everything = model.tokens + ADDED * (model.distinct + 1)
    in_class = model.class_tokens + ADDED * (model.class_words + 1)
    base = np.log10((n + ADDED) / everything)
    own = np.log10((n + ADDED) / in_class[classes])
    shared = docs.sparkSession.sparkContext.broadcast(
        (dict(zip(words, range(len(words)))), classes, base, own, model.classes, model.transitions)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, classes, base, own, all_classes, transitions = shared.value
        end = int(all_classes.of([END.encode()])[0])
        # The last entries stand for a word that isn't held, whose figures a join adds.
        classes, base, own = (np.append(x, 0) for x in (classes, base, own))
        for batch in slices(batches, "text"):
            split = [[*t.lower().split(), b""] for t in byte_texts(batch.column("text"))]
            sizes = np.array([len(t) for t in split])
            flat = [w for t in split for w in t]
            at = np.fromiter(map(places.get, flat, repeat(-1)), np.int64, len(flat))
            rare = np.flatnonzero(at < 0)
            rare_words = [flat[i] for i in rare.tolist()]
            rare_classes = all_classes.of(rare_words)
            of = classes[at]
            of[rare] = rare_classes
            starts = np.cumsum(sizes) - sizes
            before = np.concatenate(([end], of[:-1]))
            before[starts] = end
            scores = np.add.reduceat(transitions[before, of] + own[at], starts)
            bases = np.add.reduceat(base[at], starts)
            known = np.add.reduceat((at >= 0).astype(np.int64), starts)
            row = batch.column("row")
            none, some = pa.nulls(batch.num_rows, pa.string()), len(rare)
            yield pa.record_batch(
                [row, batch.column("key"), pa.array(sizes), pa.array(known), pa.array(bases), pa.array(scores), none, pa.nulls(batch.num_rows, pa.int32())],
                names,
            )
            if some:
                owner = pa.array(np.repeat(np.arange(len(sizes)), sizes)[rare])
                empty = [pa.nulls(some, t) for t in (batch.column("key").type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.record_batch([row.take(owner), *empty, pa.array(rare_words, pa.binary()).cast(pa.string()), pa.array(rare_classes.astype(np.int32))], names)

    # A row's number follows from its place in the scan, so a task that runs again gives the same one.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = ["row", "key", "n_tokens", "n_known", "base", "score", "word", "class"]
    parts = rows.mapInArrow(run, f"row long, key {kind}, n_tokens long, n_known long, base double, score double, word string, class int")
    count = F.coalesce("n", F.lit(0)) + ADDED
    # A text's own row looks for a word that can't exist, another for each, so no join key is hot.
    looked_up = parts.withColumn("word", F.coalesce("word", F.concat(F.lit(" "), "row"))).join(model.counts, "word", "left")
    in_its_class = F.element_at(F.lit(in_class.tolist()), F.col("class") + 1)
    return (
        looked_up.groupBy("row")
        .agg(
            F.max("key").alias(key),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("n_known", F.col("n").isNotNull().cast("long"))).alias("n_known"),
            F.sum(F.coalesce("base", F.log10(count / everything))).alias("base_score"),
            F.sum(F.coalesce("score", F.log10(count / in_its_class))).alias("score"),
        )
        .select(key, "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
