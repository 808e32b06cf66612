"""Byte-level BPE: texts to token ids and back.

Where a text is split before merging depends on a few characters to either
side. Each character becomes a symbol (letter, number, white space before a
word, ...), each symbol a function from the splitter's state before it to the
state after it. These functions compose associatively and only a few hundred
distinct compositions exist, so a whole batch is scanned in blocks of table
look-ups instead of character by character. The slices between the
boundaries are merged pair by pair, each distinct slice once per task.

Texts may be null (no tokens), empty or of any length. Token ids and the byte
offset at which each token ends are kept as packed little-endian unsigned
32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import slices

# Symbols of the splitter.
LETTER, NUMBER, OTHER, SPACE_BEFORE, WHITE_BEFORE, WHITE, SHORT, LONG = range(8)
# States: what the characters before form.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_WHITE, ONE_LEFT, TWO_LEFT = range(8)

WHITE_RANGES = ((9, 13), (32, 32), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
                (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))

# Letters and numbers of Unicode 16, which Python 3.13's character database lacks.
NEW_LETTERS = ((0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
               (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
               (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
               (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
               (0x1E5F0, 0x1E5F0))
NEW_NUMBERS = ((0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
               (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))

#: Distinct slices a task remembers before it starts anew.
REMEMBERED = 400_000
#: Slices of more bytes are merged with a queue instead of together with others.
LONG_SLICE = 200


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a new slice starts at it."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    if symbol in (LETTER, NUMBER, OTHER):
        run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[symbol]
        return run, state not in (run, AFTER_SPACE)
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    return (AFTER_SPACE if symbol == SPACE_BEFORE else FRESH), True


class Splitter:
    """Finds where the slices of many texts begin, all at once."""

    def __init__(self) -> None:
        kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
        for point in range(sys.maxunicode + 1):
            major = unicodedata.category(chr(point))[0]
            if major in "LN":
                kinds[point] = LETTER if major == "L" else NUMBER
        for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER), (WHITE_RANGES, WHITE)):
            for low, high in ranges:
                kinds[low : high + 1] = kind
        self.kinds = kinds
        states = range(8)
        self.starts = np.array([[_step(s, x)[1] for x in range(8)] for s in states])
        # Symbols 8 to 15 stand for the same characters at the start of a text.
        functions = [tuple(_step(s, x)[0] for s in states) for x in range(8)]
        functions += [(f[FRESH],) * 8 for f in functions]
        number = {f: i for i, f in enumerate(dict.fromkeys(functions))}
        todo = list(number)
        for f in todo:
            for g in functions:
                both = tuple(g[f[s]] for s in states)
                if both not in number:
                    number[both] = len(number)
                    todo.append(both)
        known = list(number)
        self.of_symbol = np.array([number[f] for f in functions], np.uint16)
        self.after = np.array([[number[tuple(g[f[s]] for s in states)] for g in known] for f in known], np.uint16)
        self.applied = np.array(known, np.uint8)

    def _states_before(self, functions: np.ndarray) -> np.ndarray:
        """The state before each character: an associative scan in columns of blocks."""
        n = len(functions)
        length = max(1, int(n**0.5))
        blocks = -(-n // length)
        grid = np.full(blocks * length, functions[-1], np.uint16)
        grid[:n] = functions
        grid = np.ascontiguousarray(grid.reshape(blocks, length).T)
        for i in range(1, length):
            grid[i] = self.after[grid[i - 1], grid[i]]
        entry = np.zeros(blocks, np.uint8)
        applied = self.applied
        for b, whole in enumerate(grid[-1, :-1].tolist()):
            entry[b + 1] = applied[whole, entry[b]]
        after = applied[grid, entry].T.reshape(-1)[:n]
        return np.concatenate(([FRESH], after[:-1])).astype(np.uint8)

    def boundaries(self, points: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Indexes at which slices start; ``begins`` holds each non-empty text's first index."""
        symbols = self.kinds[points]
        ends = np.zeros(len(points), bool)
        ends[begins[1:] - 1] = True
        ends[-1] = True
        following = np.append(symbols[1:], WHITE)
        following[ends] = WHITE
        before = (symbols == WHITE) & (following != WHITE)
        quotes = np.flatnonzero(points == 0x27)
        quotes = quotes[~ends[quotes]]
        second = points[quotes + 1]
        short = np.isin(second, [ord(c) for c in "stmd"])
        third = np.where(ends[quotes + 1], 0, points[np.minimum(quotes + 2, len(points) - 1)])
        long = ((second == ord("r")) | (second == ord("v"))) & (third == ord("e"))
        long |= (second == ord("l")) & (third == ord("l"))
        symbols[before] = np.where(points[before] == 32, SPACE_BEFORE, WHITE_BEFORE)
        symbols[quotes[short]] = SHORT
        symbols[quotes[long]] = LONG
        marked = symbols.copy()
        marked[begins] += 8
        state = self._states_before(self.of_symbol[marked])
        state[begins] = FRESH
        return np.flatnonzero(self.starts[state, symbols])


class Merger:
    """Packed token ids of slices; each distinct slice is merged once and then remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.none = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()] or [0], np.int64)

    def packed(self, pieces: list[str]) -> list[bytes]:
        new = [p for p in set(pieces) if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set(pieces))
        rest = []
        for piece in new:
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) > LONG_SLICE:
                self.known[piece] = np.array(self._merged_long([data[i : i + 1] for i in range(len(data))]), "<u4").tobytes()
            else:
                rest.append((piece, data))
        if rest:
            self.known.update(zip([p for p, _ in rest], self._merged_together([d for _, d in rest])))
        return [self.known[p] for p in pieces]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what two adjacent tokens form, ``none`` if that is no token."""
        if not len(self.pairs):
            return np.full(len(left), self.none)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], self.none)

    def _merged_together(self, pieces: list[bytes]) -> list[bytes]:
        """In each round every piece joins its adjacent pair of lowest rank, the leftmost if tied."""
        tokens = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        out = [b""] * len(pieces)
        ranks = np.full(len(tokens), self.none)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self._rank(tokens[inside], tokens[inside + 1])
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(tokens))
            least = np.minimum.reduceat(ranks, starts)
            if (over := least == self.none).any():
                ends = starts + sizes
                plain = tokens.astype("<u4").tobytes()
                for piece, a, b in zip(owner[starts[over]].tolist(), starts[over].tolist(), ends[over].tolist()):
                    out[piece] = plain[4 * a : 4 * b]
                keep = np.repeat(~over, sizes)
                tokens, owner, ranks = tokens[keep], owner[keep], ranks[keep]
                continue
            hits = np.flatnonzero(ranks == np.repeat(least, sizes))
            at = hits[np.flatnonzero(np.diff(owner[hits], prepend=-1))]
            tokens[at] = ranks[at]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            tokens, owner, ranks = tokens[keep], owner[keep], ranks[keep]
            for i in (at[at > 0] - 1, at[at + 1 < len(tokens)]):
                same = owner[i] == owner[i + 1]
                ranks[i[same]] = self._rank(tokens[i[same]], tokens[i[same] + 1])
                ranks[i[~same]] = self.none
            if len(at) and at[-1] == len(tokens) - 1:
                ranks[-1] = self.none
        return out

    def _merged_long(self, parts: list[bytes]) -> list[int]:
        """The same for one long piece, with a queue of pairs: time grows with n log n."""
        rank, n = self.ranks.get, len(parts)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(r, i, 2) for i in range(n - 1) if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            least, i, size = heapq.heappop(queue)
            if not parts[i] or (j := right[i]) >= n or len(parts[i]) + len(parts[j]) != size:
                continue
            if rank(parts[i] + parts[j]) != least:
                continue
            parts[i] += parts[j]
            parts[j] = b""
            right[i] = right[j]
            if right[i] < n:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < n and (r := rank(parts[a] + parts[b])) is not None:
                    heapq.heappush(queue, (r, a, len(parts[a]) + len(parts[b])))
        return [self.ranks[p] for p in parts if p]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(texts: list[str], splitter: Splitter, merger: Merger) -> list[bytes]:
    """Packed token ids of each text."""
    whole = "".join(texts)
    if not whole:
        return [b""] * len(texts)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4")
    starts = splitter.boundaries(points, (ends - sizes)[sizes > 0])
    cuts = starts.tolist()
    packed = merger.packed([whole[a:b] for a, b in zip(cuts, [*cuts[1:], len(whole)])])
    of_text = np.searchsorted(starts, np.concatenate(([0], ends))).tolist()
    return [b"".join(packed[a:b]) for a, b in zip(of_text, of_text[1:])]


def _encoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    splitter, merger = Splitter(), Merger(ranks)
    lengths = np.zeros(max(ranks.values()) + 1, np.uint32)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    for batch in slices(batches, "text"):
        ids = encode_texts([t or "" for t in batch.column("text").to_pylist()], splitter, merger)
        ends = [np.cumsum(lengths[np.frombuffer(x, "<u4")], dtype="<u4").tobytes() for x in ids]
        yield pa.record_batch([batch.column("key"), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["key", "token_ids", "token_ends"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    stored = np.frombuffer(b"".join(vocabulary), np.uint8)
    begins = np.cumsum([0, *map(len, vocabulary[:-1])])
    for batch in slices(batches, "token_ids"):
        decoded = []
        for ids, ends in zip(batch.column("token_ids").to_pylist(), batch.column("token_ends").to_pylist()):
            of, to = np.frombuffer(ids or b"", "<u4"), np.frombuffer(ends or b"", "<u4").astype(np.int64)
            sizes = np.diff(to, prepend=0)
            shift = np.repeat(begins[of] - (to - sizes), sizes)
            decoded.append(stored[shift + np.arange(len(shift))].tobytes())
        yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])


def _mapped(rows: DataFrame, key: str, work, more: str = "") -> DataFrame:
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(work, f"key {kind}, token_ids binary, token_ends binary{more}").withColumnRenamed("key", key)


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``token_ids`` and ``token_ends`` of every row; other columns are left out.

    ``token_ids`` and ``token_ends`` are packed unsigned 32-bit integers; a token's end is
    its byte offset in the UTF-8 text. Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _mapped(rows, key, lambda batches: _encoded(batches, shared.value))


def decode(tokens: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """``tokens`` (as ``encode`` returns them) with ``decoded``, the bytes their ids stand for.

    The kept offsets say where in the result each token's bytes go, so a row is put
    together in one gather. Rows without tokens decode to no bytes.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    rows = tokens.select(F.col(key).alias("key"), "token_ids", "token_ends")
    return _mapped(rows, key, lambda batches: _decoded(batches, shared.value), ", decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """What ``decode(encode(docs))`` returns, with both steps in one Python worker instead of two a task."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _mapped(rows, key, lambda batches: _decoded(_encoded(batches, shared.value), shared.value), ", decoded binary")
