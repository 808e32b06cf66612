"""A linear-chain conditional random field over the shapes of tokens, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Runs of letters, runs of digits, and single other characters but white space.
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
#: Words that count as shapes of their own, since they spell out signs.
SPELLED = frozenset(("at", "dot"))


def shape(token: str, glued: bool) -> str:
    """What a token looks like; ``glued`` if no white space stands before it."""
    if token[0] in "0123456789":
        kind = f"9{min(len(token), 20)}"
    elif not token[0].isalpha():
        kind = token if token < "\x7f" else "?"
    elif token.lower() in SPELLED:
        kind = token.lower()
    else:
        kind = ("X" if token[0].isupper() else "x") + ("X" if token[1:2].isupper() else "x" if len(token) > 1 else "")
    return f"_{kind}" if glued else kind


def tokens(text: str) -> tuple[list[tuple[int, int]], list[str]]:
    """Where each token of ``text`` lies, and its shape."""
    places = [m.span() for m in TOKEN.finditer(text)]
    ends = [0, *(end for _, end in places)]
    return places, [shape(text[a:b], a == before) for (a, b), before in zip(places, ends)]


def features(shapes: list[str]) -> list[tuple[str, ...]]:
    """What speaks for a token's label: its shape, its neighbours' up to two away, and pairs of these."""
    s = ["<", "<", *shapes, ">", ">"]
    return [
        (
            f"0{s[i]}", f"-{s[i - 1]}", f"+{s[i + 1]}", f"={s[i - 2]} {s[i - 1]}", f"*{s[i + 1]} {s[i + 2]}",
            f"<{s[i - 1]} {s[i]}", f">{s[i]} {s[i + 1]}", f"^{s[i - 1]} {s[i]} {s[i + 1]}",
        )
        for i in range(2, len(s) - 2)
    ]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights of features by label, and of each label after each other; the last feature is unknown and weighs nothing."""

    known: dict[str, int]
    weights: np.ndarray
    follow: np.ndarray

    def _padded(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers by sequence, place and feature, and each sequence's length."""
        found = [[[self.known.get(f, len(self.known)) for f in own] for own in features(s)] for s in sequences]
        sizes = np.array([len(s) for s in sequences])
        out = np.full((len(found), sizes.max(), 8), len(self.known))
        for row, own in zip(out, found):
            row[: len(own)] = own
        return out, sizes

    def label(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each sequence of shapes, by the Viterbi algorithm over sequences of like length."""
        labels: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]))
        while order:
            some, longest = [], 0
            # Few long sequences or many short ones at a time, so that memory is bounded by the longest.
            while order and (not some or (len(some) + 1) * longest < 50_000):
                some.append(order.pop())
                longest = longest or len(sequences[some[0]])
            numbers, sizes = self._padded([sequences[i] for i in some])
            best = self.weights[numbers[:, 0]].sum(1)
            came = np.zeros((longest, *best.shape), np.int8)
            for t in range(1, longest):
                way = best[:, :, None] + self.follow
                came[t] = way.argmax(1)
                after = way.max(1) + self.weights[numbers[:, t]].sum(1)
                best = np.where((t < sizes)[:, None], after, best)
            last = best.argmax(1)
            path = np.zeros((longest, len(some)), np.int64)
            for t in range(longest - 1, -1, -1):
                path[t] = last
                if t:
                    last = np.where(t < sizes, came[t][np.arange(len(some)), last], last)
            for row, i in enumerate(some):
                labels[i] = path[: sizes[row], row]
        return labels


def trained(sequences: list[list[str]], labels: list[list[int]], n_labels: int, rounds: int = 70, rate: float = 0.2, decay: float = 1e-4) -> Tagger:
    """Fits all weights to labelled sequences of shapes by gradient ascent on their likelihood (Adam)."""
    known: dict[str, int] = {}
    for own in sequences:
        for some in features(own):
            for f in some:
                known.setdefault(f, len(known))
    tagger = Tagger(known, np.zeros((len(known) + 1, n_labels)), np.zeros((n_labels, n_labels)))
    numbers, sizes = tagger._padded(sequences)
    n, longest, width = numbers.shape
    inside = np.arange(longest) < sizes[:, None]
    true = np.zeros((n, longest, n_labels))
    for row, own in zip(true, labels):
        row[np.arange(len(own)), own] = 1
    pairs = np.einsum("nta,ntb->ab", true[:, :-1], true[:, 1:])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (tagger.weights, tagger.follow)]
    for step in range(1, rounds + 1):
        emit = tagger.weights[numbers].sum(2)
        ahead, back = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + tagger.follow, 1)
        for t in range(longest - 2, -1, -1):
            on = _log_sum(tagger.follow + (emit[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(inside[:, t + 1, None], on, 0)
        total = _log_sum(ahead[np.arange(n), sizes - 1], 1)
        chance = np.exp(ahead + back - total[:, None, None]) * inside[..., None]
        both = ahead[:, :-1, :, None] + tagger.follow + (emit + back)[:, 1:, None] - total[:, None, None, None]
        gradients = [np.zeros_like(tagger.weights), pairs - (np.exp(np.minimum(both, 0)) * inside[:, 1:, None, None]).sum((0, 1))]
        off = (true - chance).reshape(-1, n_labels)
        for label in range(n_labels):
            gradients[0][:, label] = np.bincount(numbers.ravel(), np.repeat(off[:, label], width), len(known) + 1)
        for w, g, m in zip((tagger.weights, tagger.follow), gradients, moments):
            g = g / n - decay * w
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.001 * (g * g - m[1])
            w += rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        tagger.weights[-1] = 0
    return tagger


def spans_of(labels: Iterable[int]) -> list[tuple[int, int, int]]:
    """Runs of tokens (kind, first, end) from labels: 0 is outside, 2k+1 begins a span of kind k, 2k+2 goes on."""
    found: list[list[int]] = []
    before = 0
    for i, label in enumerate(labels):
        if label:
            kind, goes_on = divmod(label - 1, 2)
            if goes_on and before and (before - 1) // 2 == kind:
                found[-1][2] = i + 1
            else:
                found.append([kind, i, i + 1])
        before = label
    return [tuple(x) for x in found]
