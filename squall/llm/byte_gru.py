"""A bidirectional gated recurrent network over bytes, in numpy.

It reads one byte sequence per word in both directions and gives every position
log-probabilities of each class. Training is backpropagation through time with Adam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longer words are read in pieces of this many bytes.
PIECE = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def padded(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes by step and piece, the same read backwards, and the lengths."""
    sizes = np.array([len(p) for p in pieces])
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    step = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ahead = np.zeros((sizes.max(initial=1), len(pieces)), np.int64)
    back = ahead.copy()
    ahead[step, owner] = flat
    back[sizes[owner] - 1 - step, owner] = flat
    return ahead, back, sizes


def _read(p: dict, x: np.ndarray, hidden: int) -> tuple[np.ndarray, list]:
    """States after each step of one direction, and what the way back needs."""
    h = np.zeros((x.shape[1], hidden), np.float32)
    states, kept = np.empty((*x.shape, hidden), np.float32), []
    for t, column in enumerate(x):
        gates, mixed = p["in"][column], h @ p["rec"]
        zr = _sigmoid(gates[:, : 2 * hidden] + mixed[:, : 2 * hidden])
        z, r = zr[:, :hidden], zr[:, hidden:]
        n = np.tanh(gates[:, 2 * hidden :] + r * mixed[:, 2 * hidden :])
        kept.append((column, h, z, r, n, mixed[:, 2 * hidden :]))
        h = n + z * (h - n)
        states[t] = h
    return states, kept


def _unread(p: dict, kept: list, errors: np.ndarray, hidden: int) -> dict:
    """Gradients of one direction from the errors at its states."""
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    later, seen = np.zeros_like(errors[0]), []
    for t in range(len(kept) - 1, -1, -1):
        column, h, z, r, n, m = kept[t]
        d = errors[t] + later
        dn = d * (1 - z) * (1 - n * n)
        dz = d * (h - n) * z * (1 - z)
        dr = dn * m * r * (1 - r)
        seen.append(np.concatenate((dz, dr, dn), 1))
        dmixed = np.concatenate((dz, dr, dn * r), 1)
        grads["rec"] += h.T @ dmixed
        later = d * z + dmixed @ p["rec"].T
    read = np.concatenate([k[0] for k in reversed(kept)])
    order = np.argsort(read, kind="stable")
    starts = np.flatnonzero(np.diff(read[order], prepend=-1))
    grads["in"][read[order][starts]] = np.add.reduceat(np.concatenate(seen)[order], starts)
    return grads


@dataclass
class Labeller:
    """Labels every byte of a word with one of ``classes``."""

    classes: list[str]
    ahead: dict
    back: dict
    out: dict

    @property
    def hidden(self) -> int:
        return self.ahead["rec"].shape[0]

    def _positions(self, pieces: list[bytes]):
        ahead, back, sizes = padded(pieces)
        one, kept_one = _read(self.ahead, ahead, self.hidden)
        two, kept_two = _read(self.back, back, self.hidden)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        step = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        mirror = sizes[piece] - 1 - step
        both = np.concatenate((one[step, piece], two[mirror, piece]), 1)
        logits = both @ self.out["w"] + self.out["b"]
        logits -= logits.max(1, keepdims=True)
        logs = logits - np.log(np.exp(logits).sum(1, keepdims=True))
        return logs, both, piece, step, mirror, kept_one, kept_two, one.shape

    def word_sums(self, words: list[bytes], at_once: int = 512) -> np.ndarray:
        """For each word the log-probabilities of the classes, summed over its positions."""
        pieces = [w[i : i + PIECE] for w in words for i in range(0, len(w), PIECE)]
        owner = np.repeat(np.arange(len(words)), [-(-len(w) // PIECE) for w in words])
        order = np.argsort([len(p) for p in pieces], kind="stable")
        sums = np.zeros((len(pieces), len(self.classes)), np.float32)
        for i in range(0, len(order), at_once):
            some = order[i : i + at_once]
            logs, _, piece, *_ = self._positions([pieces[j] for j in some])
            sums[some] = np.add.reduceat(logs, np.flatnonzero(np.diff(piece, prepend=-1)))
        out = np.zeros((len(words), len(self.classes)), np.float32)
        np.add.at(out, owner, sums)
        return out

    def gradients(self, pieces: list[bytes], labels: np.ndarray, weights: np.ndarray) -> tuple[float, list[dict]]:
        """Mean loss over all positions, and the gradients of the three parts."""
        logs, both, piece, step, mirror, kept_one, kept_two, shape = self._positions(pieces)
        w = weights[piece] / weights[piece].sum()
        rows = np.arange(len(piece))
        loss = -float((w * logs[rows, labels[piece]]).sum())
        error = np.exp(logs) * w[:, None]
        error[rows, labels[piece]] -= w
        error = error.astype(np.float32)
        down = error @ self.out["w"].T
        one, two = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
        one[step, piece] = down[:, : self.hidden]
        two[mirror, piece] = down[:, self.hidden :]
        return loss, [
            _unread(self.ahead, kept_one, one, self.hidden),
            _unread(self.back, kept_two, two, self.hidden),
            {"w": both.T @ error, "b": error.sum(0)},
        ]


def trained(
    words: list[bytes], labels: list[str], counts: list[int],
    hidden: int = 16, steps: int = 400, batch: int = 256, rate: float = 0.01, seed: int = 1,
) -> Labeller:
    """A labeller fitted to words that occur ``counts`` times under each of ``labels``.

    Batches take words in proportion to the root of their count and weigh them by the other
    root, so frequent words count in full without filling every batch.
    """
    random = np.random.default_rng(seed)
    classes = sorted(set(labels))
    made = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
    parts = [{"in": made(256, 3 * hidden), "rec": made(hidden, 3 * hidden)} for _ in range(2)]
    parts.append({"w": made(2 * hidden, len(classes)), "b": np.zeros(len(classes), np.float32)})
    model = Labeller(classes, *parts)
    if len(classes) < 2:
        return model
    pieces = [w[i : i + PIECE] for w in words for i in range(0, len(w), PIECE)]
    owner = np.repeat(np.arange(len(words)), [-(-len(w) // PIECE) for w in words])
    known = np.searchsorted(classes, labels)[owner]
    roots = np.sqrt(np.array(counts, float))[owner]
    means = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()} for p in parts]
    for i in range(1, steps + 1):
        some = random.choice(len(pieces), batch, p=roots / roots.sum())
        _, grads = model.gradients([pieces[j] for j in some], known[some], roots[some])
        speed = rate * min(1, 2 * (1 - (i - 1) / steps)) * (1 - 0.999**i) ** 0.5 / (1 - 0.9**i)
        for part, grad, mean in zip(parts, grads, means):
            for k, g in grad.items():
                first, second = mean[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                part[k] -= speed * first / (np.sqrt(second) + 1e-8)
    return model
