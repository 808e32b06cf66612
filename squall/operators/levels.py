"""Change points: cutting a series into levels."""

from __future__ import annotations

import numpy as np


def level_starts(x: np.ndarray, shortest: int) -> list[int]:
    """Where each level of the series ``x`` begins, the first at 0.

    The cuts minimise the squared deviations from each level's mean plus, for every cut, 2 v ln(n),
    v being half the mean squared difference between neighbours. They are the best of all
    possible ones with levels of at least ``shortest`` values; ties go to fewer cuts, then earlier ones.
    """
    n = len(x)
    x = x - x[0]
    cost_of_cut = np.mean(np.diff(x) ** 2) * np.log(n) if n > 1 else 0.0
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    slack = 1e-12 * squares[-1]  # sums this close are equal but for rounding
    best, cuts, came = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[0], cuts[0] = 0.0, -1
    for end in range(shortest, n + 1) if n >= shortest else ():
        start = np.arange(end - shortest + 1)
        total = sums[end] - sums[start]
        cost = best[start] + squares[end] - squares[start] - total * total / (end - start) + cost_of_cut * (start > 0)
        near = np.flatnonzero(cost <= cost.min() + slack)
        came[end] = near[np.argmin(cuts[near])]
        best[end], cuts[end] = cost[came[end]], cuts[came[end]] + 1
    starts = [int(came[n])]
    while starts[-1]:
        starts.append(int(came[starts[-1]]))
    return starts[::-1]
