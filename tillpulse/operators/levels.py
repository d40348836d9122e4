"""Splits series of numbers into runs that keep their level."""

from __future__ import annotations

import math

import numpy as np


def level_runs(values: np.ndarray, shortest: int = 7, strictness: float = 3.0) -> list[int]:
    """Where each run of ``values`` begins, 0 included, by dynamic programming over all splits.

    The best split has the smallest sum of squared differences from the runs'
    means plus a price for every run after the first: ``strictness`` times the
    logarithm of the number of values times their noise, half the mean squared
    difference of neighbours. Among equally good splits fewer runs win, then
    earlier changes. Runs have at least ``shortest`` values; a series too short
    for two is one run.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    price = strictness * math.log(n) * float(np.mean(np.diff(values) ** 2)) / 2
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    equal = 1e-9 * max(float(squares[-1]), price)  # rounding differences do not decide
    best, starts = np.full(n + 1, np.inf), [[]] * (n + 1)
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        cost = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost[1:] += best[1:end - shortest + 1] + price
        ties = np.flatnonzero(cost <= cost.min() + equal)
        splits = [[*starts[i], int(i)] for i in ties]
        starts[end] = min(splits, key=lambda split: (len(split), split))
        best[end] = cost.min()
    return starts[n]
