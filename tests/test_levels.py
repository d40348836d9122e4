"""Level runs against all possible splits, and returns against a plain walk through made-up purchases."""

import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tillpulse.functions.returns import ServeReturns
from tillpulse.operators.levels import level_runs


def best_split(values, shortest):
    n = len(values)
    price = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    options = []
    for changes in range(n // shortest):
        for at in itertools.combinations(range(shortest, n - shortest + 1), changes):
            edges = [0, *at, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * changes
                options.append((round(cost, 7), changes, edges[:-1]))
    return min(options)[2]


@pytest.mark.parametrize("shortest", [2, 3, 7])
def test_level_runs_match_all_splits(shortest):
    rng = random.Random(shortest)
    for _ in range(60):
        n = rng.randint(2 * shortest, 16)
        level, values = 0, []
        for _ in range(n):
            level += rng.choice([0, 0, 0, 0, 6, -9])
            values.append(level + rng.choice([0, 1, rng.random()]))
        assert level_runs(np.array(values, dtype=float), shortest) == best_split(np.array(values, dtype=float), shortest)


def test_level_runs_of_flat_and_short_series():
    assert level_runs(np.full(50, 3.7)) == [0] and level_runs(np.arange(13.0)) == [0] and level_runs(np.zeros(0)) == [0]
    assert level_runs(np.array([1.0, 1.1] * 10 + [5.0, 5.1] * 4)) == [0, 20]


def test_returns_take_the_oldest_purchases_left(spark):
    rows = [  # receipt, product, member, moment, sells, bought, returned
        (1, 7, 1, 1, 1, "2", "0"), (2, 7, 1, 2, 1, "3", "0"), (3, 7, 1, 3, 0, "0", "4"), (4, 7, 1, 4, 1, "1", "0"),
        (5, 7, 1, 4, 0, "0", "2.5"), (6, 7, 1, 5, 0, "0", "2"), (7, 7, 2, 5, 0, "0", "1"), (8, 8, 1, 0, 1, "9", "0")]
    moves = spark.createDataFrame([(*r[:5], Decimal(r[5]), Decimal(r[6])) for r in rows],
                                  "receipt_id long, product_id long, member_id long, at int, sells int, "
                                  "bought decimal(22,3), returned decimal(22,3)")
    out = ServeReturns(moves.asTable().partitionBy("member_id", "product_id").orderBy("at", "sells", "receipt_id"))
    got = sorted((r.return_id, r.purchase_id or 0, float(r.qty)) for r in out.collect())
    assert got == [(3, 1, 2.0), (3, 2, 2.0), (5, 0, 1.5), (5, 2, 1.0), (6, 0, 1.0), (6, 4, 1.0), (7, 0, 1.0)]
