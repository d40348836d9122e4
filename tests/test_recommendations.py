"""Scores of one block of members and products."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tillpulse.plans.recommendations import _best_of_block


def test_scoring_needs_little_memory_beside_the_similarities():
    n = 1000
    rng = np.random.default_rng(1)
    bought, product = np.divmod(rng.permutation(n * n), n)
    sim = rng.random(n * n)
    table = np.zeros((n, n))
    table[bought, product] = sim
    sims = pa.table({"bought": bought, "product_id": product, "sim": sim})
    baskets = pa.table({"member_id": [7, 8, 7, 9], "bought": [3, 5, 4, n + 1]})
    tracemalloc.start()
    best = _best_of_block(2)(baskets, sims).to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * table.nbytes
    expected = []
    for member, has in ((7, [3, 4]), (8, [5])):
        scores = table[has].sum(axis=0).round(9)
        scores[has] = 0
        expected += [{"member_id": member, "product_id": int(p), "score": scores[p]} for p in np.argsort(-scores, kind="stable")[:2]]
    assert best == expected
