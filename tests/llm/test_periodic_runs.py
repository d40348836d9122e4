"""Periodic runs against a direct search over all periods; the repeating texts are made up for these tests."""

import random

import numpy as np
import pytest

from tillpulse.llm.periodic_runs import collapse_runs, find_runs, run_report


def runs_directly(words, least):
    """``(start, length, period)`` of all runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(rng, n, letters):
    words = [rng.randrange(letters) for _ in range(n)]
    if n and rng.random() < 0.6:
        at = rng.randrange(n)
        period = rng.randint(1, (n - at) // 2 + 1)
        for i in range(at, rng.choice([n, rng.randint(at, n)])):
            words[i] = words[at + (i - at) % period]
    return words


@pytest.mark.parametrize("least", [2, 5, 12, 20])
def test_runs_match_direct_search(least):
    rng = random.Random(least)
    for _ in range(300):
        rows = [looping(rng, rng.choice([0, 1, 11, 12, 13, rng.randint(0, 200)]), rng.choice([1, 2, 3, 50]))
                for _ in range(rng.randint(1, 4))]
        offsets = np.cumsum([0, *map(len, rows)])
        row, *run = find_runs(np.array([w for r in rows for w in r], dtype=np.int64), offsets, least)
        for i, words in enumerate(rows):
            assert sorted(zip(*(x[row == i].tolist() for x in run))) == runs_directly(words, least)


def test_long_periods_are_found():
    rng = np.random.default_rng(2)
    part = rng.integers(0, 1000, 70_000)
    words = np.concatenate([rng.integers(0, 1000, 10), part, part, part[:5]])
    row, start, length, period = find_runs(words, np.array([0, len(words)]))
    assert [70_000] == period.tolist() and 140_005 <= length[0] <= 140_007 and 8 <= start[0] <= 10


def test_texts_collapse_to_one_period(spark):
    texts = [None, "", " \t\n", "one", "no no", "a  b\nc " * 5 + "d", "ha " * 12, "ha " * 11, "é x " * 20,
             "so " + "it goes on and on " * 4000]
    rows = [(i, t, "x", 3) for i, t in enumerate(texts + texts)] + [(None, "ha " * 12, "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert sorted(got) == list(range(len(texts) * 2))
    for i, text in enumerate(texts + texts):
        words = (text or "").encode().split()
        if len(words) < 1000:
            assert [tuple(r) for r in got[i].runs] == runs_directly(words, 12)
    assert [got[i].collapsed for i in (0, 1, 2, 5, 6, 7)] == ["", "", "", "a b c d", "ha", ("ha " * 11).strip()]
    assert got[9].collapsed == "so it goes on and on" and tuple(got[9].runs[0]) == (1, 20_000, 5)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 9 + "x " + "c " * 18 + "y"), (2, None)], "doc_id long, text string")
    one, two = run_report(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 18, 2, 9000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256 and len(two.runs_sha256) == 64
    assert run_report(docs.limit(0)).count() == 0
