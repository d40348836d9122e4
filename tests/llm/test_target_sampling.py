"""Resampling towards a target against a plain version of the same rule."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tillpulse.llm.target_sampling import feature_buckets, kth_key, resample

WORDS = "the cat sat on mat and dog ran far away from home then came back".split()


def features(text, longest):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def resampled_plainly(docs, target, percent, least, longest, buckets, seed):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])

    s, t = counts(docs.values()), counts(target)
    s_all, t_all = sum(s.values()), sum(t.values())
    out = {}
    for i, text in docs.items():
        words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets))))
                     for b in (zlib.crc32(f.encode()) % buckets for f in found))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)]
    fit = sorted((i for i in out if out[i][4] >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(fit[:len(fit) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(v[:4]) for i, v in out.items()}


@pytest.mark.parametrize("percent,longest", [(10, 1), (35, 2), (100, 3), (0, 1)])
def test_draw_matches_plain_version(spark, percent, longest):
    rng = random.Random(percent)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "?!", "ÀÉ x_y Z9 " * 12, "Far-away " * 30000] + texts[:40]
    target = ["dog ran far away", None, "", "The CAT ran home " * 3]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score int, bucket string").repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, longest=longest,
                   buckets=50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = resampled_plainly(dict(enumerate(texts)), target, percent, 20, longest, 50, 2024)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_repeated_ids_empty_tables_and_rows_without_id(spark):
    rows = [(7, "a b " * 20)] * 10 + [(None, "a b " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = docs.limit(0)
    assert sorted(r["rank"] or 0 for r in resample(docs, none, percent=50).collect()) == [0] * 5 + [1, 2, 3, 4, 5]
    assert resample(none, docs).count() == 0


def test_features_are_runs_of_words():
    assert len(feature_buckets("A b, cé 1", 3, 1 << 32)) == 4 + 3 + 2
    assert feature_buckets("A b", 2, 1 << 32).tolist() == [zlib.crc32(x) for x in (b"a", b"b", b"a b")]


@pytest.mark.parametrize("few", [1, 50])
def test_kth_key_equals_sorting(spark, few):
    rng = random.Random(few)
    keys = [(rng.randint(-5, 5), rng.randint(0, 30)) for _ in range(400)] + [(3, 3)] * 300
    df = spark.createDataFrame(keys, "a long, b long").repartition(7)
    keys.sort()
    for k in (1, 2, 350, 699, 700):
        assert kth_key(df, k, few) == keys[k - 1]
