"""Operators on document texts against brute-force versions, on small rows that include odd ones."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillpulse.llm import decontamination, language_id, lm_scores, repeats, shingle_join, token_counts, words

SYLLABLES = "ba re ti on es mo lu ka ve di sho pra nel gu".split()


def prose(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def docs_frame(spark, texts, **extra):
    """Documents with clashing extra columns such as an upstream tool might add."""
    rows = [(i, t, i * 10, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, band string, n int").repartition(3)


def edited(rng, text, share):
    return " ".join(prose(rng, 1) if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, rng.randint(20, 150)) for _ in range(40)]
    copies = [edited(rng, t, 0.02) for t in base[:15] for _ in range(3)] + base[5:9] * 2
    odd = [None, "", " \n ", "one", "One", "two words", "a b c d e", "A b c, d e!", "é" * 300, "x" * 5000, "?!*"]
    return base + copies + odd + odd


def shingles(text, n=5):
    w = re.findall(r"[\w\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def groups_of(pairs, ids):
    first = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(first[a], first[b])
            if first[a] != low or first[b] != low:
                first[a] = first[b] = low
                changed = True
    return first


@pytest.mark.parametrize("block", [256, 4])
def test_shingle_join_matches_all_pairs(spark, texts, block):
    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links = Counter(x for p in pairs for x in p)
    group = groups_of(pairs, range(len(sets)))
    got = {r.doc_id: r for r in shingle_join.shingle_join(docs_frame(spark, texts), block=block).collect()}
    assert len(pairs) > 30
    assert {i: (r.n_links, r.group_id) for i, r in got.items()} == {i: (links[i], group[i]) for i in range(len(sets))}


def test_bands_reach_the_recall():
    bands, rows = shingle_join.choose_bands(0.8, 0.999, 200)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 200


@pytest.mark.parametrize("length,digit", [(50, 20), (12, 5)])
def test_repeats_match_direct_search(spark, length, digit):
    rng = random.Random(5)
    shared = [prose(rng, 12) for _ in range(4)]
    texts = [prose(rng, 15) + " " + rng.choice(shared)[rng.randint(0, 9):] + " é" + prose(rng, 8) for _ in range(40)]
    texts += texts[:4] + [None, "", "short", "ab" * 200, "ab" * 150 + "c", "ü" * 60, "ü" * 70, "z" * length, "z" * length]
    first = {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        for s in range(len(b) - length + 1):
            first.setdefault(b[s:s + length], i)
    want = {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = [False] * len(b)
        for s in range(len(b) - length + 1):
            if first[b[s:s + length]] < i:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs_frame(spark, texts), length, digit).collect()}
    assert sum(w[1] > 0 for w in want.values()) > 20
    assert got == want


def test_repeats_in_texts_longer_than_a_segment(spark, monkeypatch):
    data = np.frombuffer((b"abcdefghij" * 40 + bytes(range(65, 91)) * 9), dtype=np.uint8)
    monkeypatch.setattr(repeats, "SEGMENT", 128)
    ranges = list(repeats._segments(np.array([0, len(data)]), 50))
    starts = {s for _, _, low, high in ranges for s in range(low, high - 49)}
    assert starts == set(range(len(data) - 49)) and max(h - l for _, _, l, h in ranges) <= 128


def test_edited_benchmark_items_are_found_and_clean_text_is_not(spark):
    rng = random.Random(9)
    items = [prose(rng, rng.randint(15, 50)) for _ in range(12)] + [None, "", "too short"]
    clean = [prose(rng, 200) for _ in range(60)]
    leaks = [prose(rng, 40) + ". " + edited(rng, items[i % 12], 0.12) + "\n" + prose(rng, 30) for i in range(36)]
    texts = clean + leaks + [None, "", items[3].upper(), items[3] + " " + items[4]]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(items)], "item_id long, text string, doc_id int")
    found = decontamination.contaminated_passages(docs_frame(spark, texts), frame).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    n = len(clean)
    assert pairs == {(n + i, i % 12) for i in range(36)} | {(n + 38, 3), (n + 39, 3), (n + 39, 4)}
    assert all(r.score == 1.0 for r in found if r.doc_id >= n + 38)
    small = decontamination.contaminated_passages(docs_frame(spark, texts), frame, most_chars=400)
    assert {(r.doc_id, r.item_id) for r in small.collect()} == pairs


def test_single_copies_with_every_fifth_word_replaced_are_found(spark):
    rng = random.Random(12)
    items = [prose(rng, 39) for _ in range(8)]
    copies = [" ".join(f"new{k}" if k % 5 == 4 else w for k, w in enumerate(t.split())) for t in items]
    halves = [" ".join(t.split()[:22]) for t in items]
    frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for texts in (copies, halves):
        around = [prose(rng, 60) + " " + t + " " + prose(rng, 60) for t in texts]
        found = decontamination.contaminated_passages(docs_frame(spark, around), frame).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(8)}


@pytest.mark.parametrize("most_docs", [1000, 5])
def test_leaks_match_an_alignment_of_every_pair(spark, most_docs):
    rng = random.Random(14)
    phrase = prose(rng, 5)
    items = [prose(rng, 12) + " " + phrase + " " + prose(rng, rng.randint(3, 20)) for _ in range(6)]
    texts = [prose(rng, 30) + " " + phrase + " " + prose(rng, 30) for _ in range(20)]
    texts += [prose(rng, 20) + " " + edited(rng, items[i % 6], i / 60) + " " + phrase for i in range(24)] + [None, "", phrase]
    split = lambda t: [hash(w) for w in re.findall(r"\w+", (t or "").lower())]
    want = {(d, i): score for d, t in enumerate(texts) for i, item in enumerate(items) if t
            for score in [decontamination.align(np.array(split(item)), np.array(split(t)))[0] / len(split(item))] if score >= 0.5}
    frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated_passages(docs_frame(spark, texts), frame, most_docs=most_docs).collect()
    assert len(want) >= 20 and {(r.doc_id, r.item_id): r.score for r in found} == pytest.approx(want)


def test_a_common_phrase_starts_no_alignment():
    hits = [(0, 0, 4, False), (0, 0, 5, False), (0, 1, 4, True), (1, 0, 4, False), (1, 0, 20, False), (2, 1, 0, False)]
    row, item, at, rare = (np.array(x) for x in zip(*hits))
    got = decontamination.worth_aligning(row, item, at, rare, np.full(6, 10.0))
    assert got.tolist() == [False, False, True, True, True, False]


def test_an_item_without_its_first_words_is_found_in_a_table_of_one_row(spark):
    item = prose(random.Random(13), 30)
    frame = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = decontamination.contaminated_passages(docs_frame(spark, [" ".join(item.split()[6:])]), frame).collect()
    assert [(r.item_id, r.score) for r in found] == [(5, pytest.approx(0.8))]


def test_alignment_matches_the_textbook_recurrence():
    rng = random.Random(2)
    for _ in range(60):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        best, table = 0.0, defaultdict(float)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0.0, table[i - 1, j - 1] + (1 if x == y else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
                best = max(best, table[i, j])
        assert decontamination.align(np.array(a), np.array(b))[0] == pytest.approx(best)


@pytest.mark.parametrize("least_share", [1e-6, 0.002, 2.0])
def test_backoff_scores_match_direct_counts(spark, texts, least_share):
    found = [re.findall(r"[\w\x80-\U0010ffff]+", (t or "").lower()) for t in texts]
    single = Counter(w for ws in found for w in ws)
    pairs = Counter(p for ws in found for p in zip(ws, ws[1:]))
    holders = Counter(p for ws in found for p in set(zip(ws, ws[1:])))
    total = sum(single.values())
    got = {r.doc_id: r for r in lm_scores.stupid_backoff_scores(docs_frame(spark, texts), least_share).collect()}
    assert len(got) == len(texts)
    for i, ws in enumerate(found):
        score = 0.0
        for k, w in enumerate(ws):
            if k and holders[ws[k - 1], w] > 1:
                score += math.log10(pairs[ws[k - 1], w] / single[ws[k - 1]])
            else:
                score += math.log10(0.4 * single[w] / total)
        assert got[i].n_words == len(ws)
        assert got[i].n_seen == sum(holders[p] > 1 for p in zip(ws, ws[1:]))
        assert got[i].score == (pytest.approx(score / len(ws), abs=1e-5) if ws else None)


def test_backoff_scores_deal_out_bigrams_once(spark, texts):
    plan = lm_scores.stupid_backoff_scores(docs_frame(spark, texts))._jdf.queryExecution().executedPlan().toString()
    # one reading each for the words alone, the bigrams of common words and those with a rare word
    assert plan.count("MapInArrow") == 3


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": "ka to mi ra shi no".split(), "bb": "the ing er stru ond wh".split(), "cc": "été ais eux ou que ré".split()}
    rows = [(i, "".join(rng.choice(parts[lang]) + rng.choice(["", " "]) for _ in range(60)), lang)
            for i, lang in enumerate(rng.choices([*parts], k=300))]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "123 ?!", "cc"), (1003, "katomi", None), (1004, "x" * 300_000, None)]
    frame = spark.createDataFrame([(*r, "bb", 1) for r in rows + odd], "doc_id long, text string, lang string, source string, i int")
    got = {r.doc_id: r for r in language_id.identify_languages(frame).collect()}
    assert len(got) == 305 and 40 < sum(r.held_out for r in got.values()) < 110
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1000, 1001, 1002))
    assert got[1003].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())
    no_labels = language_id.identify_languages(frame.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in no_labels.collect()} == {"und"}


def test_token_counts_equal_whole_encodings(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(50, 900)) for _ in range(20)]
    texts += ["".join(rng.choice("aeéあሴ \n ▁xyXY01") for _ in range(2500)) for _ in range(30)]
    texts += [None, "", "</s><s>", "a" * 4000, " " * 3000, "漢字" * 900]
    got = token_counts.count_tokens(docs_frame(spark, texts), path, limit=500, chunk=400, overlap=20).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
        i: (len((t or "").encode()), n := len(whole.encode(t or "")), n > 500) for i, t in enumerate(texts)}


@pytest.mark.parametrize("run", [
    shingle_join.shingle_join, repeats.remove_repeats, lm_scores.stupid_backoff_scores, language_id.identify_languages,
    lambda d: decontamination.contaminated_passages(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables_give_empty_results(spark, run):
    frame = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert run(frame).count() == 0


def test_word_hashes_are_the_same_in_any_batch():
    texts = ["Some words, some more words", None, "", "some", "WORDS"]
    data = words.text_bytes(pa.array(texts, pa.string()))
    found = words.find_words(*data)
    assert [int(x) for x in np.bincount(found.row, minlength=5)] == [5, 0, 0, 1, 1]
    assert found.hashes[0] == found.hashes[2] == found.hashes[5] and found.hashes[1] == found.hashes[4] == found.hashes[6]
