"""Benchmark decontamination: find documents that hold whole, edited or paraphrased test items.

The word n-grams of the test items are the seeds. One rare n-gram is enough to
look closer; n-grams that many documents hold, such as common phrases, count
only if those found stretch over a good part of the item. Around each hit the
passage is aligned with the item by Smith-Waterman over words, which tolerates
replaced, added and missing words. Passages that share too few words with the
item are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.llm.words import find_words, text_bytes, word_blocks
from tillpulse.sources.tables import load_table

MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences and the passage position where it ends.

    A common word scores 1, a replaced, added or missing word -0.5. Runs of
    gaps along the passage are resolved by a running maximum, so each item
    word costs a few vector operations.
    """
    slope = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        step = np.maximum(row + GAP, 0.0)
        np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=step[1:])
        row = np.maximum.accumulate(step + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


class Seeds:
    """Seed n-grams of the test items with the places where items hold them."""

    def __init__(self, grams: np.ndarray, item: np.ndarray, at: np.ndarray):
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.at = grams[order], item[order], at[order]
        self.rare = np.ones(len(grams), dtype=bool)
        self.known = np.unique(self.grams)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.known & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions in ``grams`` that hold a seed."""
        near = np.flatnonzero(self.maybe[(grams & np.uint64(0xFFFFF)).astype(np.int64)])
        if not len(near) or not len(self.known):
            return near[:0]
        place = np.minimum(np.searchsorted(self.known, grams[near]), len(self.known) - 1)
        return near[self.known[place] == grams[near]]


def common_grams(docs: DataFrame, seeds: Seeds, n: int, most: int) -> np.ndarray:
    """Seeds that stand in more than ``most`` documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.known), dtype=np.int64)
        for batch in batches:
            for _, _, found in word_blocks(batch.column(0)):
                grams, at = found.grams(n)
                hit = seeds.hits(grams)
                gram = np.searchsorted(seeds.known, grams[hit])
                held = np.unique(found.row[at[hit]] * len(total) + gram)
                total += np.bincount(held % max(len(total), 1), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["gram", "docs"])

    common = docs.select("text").mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs")) \
        .where(F.col("docs") > most).select("gram").toArrow().column(0).to_numpy()
    return seeds.known[common]


def worth_aligning(row: np.ndarray, item: np.ndarray, at: np.ndarray, rare: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Which hits to look at closer, for hits sorted by document and item.

    All hits of a document and item count if one of them is ``rare``, or if the
    places ``at`` which the item holds them lie ``need`` words or more apart.
    """
    first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(item) != 0)))
    apart = np.maximum.reduceat(at, first) - np.minimum.reduceat(at, first)
    good = np.logical_or.reduceat(rare, first) | (apart >= need[first])
    return np.repeat(good, np.diff(np.append(first, len(row))))


def _scan(docs: DataFrame, items: list[tuple[int, str]], n: int, least: float, most_docs: int) -> DataFrame:
    """Alignments of ``items`` with the documents that score ``least`` or more."""
    words = find_words(*text_bytes(pa.array([text for _, text in items], pa.string())))
    cut = np.searchsorted(words.row, np.arange(len(items) + 1))
    sequences = [words.hashes[a:b] for a, b in zip(cut[:-1], cut[1:])]
    ids = np.array([i for i, _ in items], dtype=np.int64)
    grams, at = words.grams(n)
    seeds = Seeds(grams, words.row[at], at - cut[words.row[at]])
    seeds.rare = ~np.isin(seeds.grams, common_grams(docs, seeds, n, most_docs))
    need = least * np.diff(cut) - n

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, float, int]] = []
            for first, _, found in word_blocks(batch.column(1)):
                grams, at = found.grams(n)
                hit = seeds.hits(grams)
                if not len(hit):
                    continue
                row_start = np.searchsorted(found.row, np.arange(int(found.row[-1]) + 2))
                low = np.searchsorted(seeds.grams, grams[hit])
                high = np.searchsorted(seeds.grams, grams[hit], side="right")
                source = np.repeat(np.arange(len(hit)), high - low)
                seed = np.arange(len(source)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) \
                    + np.repeat(low, high - low)
                word = at[hit[source]]
                row, item, begin = found.row[word], seeds.item[seed], word - seeds.at[seed]
                best: dict[tuple[int, int], tuple[float, int]] = {}
                reach: dict[tuple[int, int], int] = {}
                order = np.lexsort((begin, item, row))
                place = seed[order]
                for k in order[worth_aligning(row[order], item[order], seeds.at[place], seeds.rare[place], need[item[order]])]:
                    key, sequence = (int(row[k]), int(item[k])), sequences[item[k]]
                    slack = len(sequence) // 2 + n
                    if key in reach and begin[k] <= reach[key]:
                        continue  # this stretch is inside a passage that has been aligned
                    a = max(int(begin[k]) - slack, int(row_start[key[0]]))
                    b = min(int(begin[k]) + len(sequence) + 2 * slack, int(row_start[key[0] + 1]))
                    reach[key] = int(begin[k]) + slack
                    if np.isin(sequence, found.hashes[a:b]).sum() < least * len(sequence):
                        continue  # the score is never above the number of shared words
                    score, end = align(sequence, found.hashes[a:b])
                    score /= len(sequence)
                    if score > best.get(key, (0.0, 0))[0]:
                        best[key] = score, a + end - int(row_start[key[0]])
                out += [(first + r, i, score, end) for (r, i), (score, end) in best.items() if score >= least]
            if out:
                row, item, score, end = (np.array(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(ids[item]), pa.array(score), pa.array(end)],
                    names=["doc_id", "item_id", "score", "end_word"])

    return docs.select("id", "text").mapInArrow(scan, "doc_id long, item_id long, score double, end_word long")


def contaminated_passages(docs: DataFrame, items: DataFrame, n: int = 3, least: float = 0.5,
                          most_docs: int = 1000, most_chars: int = 20_000_000) -> DataFrame:
    """Documents that hold test items, with an alignment score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document and item
    found in it: ``doc_id``, ``item_id``, ``score`` (alignment score over item
    length; 1 is a whole copy) of ``least`` or more and ``end_word`` (words of
    the document up to the passage's end). Items of fewer than ``n`` words, null
    and empty texts match nothing; of repeated items each is reported.

    An n-gram in more than ``most_docs`` documents is common. A passage is missed
    if every n-gram it shares with the item is common and they all lie within
    less than ``least`` of the item.

    The items are handed to all tasks in portions of up to ``most_chars``
    characters (or one item), so any number of items works in bounded memory;
    the documents are read twice per portion, first to count the n-grams.
    """
    docs = id_and_text(docs)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .where("item_id is not null and text is not null")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    portions = total // most_chars + 1
    found = None
    for portion in range(portions):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion)
        rows = [(r.item_id, r.text) for r in part.orderBy("item_id", "text").collect()]
        if rows or found is None:
            here = _scan(docs, rows, n, least, most_docs)
            found = here if found is None else found.unionByName(here)
    return found


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its alignment score."""
    return contaminated_passages(load_table(spark, tables, "documents"), load_table(spark, tables, "benchmark"))
