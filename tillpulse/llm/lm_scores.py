"""Language-model scores of documents by stupid backoff, computed with joins.

A word bigram scores ``count(v w) / count(v)`` if other documents hold it too,
else 0.4 times the word's own share of the corpus. The counts cover all
documents and all words. Common words carry a small number in place of their
hash and have their count at hand in every task; the counts of all other words
stay in a table partitioned by word. The documents' bigrams are sorted and
counted by bigram, and the logarithms are summed per document. A bigram of two
common words is one number, which is small to store and quick to sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.llm.words import word_blocks
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table

BACKOFF = 0.4
#: Set in all word hashes, which makes them negative numbers, unlike the places of common words.
_SIGN = np.uint64(1 << 63)
#: Bits for the place of a common word; two places and the rows of a block fit one number.
_PLACE_BITS = 20
#: Stands before the first word of a text; no common word has this place.
_START = 1 << _PLACE_BITS


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of every word hash in all of ``docs (id, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_blocks(batch.column(1), 16 << 20):
                word, n = np.unique(words.hashes | _SIGN, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("id", "text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of ``columns``: the order that sorts them, where each starts in it, and its count."""
    order = np.lexsort(columns[::-1])
    fresh = np.ones(len(order), dtype=bool)
    if len(order):
        fresh[1:] = np.logical_or.reduce([np.diff(column[order]) != 0 for column in columns])
    fresh = np.flatnonzero(fresh)
    return order, fresh, np.diff(np.append(fresh, len(order))).astype(np.int32)


def _number_runs(row: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of an ascending ``row`` and a ``number`` made of two places, and the count of each."""
    fresh = np.diff(row, prepend=-1) != 0
    rows = row[fresh]
    both = np.sort((np.cumsum(fresh) - 1 << 2 * _PLACE_BITS) | number)
    fresh = np.flatnonzero(np.diff(both, prepend=-1))
    n = np.diff(np.append(fresh, len(both))).astype(np.int32)
    return rows[both[fresh] >> 2 * _PLACE_BITS], both[fresh] & (1 << 2 * _PLACE_BITS) - 1, n


def _counted(grams: DataFrame, *key: str) -> DataFrame:
    """``grams (*key, id, n)`` with the count of each bigram in all documents and the number of its holders."""
    same = Window.partitionBy(*key)
    return grams.withColumns({"all": F.sum("n").over(same), "holders": F.count("id").over(same)})


def stupid_backoff_scores(docs: DataFrame, least_share: float = 1e-6) -> DataFrame:
    """Mean log10 score per word of every document.

    ``docs`` has a unique ``doc_id`` (rows without one are left out) and a ``text``; other columns
    are ignored. A bigram counts as seen if another document holds it. Returns
    ``doc_id``, ``n_words``, ``n_seen`` (words scored by their bigram) and
    ``score``, which is null for null texts and texts without words. Copies
    support each other's bigrams.

    Words that make up ``least_share`` or more of all words, and at least one
    in a million, are looked up inside the tasks and the others by joins. This
    changes the speed, not the scores.
    """
    docs = id_and_text(docs)
    counts = cut_lineage(word_counts(docs))
    total = max(counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], 1)
    is_common = F.col("n") >= F.lit(max(least_share, 1e-6) * total)
    common = counts.where(is_common).toPandas()
    known = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, size = known[order], np.log10(common["n"].to_numpy(np.float64)[order])
    rare = counts.where(~is_common).select("word", F.log10("n").alias("size"))
    unit = float(np.log10(BACKOFF / total))  # a word alone scores this plus the logarithm of its count

    def coded(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Rows and words of a batch; a word is its place among the common ones, or else its hash."""
        for first, last, words in word_blocks(batch.column(1), 2 << 20):
            hashes = words.hashes | _SIGN
            code = hashes.view(np.int64)
            if len(known):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                code = np.where(known[place] == hashes, place, code)
            yield first, last, words.row, code

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, row, code in coded(batch):
                near = code >= 0
                n = np.bincount(row, minlength=last - first)
                sizes = np.bincount(row[near], weights=size[code[near]], minlength=last - first)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(n), pa.array(sizes + n * unit),
                ], names=["id", "n_words", "alone"])

    def grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Row, word before and word of every word of a batch."""
        for first, _, row, code in coded(batch):
            before = np.roll(code, 1)
            before[np.diff(row, prepend=-1) != 0] = _START
            yield first, row, before, code

    def common_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, row, v, w in grams(batch):
                at = np.flatnonzero((v >= 0) & (v != _START) & (w >= 0))
                row, gram, n = _number_runs(row[at], v[at] << _PLACE_BITS | w[at])
                yield pa.RecordBatch.from_arrays([
                    pa.array(gram), batch.column(0).take(pa.array(first + row)), pa.array(n),
                ], names=["gram", "id", "n"])

    def rare_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, row, v, w in grams(batch):
                at = np.flatnonzero((v < 0) | (w < 0))
                row, v, w = row[at], v[at], w[at]
                order, fresh, n = _runs(row, v, w)
                at = order[fresh]
                yield pa.RecordBatch.from_arrays([
                    pa.array(v[at]), pa.array(w[at]), batch.column(0).take(pa.array(first + row[at])), pa.array(n),
                ], names=["v", "w", "id", "n"])

    texts = docs.select("id", "text")
    base = texts.mapInArrow(alone, "id long, n_words long, alone double")
    sizes = docs.sparkSession.createDataFrame(pa.table({"place": np.arange(len(known)), "size": size}))
    before = F.broadcast(sizes.select(F.col("place").alias("v"), F.col("size").alias("v_size")))
    after = F.broadcast(sizes.select(F.col("place").alias("w"), F.col("size").alias("w_size")))
    # A seen bigram scores all / v_n in place of the second word's score alone.
    gain = F.log10("all") - unit - F.coalesce("v_size", F.lit(0.0)) - F.coalesce("w_size", F.lit(0.0))

    common_seen = _counted(texts.mapInArrow(common_grams, "gram long, id long, n int"), "gram") \
        .where("holders > 1") \
        .withColumns({"v": F.shiftright("gram", _PLACE_BITS), "w": F.col("gram") % (1 << _PLACE_BITS)}) \
        .join(before, "v").join(after, "w") \
        .select("id", (gain * F.col("n")).alias("gain"), F.col("n").alias("n_seen"))

    # The count of a rare word matters once at most: of the first word if the bigram is seen, else of the second.
    is_seen = (F.col("holders") > 1) & (F.col("v") != _START)
    rare_scored = _counted(texts.mapInArrow(rare_grams, "v long, w long, id long, n int"), "v", "w") \
        .join(before, "v", "left").join(after, "w", "left") \
        .select("id", F.when(is_seen & (F.col("v") < 0), F.col("v")).otherwise(F.col("w")).alias("word"),
                F.when(~is_seen, F.col("n")).when(F.col("v") < 0, -F.col("n")).otherwise(0).alias("times"),
                F.when(is_seen, gain * F.col("n")).otherwise(0.0).alias("gain"),
                F.when(is_seen, F.col("n")).otherwise(0).alias("n_seen")) \
        .where("word < 0").join(rare, "word") \
        .select("id", (F.col("gain") + F.col("size") * F.col("times")).alias("gain"), "n_seen")

    gains = common_seen.unionAll(rare_scored).groupBy("id").agg(
        F.sum("gain").alias("gain"), F.sum("n_seen").alias("n_seen"))
    return base.join(gains, "id", "left").select(
        F.col("id").alias("doc_id"), "n_words",
        F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
        F.when(F.col("n_words") > 0, (F.col("alone") + F.coalesce("gain", F.lit(0.0))) / F.col("n_words"))
        .alias("score"))


def document_lm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's mean log score per word under bigram counts of all documents."""
    return stupid_backoff_scores(load_table(spark, tables, "documents"))
