"""Draws documents whose words are distributed like those of a target collection.

Words are hashed into a fixed number of buckets. How much more often the
target uses a bucket than the documents do is one array of numbers, small
enough for every task, and a document's weight is the sum of it over its
words. Random noise on the weights turns taking the highest scores into
sampling by weight without replacement.

The lowest score still taken is found without a global sort: each partition
names the median of its remaining scores, the median of these weighted by the
partitions' sizes splits what remains, and at least a quarter of it is
discarded, round after round. Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.operators.ranking import positions
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table

#: Lower-cases ASCII letters and blanks all other ASCII characters but digits.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: str, longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of one to ``longest`` words in ``text``, repeats included."""
    words = text.encode().translate(_WORD_BYTES).split()
    hashes = list(map(crc32, words))
    found = [np.array(hashes, dtype=np.int64)]
    for n in range(1, longest):
        hashes = list(map(crc32, words[n:], map(crc32, repeat(b" "), hashes)))
        found.append(np.array(hashes, dtype=np.int64))
    return np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all of ``texts (text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.where("text is not null").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    s_all, t_all, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends only on the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def _sides(pivot: tuple[int, int] | None):
    """Per partition, the rows before, at and after the pivot: side, number, and their median key."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [np.zeros((2, 0), dtype=np.int64)]
        keys += [np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]) for batch in batches]
        first, second = np.concatenate(keys, axis=1)
        side = np.zeros(len(first), dtype=np.int64)
        if pivot:
            side = np.where(first == pivot[0], np.sign(second - pivot[1]), np.sign(first - pivot[0]))
        order = np.lexsort((second, first, side))
        value, start, n = np.unique(side[order], return_index=True, return_counts=True)
        middle = order[start + (n - 1) // 2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(value), pa.array(n), pa.array(first[middle]), pa.array(second[middle])],
            names=["side", "n", "first", "second"])

    return emit


def kth_key(keys: DataFrame, k: int, few: int = 1000) -> tuple[int, int]:
    """The ``k``-th smallest pair of ``keys`` (two long columns without nulls), counted from 1.

    The driver sees one row per partition and round. Once at most ``few`` keys
    remain they are sorted.
    """
    first, second = (F.col(c) for c in keys.columns)
    stored, pivot, side = 0, None, 0
    while True:
        parts = keys.mapInArrow(_sides(pivot), "side long, n long, first long, second long").toPandas()
        if pivot:
            before, same = (int(parts.n[parts.side == s].sum()) for s in (-1, 0))
            if before < k <= before + same:
                return pivot
            side = -1 if k <= before else 1
            k -= 0 if k <= before else before + same
            later = (first > pivot[0]) | (first == pivot[0]) & (second > pivot[1])
            earlier = (first < pivot[0]) | (first == pivot[0]) & (second < pivot[1])
            keys = keys.where(earlier if side < 0 else later)
        parts = parts[parts.side == side].sort_values(["first", "second"])
        remaining = int(parts.n.sum())
        stored = stored or remaining
        if remaining <= few:
            return tuple(keys.orderBy(first, second).offset(k - 1).first())
        if remaining * 8 <= stored:
            keys, stored = cut_lineage(keys), remaining
        middle = parts[parts.n.cumsum() * 2 >= remaining].iloc[0]
        pivot = int(middle["first"]), int(middle["second"])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that their words resemble those of ``target``.

    ``docs`` has a unique ``doc_id`` (rows without one are left out) and
    ``text``, ``target`` a ``text``; other columns are ignored. Features are
    all runs of one to ``longest`` words. Only documents of ``least_words`` or
    more words can be drawn. Returns every document's ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the highest score
    drawn, null if not drawn; equal scores rank by ``doc_id``. Null texts and
    texts without words have no features and weight 0. Of rows that repeat a
    ``doc_id`` each counts as a document.
    """
    docs = id_and_text(docs)
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs.select("text"), longest, buckets),
                     bucket_counts(target.select(F.col("text").cast("string")), longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, weight = np.zeros((2, batch.num_rows), dtype=np.int64)
            for i, text in enumerate(batch.column(1)):
                found = feature_buckets(text.as_py() or "", longest, buckets)
                n[i], weight[i] = len(found), gains.value[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(weight)],
                                             names=["id", "n_features", "weight"])

    # A text of n words has n + (n - 1) + ... features.
    enough = sum(max(least_words - i, 0) for i in range(longest))
    scored = docs.mapInArrow(weigh, "id long, n_features long, weight long").select(
        F.col("id").alias("doc_id"), "n_features", "weight", (F.col("weight") + _noise(seed)).alias("score"),
        (F.col("n_features") >= enough).alias("fit"))
    scored = cut_lineage(scored)
    wanted = scored.where("fit").count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, unranked)
    last, last_id = kth_key(scored.where("fit").select((-F.col("score")).alias("first"), "doc_id"), wanted)
    won = F.col("fit") & ((F.col("score") > -last) | (F.col("score") == -last) & (F.col("doc_id") <= last_id))
    winners = positions(scored.where(won), [], [F.desc("score"), F.asc("doc_id")])
    return winners.select(*columns, F.when(F.col("_pos") <= wanted, F.col("_pos")).alias("rank")) \
        .unionByName(scored.where(~won).select(*columns, unranked))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resample(load_table(spark, tables, "documents"), load_table(spark, tables, "benchmark"))
