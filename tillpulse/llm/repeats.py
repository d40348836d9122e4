"""Exact removal of text that repeats across documents, by a depth-limited radix sort of suffixes.

Suffixes need ordering only through their first ``length`` bytes: suffixes
that agree so far are exactly the repeated windows. The sort runs in
most-significant-digit passes over hashed digits, and a pass only keeps what
the one before left undecided:

1. The first digit of a window is the smallest hash among its ``digit``-byte
   runs. Neighbouring windows mostly share it, so a stretch of windows is one
   row: digit, hash of the whole stretch, document, position. Stretches that
   are equal as a whole are decided here.
2. Stretches that share the digit but differ elsewhere, as at the edges of a
   copied passage, are opened into single windows, which are compared by the
   hash of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.llm.words import SEGMENT, RunHashes, mix, row_blocks, text_bytes
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table

#: Bits of a stretch's packed fields: position in the text, number of windows.
_AT, _WIDTH = 32, 6


def _segments(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges of up to ``SEGMENT`` bytes with their rows; a longer row comes in overlapping ranges."""
    for first, last in row_blocks(offsets, SEGMENT):
        low, high = int(offsets[first]), int(offsets[last])
        step = SEGMENT - length + 1
        for at in range(low, max(high - length + 1, low + 1), step):
            yield first, last, at, min(at + SEGMENT, high)


def _stretches(data: np.ndarray, ends: np.ndarray, length: int, digit: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, digit and content hash of each stretch; windows stay inside rows."""
    runs = RunHashes(data)
    least = mix(runs.all_of_length(digit))
    span, have = length - digit + 1, 1
    while have * 2 <= span:
        least, have = np.minimum(least[:-have], least[have:]), have * 2
    if have < span:
        least = np.minimum(least[:have - span], least[span - have:])
    row = np.searchsorted(ends, np.arange(len(least)), side="right")
    inside = np.arange(len(least)) + length <= ends[np.minimum(row, len(ends) - 1)]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    width = np.diff(np.append(start, len(least)))
    start, width = start[inside[start]], width[inside[start]]
    most = (1 << _WIDTH) - 1
    if len(width) and width.max() > most:  # periodic text
        parts = -(-width // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, width = np.repeat(start, parts) + nth * most, np.minimum(np.repeat(width, parts) - nth * most, most)
    return start, width, least[start], mix(runs.of(start, start + width - 1 + length))


def _first_digit(length: int, digit: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1), lower=False)
            for first, last, low, high in _segments(offsets, length):
                if high - low < length:
                    continue
                ends = np.minimum(offsets[first + 1:last + 1], high) - low
                start, width, key, content = _stretches(data[low:high], ends, length, digit)
                row = first + np.searchsorted(ends, start, side="right")
                at = (low + start - offsets[row]).astype(np.uint64)
                # 44 bits of the digit and 46 of the content hash fill what position and width leave of two longs.
                a = (key >> np.uint64(20) << np.uint64(20)) | (content & np.uint64(0xFFFFF))
                b = ((content >> np.uint64(38)) << np.uint64(_AT + _WIDTH)) | (width.astype(np.uint64) << np.uint64(_AT)) | at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), batch.column(0).take(pa.array(row))],
                    names=["a", "b", "id"])

    return emit


def _open_windows(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1), lower=False)
            lists = batch.column(2).combine_chunks() if isinstance(batch.column(2), pa.ChunkedArray) else batch.column(2)
            counts = np.diff(lists.offsets.to_numpy())
            marks = lists.flatten().to_numpy().view(np.uint64)
            row = np.repeat(np.arange(len(counts)), counts)
            begin = (marks & np.uint64((1 << _AT) - 1)).astype(np.int64)
            width = ((marks >> np.uint64(_AT)) & np.uint64((1 << _WIDTH) - 1)).astype(np.int64)
            at = np.repeat(begin, width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            row = np.repeat(row, width)
            absolute = offsets[row] + at
            order = np.argsort(absolute, kind="stable")
            absolute, at, row = absolute[order], at[order], row[order]
            first = 0
            while first < len(absolute):
                low = int(absolute[first])
                last = int(np.searchsorted(absolute, low + SEGMENT - length, side="right"))
                starts = absolute[first:last] - low
                value = mix(RunHashes(data[low:low + SEGMENT]).of(starts, starts + length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), batch.column(0).take(pa.array(row[first:last])),
                     pa.array(at[first:last])], names=["bytes", "id", "at"])
                first = last

    return emit


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1), lower=False)
        removed, spans, digest = [], [], []
        for i, runs in enumerate(batch.column(2)):
            text = data[offsets[i]:offsets[i + 1]]
            runs = runs.values
            if runs is None or not len(runs):
                removed.append(0)
                spans.append(0)
                digest.append(hashlib.sha256(text).hexdigest())
                continue
            begin, end = (runs.field(k).to_numpy() for k in (0, 1))
            depth = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, end, -1)
            gone = np.cumsum(depth)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            digest.append(hashlib.sha256(text[~gone].tobytes()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(digest, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and drop the shuffle files behind it, which are as large as the corpus."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return cut_lineage(df.select("*"))
    finally:
        conf.set(key, before)


def repeated_windows(docs: DataFrame, length: int, digit: int) -> DataFrame:
    """``(id, begin, end)``: byte ranges of ``docs (id, text)`` made of windows of ``length``
    bytes that also start in a document with a smaller id."""
    stretches = docs.mapInArrow(_first_digit(length, digit), "a long, b long, id long") \
        .repartition(F.shiftright("a", 20))
    rows = stretches.select("a", "b", "id", F.shiftright("a", 20).alias("digit"), F.shiftright("b", _AT).alias("rest"))
    alike, group = Window.partitionBy("digit", "a", "rest"), Window.partitionBy("digit")
    ranked = rows.select(
        "id", "b", F.min("id").over(alike).alias("first"), F.min("id").over(group).alias("group_first"),
        F.max("id").over(group).alias("group_last"),
        (F.min(F.struct("a", "rest")).over(group) != F.max(F.struct("a", "rest")).over(group)).alias("mixed"))
    ranked = _settle(ranked.where("group_first < group_last and (id > first or mixed)")
                         .select("id", "b", (F.col("id") > F.col("first")).alias("whole")))
    at = F.col("b").bitwiseAND((1 << _AT) - 1)
    width = F.shiftright("b", _AT).bitwiseAND((1 << _WIDTH) - 1)
    whole = ranked.where("whole").select("id", at.alias("begin"), (at + width + (length - 1)).alias("end"))
    open_ = ranked.where("not whole").groupBy("id").agg(F.collect_list("b").alias("marks"))
    windows = docs.join(open_, "id").select("id", "text", "marks") \
        .mapInArrow(_open_windows(length), "bytes long, id long, at long")
    windows = windows.withColumn("first", F.min("id").over(Window.partitionBy("bytes"))).where("id > first")
    return whole.unionByName(windows.select("id", F.col("at").alias("begin"), (F.col("at") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 50, digit: int = 20) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    ``docs`` has a unique ``doc_id`` (rows without one are left out) and a ``text`` (null counts as
    empty); other columns are ignored. Texts are UTF-8 bytes; windows never
    cross documents, repeats inside one document stay, and all strings are
    judged on the input. Returns one row per document: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` (hex
    digest of the remaining bytes).
    """
    docs = id_and_text(docs)
    runs = repeated_windows(docs, length, digit).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    return docs.join(runs, "id", "left").select("id", "text", "runs").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document once text repeated from earlier documents is removed."""
    return remove_repeats(load_table(spark, tables, "documents"))
