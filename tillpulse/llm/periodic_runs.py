"""Runs of words that repeat with a fixed period, found by block convolution.

A run with period q holds each of its words again q words later. Text is cut
into blocks on a grid of 2, 4, 8, ... words, each size serving the periods from
about twice to four times its length, so that every run contains a whole
block. A block equals the words at some distance if the sum of their squared
differences is zero. That sum is a convolution: integer transforms modulo
2^16 + 1 give it for all distances at once, without rounding. A true match
always gives zero; each zero is then extended to both sides, and only what is
long enough to be a run stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.llm.words import row_blocks, text_bytes

#: Prime 2^16 + 1; transforms modulo it have up to 2^16 places.
_PRIME = 65537
_LONGEST_BLOCK = 1 << 14
#: Primes and bases of the two hashes that compare stretches of words.
_HASHES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 69_069_069))


def _fold(x: np.ndarray) -> np.ndarray:
    """Smaller numbers with the same remainders, as 2^16 is -1 here."""
    return (x & 0xFFFF) - (x >> 16)


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity, as a column."""
    root = pow(3, (_PRIME - 1) // size * (-1 if inverse else 1), _PRIME)
    powers = [1]
    for _ in range(size // 2 - 1):
        powers.append(powers[-1] * root % _PRIME)
    return np.array(powers, dtype=np.int64)[:, None]


def _transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Transform each column of ``x``; the result's rows are in bit-reversed order."""
    size, columns = x.shape
    part = size
    while part > 1:
        pairs = x.reshape(-1, 2, part // 2, columns)
        low, high = pairs[:, 0], pairs[:, 1]
        rest = _fold((low - high) * _roots(part, inverse))
        low += high
        high[:] = rest
        part //= 2
    return _fold(x)


def _transform_back(x: np.ndarray) -> np.ndarray:
    """Undo ``_transform``, but for a factor of the number of rows."""
    size, columns = x.shape
    part = 2
    while part <= size:
        pairs = x.reshape(-1, 2, part // 2, columns)
        low, high = pairs[:, 0], pairs[:, 1]
        turned = _fold(high * _roots(part, True))
        high[:] = low - turned
        low += turned
        part *= 2
    return x


def _matches(values: np.ndarray, starts: np.ndarray, block: int, low: int, count: int) -> np.ndarray:
    """Whether the block at each start equals the words ``low + row`` further on; one column per start."""
    size = 1 << (block + count - 2).bit_length()
    fixed = np.zeros((size, len(starts)), dtype=np.int64)
    fixed[:block] = values[starts + np.arange(block)[:, None]]
    window = values[np.minimum(starts + low + np.arange(size)[:, None], len(values) - 1)]
    squares = np.zeros((size + 1, len(starts)), dtype=np.int64)
    np.cumsum(window * window, axis=0, out=squares[1:])
    both = (fixed * fixed).sum(axis=0) + squares[block:block + count] - squares[:count]
    product = _transform_back(_fold(_transform(fixed, inverse=True) * _transform(window)))[:count]
    return (both - 2 * pow(size, -1, _PRIME) * _fold(product)) % _PRIME == 0


def _scales(least: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """``(block, first, last)``: the periods up to ``longest`` with the block length that no run with them lacks."""
    block = 1 << (((least + 1) // 2 + 1) // 2).bit_length() - 1
    first = 1
    while first <= longest:
        yield block, first, min(4 * block - 2, longest)
        first, block = 4 * block - 1, 2 * block


class _Stretches:
    """Compares stretches of a word sequence by hashes of all its prefixes."""

    def __init__(self, words: np.ndarray):
        self._tables = []
        for prime, base in _HASHES:
            powers = np.ones(len(words) + 1, dtype=np.int64)
            have = 1
            while have < len(powers):
                more = powers[:len(powers) - have][:have]
                powers[have:have + len(more)] = more * pow(base, have, prime) % prime
                have *= 2
            prefix = np.zeros(len(words) + 1, dtype=np.int64)
            np.cumsum((words + 1) % prime * powers[:-1] % prime, out=prefix[1:])
            self._tables.append((prime, powers, prefix % prime))

    def equal(self, at: np.ndarray, distance: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        same = np.ones(len(at), dtype=bool)
        for prime, powers, prefix in self._tables:
            here = (prefix[at + length] - prefix[at]) % prime * powers[distance] % prime
            there = (prefix[at + distance + length] - prefix[at + distance]) % prime
            same &= here == there
        return same

    def extend(self, at: np.ndarray, distance: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest stretch around ``at`` that is repeated ``distance`` later, both inside ``low`` to ``high``."""
        begin, end = at.copy(), at.copy()
        step = 1 << int((high - low).max()).bit_length()
        while step:
            fits = np.flatnonzero(end + distance + step <= high)
            fits = fits[self.equal(end[fits], distance[fits], step)]
            end[fits] += step
            fits = np.flatnonzero(begin - step >= low)
            fits = fits[self.equal(begin[fits] - step, distance[fits], step)]
            begin[fits] -= step
            step //= 2
        return begin, end


def find_runs(words: np.ndarray, offsets: np.ndarray, least: int = 12) -> tuple[np.ndarray, ...]:
    """All runs inside the rows of a word sequence: row, start in the row, length, period.

    ``words`` holds small numbers, equal for equal words; row i spans
    ``offsets[i]`` to ``offsets[i + 1]``. A run has its smallest period, at
    least ``least`` words and two periods, and cannot be widened.
    """
    sizes = np.diff(offsets)
    found = [np.zeros((3, 0), dtype=np.int64)]
    stretches = None
    # Any fixed spread of the word numbers over the remainders will do.
    values = (words * 40_503 + 1) * (words + 7) % _PRIME
    for block, first, last in _scales(least, int(sizes.max(initial=0)) // 2):
        rows = np.flatnonzero(sizes >= max(2 * first, least))
        length = min(block, _LONGEST_BLOCK)
        blocks = np.maximum((sizes[rows] - first - length) // block + 1, 0)
        nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        row = np.repeat(rows, blocks)
        starts = offsets[row] + nth * block
        for low in range(first, last + 1, 2 * length + 4):
            count = min(2 * length + 4, last + 1 - low)
            most = max((1 << 17) // (4 * length), 1)
            for at in range(0, len(starts), most):
                same = _matches(values, starts[at:at + most], length, low, count)
                # Neighbouring blocks that match at one distance belong to one stretch.
                new = same.copy()
                new[:, 1:] &= ~(same[:, :-1] & (row[at + 1:at + most] == row[at:at + most - 1][:same.shape[1] - 1]))
                distance, which = np.nonzero(new)
                distance, which = distance + low, which + at
                inside = starts[which] + distance + length <= offsets[row[which] + 1]
                distance, which = distance[inside], which[inside]
                if len(which):
                    stretches = stretches or _Stretches(words)
                    begin, end = stretches.extend(starts[which], distance, offsets[row[which]], offsets[row[which] + 1])
                    long = end - begin >= np.maximum(distance, least - distance)
                    found.append(np.stack([begin, end + distance, distance])[:, long])
    begin, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    smallest = np.ones(len(begin), dtype=bool)
    smallest[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, begin))
    begin, end, period = begin[order], end[order], period[order]
    row = np.searchsorted(offsets, begin, side="right") - 1
    return row, begin - offsets[row], end - begin, period


def _collapse(least: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(1), lower=False)
            for first, last in row_blocks(ends, 2 << 20):
                rows = [data[ends[i]:ends[i + 1]].tobytes().split() for i in range(first, last)]
                offsets = np.cumsum([0, *map(len, rows)])
                words = [word for row in rows for word in row]
                number = {word: i for i, word in enumerate(dict.fromkeys(words))}
                codes = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
                row, start, length, period = find_runs(codes, offsets, least)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, offsets[row] + start + period, 1)
                np.add.at(change, offsets[row] + start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                for i in np.unique(row):
                    rows[i] = compress(rows[i], kept[offsets[i]:offsets[i + 1]])
                runs = pa.StructArray.from_arrays(
                    [pa.array(start), pa.array(length), pa.array(period)], names=["start", "length", "period"])
                bounds = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(bounds), runs),
                     pa.array([b" ".join(row).decode() for row in rows], pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    return emit


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the periodic runs of every whole text and drop all but their first period.

    ``docs`` has ``doc_id`` (rows without one are left out) and ``text``; other
    columns are ignored and repeated rows are treated alike. Words are divided
    by ASCII white space. Returns ``doc_id``, ``runs`` (an array of ``start``,
    ``length`` and ``period`` in words, by start and period) and ``collapsed``,
    the words that no run holds after its first period, joined by one space.
    Null and empty texts have no runs and an empty ``collapsed``.
    """
    return id_and_text(docs).mapInArrow(
        _collapse(least), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one (``exponent_milli``: thousandths of its
    length in periods; null without runs) and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    # Smallest first: the longest run, then the earliest, then that with the smaller period.
    top = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
        (-F.col("top.less")).alias("length"), F.col("top.period").alias("period"),
        F.floor(-1000 * F.col("top.less") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
