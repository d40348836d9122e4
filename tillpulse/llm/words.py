"""Words and word n-grams of whole texts as 64-bit hashes, computed batch-wise in numpy.

A word is a maximal run of letters, digits, underscores and characters outside
ASCII, in lower case. Equal words have equal hashes in every process, so the
hashes can be grouped, joined and stored in place of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; keeps the numpy scratch arrays near 50 MB for any text length.
SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_is_word = np.zeros(256, dtype=bool)
_is_word[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = True
_byte_value = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(SEGMENT + 1, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers[0], _powers[1]


class RunHashes:
    """Hashes of any byte runs of ``data`` (at most ``SEGMENT`` bytes) from one pass over it."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables()
        self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_value[data] * power[:len(data)], out=self._total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hashes of the runs from ``start`` to before ``end``."""
        return (self._total[end] - self._total[start]) * self._inverse[start]

    def all_of_length(self, k: int) -> np.ndarray:
        """Unmixed hashes of every run of ``k`` bytes."""
        count = len(self._total) - k
        return (self._total[k:] - self._total[:count]) * self._inverse[:count]


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "")
    if lower:
        column = pc.utf8_lower(column)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold up to ``most`` bytes together; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of some rows in reading order: hash, row and byte range within the rows' joined bytes."""

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside a row, and the index of each run's first word."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        value = np.zeros(count, dtype=np.uint64)
        for i in range(n):
            value = value * np.uint64(_BASE) + self.hashes[i:i + count]
        inside = np.flatnonzero(self.row[:count] == self.row[n - 1:])
        return mix(value[inside]), inside


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the rows whose joined bytes are ``data``."""
    word = _is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = word
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = word
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    hashes = np.empty(len(start), dtype=np.uint64)
    power, _ = _power_tables()
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(end, start[first] + SEGMENT, side="right")), first + 1)
        low, high = int(start[first]), int(end[last - 1])
        if high - low > SEGMENT:  # one giant word: hash it piece by piece
            value = 0
            for at in range(low, high, SEGMENT):
                piece = _byte_value[data[at:min(at + SEGMENT, high)]]
                value = (value * 31 + int((piece * power[:len(piece)]).sum(dtype=np.uint64))) & _MASK
            hashes[first] = value
        else:
            hashes[first:last] = RunHashes(data[low:high]).of(start[first:last] - low, end[first:last] - low)
        first = last
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(mix(hashes), row, start, end)


def word_blocks(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int, Words]]:
    """Words of a string column, block by block: first row, last row (exclusive), words with rows from 0."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets, most):
        part = offsets[first:last + 1]
        yield first, last, find_words(data[part[0]:part[-1]], part - part[0])
