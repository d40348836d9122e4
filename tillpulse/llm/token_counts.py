"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

Merges of a subword vocabulary cannot join two characters that no piece holds
side by side. A token boundary between such characters is the same in any
chunk that contains both, so it is a safe place to splice. Each chunk is
encoded with offsets; the splice is the first safe character pair in the
overlap at which both neighbouring chunks have a token boundary. If there is
none, the overlap is doubled.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.sources.tables import load_table


class ChunkedEncoder:
    """Counts the tokens of texts of any length with a sentencepiece model."""

    def __init__(self, model: bytes, chunk: int = 50_000, overlap: int = 500):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        self.joined = set()
        for i in range(self.pieces.vocab_size()):
            if not (self.pieces.is_control(i) or self.pieces.is_unknown(i) or self.pieces.is_byte(i)):
                piece = self.pieces.id_to_piece(i).replace("▁", " ")
                self.joined.update(zip(piece, piece[1:]))

    def _boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Positions in ``text`` where tokens of ``text[start:end]`` begin."""
        part = text[start:end]
        begins = [piece.begin for piece in self.pieces.encode(part, return_type="proto").pieces]
        # Offsets count bytes; a token inside a character (byte fallback) belongs to that character.
        lead = np.frombuffer(part.encode("utf-8", "replace"), dtype=np.uint8) & 0xC0 != 0x80
        return (start + np.append(np.cumsum(lead), lead.sum() + 1)[begins] - 1).tolist()

    def _splice(self, text: str, low: int, high: int, left: list[int], right: list[int]) -> int | None:
        """The first safe boundary in ``text[low:high]`` that both encodings have."""
        for at in range(low, high):
            if (text[at - 1], text[at]) not in self.joined and all(
                    (i := bisect_left(side, at)) < len(side) and side[i] == at for side in (left, right)):
                return at
        return None

    def count_long(self, text: str) -> int:
        """Tokens of one text, chunk by chunk."""
        total, start = 0, 0
        kept_from = 0  # first position whose tokens are still to be counted
        overlap = self.overlap
        left_end = min(self.chunk + overlap, len(text))
        left = self._boundaries(text, start, left_end)
        while left_end < len(text):
            begin = left_end - overlap
            right_end = min(begin + self.chunk + overlap, len(text))
            right = self._boundaries(text, begin, right_end)
            # The first characters of a chunk follow a made-up space, the last ones lack what comes next.
            at = self._splice(text, begin + 1, left_end, left, right)
            if at is None:
                overlap *= 2
                left_end = min(max(left_end, kept_from + 1) + overlap, len(text))
                left = self._boundaries(text, start, left_end)
                continue
            total += bisect_left(left, at) - bisect_left(left, kept_from)
            kept_from, start, left, left_end, overlap = at, begin, right, right_end, self.overlap
        return total + len(left) - bisect_left(left, kept_from)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        short = [i for i, text in enumerate(texts) if len(text) <= self.chunk]
        counts = [0] * len(texts)
        for at in range(0, len(short), 256):
            rows = short[at:at + 256]
            for i, ids in zip(rows, self.pieces.encode([texts[i] for i in rows], num_threads=1)):
                counts[i] = len(ids)
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                counts[i] = self.count_long(text)
        return counts


@lru_cache(maxsize=1)
def _encoder(model: bytes, chunk: int, overlap: int) -> ChunkedEncoder:
    return ChunkedEncoder(model, chunk, overlap)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, chunk: int = 50_000,
                 overlap: int = 500) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); other columns
    are ignored. ``model_path`` is a sentencepiece model readable where this is
    called; no begin, end or special tokens are added. Texts of more than
    ``chunk`` characters are encoded in chunks that overlap by ``overlap``.
    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value, chunk, overlap)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                tokens = np.array(encoder.count(rows.column(1).fill_null("").to_pylist()), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(tokens), pa.array(tokens > limit)],
                                                 names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")) \
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in folder ``tokenizers``
    (``TOKENIZER_DIR`` if not given)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(load_table(spark, tables, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
