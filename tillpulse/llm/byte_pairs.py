"""Encodes whole texts into the tokens of a byte-level BPE vocabulary and decodes them.

Text is divided into words first, and merges never cross words. Words that are
frequent in the corpus are encoded once and compiled, with their ids, into a
lexicon that every machine maps into memory. Any other word is merged in full,
pair by pair in the order of the vocabulary's merges, so results never depend
on which words the lexicon holds.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tillpulse.llm.columns import id_and_text
from tillpulse.llm.word_lexicon import Lexicon, compile_lexicon
from tillpulse.llm.words import row_blocks
from tillpulse.session import cut_lineage, fresh_dir
from tillpulse.sources.tables import load_table

_NEVER = 1 << 62
#: Longer words, in bytes, are merged one at a time.
_LONG_WORD = 64
_WORD = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+")


def split_words(text: str) -> list[str]:
    """The words of ``text``; joined they give the text again."""
    # Editions of Unicode differ in which characters are letters; the library decides on new ones.
    if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
        rows = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[begin:end] for _, (begin, end) in rows]
    return _WORD.findall(text)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1 ones for
    themselves, then letters from 256 on for the other bytes in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary, read from the text of its JSON file."""

    def __init__(self, settings: str):
        settings = json.loads(settings)
        model, split = settings["model"], settings["pre_tokenizer"]
        if model["type"] != "BPE" or settings["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("not a byte-level BPE vocabulary without normalizer and prefix space")
        letters, vocabulary = _byte_letters(), model["vocab"]
        self.pieces = {i: bytes(letters[c] for c in piece) for piece, i in vocabulary.items()}
        self._single = np.array([vocabulary[letter] for letter, _ in sorted(letters.items(), key=lambda item: item[1])])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self._ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._made = np.array([vocabulary[a + b] for a, b in pairs])
        keys = np.array([a << 32 | b for a, b in self._ranks])
        self._pair_ranks = np.argsort(keys)
        self._pairs = keys[self._pair_ranks]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.pieces |= {i: content.encode() for content, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.special else None

    def words(self, text: str) -> list[str]:
        """The words of ``text``; special strings inside it are words of their own."""
        if not any(content in text for content in self.special):
            return split_words(text)
        parts = self._special.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else split_words(part))]

    def _order(self, ids: np.ndarray, after: np.ndarray, at: np.ndarray) -> np.ndarray:
        """When the pair that begins at each place merges: its rank, then the place itself."""
        pairs = ids[at] << 32 | ids[after[at]]
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[found] == pairs, self._pair_ranks[found] << 32 | at, _NEVER)

    def merge_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many non-empty words, one after the other, and how many each has.

        All words take their next merge together: the earliest one of the
        vocabulary, the leftmost of equal ones.
        """
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        starts, n = ends - sizes, int(sizes.sum())
        # The place behind all letters stands for "no neighbour"; its id is in no pair.
        ids = np.append(self._single[np.frombuffer(b"".join(words), dtype=np.uint8)], len(self.pieces))
        after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
        after[ends - 1] = before[starts] = n
        order, stays = self._order(ids, after, np.arange(n + 1)), np.ones(n, dtype=bool)
        live = np.arange(len(words))
        while len(live):
            first = np.minimum.reduceat(order, np.stack([starts[live], ends[live]], axis=1).ravel())[::2]
            live, first = live[first < _NEVER], first[first < _NEVER]
            left = first & 0xFFFFFFFF
            right, previous = after[left], before[left]
            ids[left], stays[right], order[right] = self._made[first >> 32], False, _NEVER
            after[left] = after[right]
            before[after[right]] = left
            order[left], order[previous] = self._order(ids, after, left), self._order(ids, after, previous)
        return ids[:n][stays], np.diff(np.append(0, np.cumsum(stays))[np.append(0, ends)])

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word of any length, by a heap of merges."""
        ids = self._single[np.frombuffer(word, dtype=np.uint8)].tolist()
        ranks, end = self._ranks, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != left or j == end or ids[j] != right:
                continue  # a neighbour has been merged since
            ids[i], ids[j] = int(self._made[rank]), -1
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (pair := (ids[k], ids[after[k]])) in ranks:
                    heapq.heappush(waiting, (ranks[pair], k, *pair))
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; numbers outside the vocabulary stand for nothing."""
        return b"".join(self.pieces.get(i, b"") for i in ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _vocabulary(settings: str) -> BytePairs:
    return BytePairs(settings)


def frequent_words(texts: DataFrame, settings, least_share: float) -> list[str]:
    """Words that make up ``least_share`` or more of all words of ``texts (text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(settings.value)
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(vocabulary.words(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    counts = cut_lineage(texts.where("text != ''").mapInArrow(count, "word string, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [row.word for row in counts.where(F.col("n") >= total * least_share).select("word").collect()]


def _hand_out(spark: SparkSession, table: np.ndarray) -> str:
    """Write ``table`` to the shared folder and have every machine fetch the file; returns its name."""
    folder = fresh_dir(spark, "lexicon")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{os.path.basename(folder)}.bin")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(table.tobytes())
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return path.getName()


@lru_cache(maxsize=1)
def _mapped_lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), dtype=np.int32, mode="r"))


def _encode_block(texts: list[str], vocabulary: BytePairs, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids begin."""
    words, ends = [], [0]
    for text in texts:
        words += vocabulary.words(text)
        ends.append(len(words))
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    distinct = [word.encode() for word in number]
    place = lexicon.numbers(distinct)
    known = place >= 0
    begin = np.where(known, lexicon.offsets[place], 0).astype(np.int64)
    size = np.where(known, lexicon.offsets[place + 1] - begin, 0)
    alone, rest = {}, []
    for i in np.flatnonzero(~known).tolist():
        if (word := distinct[i].decode()) in vocabulary.special:
            alone[i] = [vocabulary.special[word]]
        elif len(distinct[i]) > _LONG_WORD:
            alone[i] = vocabulary.merge(distinct[i])
        else:
            rest.append(i)
    merged, size[rest] = vocabulary.merge_all([distinct[i] for i in rest])
    size[list(alone)] = [len(ids) for ids in alone.values()]
    rest += alone
    begin[rest] = len(lexicon.ids) + np.cumsum(size[rest]) - size[rest]
    pool = np.concatenate([lexicon.ids, merged, *alone.values()])
    sizes = size[codes]
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(begin[codes] - total[:-1], sizes) + np.arange(total[-1])
    return pool[at].astype("<u4"), total[ends]


def encode_texts(docs: DataFrame, settings: str, least_share: float = 5e-6) -> DataFrame:
    """Encode every whole text with the byte-level BPE vocabulary whose JSON is ``settings``.

    ``docs`` has ``doc_id`` (rows without one are left out) and ``text`` (null
    counts as empty); other columns are ignored and repeated rows are treated
    alike. Special strings inside a text become their special tokens; none are
    added. Words with a share of ``least_share`` or more, at most
    ``1 / least_share``, are compiled into the lexicon, which changes the speed
    and not the result. Returns ``doc_id`` and ``ids``, the token ids as
    little-endian unsigned 32-bit integers in a row.
    """
    spark, docs = docs.sparkSession, id_and_text(docs)
    vocabulary = BytePairs(settings)
    settings = spark.sparkContext.broadcast(settings)
    lexicon = _hand_out(spark, compile_lexicon({
        word.encode(): vocabulary.merge(word.encode())
        for word in frequent_words(docs.select("text"), settings, least_share) if word not in vocabulary.special}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1).fill_null("").cast(pa.large_string())
            offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
            for first, last in row_blocks(offsets, 4 << 20) if len(column) else ():
                ids, begins = _encode_block(column.slice(first, last - first).to_pylist(), _vocabulary(settings.value),
                                            _mapped_lexicon(lexicon))
                packed = pa.Array.from_buffers(pa.binary(), last - first, [
                    None, pa.py_buffer((begins * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), packed], names=["doc_id", "ids"])

    return docs.mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, settings: str) -> DataFrame:
    """Add ``text``, the decoded text of ``ids``, to ``encoded (doc_id, ids)``; null ids give an empty text."""
    settings = encoded.sparkSession.sparkContext.broadcast(settings)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(settings.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [vocabulary.decode(np.frombuffer(ids.as_py() or b"", dtype="<u4")) for ids in rows.column(1)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def document_encodings(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the 50,000-piece byte vocabulary in folder ``tokenizers``
    (``TOKENIZER_DIR`` if not given), with digests of its ids and of the text they decode to."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = file.read()
    encoded = encode_texts(load_table(spark, tables, "documents"), settings)
    return decode_ids(encoded, settings).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
