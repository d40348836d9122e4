"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the
product of its letters' vectors, each rotated by its place; a text is the sum
of its trigrams. The sum of a language's training texts is its prototype, and
a text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table

#: Letters share vectors by code point modulo a prime, which keeps the letters of one script apart.
_SYMBOLS = 97
_PIECE = 1 << 18


def _letters() -> np.ndarray:
    table = np.zeros(0x110000, dtype=np.int8)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = code % _SYMBOLS + 1
    return table


class Encoder:
    """Turns texts into hypervectors; equal settings give equal vectors in every process."""

    _table: np.ndarray | None = None

    def __init__(self, dimensions: int):
        if Encoder._table is None:
            Encoder._table = _letters()
        rng = np.random.default_rng(5)
        letter = rng.integers(0, 2, (_SYMBOLS + 1, dimensions), dtype=np.int8) * 2 - 1
        self._placed = [np.roll(letter, shift, axis=1) for shift in (2, 1, 0)]
        self.dimensions = dimensions

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One vector per text, and whether the text has letters."""
        texts = pc.utf8_lower(pc.fill_null(texts, ""))
        vectors = np.zeros((len(texts), self.dimensions), dtype=np.float32)
        lettered = np.zeros(len(texts), dtype=bool)
        pending: list[np.ndarray] = []
        rows: list[int] = []
        size = 0
        for row, text in enumerate(texts.to_pylist()):
            codes = Encoder._table[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
            codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)[:len(codes)]]  # one gap between words
            lettered[row] = codes.any()
            codes = np.concatenate([[0], codes, [0]])[int(codes[0] == 0):] if lettered[row] else codes[:0]
            for at in range(0, max(len(codes) - 2, 0), _PIECE):
                piece = codes[at:at + _PIECE + 2].astype(np.int32)
                pending.append((piece[:-2] * (_SYMBOLS + 1) + piece[1:-1]) * (_SYMBOLS + 1) + piece[2:])
                rows.append(row)
                size += len(piece)
                if size >= _PIECE or len(rows) == 128:
                    self._bundle(pending, rows, vectors)
                    pending, rows, size = [], [], 0
        if rows:
            self._bundle(pending, rows, vectors)
        return vectors, lettered

    def _bundle(self, pending: list[np.ndarray], rows: list[int], vectors: np.ndarray) -> None:
        """Add the trigrams of some texts to their vectors, binding each distinct trigram once."""
        grams = np.concatenate(pending)
        seen = np.zeros((_SYMBOLS + 1) ** 3, dtype=bool)
        seen[grams] = True
        kinds = np.flatnonzero(seen)
        place = np.cumsum(seen, dtype=np.int32) - 1
        owner = np.repeat(np.arange(len(rows)), [len(p) for p in pending])
        counts = np.bincount(owner * len(kinds) + place[grams], minlength=len(rows) * len(kinds))
        first, second, third = kinds // (_SYMBOLS + 1) ** 2, kinds // (_SYMBOLS + 1) % (_SYMBOLS + 1), kinds % (_SYMBOLS + 1)
        bound = self._placed[0][first] * self._placed[1][second] * self._placed[2][third]
        sums = counts.reshape(len(rows), -1).astype(np.float32) @ bound.astype(np.float32)
        np.add.at(vectors, rows, sums)


def train_prototypes(texts: DataFrame, dimensions: int = 1024) -> dict[str, np.ndarray]:
    """The prototype of each ``lang`` in ``texts (text, lang)``; one vector per language reaches the driver."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = Encoder(dimensions), {}
        for batch in batches:
            vectors, _ = encoder.encode(batch.column(0))
            size = np.linalg.norm(vectors, axis=1, keepdims=True)
            vectors /= np.where(size > 0, size, 1)
            langs = batch.column(1).dictionary_encode()
            codes = langs.indices.to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                total[lang] = total.get(lang, 0) + vectors[codes == code].sum(axis=0, dtype=np.float64)
        for lang, vector in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)),
                 pa.array(np.round(vector * 1e6).astype(np.int64))], names=["lang", "i", "v"])

    known = texts.where("lang is not null and text is not null").select("text", "lang")
    sums = known.mapInArrow(bundle, "lang string, i int, v long").groupBy("lang", "i").agg(F.sum("v").alias("v")) \
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("vector"))
    found = {row.lang: np.array([x.v for x in row.vector], dtype=np.float64) for row in sums.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score, n_chars)`` for every row of ``docs``, from ``doc_id`` and ``text`` alone.

    ``n_chars`` is the text's length (null: 0). ``score`` is the cosine with the best prototype, at least 0. Null texts,
    texts without letters and, without prototypes, all texts are ``und`` with
    score 0. Ties go to the language first in alphabetical order.
    """
    names = np.array([*prototypes, "und"], dtype=object)
    matrix = np.array(list(prototypes.values()), dtype=np.float32)
    dimensions = matrix.shape[1] if len(matrix) else 0

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(dimensions) if dimensions else None
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            if encoder:
                vectors, lettered = encoder.encode(batch.column(1))
                cosine = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                best[lettered] = cosine[lettered].argmax(axis=1)
                score[lettered] = np.clip(cosine[lettered].max(axis=1), 0, 1)
            length = pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score), length],
                                             names=["doc_id", "lang_pred", "score", "n_chars"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double, n_chars long")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame, dimensions: int = 1024) -> DataFrame:
    """Predict the language of every document with prototypes learnt from the others' labels.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    A quarter of the documents, chosen by id, is held out of training. Returns
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` as in
    :func:`predict_language`.
    """
    prototypes = train_prototypes(docs.where(~held_out()).select("text", "lang"), dimensions)
    return predict_language(docs, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, lowest_share: float = 0.001, dimensions: int = 1024) -> DataFrame:
    """``doc_id`` of every document written in one of the languages that ``docs`` has labels for.

    Texts in another language, or in none, resemble no prototype. Short texts
    score lower than long ones, so the limit depends on length: it is half the
    score that all but ``lowest_share`` of the labelled documents reach, among
    texts whose length has the same binary magnitude.
    Where no such document exists, the limit of the next shorter texts holds, or
    none if there are none. Null texts and texts
    without letters are in no language; neither is any text if nothing is labelled.
    """
    prototypes = train_prototypes(docs.where(~held_out()).select("text", "lang"), dimensions)
    magnitude = F.length(F.bin("n_chars"))
    labelled = cut_lineage(predict_language(docs.where("lang is not null"), prototypes).where("lang_pred != 'und'"))
    others = predict_language(docs.where("lang is null"), prototypes).where("lang_pred != 'und'")
    limits = labelled.groupBy(magnitude.alias("magnitude")) \
        .agg((F.percentile_approx("score", lowest_share, 100_000) / 2).alias("least")).collect()
    least = F.lit(0.0)
    for limit in sorted(limits):
        least = F.when(magnitude >= limit.magnitude, limit.least).otherwise(least)
    return labelled.unionByName(others).where(F.col("score") >= least).select("doc_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(load_table(spark, tables, "documents"))
