"""Near-duplicate documents: Jaccard similarity join on word n-grams by MinHash banding.

Documents with equal n-gram sets form one class and are compared once. Band
hashes of the classes' MinHash signatures bring likely partners together;
connected partners make a candidate group. Inside each group every pair is
verified on the full n-gram sets. Large groups are cut into blocks of members
so that each pair of blocks is a task's work of bounded size, and a task
returns link counts and a few connecting edges, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.llm.columns import id_and_text
from tillpulse.llm.linking import Forest, gather_links
from tillpulse.llm.words import find_words, mix, text_bytes, word_blocks
from tillpulse.operators.graph import connected_components
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table


def choose_bands(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows per band with the most rows (fewest false candidates) such that a
    pair at ``threshold`` shares a band with probability ``recall`` or more."""
    for rows in range(20, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def shingle_sets(words, rows: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, sorted by row, and the offset of each row's set.

    A row of fewer than ``n`` words has one n-gram: all its words.
    """
    grams, at = words.grams(n)
    row = words.row[at]
    count = np.bincount(words.row, minlength=rows)
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        first = np.searchsorted(words.row, short)
        whole = np.zeros(len(short), dtype=np.uint64)
        for i in range(n - 1):
            used = count[short] > i
            whole[used] = whole[used] * np.uint64(31) + words.hashes[first[used] + i]
        grams, row = np.concatenate([grams, mix(whole)]), np.concatenate([row, short])
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[fresh], row[fresh]
    return grams, np.searchsorted(row, np.arange(rows + 1))


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``(id, set_hash, bands)`` of each row of ``docs (id, text)`` that has words.

    ``set_hash`` identifies the n-gram set; ``bands`` holds one hash per band.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        factor = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        shift = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
        for batch in batches:
            ids = batch.column(0)
            for first, last, words in word_blocks(batch.column(1), 1 << 20):
                grams, offsets = shingle_sets(words, last - first, n)
                filled = np.flatnonzero(np.diff(offsets))
                if not len(filled):
                    continue
                start = offsets[filled]
                size = np.diff(np.append(start, len(grams))).astype(np.uint64)
                whole = mix(np.add.reduceat(mix(grams ^ np.uint64(0x5DEECE66D)), start) + size)
                keys = np.empty((len(filled), bands), dtype=np.uint64)
                for band in range(bands):
                    key = np.full(len(filled), band, dtype=np.uint64)
                    for k in range(band * rows, (band + 1) * rows):
                        key = mix(key + np.minimum.reduceat(grams * factor[k] + shift[k], start))
                    keys[:, band] = key
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(first + filled)), pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)),
                                             pa.array(keys.reshape(-1).view(np.int64))),
                ], names=["id", "set_hash", "bands"])

    return docs.select("id", "text").mapInArrow(sign, "id long, set_hash long, bands array<long>")


def _overlaps(grams: np.ndarray, owner: np.ndarray, members: int) -> np.ndarray:
    """Common n-grams of all pairs of members, from their sets."""
    common = np.zeros((members, members), dtype=np.float32)
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = column[shared], owner[shared]
    used, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, len(used), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((members, min(4096, len(used) - low)), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common


def _verify(ids: np.ndarray, copies: np.ndarray, block: np.ndarray, low: int, high: int, texts: pa.Array,
            n: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Documents linked to each member, and one member of each one's group, within one pair of blocks."""
    words = find_words(*text_bytes(texts))
    grams, offsets = shingle_sets(words, len(ids), n)
    size = np.diff(offsets).astype(np.float64)
    common = _overlaps(grams, np.repeat(np.arange(len(ids)), np.diff(offsets)), len(ids))
    union = size[:, None] + size[None, :] - common
    linked = common >= threshold * union - 1e-9
    np.fill_diagonal(linked, False)
    counted = linked if low == high else linked & (block[:, None] != block[None, :])
    forest = Forest(len(ids))
    forest.link(*np.nonzero(np.triu(linked)))
    return counted @ copies, ids[forest.first]


def verified_links(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """``(id, links, root)`` per member and task, from ``(grp, low, high, block, id, copies, text)``.

    Each ``(grp, low, high)`` is one task's work: the members of two blocks of a
    candidate group (or of one, where ``low = high``).
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None

        def close() -> pa.RecordBatch:
            part = pa.Table.from_batches(held).combine_chunks()
            ids, copies, block = (part.column(c).to_numpy() for c in ("id", "copies", "block"))
            links, root = _verify(ids, copies, block, key[1], key[2], part.column("text"), n, threshold)
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(root)],
                                              names=["id", "links", "root"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                new = tuple(int(x) for x in keys[:, first])
                if held and new != key:
                    yield close()
                    held = []
                key = new
                held.append(batch.slice(first, last - first))
        if held:
            yield close()

    return (members.select("grp", "low", "high", "block", "id", "copies", "text")
            .repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high")
            .mapInArrow(verify, "id long, links long, root long"))


def shingle_join(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999,
                 most_hashes: int = 200, block: int = 256) -> DataFrame:
    """Links and groups of documents whose word ``n``-gram sets have Jaccard similarity ``threshold`` or more.

    ``docs`` has a unique ``doc_id`` (rows without one are left out) and a ``text``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``class_id`` (smallest
    doc_id among documents with the same n-gram set), ``group_id`` (smallest
    doc_id reachable over links) and ``n_links`` (other documents linked
    directly, copies included). A text of one to ``n - 1`` words is compared as
    a whole. Null texts and texts without words link with nothing. A pair at
    exactly the threshold is found with probability ``recall``; closer pairs
    more surely.
    """
    docs = id_and_text(docs)
    bands, rows = choose_bands(threshold, recall, most_hashes)
    signed = cut_lineage(signatures(docs, n, bands, rows))
    classes = signed.groupBy("set_hash").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = cut_lineage(classes)
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("top")).where("hub < top")
    edges = banded.join(shared, "band").where("id != hub").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    edges = cut_lineage(edges.distinct())
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    groups = connected_components(ends, edges)

    sized = groups.join(groups.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks")), "component")
    placed = sized.join(classes.select("id", "copies"), "id").select(
        F.col("component").alias("grp"), "id", "copies", "blocks",
        F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    tasks = placed.join(docs, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "grp", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "copies", "text")
    found = cut_lineage(verified_links(tasks, n, threshold))
    links = gather_links(found).withColumnRenamed("id", "class_id")
    per_class = classes.select("set_hash", F.col("id").alias("class_id"), "copies").join(links, "class_id", "left")
    known = signed.select("id", "set_hash").join(per_class, "set_hash").select(
        "id", "class_id", F.coalesce("root", "class_id").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return docs.select("id").join(known, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("group_id", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's near-duplicate group and number of near duplicates."""
    return shingle_join(load_table(spark, tables, "documents"))
