"""Near-duplicate embeddings: exact cosine threshold join by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance threshold. Vectors go to the
nearest of a few centres, the tree's top level; a vector meets another
centre's vectors only if that centre's covering radius lets one be near
enough. What has to meet is cut into pairs of blocks, one task each. A task
builds a cover tree per block, with nested levels of halving radii, and walks
both together, dropping node pairs whose covering radii rule out a link. What
is left in two nodes without children is compared by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.llm.linking import Forest, gather_links
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table

_SLACK = 1e-6


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths as unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2.0 - 2.0 * (a @ b.T), 0.0))


class Node:
    """Vectors within ``reach`` of ``centre``, as ``rows`` or split into ``children``."""

    def __init__(self, centre: np.ndarray, reach: float, rows: np.ndarray, children: list[Node]):
        self.centre, self.reach, self.rows, self.children = centre, reach, rows, children


class CoverTree:
    """Nested balls over unit vectors, each level with half the radius of the one above.

    A ball is worth a node only if it holds ``least`` vectors. Others stay
    together in one node of their parent's radius, which is compared by matrix
    products: scattered vectors have no near neighbours that a ball could hold.
    """

    def __init__(self, vectors: np.ndarray, least: int = 16):
        self.vectors, self.least = vectors, least
        self.compact = vectors.astype(np.float32)
        self.root = self._cover(np.arange(len(vectors)), vectors[0], 2.0)

    def _cover(self, rows: np.ndarray, centre: np.ndarray, radius: float) -> Node:
        reach = float(distances(self.vectors[rows], centre[None, :]).max())
        children: list[Node] = []
        if len(rows) >= 2 * self.least and reach > _SLACK:
            open_, found = rows, True
            while found:  # rows whose ball no pivot hit get another try, as long as balls turn up
                found = False
                for pivot in open_[::self.least]:
                    near = distances(self.compact[open_], self.compact[pivot][None, :])[:, 0] <= radius / 2
                    if np.count_nonzero(near) >= self.least:
                        children.append(self._cover(open_[near], self.vectors[pivot], radius / 2))
                        open_, found = open_[~near], True
            if children and len(open_):
                rest = float(distances(self.vectors[open_], centre[None, :]).max())
                children.append(Node(centre, rest, open_, []))
        return Node(centre, reach, rows, children)


def near_nodes(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[Node, Node]]:
    """Pairs of childless nodes that may hold vectors with this cosine; of a tree with itself, each pair once."""
    near = np.sqrt(2.0 - 2.0 * cosine) + _SLACK
    open_ = [(a.root, b.root)]
    while open_:
        p, q = open_.pop()
        if p is q:
            open_ += [(one, other) for i, one in enumerate(p.children) for other in p.children[i:]]
        elif np.linalg.norm(p.centre - q.centre) > near + p.reach + q.reach:
            continue
        elif p.children and (p.reach >= q.reach or not q.children):
            open_ += [(child, q) for child in p.children]
        elif q.children:
            open_ += [(p, child) for child in q.children]
        if not p.children and not q.children:
            yield p, q


def dual_traversal(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Portions of all pairs (row of ``a``, row of ``b``) whose cosine is ``cosine`` or more.

    A tree with itself gives each pair of different rows once.
    """
    for p, q in near_nodes(a, b, cosine):
        right = b.compact[q.rows].T
        for at in range(0, len(p.rows), 500):
            rows, others = p.rows[at:at + 500], q.rows
            if p is q:
                others = others[at:]
            # Single precision finds the candidates, double precision decides.
            i, j = np.nonzero(a.compact[rows] @ right[:, -len(others):] >= np.float32(cosine - 1e-4))
            if p is q:
                i, j = i[i < j], j[i < j]
            for first in range(0, len(i), 50_000):
                s, t = rows[i[first:first + 50_000]], others[j[first:first + 50_000]]
                linked = np.einsum("ij,ij->i", a.vectors[s], b.vectors[t]) >= cosine
                yield s[linked], t[linked]


def _join_blocks(cosine: float):
    def join(key: tuple, part: pa.Table) -> pa.Table:
        low, high = (x.as_py() for x in key)
        ids, copies, block = (part.column(c).to_numpy() for c in ("id", "copies", "block"))
        order = np.argsort(ids)
        ids, copies, block = ids[order], copies[order], block[order]
        vectors = unit_vectors(part.column("v"))[order]
        links, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if len(one) and len(other):
            tree = CoverTree(vectors[one])
            for i, j in dual_traversal(tree, tree if low == high else CoverTree(vectors[other]), cosine):
                i, j = one[i], other[j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                forest.link(i, j)
        return pa.table({"id": ids, "links": links, "root": ids[forest.first]})

    return join


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, block: int = 10_000, most_centres: int = 500) -> DataFrame:
    """Links and groups of vectors whose cosine is ``cosine`` or more.

    ``vectors`` has a unique ``vec_id`` (rows without one are left out) and an ``embedding`` (array);
    other columns are ignored. Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing, nor do vectors of different
    lengths. Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable by links) and ``kept``
    (whether that is the vector itself). Up to ``most_centres`` vectors form
    the tree's top level and pass through the driver. Where vectors have no
    near neighbours at all, as in high-dimensional noise, covering radii
    exclude little and the work grows with the square of the rows.
    """
    every = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = every.where(F.expr(
        "size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity')) and exists(v, x -> x != 0)"))
    classes = cut_lineage(usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                          .withColumn("size", F.size("v")))
    found = None
    for size, count in classes.groupBy("size").count().collect():
        same = classes.where(F.col("size") == size)
        part = _linked(same, count, cosine, block, most_centres)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = every.select("id", F.lit(0).alias("links"), F.col("id").alias("root")).limit(0)
    links = gather_links(cut_lineage(found)).withColumnRenamed("id", "class")
    known = usable.join(classes.select("v", F.col("id").alias("class"), "copies"), "v").select("id", "class", "copies") \
        .join(links, "class")
    root = F.coalesce("root", "id")
    return every.select("id").join(known, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        root.alias("component_id"), (root == F.col("id")).alias("kept"))


def _linked(classes: DataFrame, count: int, cosine: float, block: int, most_centres: int) -> DataFrame:
    """Task results ``(id, links, root)`` for distinct vectors of one length."""
    centres = classes.orderBy(F.xxhash64("id")).limit(min(count // block + 1, most_centres)).select("v")
    centres = unit_vectors(pa.array([r.v for r in centres.collect()]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(unit_vectors(batch.column(1)), centres) if batch.num_rows else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))],
                                             names=["id", "cell", "away"])

    cells = classes.select("id", "v").mapInArrow(assign, "id long, cell long, away double") \
        .groupBy("cell").agg(F.max("away").alias("reach"), F.count("*").alias("n")).collect()
    reach = np.full(len(centres), -np.inf)
    blocks = np.zeros(len(centres), dtype=np.int64)
    for cell in cells:
        reach[cell.cell], blocks[cell.cell] = cell.reach, -(-cell.n // block)
    first = np.append(0, np.cumsum(blocks))
    near = np.sqrt(2.0 - 2.0 * cosine) + _SLACK

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every block pair it takes part in."""
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                away = distances(unit_vectors(batch.column(2)), centres)
                cell = away.argmin(axis=1)
                ids = batch.column(0).to_numpy().astype(np.uint64)
                own = first[cell] + ((ids * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks[cell])
                wanted = away <= near + reach[None, :]
                wanted[np.arange(len(cell)), cell] = True
                row, other = np.nonzero(np.repeat(wanted, blocks, axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(own[row], other)), pa.array(np.maximum(own[row], other)), pa.array(own[row]),
                     *(batch.column(i).take(pa.array(row)) for i in range(3))],
                    names=["low", "high", "block", "id", "copies", "v"])

    return classes.select("id", "copies", "v") \
        .mapInArrow(meet, "low long, high long, block long, id long, copies long, v array<double>") \
        .groupBy("low", "high").applyInArrow(_join_blocks(cosine), "id long, links long, root long")


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's near-duplicate group and number of links."""
    return similar_vectors(load_table(spark, tables, "embeddings"))
