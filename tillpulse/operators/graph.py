"""Iterative graph operators on DataFrames: forest roots and connected components.

Both run a few rounds of joins, each round checkpointed (reliably, to the
session's checkpoint folder) so lineage stays short and lost executors only
recompute one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpulse.session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def forest_roots(nodes: DataFrame, node: str, parent: str, max_rounds: int = 64) -> DataFrame:
    """Root and depth of every node of a forest by pointer jumping.

    ``nodes`` has one row per node; ``parent`` is null, or names a node that
    may be missing (then the node counts as a root). Each round replaces a
    node's pointer by its pointer's pointer and adds the hop counts, so the
    rounds needed grow with the logarithm of the deepest chain.
    Returns ``(node, root, depth)``.
    """
    ids = nodes.select(F.col(node).alias("_id"))
    edges = nodes.select(F.col(node).alias("_id"), F.col(parent).alias("_p"))
    known = edges.join(ids.withColumnRenamed("_id", "_p").withColumn("_ok", F.lit(True)), "_p", "left")
    state = known.select(
        "_id",
        F.when(F.col("_ok"), F.col("_p")).otherwise(F.col("_id")).alias("_anc"),
        F.when(F.col("_ok"), F.lit(1)).otherwise(F.lit(0)).alias("_d"),
    )
    state = _cut(state)
    for _ in range(max_rounds):
        hop = state.select(F.col("_id").alias("_anc"), F.col("_anc").alias("_anc2"), F.col("_d").alias("_d2"))
        nxt = state.join(hop, "_anc", "left").select(
            "_id",
            F.coalesce("_anc2", "_anc").alias("_anc"),
            (F.col("_d") + F.coalesce("_d2", F.lit(0))).alias("_d"),
            (F.col("_anc2").isNotNull() & (F.col("_anc2") != F.col("_anc"))).alias("_moved"),
        )
        nxt = _cut(nxt)
        moved = nxt.where("_moved").limit(1).count()
        state = nxt.drop("_moved")
        if moved == 0:
            break
    else:
        raise RuntimeError("forest_roots: chains did not resolve; is there a cycle?")
    return state.select(F.col("_id").alias(node), F.col("_anc").alias("root"), F.col("_d").cast("int").alias("depth"))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each vertex with the smallest vertex id of its connected component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (treated
    as undirected). Each round every vertex takes the smallest label among
    itself and its neighbours, then jumps to its label's label; rounds stop
    when no label changes. Returns ``(id, component)``.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()
    und = _cut(und)
    labels = _cut(vertices.select("id", F.col("id").alias("label")))
    for _ in range(max_rounds):
        offers = und.join(labels.withColumnRenamed("id", "dst"), "dst") \
            .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("_offer"))
        stepped = labels.join(offers, "id", "left") \
            .select("id", F.least("label", F.coalesce("_offer", "label")).alias("label"))
        jump = stepped.select(F.col("id").alias("label"), F.col("label").alias("_ll"))
        nxt = stepped.join(jump, "label", "left").select("id", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        nxt = _cut(nxt)
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "id") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected_components did not converge")
    return labels.select("id", F.col("label").alias("component"))
