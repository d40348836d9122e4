"""Product recommendations from what members with similar purchases bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpulse.operators.cleaning import distinct_receipts
from tillpulse.operators.joins import skew_safe_join
from tillpulse.session import cut_lineage
from tillpulse.sources.tables import Tables


def product_similarity(baskets: DataFrame) -> DataFrame:
    """``(bought, product_id, sim)`` for every ordered pair of products that some member has both of.

    ``baskets`` has distinct ``member_id`` and ``product_id``. The similarity is
    the cosine of the two products' sets of members. Members with many products
    are split, and pair counts are summed before the exchange, which then holds
    at most one row per task and pair of products.
    """
    other = baskets.select("member_id", F.col("product_id").alias("bought"))
    both = skew_safe_join(baskets, other, "member_id").where("bought < product_id") \
        .groupBy("bought", "product_id").agg(F.count(F.lit(1)).alias("both"))
    members = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("members"))
    sims = both.join(members, "product_id").join(members.select(F.col("product_id").alias("bought"),
                                                               F.col("members").alias("others")), "bought") \
        .select("bought", "product_id", (F.col("both") / F.sqrt(F.col("members") * F.col("others"))).alias("sim"))
    # The other half of the pairs mirrors this one.
    pair = F.explode(F.array(F.struct("bought", "product_id"), F.struct(F.col("product_id").alias("bought"),
                                                                       F.col("bought").alias("product_id"))))
    return sims.select(pair.alias("pair"), "sim").select("pair.*", "sim")


def _best_of_block(top: int):
    """Scores one block of members against one block of products and keeps each member's best."""

    def score(baskets: pa.Table, sims: pa.Table) -> pa.Table:
        products, known = (np.sort(sims[name].unique().to_numpy()) for name in ("product_id", "bought"))
        table = np.zeros((len(known) + 1, len(products)))  # the last row stands for products like no other
        for part in sims.to_batches(max_chunksize=100_000):  # small parts, since there are far more pairs than products
            row, column = np.searchsorted(known, part["bought"]), np.searchsorted(products, part["product_id"])
            table[row, column] = part["sim"]
        order = np.argsort(baskets["member_id"].to_numpy(), kind="stable")
        member, bought = baskets["member_id"].to_numpy()[order], baskets["bought"].to_numpy()[order]
        row = np.searchsorted(known, bought)
        row[~np.isin(bought, known)] = len(known)
        starts = np.append(np.flatnonzero(np.diff(member, prepend=member[:1] - 1)), len(member))
        found = []
        for begin, end in zip(starts, starts[1:]):
            scores = np.round(table[row[begin:end]].sum(axis=0), 9)
            scores[np.isin(products, bought[begin:end])] = 0
            best = np.argsort(-scores, kind="stable")[:top]  # equal scores stay in order of product_id
            best = best[scores[best] > 0]
            found.append((np.full(len(best), member[begin]), products[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["member_id", "product_id", "score"])

    return score


def recommend(baskets: DataFrame, candidates: DataFrame, top: int = 10, block_rows: int = 1_000_000,
              block_products: int = 1000) -> DataFrame:
    """The ``top`` products of ``candidates (product_id)`` that suit each member best.

    ``baskets`` has distinct ``member_id`` and ``product_id``. A product's score
    for a member is the sum of its similarities to all products the member has.
    Members and candidates are dealt out in blocks, so each task holds a table
    of similarities to at most about ``block_products`` products, however many
    members there are. Returns ``member_id``, ``product_id``, ``rnk`` and ``score``.
    """
    baskets = cut_lineage(baskets)
    member_blocks = baskets.count() // block_rows + 1
    product_blocks = candidates.count() // block_products + 1

    def every(n: int, name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def block(column: str, n: int, name: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int").alias(name)

    left = baskets.select("member_id", F.col("product_id").alias("bought"),
                          block("member_id", member_blocks, "m"), every(product_blocks, "p"))
    right = product_similarity(baskets).join(candidates, "product_id", "left_semi") \
        .select("bought", "product_id", "sim", block("product_id", product_blocks, "p"), every(member_blocks, "m"))
    best = left.groupBy("m", "p").cogroup(right.groupBy("m", "p")) \
        .applyInArrow(_best_of_block(top), "member_id long, product_id long, score double")
    rank = F.row_number().over(Window.partitionBy("member_id").orderBy(F.desc("score"), "product_id"))
    return best.withColumn("rnk", rank).where(F.col("rnk") <= top).select("member_id", "product_id", "rnk", "score")


def member_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten active products for each member that the member has not bought yet."""
    t = Tables(spark, base_dir)
    receipts = distinct_receipts(t.receipts.where((F.col("status") == "COMPLETED") & F.col("member_id").isNotNull())) \
        .select("receipt_id", "member_id")
    lines = t.receipt_lines.where((F.col("qty") > 0) & F.col("product_id").isNotNull()).select("receipt_id", "product_id")
    baskets = lines.join(receipts, "receipt_id").select("member_id", "product_id").distinct()
    return recommend(baskets, t.products.where("is_active").select("product_id"))
