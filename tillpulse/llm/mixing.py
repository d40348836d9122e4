"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source is wanted equally often, say 1.3 times: once for
sure and once more with probability 0.3. The cube method decides the
fractional parts: it moves the probabilities of a few documents at a time
along a direction that changes neither the number of words nor the number of
documents taken, until they reach 0 or 1. Blocks of a source do this
independently, each leaves at most two documents undecided, and the undecided
ones form the blocks of the next round. The last two of a source are landed
by giving up the document total first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpulse.session import cut_lineage
from tillpulse.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no source gets over ``most`` times its size, others share what it leaves."""
    targets, open_, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}, float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _move(p: list[float], u: list[float], rng: np.random.Generator) -> list[float]:
    """Move ``p`` along ``u`` or against it to a face of the unit cube, keeping its expected value."""
    up = min((1 - a) / b if b > 0 else -a / b for a, b in zip(p, u) if b)
    down = min(a / b if b > 0 else (a - 1) / b for a, b in zip(p, u) if b)
    step = up if rng.random() * (up + down) < down else -down
    moved = [a + step * b for a, b in zip(p, u)]
    return [0.0 if a < 1e-9 else 1.0 if a > 1 - 1e-9 else a for a in moved]


def cube_flight(size: np.ndarray, p: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Decide inclusion probabilities while keeping the totals of ``size * p`` and ``p``.

    At most two entries stay fractional; ``land`` decides these as well, by
    keeping the total of ``size * p`` as long as it can.
    """
    p = p.astype(float)
    active: list[int] = []
    for i in np.flatnonzero((p > 0) & (p < 1)):
        active.append(int(i))
        if len(active) < 3:
            continue
        a, b, c = (float(size[k]) for k in active)
        direction = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
        values = _move([p[k] for k in active], direction, rng)
        p[active] = values
        active = [k for k, v in zip(active, values) if 0 < v < 1]
    if land:
        if len(active) == 2:
            a, b = (float(size[k]) for k in active)
            values = _move([p[k] for k in active], [b, -a] if a and b else [1.0, -1.0], rng)
            p[active] = values
            active = [k for k, v in zip(active, values) if 0 < v < 1]
        for k in active:
            p[k] = float(rng.random() < p[k])
    return p


def _fly(seed: int, round_: int):
    """The cube flight of one block, in an order that depends on the ids alone."""

    def fly(key: tuple, part: pa.Table) -> pa.Table:
        stratum, at, land = (x.as_py() for x in key)
        ids = part.column("id").to_numpy()
        order = np.lexsort((ids, (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)))
        size, p = part.column("size").to_numpy()[order], part.column("p").to_numpy()[order]
        p = cube_flight(size, p, np.random.default_rng([seed, round_, stratum, at]), land)
        return pa.table({"stratum": np.full(len(p), stratum, dtype=np.int32), "id": ids[order], "size": size, "p": p})

    return fly


def balanced_sample(units: DataFrame, counts: dict[int, int], block: int = 20_000, seed: int = 0) -> DataFrame:
    """Decide ``units (stratum, id, size, p)`` by the cube method; returns ``(id, taken)`` with 0 or 1.

    ``counts`` has the number of units per stratum, from which the number of blocks in every round follows.
    """
    spark = units.sparkSession
    blocks = {s: -(-n // block) for s, n in counts.items() if n}
    decided, round_ = None, 0
    while blocks:
        table = spark.createDataFrame(list(blocks.items()), "stratum int, blocks long")
        state = units.join(table, "stratum").withColumn(
            "at", F.pmod(F.xxhash64("id", F.lit(round_)), "blocks")).withColumn("land", F.col("blocks") == 1)
        state = cut_lineage(state.groupBy("stratum", "at", "land").applyInArrow(
            _fly(seed, round_), "stratum int, id long, size long, p double"))
        done = state.where("p = 0 or p = 1").select("id", F.col("p").cast("int").alias("taken"))
        decided = done if decided is None else decided.unionByName(done)
        units = state.where("p > 0 and p < 1")
        blocks = {s: -(-2 * n // block) for s, n in blocks.items() if n > 1}
        round_ += 1
    return decided if decided is not None else units.select("id", F.lit(0).alias("taken")).limit(0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                seed: int = 0) -> DataFrame:
    """How many times to take each document so that sources reach their target shares.

    ``docs`` has a unique ``doc_id`` (rows without one are left out), ``text`` and ``source``; other
    columns are ignored. A size is the number of words between white space
    (null text: 0). Sources in code-point order, null last, take ``weights`` in
    turn and split ``share`` times the total size; a target over ``most`` times
    its source's size is cut to that and the rest goes to the others. Returns
    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words taken,
    repeats counted) and ``copies``. The same rows give the same result.
    The source totals, one row per source, pass through the driver.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    rates = [t / s if s else 0.0 for t, s in zip(targets, sizes)]
    plan = spark.createDataFrame(
        [(i, r.source, r["size"], t, int(rate + 1e-12), max(rate - int(rate + 1e-12), 0.0))
         for i, (r, t, rate) in enumerate(zip(totals, targets, rates))],
        "stratum int, source string, source_size long, target double, base int, p double")
    planned = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop("source")
    drawn = planned.where("p > 0").select("stratum", "id", "size", "p")
    extra = balanced_sample(drawn, {i: r.n for i, r in enumerate(totals) if rates[i] - int(rates[i] + 1e-12) > 0}, seed=seed)
    copies = F.col("base") + F.coalesce("taken", F.lit(0))
    return planned.join(extra, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of all documents: words taken from each, balanced within every source."""
    return mix_sources(load_table(spark, tables, "documents"))
