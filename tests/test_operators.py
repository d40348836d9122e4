"""Operators against brute-force versions on small hand-built inputs."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpulse.operators.graph import connected_components, forest_roots
from tillpulse.operators.joins import asof_join, band_join, interval_join, left_join_nullable, skew_safe_join
from tillpulse.operators.ranking import positions, tile

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(7)
    # Prices change at random times, some at the same instant; one key is absent on the right.
    right = [(k, T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 10)), i, float(i)) for i, k in
             enumerate([1] * 40 + [2] * 5 + [3] * 2)]
    right += [(1, right[0][1], 1000, 1000.0)]
    left = [(i, rnd.choice([1, 2, 3, 4, None]), T0 + dt.timedelta(hours=rnd.randrange(-24, 24 * 12)))
            for i in range(300)]
    left += [(999, 1, right[0][1]), (1000, 1, None), (1001, None, None)]
    right += [(1, None, 1001, 1001.0), (None, T0, 1002, 1002.0)]
    r = spark.createDataFrame(right, "k long, ts timestamp, id long, price double")
    lt = spark.createDataFrame(left, "lid long, k long, ts timestamp")
    got = {row.lid: (row.id, row.price) for row in
           asof_join(lt, r, "k", "ts", "ts", "id", ["id", "price"]).collect()}
    for lid, k, ts in left:
        cands = [x for x in right if k and ts and x[0] == k and x[1] and x[1] <= ts]
        best = max(cands, key=lambda x: (x[1], x[2])) if cands else None
        assert got[lid] == ((best[2], best[3]) if best else (None, None)), lid
    assert len(got) == len(left)


def test_skew_safe_join_equals_plain_join(spark):
    # One key holds most rows, as one busy device does in practice.
    big = spark.createDataFrame([(i, 1 if i % 10 else i % 7, float(i)) for i in range(2000)] + [(5000, None, 0.0)],
                                "id long, k long, v double")
    small = spark.createDataFrame([(k, f"d{k}") for k in range(6)], "k long, name string")
    plain = big.join(small, "k").select("id", "k", "v", "name")
    assert sorted(plain.collect()) == sorted(skew_safe_join(big, small, "k").select("id", "k", "v", "name").collect())
    salted = skew_safe_join(big, small, "k", few=0).select("id", "k", "v", "name")
    assert sorted(plain.collect()) == sorted(salted.collect())
    left = skew_safe_join(big, small, "k", how="left", few=0).select("id", "k", "v", "name")
    assert sorted(left.collect(), key=str) == sorted(big.join(small, "k", "left").select("id", "k", "v", "name").collect(), key=str)


def test_skew_safe_join_takes_known_counts_of_several_keys(spark):
    big = spark.createDataFrame([(i, 1 if i % 10 else i % 7, "a" if i % 2 else "b") for i in range(500)],
                                "id long, k long, m string")
    sums = big.groupBy("k", "m").agg(F.count("*").alias("count"), F.max("id").alias("top"))
    got = skew_safe_join(big, sums, ["k", "m"], counts=sums.select("k", "m", "count"), heavy_share=0.01)
    assert sorted(got.select("id", "top").collect()) == sorted(big.join(sums, ["k", "m"]).select("id", "top").collect())


def test_left_join_nullable_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 11)], "id int, k long")
    right = spark.createDataFrame([(10, "a")], "k long, name string")
    got = sorted(left_join_nullable(left, right, "k").collect())
    assert [tuple(r) for r in got] == [(1, 10, "a"), (2, None, None), (3, 11, None)]


def test_band_join_half_open(spark):
    vals = spark.createDataFrame([(0.0,), (4.99,), (5.0,), (-1.0,), (600.0,)], "v double")
    bands = spark.createDataFrame([(0.0, 5.0), (5.0, None)], "band_lo double, band_hi double")
    got = sorted((r.v, r.band_lo) for r in band_join(vals, bands, F.col("v")).collect())
    assert got == [(0.0, 0.0), (4.99, 0.0), (5.0, 5.0), (600.0, 5.0)]


@pytest.mark.parametrize("n", [1, 3, 5, 7, 23, 100])
def test_positions_and_tiles_match_window_functions(spark, n):
    df = spark.createDataFrame([(i % 3, i, float((i * 37) % 11)) for i in range(n)], "g int, id int, v double")
    order = [F.desc("v"), F.asc("id")]
    mine = positions(df, ["g"], order, slices=4).withColumn("t", tile(F.col("_pos"), F.col("_n"), 5))
    w = Window.partitionBy("g").orderBy(*order)
    ref = df.withColumn("rn", F.row_number().over(w)).withColumn("nt", F.ntile(5).over(w))
    a = {(r.g, r.id): (r._pos, r.t) for r in mine.collect()}
    b = {(r.g, r.id): (r.rn, r.nt) for r in ref.collect()}
    assert a == b


def test_forest_roots_by_pointer_jumping(spark):
    # A chain of 40, a root with children, and a pointer to an unknown node.
    rows = [(i, i - 1 if i > 0 else None) for i in range(40)] + [(100, None), (101, 100), (102, 100), (200, 999)]
    nodes = spark.createDataFrame(rows, "id long, parent long")
    got = {r.id: (r.root, r.depth) for r in forest_roots(nodes, "id", "parent").collect()}
    assert got[39] == (0, 39) and got[0] == (0, 0)
    assert got[101] == (100, 1) and got[200] == (200, 0)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    n = 200
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(150)] + [(i, i + 1) for i in range(150, 180)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    expect = {v: min(g) for g in groups.values() for v in g}
    verts = spark.createDataFrame([(v,) for v in range(n)], "id long")
    es = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(verts, es).collect()}
    assert got == expect


def test_positions_over_an_aggregated_input_match_ntile(spark):
    # The input comes out of a shuffle, so its row order differs between evaluations.
    raw = spark.range(0, 60000).select((F.col("id") % 5003).alias("m"), (F.col("id") % 97).cast("double").alias("v"))
    agg = raw.groupBy("m").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"))
    order = [F.asc("c"), F.asc("m")]
    mine = positions(agg, [], order, slices=16).withColumn("t", tile(F.col("_pos"), F.col("_n"), 5))
    ref = agg.withColumn("nt", F.ntile(5).over(Window.orderBy(*order))).withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    a = {r.m: (r._pos, r.t) for r in mine.collect()}
    b = {r.m: (r.rn, r.nt) for r in ref.collect()}
    assert a == b and len(a) == 5003


@pytest.mark.parametrize("bin_seconds", [3600, 86_400])
def test_interval_join_matches_all_pairs(spark, bin_seconds):
    rnd = random.Random(bin_seconds)

    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    def spans(n):
        rows = []
        for i in range(n):
            start = rnd.randrange(0, 400) / 2
            end = rnd.choice([None, start, start - 1, start + rnd.randrange(1, 100) / 2, start + 24])
            rows.append((i, rnd.choice([1, 1, 1, 2, 3, None]), at(start), None if end is None else at(end)))
        return rows + [(n, 1, None, at(5)), (n + 1, 2, at(0), at(24)), (n + 2, 2, at(24), at(48))]

    a, b = spans(60), spans(50)
    left = spark.createDataFrame(a, "i long, k long, a_from timestamp, a_to timestamp")
    right = spark.createDataFrame(b, "j long, k long, b_from timestamp, b_to timestamp")
    far = at(10_000)

    def overlap(x, y, moment):
        if x[1] is None or x[1] != y[1] or x[2] is None or y[2] is None:
            return False
        end = x[2] + dt.timedelta(microseconds=1) if moment else x[3] or far
        other = y[3] or far
        return x[2] < end and y[2] < other and x[2] < other and y[2] < end

    got = interval_join(left, right, ["k"], ("a_from", "a_to"), ("b_from", "b_to"), bin_seconds)
    assert sorted((r.i, r.j) for r in got.collect()) == [(x[0], y[0]) for x in a for y in b if overlap(x, y, False)]
    got = interval_join(left, right, ["k"], ("a_from", "a_from"), ("b_from", "b_to"), bin_seconds)
    assert sorted((r.i, r.j) for r in got.collect()) == [(x[0], y[0]) for x in a for y in b if overlap(x, y, True)]
    assert interval_join(left, right.limit(0), ["k"], ("a_from", "a_to"), ("b_from", "b_to")).count() == 0
