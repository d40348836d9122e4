"""Properties of the jobs: stable results under repartitioning, laws of the
normalising functions, approximation bounds and round trips."""

import os

from pyspark.sql import functions as F

from tillpulse.plans import members, sales, warehouse
from tillpulse.sources.tables import Tables


def test_hash_sample_ignores_partitioning(spark, sf_dir):
    a = sorted(members.member_hash_sample(spark, sf_dir).collect())
    t = Tables(spark, sf_dir)
    shuffled = t.members.repartition(7, "tier")
    keep = F.substring(F.md5(F.col("member_id").cast("string")), 1, 1) == "0"
    b = sorted(shuffled.where(keep).select("member_id", "tier", "home_store_id").collect())
    assert a == b and 0 < len(a) < t.members.count()


def test_product_names_ignore_case_padding_and_width(spark):
    from tillpulse.functions.udfs import nfkc

    # Made-up names in mixed case, padding and full-width letters.
    df = spark.createDataFrame([(" Fresh Ｍｉｌｋ  Tea ",), ("fresh milk tea",), ("FRESH\tMILK TEA",)], "n string")
    norm = df.select(F.lower(F.trim(F.regexp_replace(nfkc(F.col("n")), r"\s+", " "))).alias("x")).distinct()
    assert [r.x for r in norm.collect()] == ["fresh milk tea"]


def test_approximate_shoppers_within_bounds(spark, sf_dir):
    approx = sales.approx_daily_shoppers(spark, sf_dir)
    t = Tables(spark, sf_dir)
    r = t.receipts.dropDuplicates(["receipt_id"]).where("status <> 'VOID'")
    exact = r.groupBy("store_id", F.to_date("opened_at").alias("day")).agg(
        F.count_distinct("member_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = approx.join(exact, ["store_id", "day"]).collect()
    assert len(j) == approx.count()
    close = [abs(x.members_est - x.exact) <= max(2, 0.1 * x.exact) for x in j]
    assert sum(close) >= 0.95 * len(j)
    assert all(x.receipts == x.n for x in j)


def test_identity_clusters_are_components(spark, sf_dir):
    got = {r.member_id: (r.cluster_id, r.cluster_size) for r in members.member_identity_clusters(spark, sf_dir).collect()}
    rows = Tables(spark, sf_dir).members.select("member_id", "email", "phone").collect()
    parent = {r.member_id: r.member_id for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for r in rows:
        keys = []
        if r.email is not None:
            keys.append(("e", r.email.strip(" ").lower()))
        digits = "".join(ch for ch in (r.phone or "") if ch.isdigit())
        if digits:
            keys.append(("p", digits))
        for k in keys:
            if k in by_key:
                a, b = find(r.member_id), find(by_key[k])
                parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = r.member_id
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    expect = {m: (min(c), len(c)) for c in comps.values() for m in c}
    assert got == expect


def test_member_profile_counts(spark, sf_dir):
    prof = {r.column_name: r for r in members.member_profile(spark, sf_dir).collect()}
    m = Tables(spark, sf_dir).members
    n = m.count()
    assert set(prof) == set(m.columns)
    for c in m.columns:
        assert prof[c].non_null + prof[c].nulls == n
        assert prof[c].distinct_values == m.where(F.col(c).isNotNull()).select(c).distinct().count()
    assert prof["joined_at"].min_ts is not None and prof["member_id"].min_num is not None
    assert prof["email"].min_num is None and prof["email"].min_ts is None


def test_star_schema_joins_back_to_lines(spark, sf_dir, tmp_path):
    out = warehouse.load_star(spark, sf_dir, str(tmp_path / "star"))
    fact = out["fact_line"]
    assert fact.where("date_key IS NULL OR store_key IS NULL OR product_key IS NULL OR member_key IS NULL").count() == 0
    back = (fact.join(out["dim_store"], "store_key").join(out["dim_product"].select("product_key", "product_id"), "product_key")
            .join(out["dim_member"].select("member_key", "member_id"), "member_key")
            .select("receipt_id", "line_no", "store_id", "product_id", "member_id"))
    t = Tables(spark, sf_dir)
    lines = t.receipt_lines.distinct().join(t.receipts.dropDuplicates(["receipt_id"]).select("receipt_id", "store_id", "member_id"), "receipt_id")
    known_p = t.products.select("product_id").withColumn("_p", F.lit(1))
    known_m = t.members.select("member_id").withColumn("_m", F.lit(1))
    expect = (lines.join(known_p, "product_id", "left").join(known_m, "member_id", "left")
              .select("receipt_id", "line_no", "store_id",
                      F.when(F.col("_p").isNotNull(), F.col("product_id")).alias("product_id"),
                      F.when(F.col("_m").isNotNull(), F.col("member_id")).alias("member_id")))
    assert back.count() == fact.count() == expect.count()
    assert back.exceptAll(expect).count() == 0
    again = warehouse.load_star(spark, sf_dir, str(tmp_path / "star2"))["dim_product"]
    assert sorted(again.select("product_key", "product_id").collect(), key=str) == \
        sorted(out["dim_product"].select("product_key", "product_id").collect(), key=str)


def test_refine_rerun_leaves_tables_unchanged(spark, sf_dir, tmp_path):
    out = str(tmp_path / "refine")
    first = {k: sorted(v.collect(), key=str) for k, v in warehouse.refine(spark, sf_dir, out).items()}
    second = {k: sorted(v.collect(), key=str) for k, v in warehouse.refine(spark, sf_dir, out).items()}
    assert first == second
    assert all(r.reason is not None for r in first["lines_rejected"])


def test_net_price_function_is_registered(spark, sf_dir):
    sales.net_price_function(spark, sf_dir)
    assert spark.sql("SELECT net_price(2.000, 1.25, 0.10) AS v").first().v == __import__("decimal").Decimal("2.40")


def _products(spark, folder):
    return Tables(spark, folder).products.select("product_id", "product_name", "brand", "is_active", "list_price").collect()
