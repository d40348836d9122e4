"""Till analytics: revenue reports, subtotals, rankings and receipt measures.

Conventions shared by every job here: a receipt is one row per receipt_id
(repeated loads collapse), a line is one distinct line row, money is summed as
exact decimals and turned into double only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillpulse.functions.calendar import local_date, month_start, whole_seconds_between
from tillpulse.functions.returns import ServeReturns
from tillpulse.functions.stats import finite_or_null
from tillpulse.functions.udfs import weighted_mean
from tillpulse.operators.cleaning import (
    STAFF_MEMBER_ID, distinct_lines, distinct_receipts, line_value, non_void,
)
from tillpulse.operators.joins import asof_join, band_join, left_join_nullable
from tillpulse.session import fresh_dir, prepare
from tillpulse.sources.tables import Tables, load_table
from tillpulse.sources.storage import stored, write_new


def _receipts(t: Tables, where=None) -> DataFrame:
    """Distinct receipts, optionally filtered. The filter runs before the
    deduplication (copies of a receipt are identical), so it reaches the scan."""
    r = t.receipts if where is None else t.receipts.where(where)
    return distinct_receipts(r)


NON_VOID = "status <> 'VOID'"
COMPLETED = "status = 'COMPLETED'"


def _lines(t: Tables) -> DataFrame:
    return distinct_lines(t.receipt_lines)


def _valued_lines(t: Tables, receipts: DataFrame) -> DataFrame:
    """Distinct lines of the given receipts with exact ``value`` and the receipt's columns."""
    lines = _lines(t).withColumn("value", line_value())
    return lines.join(receipts.drop("total_amount"), "receipt_id", "inner")


# --- batch revenue report -------------------------------------------------

def revenue_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly net revenue by store region and country.

    Lines are aggregated per receipt first (the receipt_id partitioning is
    reused by the join to receipts), then rolled up by region, country and the
    store-local month.
    """
    t = Tables(spark, input_dir)
    per_receipt = (
        _lines(t).groupBy("receipt_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_value()).alias("value"))
    )
    receipts = _receipts(t, NON_VOID).select("receipt_id", "store_id", "opened_at")
    stores = t.stores.select("store_id", "region_name", "country", "timezone")
    joined = per_receipt.join(receipts, "receipt_id").join(stores, "store_id")
    return (
        joined.withColumn("month", month_start(local_date("opened_at", "timezone")))
        .groupBy("region_name", "country", "month")
        .agg(F.sum("n_lines").cast("long").alias("line_count"),
             F.count(F.lit(1)).alias("receipt_count"),
             F.sum("value").cast("double").alias("revenue"))
    )


def run_revenue_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Entry point of the batch analysis job: read the typed tables from
    ``input_dir``, write the report as Parquet to the new ``output_dir``, return it."""
    return stored(revenue_report(spark, input_dir), output_dir)


def store_revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_revenue_report(spark, base_dir, fresh_dir(spark, "store_revenue_report"))


# --- subtotals -------------------------------------------------------------

def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t, NON_VOID).join(t.stores.select("store_id", "region_name"), "store_id")
    return (
        r.rollup("region_name", "store_id")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").cast("double").alias("total"),
             (F.grouping("region_name") + F.grouping("store_id")).cast("int").alias("level"))
        .select("region_name", "store_id", "level", "receipts", "total")
    )


def revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t, COMPLETED)
    return (
        r.cube("channel", "pay_method")
        .agg(F.grouping("channel").cast("int").alias("g_channel"),
             F.grouping("pay_method").cast("int").alias("g_pay"),
             F.count(F.lit(1)).alias("receipts"),
             F.sum("total_amount").cast("double").alias("total"))
    )


def receipt_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t)
    out = r.groupingSets([["store_id"], ["status"], []], "store_id", "status").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("member_id").alias("members"),
    )
    grp = F.when(F.col("_gid") == 1, "store").when(F.col("_gid") == 2, "status").otherwise("all")
    return out.select(grp.alias("grp"), "store_id", "status", "receipts", "members")


def store_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t, NON_VOID).select("receipt_id", "store_id", "member_id", "pos_no")
    per_store = r.groupBy("store_id").agg(F.count_distinct("member_id").alias("members"),
                                          F.count_distinct("pos_no").alias("tills"))
    products = (
        _lines(t).select("receipt_id", "product_id").where(F.col("product_id").isNotNull())
        .join(r.select("receipt_id", "store_id"), "receipt_id")
        .groupBy("store_id").agg(F.count_distinct("product_id").alias("products"))
    )
    return per_store.join(products, "store_id", "left").select(
        "store_id", "members", F.coalesce("products", F.lit(0)).alias("products"), "tills")


def approx_daily_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded-memory daily shopper estimate: HyperLogLog++ distinct members and
    a quantile sketch for the median till total."""
    t = Tables(spark, base_dir)
    r = _receipts(t, NON_VOID)
    return (
        r.groupBy("store_id", F.to_date("opened_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("receipts"),
             F.approx_count_distinct("member_id", 0.01).alias("members_est"),
             F.percentile_approx("total_amount", 0.5, 10000).cast("double").alias("median_total"))
    )


# --- per-receipt derivations ----------------------------------------------

def receipt_measures_long(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t).select(
        "receipt_id",
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("installments").cast("double").alias("installments"),
        ((F.unix_micros("closed_at") - F.unix_micros("opened_at")) / 1_000_000).cast("double").alias("duration_s"),
    )
    return r.unpivot("receipt_id", ["total_amount", "installments", "duration_s"], "measure", "value")


def repeated_line_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).receipt_lines
    return lines.exceptAll(lines.distinct())


def late_receipt_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t, NON_VOID).join(t.stores.select("store_id", "timezone"), "store_id") \
        .withColumn("business_date", local_date("opened_at")) \
        .withColumn("load_date", F.to_date("ingested_at"))
    late = r.where(F.col("load_date") > F.date_add("business_date", 1))
    return late.groupBy("store_id", "business_date").agg(
        F.count(F.lit(1)).alias("late_receipts"),
        F.sum("total_amount").cast("double").alias("late_total"),
        F.min("load_date").alias("first_late_load"),
        F.max("load_date").alias("last_late_load"),
    )


def refund_origin_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t)
    refunds = _receipts(t, "status = 'REFUND'").select(
        "receipt_id", "orig_receipt_id", "store_id", "opened_at", "total_amount")
    orig = r.select(F.col("receipt_id").alias("o_id"), F.col("store_id").alias("o_store"),
                    F.col("opened_at").alias("o_opened"), F.col("total_amount").alias("o_total"))
    j = left_join_nullable(refunds, orig, "orig_receipt_id", "o_id") \
        .withColumn("_found", F.col("o_store").isNotNull())
    found = F.when(F.col("orig_receipt_id").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_found"))
    ok = F.col("_found")
    days = ((F.unix_micros("opened_at") - F.unix_micros("o_opened")) / 86_400_000_000).cast("int")
    return j.select(
        "receipt_id", "orig_receipt_id", found.alias("orig_found"),
        F.when(ok, F.col("store_id") == F.col("o_store")).alias("same_store"),
        F.when(ok, days).alias("days_after"),
        F.when(ok, F.abs("total_amount") > F.col("o_total")).alias("exceeds"),
    )


def receipt_local_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t).join(t.stores.select("store_id", "timezone"), "store_id")
    lt = F.convert_timezone(F.lit("UTC"), F.col("timezone"), F.col("opened_at").cast("timestamp_ntz"))
    r = r.withColumn("local_opened", lt).withColumn("local_date", F.to_date("local_opened"))
    return r.select(
        "receipt_id", "local_opened", "local_date",
        (F.weekday("local_date") + 1).cast("int").alias("iso_weekday"),
        F.weekofyear("local_date").cast("int").alias("iso_week"),
        F.hour("local_opened").cast("int").alias("local_hour"),
        month_start(F.col("local_date")).alias("month_start"),
        whole_seconds_between("opened_at", "closed_at").cast("long").alias("duration_s"),
        F.datediff("local_date", F.lit("2025-01-01").cast("date")).cast("int").alias("day_index"),
    )


def receipt_unit_value(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    items = _lines(t).groupBy("receipt_id").agg(F.sum("qty").alias("_items"))
    r = _receipts(t).select("receipt_id", "total_amount").join(items, "receipt_id")
    total = F.col("total_amount")
    return r.select(
        "receipt_id",
        F.col("_items").cast("double").alias("items"),
        F.when(F.col("_items") != 0, F.round(total / F.col("_items"), 2)).cast("double").alias("avg_item"),
        F.when(total > 0, F.log10(total.cast("double"))).alias("log10_total"),
        F.floor(total).cast("long").alias("total_floor"),
        F.abs(total).cast("double").alias("abs_total"),
    )


def receipt_size_class(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _receipts(Tables(spark, base_dir))
    size = (F.when(F.col("status") == "VOID", "void").when(F.col("status") == "REFUND", "refund")
            .when(F.col("total_amount") < 10, "small").when(F.col("total_amount") < 50, "medium")
            .otherwise("large"))
    shopper = (F.when(F.col("member_id").isNull(), "anonymous")
               .when(F.col("member_id") == STAFF_MEMBER_ID, "staff").otherwise("member"))
    return r.select("receipt_id", "status", size.alias("size_class"),
                    F.coalesce("pay_method", F.lit("none")).alias("payer"), shopper.alias("shopper"))


def instalment_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per instalment; cents are split evenly and the remainder goes on the first."""
    t = Tables(spark, base_dir)
    r = _receipts(t, f"{COMPLETED} AND installments >= 2") \
        .join(t.stores.select("store_id", "timezone"), "store_id")
    r = r.select("receipt_id", local_date("opened_at").alias("_d"), F.col("installments").alias("k"),
                 (F.col("total_amount") * 100).cast("decimal(20,0)").alias("c"))
    r = r.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("k"))))
    base = F.floor(F.col("c") / F.col("k"))
    cents = base + F.when(F.col("n") == 1, F.col("c") - F.col("k") * base).otherwise(F.lit(0))
    return r.select("receipt_id", F.col("n").cast("int").alias("n"),
                    F.add_months("_d", F.col("n")).alias("due_date"),
                    (cents.cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("amount"))


NET_PRICE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION net_price(qty DECIMAL(12,3), unit_price DECIMAL(12,2), discount DECIMAL(12,2))
RETURNS DECIMAL(18,2)
RETURN CAST(round(qty * unit_price - coalesce(discount, 0), 2) AS DECIMAL(18,2))
"""


def register_net_price(spark: SparkSession) -> None:
    """Register the SQL function ``net_price(qty, unit_price, discount)`` in the session."""
    spark.sql(NET_PRICE_SQL)


def net_price_function(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    register_net_price(spark)
    view = f"lines_{fresh_dir(spark, 'v').rsplit('-', 1)[-1]}"
    _lines(t).createOrReplaceTempView(view)
    return spark.sql(f"SELECT receipt_id, line_no, net_price(qty, unit_price, discount) AS net FROM {view}")


def line_net_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).receipt_lines
    gross = F.col("qty") * F.col("unit_price")
    disc = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(12,2)"))
    pct = F.when(gross != 0, F.round(F.lit(100) * disc / gross, 2))
    return lines.select("receipt_id", "line_no", "product_id",
                        gross.cast("double").alias("gross"), disc.cast("double").alias("discount_amt"),
                        (gross - disc).cast("double").alias("net"), pct.cast("double").alias("discount_pct"))


# --- ranges, as-of and enrichment joins ------------------------------------

RECEIPT_BANDS = [(0.0, 5.0), (5.0, 20.0), (20.0, 50.0), (50.0, 100.0), (100.0, 500.0), (500.0, None)]


def receipt_amount_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    bands = spark.createDataFrame(RECEIPT_BANDS, "band_lo double, band_hi double")
    r = _receipts(t, NON_VOID).select("receipt_id", F.col("total_amount"))
    matched = band_join(r, bands, F.col("total_amount").cast("double"))
    agg = matched.groupBy("band_lo").agg(F.count(F.lit(1)).alias("receipts"),
                                         F.sum("total_amount").alias("_total"))
    return bands.join(agg, "band_lo", "left").select(
        "band_lo", "band_hi", F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total"))


def line_price_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = _lines(t).select("receipt_id", "line_no", "product_id", "unit_price", "scanned_at")
    prices = t.price_changes.select("product_id", "effective_from", "price_change_id",
                                    F.col("price").alias("list_price"))
    j = asof_join(lines, prices, by="product_id", left_ts="scanned_at", right_ts="effective_from",
                  right_tiebreak="price_change_id", right_cols=["price_change_id", "list_price"])
    return j.select("receipt_id", "line_no", "product_id", "unit_price", "price_change_id", "list_price",
                    (F.col("unit_price") - F.col("list_price")).cast("double").alias("price_gap"))


def lines_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = _lines(t).select("receipt_id", "line_no", "qty", "product_id")
    receipts = _receipts(t).select("receipt_id", "store_id", "member_id")
    stores = t.stores.select("store_id", "region_name")
    products = t.products.select("product_id", "product_name", "brand", "category_id")
    categories = t.categories.select(F.col("category_id"), "category_name")
    members = t.members.select("member_id", "tier")
    j = lines.join(receipts, "receipt_id", "left")
    j = left_join_nullable(j, stores, "store_id")
    j = left_join_nullable(j, products, "product_id")
    j = left_join_nullable(j, categories, "category_id")
    j = left_join_nullable(j, members, "member_id")
    return j.select("receipt_id", "line_no", "qty", "store_id", "region_name", "product_name", "brand",
                    "category_name", "tier")


# --- rankings ----------------------------------------------------------------

def _product_revenue(t: Tables, receipts: DataFrame) -> DataFrame:
    return _valued_lines(t, receipts).where(F.col("product_id").isNotNull())


def top_brand_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-step ranking: the five leading brands, then each brand's three leading stores."""
    t = Tables(spark, base_dir)
    lines = _product_revenue(t, _receipts(t, NON_VOID).select("receipt_id", "store_id")) \
        .join(t.products.where(F.col("brand").isNotNull()).select("product_id", "brand"), "product_id")
    by_store = lines.groupBy("brand", "store_id").agg(F.sum("value").alias("rev"))
    brands = by_store.groupBy("brand").agg(F.sum("rev").alias("brand_rev"))
    top = brands.orderBy(F.desc("brand_rev"), F.asc("brand")).limit(5) \
        .withColumn("brand_rank", F.row_number().over(Window.orderBy(F.desc("brand_rev"), F.asc("brand"))))
    w = Window.partitionBy("brand").orderBy(F.desc("rev"), F.asc("store_id"))
    ranked = by_store.join(F.broadcast(top.select("brand", "brand_rank")), "brand") \
        .withColumn("store_rank", F.row_number().over(w)).where(F.col("store_rank") <= 3)
    return ranked.select("brand", F.col("brand_rank").cast("int"), "store_id",
                         F.col("store_rank").cast("int"), F.col("rev").cast("double").alias("revenue"))


def top_receipts_page(spark: SparkSession, base_dir: str, skip: int = 10, take: int = 20) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` by total: a distributed top-k, numbered afterwards."""
    r = _receipts(Tables(spark, base_dir)).select("receipt_id", "store_id", "total_amount")
    order = [F.desc("total_amount"), F.asc("receipt_id")]
    top = r.orderBy(*order).limit(skip + take)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("position") > skip).select("position", "receipt_id", "store_id", "total_amount")


def top_products_per_store(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t, COMPLETED).select("receipt_id", "store_id")
    sold = _product_revenue(t, r).groupBy("store_id", "product_id").agg(F.sum("qty").cast("double").alias("qty_sold"))
    w = Window.partitionBy("store_id").orderBy(F.desc("qty_sold"))
    return sold.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= k) \
        .select("store_id", "product_id", "qty_sold", F.col("rnk").cast("int"))


def product_rank_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rev = _product_revenue(t, _receipts(t, NON_VOID).select("receipt_id")) \
        .groupBy("product_id").agg(F.sum("value").alias("_rev"))
    p = t.products.select("product_id", "category_id").join(rev, "product_id", "left") \
        .withColumn("revenue", F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)))
    w = Window.partitionBy("category_id").orderBy(F.desc("revenue"))
    return p.select(
        "product_id", "category_id", "revenue",
        F.rank().over(w).cast("int").alias("rnk"), F.dense_rank().over(w).cast("int").alias("dense_rnk"),
        F.row_number().over(Window.partitionBy("category_id").orderBy(F.desc("revenue"), F.asc("product_id")))
        .cast("int").alias("row_no"),
    )


def product_sales_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    sold = _lines(t).groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("qty").alias("_qty"))
    p = t.products.select(F.col("product_id").alias("p_id"), "product_name")
    j = p.join(sold, p["p_id"] == sold["product_id"], "full_outer")
    return j.select(F.coalesce("p_id", "product_id").alias("product_id"), "product_name",
                    F.coalesce("_lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("_qty").cast("double"), F.lit(0.0)).alias("qty_sold"))


def refund_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = _product_revenue(t, _receipts(t).select("receipt_id", "status"))
    sold = F.sum(F.when((F.col("qty") > 0) & (F.col("status") == "COMPLETED"), F.col("qty")))
    back = F.sum(F.when((F.col("qty") < 0) & (F.col("status") == "REFUND"), F.col("qty")))
    agg = lines.groupBy("product_id").agg(F.coalesce(sold, F.lit(0)).cast("double").alias("sold_qty"),
                                          (-F.coalesce(back, F.lit(0))).cast("double").alias("refunded_qty"))
    return agg.where((F.col("sold_qty") != 0) | (F.col("refunded_qty") != 0)).withColumn(
        "refund_rate", F.when(F.col("sold_qty") != 0, F.col("refunded_qty") / F.col("sold_qty")))


def basket_pairs(spark: SparkSession, base_dir: str, min_baskets: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` completed baskets.

    Products held by fewer than ``min_baskets`` baskets cannot be in such a
    pair, so they are removed before the per-basket self-join (exact pruning);
    pairs are then formed only inside each basket.
    """
    t = Tables(spark, base_dir)
    done = _receipts(t, COMPLETED).select("receipt_id")
    items = _lines(t).where(F.col("product_id").isNotNull()).select("receipt_id", "product_id") \
        .join(done, "receipt_id").distinct()
    n_baskets = items.agg(F.count_distinct("receipt_id")).scalar()
    holding = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("h"))
    frequent = holding.where(F.col("h") >= min_baskets)
    kept = items.join(frequent.select("product_id"), "product_id")
    a = kept.select("receipt_id", F.col("product_id").alias("product_a"))
    b = kept.select("receipt_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "receipt_id").where(F.col("product_a") < F.col("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")) \
        .where(F.col("baskets") >= min_baskets)
    ha = frequent.select(F.col("product_id").alias("product_a"), F.col("h").alias("ha"))
    hb = frequent.select(F.col("product_id").alias("product_b"), F.col("h").alias("hb"))
    j = pairs.join(ha, "product_a").join(hb, "product_b").withColumn("B", n_baskets)
    support = F.col("baskets") / F.col("B")
    return j.select(
        "product_a", "product_b", "baskets", support.alias("support"),
        (F.col("baskets") / F.col("ha")).alias("confidence"),
        (support / ((F.col("ha") / F.col("B")) * (F.col("hb") / F.col("B")))).alias("lift"),
    )


def brand_share_top_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = _product_revenue(t, _receipts(t, NON_VOID).select("receipt_id")) \
        .join(t.products.select("product_id", "category_id", "brand"), "product_id")
    by_brand = lines.groupBy("category_id", F.coalesce("brand", F.lit("(none)")).alias("brand")) \
        .agg(F.sum("value").alias("rev"))
    w = Window.partitionBy("category_id").orderBy(F.desc("rev"), F.asc("brand"))
    ranked = by_brand.withColumn("_rn", F.row_number().over(w))
    labelled = ranked.select(
        "category_id",
        F.when(F.col("_rn") <= n, F.col("brand")).otherwise(F.lit("other")).alias("brand"),
        F.when(F.col("_rn") <= n, F.col("_rn")).otherwise(F.lit(n + 1)).cast("int").alias("rnk"),
        "rev",
    )
    out = labelled.groupBy("category_id", "brand", "rnk").agg(F.sum("rev").alias("rev"))
    cat_total = F.sum("rev").over(Window.partitionBy("category_id"))
    return out.select("category_id", "brand", "rnk", F.col("rev").cast("double").alias("revenue"),
                      F.when(cat_total != 0, F.col("rev").cast("double") / cat_total.cast("double")).alias("share"))


def store_period_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _receipts(t, NON_VOID).join(t.stores.select("store_id", "timezone"), "store_id") \
        .withColumn("month", month_start(local_date("opened_at")))
    m = r.groupBy("store_id", "month").agg(F.sum("total_amount").alias("_rev"))
    ytd_w = Window.partitionBy("store_id", F.year("month")).orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumn("ytd", F.sum("_rev").over(ytd_w))
    prev = m.select("store_id", F.add_months("month", 1).alias("month"), F.col("_rev").alias("_prev"))
    j = m.join(prev, ["store_id", "month"], "left")
    rev, pr = F.col("_rev").cast("double"), F.col("_prev").cast("double")
    return j.select("store_id", "month", rev.alias("revenue"), F.col("ytd").cast("double").alias("ytd"),
                    pr.alias("prev_revenue"),
                    F.when(pr != 0, 100 * (rev - pr) / pr).alias("mom_pct"))


def discount_response(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    done = _receipts(t, COMPLETED).select("receipt_id")
    lines = _lines(t).where((F.col("qty") > 0) & (F.col("unit_price") != 0)).join(done, "receipt_id") \
        .join(t.products.select("product_id", "category_id"), "product_id")
    x = (F.coalesce(F.col("discount"), F.lit(0)) / (F.col("qty") * F.col("unit_price"))).cast("double")
    pts = lines.select("category_id", x.alias("x"), F.col("qty").cast("double").alias("y"))
    # Built from the population moments, whose divisions are guarded, because
    # corr and regr_slope divide by a zero variance inside the aggregate.
    agg = pts.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("_cov"), F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        F.stddev_samp("y").alias("sd_qty"))
    slope = finite_or_null(F.try_divide(F.col("_cov"), F.col("_vx")))
    corr = finite_or_null(F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return agg.select("category_id", "n", corr.alias("corr"), slope.alias("slope"),
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept"), finite_or_null(F.col("sd_qty")).alias("sd_qty"))


def store_channel_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every store against every channel seen in receipts, zero-filled.

    The channel list is a scalar subquery (a handful of values); each store
    row expands it, then the counts are left-joined on (store, channel).
    """
    t = Tables(spark, base_dir)
    r = _receipts(t)
    channels = r.agg(F.array_sort(F.collect_set("channel"))).scalar()
    grid = t.stores.select("store_id", F.explode(channels).alias("channel"))
    counts = non_void(r).groupBy("store_id", "channel").agg(F.count(F.lit(1)).alias("_n"))
    return grid.join(counts, ["store_id", "channel"], "left") \
        .select("store_id", "channel", F.coalesce("_n", F.lit(0)).cast("long").alias("receipts"))


STORE_RECEIPTS_SQL = """
SELECT DISTINCT receipt_id, opened_at, member_id, total_amount
FROM IDENTIFIER(:view)
WHERE store_id = :store_id AND status = 'COMPLETED'
  AND opened_at >= :start_ts AND opened_at < :end_ts
"""


def store_param_query(spark: SparkSession, base_dir: str, store_id: int = 1001,
                      start: str = "2025-03-01 00:00:00", end: str = "2025-04-01 00:00:00") -> DataFrame:
    """A parameterised SQL text: values are bound as named parameters, never pasted in.

    Copies of a receipt collapse after the filters, which therefore reach the scan."""
    import datetime as dt

    t = Tables(spark, base_dir)
    view = "receipts_" + fresh_dir(spark, "v").rsplit("-", 1)[-1]
    t.receipts.createOrReplaceTempView(view)
    utc = dt.timezone.utc
    args = {
        "view": view,
        "store_id": store_id,
        "start_ts": dt.datetime.fromisoformat(start).replace(tzinfo=utc),
        "end_ts": dt.datetime.fromisoformat(end).replace(tzinfo=utc),
    }
    return spark.sql(STORE_RECEIPTS_SQL, args=args)


def weighted_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity-weighted average price through a user aggregate (see ``weighted_mean``)."""
    lines = _lines(Tables(spark, base_dir)).where((F.col("qty") > 0) & F.col("product_id").isNotNull())
    return weighted_mean(lines, "product_id", "unit_price", "qty").select(
        "product_id", F.col("n").alias("lines"), F.col("weight").alias("qty"), F.col("mean").alias("avg_price"))


def price_change_effect(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Quantity sold in the ``days`` UTC days before each price change and in
    the ``days`` days from the change's own day on, with the old and new price.

    Lines are first reduced to (product, day) quantities, so the range join to
    the price changes touches one row per product and day, however many lines
    a popular product has.
    """
    t = Tables(spark, base_dir)
    done = _receipts(t, COMPLETED).select("receipt_id")
    daily = _lines(t).where((F.col("qty") > 0) & F.col("product_id").isNotNull()).join(done, "receipt_id") \
        .groupBy("product_id", F.to_date("scanned_at").alias("day")).agg(F.sum("qty").alias("q"))
    w = Window.partitionBy("product_id").orderBy("effective_from", "price_change_id")
    changes = t.price_changes.withColumn("old_price", F.lag("price").over(w)) \
        .where(F.col("reason") != "initial") \
        .select("price_change_id", "product_id", "reason", "effective_from", "old_price",
                F.col("price").alias("new_price"), F.to_date("effective_from").alias("_d"))
    near = changes.join(daily, "product_id") \
        .where((F.col("day") >= F.date_sub("_d", days)) & (F.col("day") < F.date_add("_d", days)))
    sums = near.groupBy("price_change_id").agg(
        F.sum(F.when(F.col("day") < F.col("_d"), F.col("q"))).alias("_before"),
        F.sum(F.when(F.col("day") >= F.col("_d"), F.col("q"))).alias("_after"))
    out = changes.join(sums, "price_change_id", "left")
    return out.select("price_change_id", "product_id", "reason", "effective_from", "old_price", "new_price",
                      F.coalesce(F.col("_before").cast("double"), F.lit(0.0)).alias("qty_before"),
                      F.coalesce(F.col("_after").cast("double"), F.lit(0.0)).alias("qty_after"))


def store_takings_forecast(spark: SparkSession, base_dir: str, as_of: str = "2025-06-01", days: int = 30,
                           weeks: int = 21) -> DataFrame:
    """Daily takings of every store for the ``days`` days from ``as_of``, beside the actual ones.

    A store's forecast is its mean daily takings over the ``weeks`` weeks
    before, times how the whole chain does on that weekday. Single stores
    sell too little on some days for a weekday pattern of their own. Only
    receipts of earlier local days are used.
    """
    t = Tables(spark, base_dir)
    daily = _receipts(t, NON_VOID).join(t.stores.select("store_id", "timezone").distinct(), "store_id") \
        .groupBy("store_id", local_date("opened_at").alias("day")) \
        .agg(F.coalesce(F.sum("total_amount").cast("double"), F.lit(0.0)).alias("actual"))
    start = F.lit(as_of).cast("date")
    before = daily.where(F.col("day") < start)
    recent = F.col("day") >= F.date_sub(start, 7 * weeks)
    means = before.groupBy("store_id").agg((F.coalesce(F.sum(F.when(recent, F.col("actual"))), F.lit(0.0)) / (7 * weeks)).alias("_mean"))
    chain = before.where(recent)
    shape = chain.groupBy(F.weekday("day").alias("_weekday")).agg(F.sum("actual").alias("_sum")) \
        .select("_weekday", F.try_divide(7 * F.col("_sum"), chain.agg(F.sum("actual")).scalar()).alias("_factor"))
    ahead = means.withColumn("day", F.explode(F.sequence(start, F.date_add(start, days - 1)))) \
        .withColumn("_weekday", F.weekday("day")).join(shape, "_weekday", "left")
    return ahead.join(daily, ["store_id", "day"], "left").select(
        "store_id", "day", F.coalesce("actual", F.lit(0.0)).alias("actual"),
        (F.col("_mean") * F.coalesce("_factor", F.lit(1.0))).alias("forecast"))


def returns_without_receipt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods returned without a receipt, matched to the member's earlier purchases, oldest first.

    Only products that the member has returned this way go through the table function.
    """
    t = Tables(spark, base_dir)
    receipts = _receipts(t, NON_VOID).where(F.col("member_id").isNotNull()) \
        .select("receipt_id", "member_id", "opened_at", "status", "orig_receipt_id")
    qty, none = F.col("qty"), F.lit(0).cast("decimal(22,3)")
    bought = F.sum(F.when((qty > 0) & (F.col("status") == "COMPLETED"), qty))
    returned = -F.sum(F.when((qty < 0) & F.col("orig_receipt_id").isNull(), qty))
    moves = distinct_lines(t.receipt_lines.where(F.col("product_id").isNotNull())).join(receipts, "receipt_id") \
        .groupBy("receipt_id", "product_id", "member_id", "opened_at") \
        .agg(F.coalesce(bought, none).alias("bought"), F.coalesce(returned, none).alias("returned"))
    for_return = moves.where("returned > 0").select("member_id", "product_id").distinct()
    moves = moves.join(for_return, ["member_id", "product_id"], "left_semi")
    # A receipt that takes back and sells the same product serves its return first.
    parts = moves.where("returned > 0").withColumn("bought", none).withColumn("sells", F.lit(0)) \
        .unionByName(moves.where("bought > 0").withColumn("returned", none).withColumn("sells", F.lit(1)))
    return ServeReturns(parts.asTable().partitionBy("member_id", "product_id").orderBy("opened_at", "sells", "receipt_id"))


def combine_loads(first: DataFrame, second: DataFrame, combined_dir: str) -> DataFrame:
    """Write two loads as one table, repeats kept, and return the rows that both hold.

    A row comes as often as in the load that has it fewer times. Both steps
    count equal rows before they are exchanged.
    """
    write_new(first.unionAll(second), combined_dir)
    return first.intersectAll(second)
