"""Loyalty-member analytics: buyer sets, receipt histories, scores, links and exports.

Receipts are one row per receipt_id; "buying" means a receipt with status
other than VOID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillpulse.operators.cleaning import distinct_receipts, non_void
from tillpulse.operators.graph import connected_components, forest_roots
from tillpulse.operators.joins import asof_join
from tillpulse.operators.ranking import positions, tile
from tillpulse.operators.series import previous_rows, running_sum
from tillpulse.session import fresh_dir
from tillpulse.sources.storage import stored
from tillpulse.sources.tables import Tables

Q1 = ("2025-01-01 00:00:00", "2025-04-01 00:00:00")
Q2 = ("2025-04-01 00:00:00", "2025-07-01 00:00:00")


def _member_receipts(t: Tables) -> DataFrame:
    return distinct_receipts(non_void(t.receipts).where(F.col("member_id").isNotNull()))


def _buyers(t: Tables, *periods: tuple[str, str]) -> DataFrame:
    """Members with a non-void receipt in any of the periods. Copies of a receipt
    add no member, so the filters apply to the scan and one distinct is enough."""
    inside = F.lit(False)
    for period in periods:
        lo, hi = (F.lit(x).cast("timestamp") for x in period)
        inside = inside | ((F.col("opened_at") >= lo) & (F.col("opened_at") < hi))
    return non_void(t.receipts).where(F.col("member_id").isNotNull() & inside).select("member_id").distinct()


def buyers_either_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return _buyers(Tables(spark, base_dir), Q1, Q2)


def buyers_both_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _buyers(t, Q1).join(_buyers(t, Q2), "member_id", "left_semi")


def lapsed_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _buyers(t, Q1).join(_buyers(t, Q2), "member_id", "left_anti")


def members_who_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    """Semi join against the distinct buyer ids (collapsed map-side, so a member
    with a huge share of receipts is one row before the shuffle)."""
    t = Tables(spark, base_dir)
    buyers = non_void(t.receipts).where(F.col("member_id").isNotNull()).select("member_id").distinct()
    return t.members.join(buyers, "member_id", "left_semi").select("member_id", "tier", "home_store_id")


def members_without_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    refunders = t.receipts.where((F.col("status") == "REFUND") & F.col("member_id").isNotNull()) \
        .select("member_id").distinct()
    return t.members.join(refunders, "member_id", "left_anti").select("member_id", "tier")


def member_last_two_receipts(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Top-k per member; the rank filter lets Spark keep only k rows per member
    before the shuffle (window group limit)."""
    t = Tables(spark, base_dir)
    w = Window.partitionBy("member_id").orderBy(F.desc("opened_at"), F.desc("receipt_id"))
    recent = _member_receipts(t).select("member_id", "receipt_id", "opened_at", "total_amount") \
        .withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= k)
    return t.members.select("member_id").join(recent, "member_id", "left") \
        .select("member_id", F.col("recency").cast("int"), "receipt_id", "opened_at", "total_amount")


LARGEST_RECEIPT_SQL = """
SELECT r.member_id, r.receipt_id, r.total_amount
FROM IDENTIFIER(:view) r
WHERE r.total_amount = (SELECT max(x.total_amount) FROM IDENTIFIER(:view) x WHERE x.member_id = r.member_id)
"""


def member_largest_receipt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlated scalar subquery; Spark decorrelates it into an aggregate and a join."""
    t = Tables(spark, base_dir)
    view = "member_receipts_" + fresh_dir(spark, "v").rsplit("-", 1)[-1]
    _member_receipts(t).createOrReplaceTempView(view)
    return spark.sql(LARGEST_RECEIPT_SQL, args={"view": view})


def receipts_with_members(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = distinct_receipts(t.receipts.where(F.col("member_id").isNotNull())) \
        .select("receipt_id", "store_id", "opened_at", "member_id")
    return r.join(t.members.select("member_id", "tier", "full_name"), "member_id") \
        .select("receipt_id", "store_id", "opened_at", "member_id", "tier", "full_name")


def member_hash_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 1-in-16 sample: the first hex digit of MD5(member_id) is '0'."""
    m = Tables(spark, base_dir).members
    keep = F.substring(F.md5(F.col("member_id").cast("string")), 1, 1) == "0"
    return m.where(keep).select("member_id", "tier", "home_store_id")


def member_receipt_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's receipt ids in (opened_at, receipt_id) order, built by a
    partial (map-side) collect and one sort of the member's list."""
    t = Tables(spark, base_dir)
    r = _member_receipts(t).select("member_id", "receipt_id", "opened_at")
    agg = r.groupBy("member_id").agg(
        F.array_sort(F.collect_list(F.struct("opened_at", "receipt_id"))).alias("_l"),
        F.count(F.lit(1)).alias("n"), F.min("opened_at").alias("first_at"), F.max("opened_at").alias("last_at"))
    return agg.select("member_id", F.transform("_l", lambda x: x["receipt_id"]).alias("receipt_ids"),
                      "n", "first_at", "last_at")


def _spend(t: Tables) -> DataFrame:
    return _member_receipts(t).groupBy("member_id").agg(
        F.max("opened_at").alias("last_at"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("_money"))


def member_rfm(spark: SparkSession, base_dir: str, period_end: str = "2025-07-01") -> DataFrame:
    """RFM quintiles. Scores are tiles of a global order, computed from
    range-partitioned positions rather than one global window."""
    t = Tables(spark, base_dir)
    s = _spend(t).select(
        "member_id",
        F.datediff(F.lit(period_end).cast("date"), F.to_date("last_at")).cast("int").alias("recency_days"),
        "frequency", F.col("_money").cast("double").alias("monetary"))

    def score(df: DataFrame, order, name: str) -> DataFrame:
        p = positions(df, [], order)
        return p.withColumn(name, tile(F.col("_pos"), F.col("_n"), 5)).drop("_pos", "_n")

    s = score(s, [F.desc("recency_days"), F.asc("member_id")], "r_score")
    s = score(s, [F.asc("frequency"), F.asc("member_id")], "f_score")
    s = score(s, [F.asc("monetary"), F.asc("member_id")], "m_score")
    seg = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return s.select("member_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                    seg.alias("segment"))


def member_rfm_history(spark: SparkSession, base_dir: str, first: str = "2025-01-01", last: str = "2025-06-01") -> DataFrame:
    """Each month's RFM segments from all receipts up to the month's end, with the
    member's segment of the month before.

    Receipts are summed per member and month first; each sum then counts in
    its own and all later months.
    """
    lo, hi = (F.lit(x).cast("date") for x in (first, last))
    monthly = _member_receipts(Tables(spark, base_dir)) \
        .where(F.col("opened_at") < F.add_months(hi, 1).cast("timestamp")) \
        .groupBy("member_id", F.greatest(F.trunc("opened_at", "month"), lo).alias("_from")).agg(
            F.max("opened_at").alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_money"))
    s = monthly.withColumn("month", F.explode(F.sequence("_from", hi, F.expr("interval 1 month")))) \
        .groupBy("month", "member_id").agg(
            F.datediff(F.add_months("month", 1), F.to_date(F.max("_last"))).cast("int").alias("recency_days"),
            F.sum("_n").alias("frequency"), F.sum("_money").cast("double").alias("monetary"))
    for name, order in (("r_score", F.desc("recency_days")), ("f_score", F.asc("frequency")), ("m_score", F.asc("monetary"))):
        s = positions(s, ["month"], [order, F.asc("member_id")]) \
            .withColumn(name, tile(F.col("_pos"), F.col("_n"), 5)).drop("_pos", "_n")
    s = s.withColumn("segment", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))
    # Once bought, a member is in every later month, so the row before is the month before.
    before = F.lag("segment").over(Window.partitionBy("member_id").orderBy("month"))
    return s.select("month", "member_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                    "segment", before.alias("prev_segment"))


def revenue_by_tier_held(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue by the tier each member held when buying.

    Of a member's changes up to the purchase the latest in feed order decides,
    and a deleted member counts as 'left'; without changes the snapshot's tier
    holds. Receipts are summed per member, month and change before the snapshot
    is joined, so a very active card is a few rows there.
    """
    t = Tables(spark, base_dir)
    newest = F.max("change_seq").over(Window.partitionBy("member_id").orderBy("changed_at"))
    held = F.when(F.col("op") == "D", "left").otherwise(F.coalesce("tier", F.lit("unknown")))
    # A change that arrives after a later one in feed order never decides.
    changes = t.member_updates.dropDuplicates(["change_seq"]).withColumn("_newest", newest) \
        .where(F.col("change_seq") == F.col("_newest")).select("member_id", "changed_at", "change_seq", held.alias("_held"))
    r = _member_receipts(t).select("member_id", "opened_at", "total_amount")
    r = asof_join(r, changes, by="member_id", left_ts="opened_at", right_ts="changed_at",
                  right_tiebreak="change_seq", right_cols=["_held"])
    sums = r.groupBy(F.trunc("opened_at", "month").alias("month"), "member_id", "_held").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_money"))
    tier = F.coalesce("_held", "tier", F.lit("unknown"))
    return sums.join(t.members.select("member_id", "tier"), "member_id", "left").groupBy("month", tier.alias("tier")).agg(
        F.sum("_n").alias("receipts"), F.count_distinct("member_id").alias("members"),
        F.sum("_money").cast("double").alias("revenue"))


def member_spend_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deciles, percent rank and cumulative share of spend within tier.

    Positions come from range-partitioned slices; rank and cumulative count
    are the first and last positions of each (tier, spend) tie group.
    """
    t = Tables(spark, base_dir)
    s = _spend(t).select("member_id", F.col("_money").cast("double").alias("spend")) \
        .join(t.members.select("member_id", "tier"), "member_id")
    p = positions(s, ["tier"], [F.desc("spend"), F.asc("member_id")])
    ties = p.groupBy("tier", "spend").agg(F.min("_pos").alias("_rank"), F.max("_pos").alias("_upto"))
    j = p.join(ties, ["tier", "spend"])
    n = F.col("_n")
    return j.select(
        "member_id", "tier", "spend",
        tile(F.col("_pos"), n, 10).alias("decile"),
        F.when(n > 1, (F.col("_rank") - 1) / (n - 1)).otherwise(F.lit(0.0)).cast("double").alias("pct_rank"),
        (F.col("_upto") / n).cast("double").alias("cume"),
    )


def _day(ts: str = "opened_at"):
    return F.date_trunc("day", F.col(ts))


def member_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total and three-receipt moving average, computed in daily slices
    of each member's history so a very active card is spread over many tasks."""
    t = Tables(spark, base_dir)
    r = _member_receipts(t).select("member_id", "receipt_id", "opened_at", F.col("total_amount").alias("_amt"))
    keys, order = ["member_id"], ["opened_at", "receipt_id"]
    r = running_sum(r, keys, order, _day(), F.col("_amt"), "_run")
    r = previous_rows(r, keys, order, _day(), ["_amt"], 2, "_prev")
    prev_sum = F.aggregate("_prev", F.lit(0).cast("decimal(20,2)"), lambda acc, x: (acc + x["_amt"]).cast("decimal(20,2)"))
    avg3 = (F.col("_amt") + prev_sum) / (F.size("_prev") + 1)
    return r.select("member_id", "receipt_id", "opened_at", F.col("_amt").cast("double").alias("total_amount"),
                    F.col("_run").cast("double").alias("running_total"), avg3.cast("double").alias("moving_avg_3"))


def member_shopping_trips(spark: SparkSession, base_dir: str, gap_hours: int = 2) -> DataFrame:
    """Sessionise each member's receipts: a pause longer than ``gap_hours`` starts a trip.

    The previous receipt and the running trip count come from daily slices,
    then trips are aggregated (partially, map-side) by (member, trip)."""
    t = Tables(spark, base_dir)
    r = _member_receipts(t).select("member_id", "receipt_id", "opened_at", "store_id")
    keys, order = ["member_id"], ["opened_at", "receipt_id"]
    r = previous_rows(r, keys, order, _day(), ["opened_at"], 1, "_prev")
    prev_at = F.try_element_at("_prev", F.lit(1))["opened_at"]
    gap = F.unix_micros("opened_at") - F.unix_micros(prev_at)
    r = r.withColumn("_new", F.when(prev_at.isNull() | (gap > gap_hours * 3_600_000_000), 1).otherwise(0))
    trips = running_sum(r, keys, order, _day(), F.col("_new"), "trip_no")
    return trips.groupBy("member_id", "trip_no").agg(
        F.min("opened_at").alias("started_at"), F.max("opened_at").alias("ended_at"),
        F.count(F.lit(1)).alias("receipts"), F.count_distinct("store_id").alias("stores"),
    ).withColumn("trip_no", F.col("trip_no").cast("int"))


def cohort_retention(spark: SparkSession, base_dir: str, offsets: int = 6, last_month: str = "2025-06-01") -> DataFrame:
    t = Tables(spark, base_dir)
    active = _member_receipts(t).select("member_id", F.trunc(F.to_date("opened_at"), "month").alias("month")).distinct()
    cohorts = active.groupBy("member_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = active.join(cohorts, "member_id") \
        .withColumn("month_offset", F.months_between("month", "cohort").cast("int")) \
        .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    grid = sizes.withColumn("month_offset", F.explode(F.sequence(F.lit(0), F.lit(offsets - 1)))) \
        .where(F.add_months("cohort", F.col("month_offset")) <= F.lit(last_month).cast("date"))
    j = grid.join(activity, ["cohort", "month_offset"], "left")
    return j.select("cohort", F.col("month_offset").cast("int"), "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"))


def referral_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    m = t.members.select("member_id", "referrer_id")
    roots = forest_roots(m, "member_id", "referrer_id").withColumnRenamed("root", "root_id")
    direct = m.where(F.col("referrer_id").isNotNull()).groupBy(F.col("referrer_id").alias("member_id")) \
        .agg(F.count(F.lit(1)).alias("_direct"))
    return roots.join(direct, "member_id", "left").select(
        "member_id", "root_id", "depth", F.coalesce("_direct", F.lit(0)).cast("long").alias("direct_referrals"))


def member_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members linked by a shared normalised email or phone, as connected components.

    Each shared value links its members to the value's smallest member id (a
    star), never to each other pairwise, so a widely shared value costs one
    edge per member.
    """
    t = Tables(spark, base_dir)
    m = t.members.select(
        "member_id",
        F.lower(F.trim("email")).alias("_email"),
        F.regexp_replace(F.col("phone"), "[^0-9]", "").alias("_phone"),
    )

    def star(key: str, usable) -> DataFrame:
        keyed = m.where(usable).select("member_id", F.col(key).alias("_k"))
        hub = keyed.groupBy("_k").agg(F.min("member_id").alias("dst"))
        return keyed.join(hub, "_k").select(F.col("member_id").alias("src"), "dst")

    edges = star("_email", F.col("_email").isNotNull()).unionByName(
        star("_phone", F.col("_phone").isNotNull() & (F.col("_phone") != "")))
    comps = connected_components(m.select(F.col("member_id").alias("id")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("member_id"), F.col("component").alias("cluster_id"), "cluster_size")


def member_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile in one aggregate pass, then one row per column."""
    m = Tables(spark, base_dir).members
    aggs, rows = [], []
    numeric = (T.LongType, T.IntegerType)
    for f in m.schema.fields:
        c = F.col(f.name)
        i = len(rows)
        aggs += [F.count(c).alias(f"nn{i}"), F.count_distinct(c).alias(f"dv{i}")]
        if isinstance(f.dataType, numeric):
            aggs += [F.min(c).cast("double").alias(f"mn{i}"), F.max(c).cast("double").alias(f"mx{i}")]
        if isinstance(f.dataType, T.TimestampType):
            aggs += [F.min(c).alias(f"tn{i}"), F.max(c).alias(f"tx{i}")]
        rows.append(f)
    one = m.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    structs = []
    for i, f in enumerate(rows):
        num = isinstance(f.dataType, numeric)
        ts = isinstance(f.dataType, T.TimestampType)
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"nn{i}")).alias("nulls"),
            F.col(f"dv{i}").alias("distinct_values"),
            (F.col(f"mn{i}") if num else F.lit(None).cast("double")).alias("min_num"),
            (F.col(f"mx{i}") if num else F.lit(None).cast("double")).alias("max_num"),
            (F.col(f"tn{i}") if ts else F.lit(None).cast("timestamp")).alias("min_ts"),
            (F.col(f"tx{i}") if ts else F.lit(None).cast("timestamp")).alias("max_ts"),
        ))
    return one.select(F.inline(F.array(*structs)))


PSEUDONYM_SALT = "retail-2025:"


def member_export_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Tables(spark, base_dir).members
    email = F.lower(F.trim("email"))
    local = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    card = F.col("card_no")
    return m.select(
        F.sha2(F.concat(F.lit(PSEUDONYM_SALT), F.col("member_id").cast("string")), 256).alias("pseudonym"),
        F.concat(F.repeat(F.lit("*"), F.greatest(F.length(card) - 4, F.lit(0))), F.right(card, F.lit(4))).alias("card_masked"),
        F.when(email.isNotNull(), F.concat(F.left(local, F.lit(1)), F.lit("***@"), domain)).alias("email_masked"),
        F.when(F.col("phone").isNotNull(), F.right(digits, F.lit(4))).alias("phone_last4"),
        F.when(F.col("birth_year") >= 1910, (F.floor(F.col("birth_year") / 10) * 10)).cast("int").alias("birth_decade"),
        "tier",
    )


def shoppers_by_day(receipts: DataFrame) -> DataFrame:
    """One bounded summary of its members, a sketch of at most a few kilobytes, per store and day."""
    return non_void(receipts).where(F.col("member_id").isNotNull()) \
        .groupBy("store_id", F.to_date("opened_at").alias("day")).agg(F.hll_sketch_agg("member_id", 12).alias("shoppers"))


def shoppers_up_to(daily: DataFrame, days: int | None = None) -> Column:
    """Estimated distinct members of a store in the ``days`` that end with the row's day; from its first day if None.

    Sketches are merged, so a member seen on several days counts once.
    """
    span = Window.partitionBy("store_id").orderBy(F.unix_date("day")) \
        .rangeBetween(Window.unboundedPreceding if days is None else 1 - days, Window.currentRow)
    return F.hll_sketch_estimate(F.hll_union_agg("shoppers").over(span))


def shoppers_any_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct shoppers of each store over the last 7 and 28 days and overall, for every day with one.

    The receipts are read once, to store the daily summaries; all spans are answered from these.
    """
    daily = stored(shoppers_by_day(Tables(spark, base_dir).receipts), fresh_dir(spark, "daily_shoppers"))
    return daily.select("store_id", "day", *[shoppers_up_to(daily, days).alias(name) for name, days in
                                             (("members_7d", 7), ("members_28d", 28), ("members_all", None))])


def winback_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products a member bought in the first quarter and certainly not in the second.

    This is NOT IN with its rule for nulls: an unknown product bought in the
    second quarter could be any, so its buyer is left out. A null test and a
    plain anti join say the same without a broadcast of all purchases.
    """
    t = Tables(spark, base_dir)
    receipts = distinct_receipts(t.receipts.where((F.col("status") == "COMPLETED") & F.col("member_id").isNotNull()))

    def bought(period: tuple[str, str]) -> DataFrame:
        lo, hi = (F.lit(x).cast("timestamp") for x in period)
        in_period = receipts.where((F.col("opened_at") >= lo) & (F.col("opened_at") < hi))
        return t.receipt_lines.where(F.col("qty") > 0).select("receipt_id", "product_id") \
            .join(in_period.select("receipt_id", "member_id", "opened_at"), "receipt_id") \
            .groupBy("member_id", "product_id").agg(F.max("opened_at").alias("last_bought"))

    later = bought(Q2)
    unsure = later.where(F.col("product_id").isNull()).select("member_id")
    return bought(Q1).where(F.col("product_id").isNotNull()).join(unsure, "member_id", "left_anti") \
        .join(later.where(F.col("product_id").isNotNull()), ["member_id", "product_id"], "left_anti")
