"""Warehouse loading and data management: change feeds, history, star schemas,
rule checks, incremental summaries and the layered refine flow.

Parquet tables cannot be updated in place, so every job writes a new snapshot
to a fresh location and never overwrites a path it is reading.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpulse.functions.calendar import local_date
from tillpulse.operators.cleaning import distinct_lines, distinct_receipts, line_value, non_void
from tillpulse.operators.joins import left_join_nullable
from tillpulse.session import cut_lineage, fresh_dir
from tillpulse.sources.tables import Tables, load_table, table_path
from tillpulse.sources.storage import read_partitions, replace_partitions, stored, write_new

IMAGE_COLS = ["tier", "email", "phone", "city", "home_store_id"]


# --- change feed -------------------------------------------------------------

def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per member: highest change_seq, whatever the arrival order.

    Replayed copies share change_seq and everything else, so whichever wins
    applying the feed twice gives the same result.
    """
    win = changes.groupBy("member_id").agg(F.max_by(F.struct("change_seq", "op", *IMAGE_COLS), "change_seq").alias("_w"))
    return win.select("member_id", *[F.col(f"_w.{x}").alias(x) for x in ["change_seq", "op", *IMAGE_COLS]])


def merge_members(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Current member table: snapshot rows overlaid with each member's winning change."""
    snap = members.select("member_id", "card_no", "full_name", "joined_at",
                          *[F.col(c).alias(f"_s_{c}") for c in ["tier", "email", "phone", "home_store_id"]])
    win = latest_changes(changes)
    j = snap.join(win, "member_id", "full_outer")
    changed = F.col("change_seq").isNotNull()
    out = j.where(~changed | (F.col("op") != "D")).select(
        "member_id", "card_no", "full_name",
        *[F.when(changed, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in ["tier", "email", "phone"]],
        F.when(changed, F.col("city")).alias("city"),
        F.when(changed, F.col("home_store_id")).otherwise(F.col("_s_home_store_id")).alias("home_store_id"),
        "joined_at", F.col("change_seq").alias("last_change_seq"),
    )
    return out


def run_member_merge(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    t = Tables(spark, input_dir)
    return stored(merge_members(t.members, t.member_updates), output_dir)


def member_cdc_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_member_merge(spark, base_dir, fresh_dir(spark, "member_cdc_merge"))


def member_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    cols = ["tier", "email", "phone", "home_store_id"]
    before = t.members.select("member_id", *[F.col(c).alias(f"_b_{c}") for c in cols]).withColumn("_in_b", F.lit(True))
    after = member_cdc_merge(spark, base_dir).select("member_id", *[F.col(c).alias(f"_a_{c}") for c in cols]) \
        .withColumn("_in_a", F.lit(True))
    j = before.join(after, "member_id", "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("_in_b").isNull(), "added").when(F.col("_in_a").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed"))
    out = j.select("member_id", change.alias("change"),
                   F.when(F.col("_in_b").isNotNull() & F.col("_in_a").isNotNull(), diffs).otherwise(empty)
                   .alias("changed_cols"))
    return out.where(F.col("change").isNotNull())


# --- type-2 history ----------------------------------------------------------

def member_versions(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of (tier, home_store_id) per member.

    The snapshot state comes first, then distinct changes by change_seq. A row
    opens a version when it follows a delete, starts the member's history, or
    changes the tracked values; a version ends at the next version's start or
    at the delete that closes it.
    """
    snap = members.select("member_id", F.lit(-1).cast("long").alias("_ord"), F.lit("S").alias("op"),
                          "tier", "home_store_id", F.col("joined_at").alias("_ts"))
    ch = changes.dropDuplicates(["change_seq"]).select(
        "member_id", F.col("change_seq").alias("_ord"), "op", "tier", "home_store_id", F.col("changed_at").alias("_ts"))
    ev = snap.unionByName(ch)
    w = Window.partitionBy("member_id").orderBy("_ord")
    prev_op = F.lag("op").over(w)
    same = F.lag("tier").over(w).eqNullSafe(F.col("tier")) & F.lag("home_store_id").over(w).eqNullSafe(F.col("home_store_id"))
    opens = (F.col("op") != "D") & (prev_op.isNull() | (prev_op == "D") | ~same)
    marked = ev.withColumn("_opens", opens)
    bounds = marked.where(F.col("_opens") | (F.col("op") == "D"))
    nxt = F.lead("_ts").over(Window.partitionBy("member_id").orderBy("_ord"))
    v = bounds.withColumn("valid_to", nxt).where("_opens")
    return v.select("member_id", "tier", "home_store_id", F.col("_ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"))


def run_member_history(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    t = Tables(spark, input_dir)
    return stored(member_versions(t.members, t.member_updates), output_dir)


def member_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_member_history(spark, base_dir, fresh_dir(spark, "member_history"))


# --- star schema -------------------------------------------------------------

UNKNOWN_KEY = -1


def surrogate(namespace: str, natural) -> F.Column:
    """Stable bigint key of a natural key: a 64-bit hash, the same on every rerun."""
    return F.xxhash64(F.lit(namespace), natural)


def _write_dim(df: DataFrame, key: str, path: str) -> DataFrame:
    back = stored(df, path)
    dupes = back.groupBy(key).count().where("count > 1").limit(1).count()
    if dupes:
        raise ValueError(f"surrogate key collision in {path}")
    return back


def load_star(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Write date, store, product and member dimensions (each with an unknown
    member, key -1) and the line fact; return the tables read back."""
    t = Tables(spark, input_dir)
    receipts = distinct_receipts(t.receipts).select("receipt_id", "store_id", "member_id", "opened_at")
    stores = t.stores
    lines = distinct_lines(t.receipt_lines)
    facts = lines.join(receipts, "receipt_id").join(stores.select("store_id", "timezone"), "store_id", "left") \
        .withColumn("_date", local_date("opened_at"))

    dim_store = stores.select(surrogate("store", F.col("store_id")).alias("store_key"), "*") \
        .unionByName(spark.createDataFrame([(UNKNOWN_KEY,)], "store_key bigint"), allowMissingColumns=True)
    dim_product = t.products.select(surrogate("product", F.col("product_id")).alias("product_key"), "*") \
        .unionByName(spark.createDataFrame([(UNKNOWN_KEY,)], "product_key bigint"), allowMissingColumns=True)
    dim_member = t.members.select(surrogate("member", F.col("member_id")).alias("member_key"), "member_id", "tier",
                                  "home_store_id", "joined_at") \
        .unionByName(spark.createDataFrame([(UNKNOWN_KEY,)], "member_key bigint"), allowMissingColumns=True)
    date_key = F.date_format("_date", "yyyyMMdd").cast("int")
    out = {
        "dim_store": _write_dim(dim_store, "store_key", f"{output_dir}/dim_store"),
        "dim_product": _write_dim(dim_product, "product_key", f"{output_dir}/dim_product"),
        "dim_member": _write_dim(dim_member, "member_key", f"{output_dir}/dim_member"),
    }
    known_products = out["dim_product"].where(F.col("product_id").isNotNull()).select("product_id", "product_key")
    known_members = out["dim_member"].where(F.col("member_id").isNotNull()).select("member_id", "member_key")
    known_stores = out["dim_store"].where(F.col("store_id").isNotNull()).select("store_id", "store_key")
    f = left_join_nullable(facts, known_products, "product_id")
    f = left_join_nullable(f, known_members, "member_id")
    f = left_join_nullable(f, known_stores, "store_id")
    fact = f.select(
        "receipt_id", "line_no",
        F.coalesce(date_key, F.lit(UNKNOWN_KEY)).alias("date_key"),
        F.coalesce("store_key", F.lit(UNKNOWN_KEY)).cast("long").alias("store_key"),
        F.coalesce("product_key", F.lit(UNKNOWN_KEY)).cast("long").alias("product_key"),
        F.coalesce("member_key", F.lit(UNKNOWN_KEY)).cast("long").alias("member_key"),
        "qty", line_value().cast("double").alias("net_amount"),
    )
    out["fact_line"] = stored(fact, f"{output_dir}/fact_line")
    # The date dimension covers the dates the fact uses, read from the written fact.
    dates = out["fact_line"].where(F.col("date_key") != UNKNOWN_KEY).select("date_key").distinct() \
        .withColumn("date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    dim_date = dates.select("date_key", "date", F.year("date").alias("year"), F.month("date").alias("month"),
                            F.dayofmonth("date").alias("day"), (F.weekday("date") + 1).alias("iso_weekday")) \
        .unionByName(spark.createDataFrame([(UNKNOWN_KEY,)], "date_key int"), allowMissingColumns=True)
    out["dim_date"] = _write_dim(dim_date, "date_key", f"{output_dir}/dim_date")
    return out


def retail_star_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_star(spark, base_dir, fresh_dir(spark, "retail_star"))["fact_line"]


# --- erasure -------------------------------------------------------------------

#: Per table with personal data: the column whose member owns the row, and the one that only mentions a member.
MEMBER_COLUMNS = {"members": ("member_id", "referrer_id"), "member_updates": ("member_id", None), "receipts": (None, "member_id")}


def erase_members(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write copies of the tables with personal data that hold nothing of deleted members.

    A member is deleted if their last change says so. Rows of their own go,
    mentions elsewhere become null, and all else stays as it is. The copies
    have the layout of the input, in a new or empty ``output_dir``, and are
    searched for ids left behind. Returns what was removed from each table.
    """
    t = Tables(spark, input_dir)
    erased = cut_lineage(t.member_updates.where("member_id is not null").groupBy("member_id")
                         .agg(F.max_by("op", "change_seq").alias("op")).where("op = 'D'").select(F.col("member_id").alias("_id")))
    report = []
    for name, (owner, mention) in MEMBER_COLUMNS.items():
        rows = load_table(spark, input_dir, name)
        kept = rows.join(erased, F.col(owner) == F.col("_id"), "left_anti") if owner else rows
        clean = kept
        if mention:
            clean = left_join_nullable(kept, erased.withColumn("_erased", F.lit(True)), mention, "_id") \
                .withColumn(mention, F.when(F.col("_erased").isNull(), F.col(mention))).select(rows.columns)
        write_new(clean, table_path(output_dir, name))
        copy = load_table(spark, output_dir, name)
        for column in filter(None, (owner, mention)):
            if not copy.join(erased, F.col(column) == F.col("_id"), "left_semi").isEmpty():
                raise RuntimeError(f"{name}.{column} still names erased members")
        cleared = 0
        if mention:
            cleared = kept.agg(F.count(mention)).first()[0] - copy.agg(F.count(mention)).first()[0]
        before, after = rows.count(), copy.count()
        report.append((name, before, before - after, cleared, after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_deleted long, ids_cleared long, rows_after long")


def member_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    return erase_members(spark, base_dir, fresh_dir(spark, "member_erasure"))


# --- rule checks ---------------------------------------------------------------

def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def _with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies``, how often each occurs; equal rows share a receipt_id."""
    return df.repartition("receipt_id").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _exceptions(rows: DataFrame, columns: list[str], repeated: str, rules: dict[str, Column]) -> DataFrame:
    """One row per broken rule of each row, and one per surplus copy under the rule ``repeated``."""
    broken = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    surplus = F.array_repeat(F.lit(repeated), (F.col("_copies") - 1).cast("int"))
    line = F.col("line_no") if "line_no" in columns else F.lit(None)
    return rows.select(F.explode(F.concat(broken, surplus)).alias("rule"), F.col("receipt_id").cast("long"),
                       line.cast("int").alias("line_no"), F.to_json(F.struct(*columns)).alias("row_json"))


def receipt_exceptions(t: Tables) -> DataFrame:
    """Every violating row with the rule it breaks.

    Receipts and lines are each gone through once: references are looked up
    with left joins, then a row gets the list of all rules it breaks. Sums of
    line values have fractions of a cent; totals are kept in cents, so
    only a difference of more than half a cent is a mismatch.
    """
    lines = _with_copies(t.receipt_lines)
    sums = lines.groupBy("receipt_id").agg(F.sum(line_value()).alias("_sum"))
    members = _known(t.members.select("member_id").unionByName(t.member_updates.select("member_id")), "member_id", "_member")
    receipts = _with_copies(t.receipts).join(sums, "receipt_id", "left") \
        .join(_known(t.stores, "store_id", "_store"), "store_id", "left")
    receipts = left_join_nullable(receipts, members, "member_id")
    off = F.abs(F.col("total_amount") - F.coalesce("_sum", F.lit(0))) > F.lit(Decimal("0.005"))
    of_receipts = _exceptions(receipts, t.receipts.columns, "duplicate_receipt_rows", {
        "store_ref": F.col("_store").isNull(),
        "member_ref": F.col("member_id").isNotNull() & F.col("_member").isNull(),
        "closed_before_opened": F.col("closed_at") < F.col("opened_at"),
        "total_mismatch": off,
        "refund_without_origin": (F.col("status") == "REFUND") & F.col("orig_receipt_id").isNull()})

    same_key = F.count(F.lit(1)).over(Window.partitionBy("receipt_id", "line_no"))
    checked = lines.withColumn("_same_key", same_key).join(_known(t.receipts, "receipt_id", "_receipt"), "receipt_id", "left")
    checked = left_join_nullable(checked, _known(t.products, "product_id", "_product"), "product_id")
    of_lines = _exceptions(checked, t.receipt_lines.columns, "duplicate_line_rows", {
        "line_key": F.col("_same_key") >= 2,
        "product_ref": F.col("_product").isNull(),
        "orphan_line": F.col("_receipt").isNull()})
    return of_receipts.unionByName(of_lines)


def run_receipt_constraints(spark: SparkSession, input_dir: str, exceptions_dir: str) -> DataFrame:
    """Write the exceptions table, then count violations per rule from it.

    Every row counts once, but for ``line_key``, where the rows that share a key are one violation.
    """
    exceptions = stored(receipt_exceptions(Tables(spark, input_dir)), exceptions_dir)
    shared_key = F.when(F.col("rule") == "line_key", F.struct("receipt_id", "line_no"))
    return exceptions.groupBy("rule").agg(
        F.when(F.col("rule") == "line_key", F.count_distinct(shared_key)).otherwise(F.count(F.lit(1))).alias("violations"))


def receipt_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_receipt_constraints(spark, base_dir, fresh_dir(spark, "receipt_exceptions"))


# --- incremental daily summary -------------------------------------------------

SUMMARY_KEYS = ["store_id", "business_date"]
SUMMARY_SCHEMA = ("store_id long, business_date date, receipts long, total decimal(38,2), min_total decimal(12,2), "
                  "max_total decimal(12,2), last_ingested_at timestamp")


def _typed(summary: DataFrame) -> DataFrame:
    """The stored summary's fixed column types, the same in every version."""
    return summary.select(F.col("store_id").cast("long"), "business_date", F.col("receipts").cast("long"), F.col("total").cast("decimal(38,2)"),
                          F.col("min_total").cast("decimal(12,2)"), F.col("max_total").cast("decimal(12,2)"),
                          F.col("last_ingested_at").cast("timestamp"))


def fold_summary(deltas: DataFrame) -> DataFrame:
    """One row per store and day from the rows of several loads: counts and sums add, extremes combine."""
    return _typed(deltas.groupBy(*SUMMARY_KEYS).agg(
        F.sum("receipts").alias("receipts"), F.sum("total").alias("total"),
        F.min("min_total").alias("min_total"), F.max("max_total").alias("max_total"),
        F.max("last_ingested_at").alias("last_ingested_at")))


def publish_summary(summary: DataFrame) -> DataFrame:
    return summary.select(*SUMMARY_KEYS, "receipts", F.col("total").cast("double").alias("total"),
                          F.col("min_total").cast("double").alias("min_total"),
                          F.col("max_total").cast("double").alias("max_total"), "last_ingested_at")


def batch_deltas(receipts: DataFrame, stores: DataFrame, load_col: str = "_load") -> DataFrame:
    """Summary rows of every load batch at once; each batch's rows depend only on
    that batch, so all batches are summarised in one parallel pass."""
    r = non_void(receipts.dropDuplicates([load_col, "receipt_id"])) \
        .join(stores.select("store_id", "timezone"), "store_id") \
        .withColumn("business_date", local_date("opened_at"))
    return r.groupBy(load_col, *SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").alias("total"),
        F.min("total_amount").alias("min_total"), F.max("total_amount").alias("max_total"),
        F.max("ingested_at").alias("last_ingested_at"))


def refresh_days(deltas: DataFrame, summary_dir: str, load: date, days: list[date]) -> None:
    """Bring the summary of some business dates up to date with all loads up to ``load``.

    Each date is a partition of the summary and is replaced as a whole, so a repeated load changes nothing.
    """
    current = deltas.where(F.col("business_date").isin(days) & (F.col("load") <= F.lit(load)))
    replace_partitions(fold_summary(current).repartition("business_date"), summary_dir, ["business_date"])


def replay_daily_loads(spark: SparkSession, receipts: DataFrame, stores: DataFrame, root: str) -> DataFrame:
    """Fold the receipt loads into the summary one ingestion day (UTC) at a time.

    What each load adds is kept apart, by business date and load. A load reads
    and rewrites only the business dates it touches, so its cost does not grow
    with the history. Only the list of dates passes through the driver. Returns
    the summary after the last load.
    """
    loads = receipts.withColumn("load", F.to_date("ingested_at")).where("load is not null")
    deltas = stored(batch_deltas(loads, stores, "load").where("business_date is not null").repartition("business_date"),
                    f"{root}/deltas", partition_by=["business_date", "load"])
    touched: dict = {}
    for row in deltas.select("load", "business_date").distinct().orderBy("load").collect():
        touched.setdefault(row["load"], []).append(row["business_date"])
    for load, days in touched.items():
        refresh_days(deltas, f"{root}/summary", load, days)
    return read_partitions(spark, f"{root}/summary", SUMMARY_SCHEMA)


def daily_store_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the daily store takings summary current by folding in each day's loads."""
    t = Tables(spark, base_dir)
    summary = replay_daily_loads(spark, t.receipts, t.stores, fresh_dir(spark, "daily_store_refresh"))
    return publish_summary(summary)


# --- layered refine flow ---------------------------------------------------------

def refine(spark: SparkSession, input_dir: str, output_dir: str, load: str = "all") -> dict[str, DataFrame]:
    """Raw receipts and lines to cleaned tables, rejected lines with a reason, and a daily store summary.

    ``load`` names the input. Each table in ``output_dir`` has one partition per
    load, which a rerun on the same input replaces by equal rows. Returns the
    load's rows of each table.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        replace_partitions(df.withColumn("load", F.lit(load)), f"{output_dir}/{name}", ["load"])
        return read_partitions(spark, f"{output_dir}/{name}", df.schema, [f"load={load}"]).select(df.columns)

    t = Tables(spark, input_dir)
    stores = t.stores
    receipts = distinct_receipts(t.receipts).join(stores.select("store_id"), "store_id", "left_semi")
    clean_r = written(receipts, "receipts_clean")
    lines = distinct_lines(t.receipt_lines)
    known_r = clean_r.select("receipt_id").withColumn("_r_ok", F.lit(True))
    known_p = t.products.select("product_id").withColumn("_p_ok", F.lit(True))
    checked = left_join_nullable(lines.join(known_r, "receipt_id", "left"), known_p, "product_id")
    reason = (F.when(F.col("_r_ok").isNull(), "unknown_receipt")
              .when(F.col("product_id").isNull(), "missing_product")
              .when(F.col("_p_ok").isNull(), "unknown_product"))
    checked = checked.withColumn("reason", reason).drop("_r_ok", "_p_ok")
    checked = cut_lineage(checked)
    clean_l = written(checked.where(F.col("reason").isNull()).drop("reason"), "lines_clean")
    rejected = written(checked.where(F.col("reason").isNotNull()), "lines_rejected")

    per_receipt = clean_l.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum(line_value()).alias("_rev"))
    r = non_void(clean_r).join(stores.select("store_id", "timezone"), "store_id") \
        .withColumn("business_date", local_date("opened_at")).join(per_receipt, "receipt_id", "left")
    summary = r.groupBy("store_id", "business_date").agg(
        F.count(F.lit(1)).alias("receipts"), F.count_distinct("member_id").alias("members"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.count_if(F.col("status") == "REFUND").alias("refunds"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("revenue"))
    return {"receipts_clean": clean_r, "lines_clean": clean_l, "lines_rejected": rejected,
            "daily_summary": written(summary, "daily_summary")}


def receipts_refine_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return refine(spark, base_dir, fresh_dir(spark, "receipts_refine"))["daily_summary"]


def member_tier_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How members move between tiers: counts of (from_tier, to_tier) changes
    between consecutive versions of the member history, per month of the change."""
    t = Tables(spark, base_dir)
    v = member_versions(t.members, t.member_updates)
    w = Window.partitionBy("member_id").orderBy("valid_from")
    moves = v.select("member_id", F.lag("tier").over(w).alias("from_tier"), F.col("tier").alias("to_tier"),
                     F.lag("valid_to").over(w).alias("_prev_end"), "valid_from")
    moves = moves.where(F.col("_prev_end").isNotNull() & (F.col("_prev_end") == F.col("valid_from"))
                        & ~F.col("from_tier").eqNullSafe(F.col("to_tier")))
    return moves.groupBy(F.trunc(F.to_date("valid_from"), "month").alias("month"), "from_tier", "to_tier") \
        .agg(F.count(F.lit(1)).alias("members"))
