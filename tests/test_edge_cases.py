"""Set, join, change-feed and history semantics on tiny hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from tillpulse.plans import members
from tillpulse.plans.warehouse import member_versions, merge_members

UTC = dt.timezone.utc


def _k(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k int")


def test_nulls_and_duplicates_in_joins_and_sets(spark):
    a, b = _k(spark, [1, 1, 2, None]), _k(spark, [1, 3, None])
    assert a.join(b, "k").count() == 2
    assert a.join(b, a.k.eqNullSafe(b.k)).count() == 3
    assert sorted(a.join(b, "k", "left_anti").collect(), key=str) == sorted(_k(spark, [2, None]).collect(), key=str)
    a.createOrReplaceTempView("edge_a")
    b.createOrReplaceTempView("edge_b")
    assert spark.sql("SELECT * FROM edge_a WHERE k NOT IN (SELECT k FROM edge_b)").count() == 0
    assert sorted(r.k for r in a.union(b).distinct().collect() if r.k is not None) == [1, 2, 3]
    assert sorted(a.intersectAll(b).collect(), key=str) == sorted(_k(spark, [1, None]).collect(), key=str)
    assert sorted(r.k for r in a.exceptAll(b).collect()) == [1, 2]


MEMBER_COLS = ("member_id long, card_no string, full_name string, email string, phone string, tier string, "
               "home_store_id long, joined_at timestamp")
CHANGE_COLS = ("change_seq long, member_id long, op string, changed_at timestamp, tier string, email string, "
               "phone string, city string, home_store_id long")


def _ts(h):
    return dt.datetime(2025, 1, 1, h, tzinfo=UTC)


def test_change_feed_merge_is_order_free_and_idempotent(spark):
    # Made-up members and changes for the test.
    members = spark.createDataFrame([(1, "c1", "A", "a@x", "1", "BASIC", 10, _ts(0)),
                                     (2, "c2", "B", None, None, "GOLD", 11, _ts(0))], MEMBER_COLS)
    changes = [(5, 1, "U", _ts(5), "VIP", "y@x", "9", "Oslo", 12), (4, 1, "U", _ts(4), "SILVER", "x@x", "8", "Rome", 12),
               (6, 2, "D", _ts(6), None, None, None, None, None), (3, 3, "I", _ts(3), "BASIC", "n@x", None, "Nice", 13)]
    feed = spark.createDataFrame(changes, CHANGE_COLS)
    once = sorted(merge_members(members, feed).collect())
    twice = sorted(merge_members(members, feed.unionByName(feed)).collect())
    stale = feed.unionByName(spark.createDataFrame([(2, 2, "U", _ts(2), "VIP", None, None, None, 11)], CHANGE_COLS))
    assert once == twice == sorted(merge_members(members, stale).collect())
    got = {r.member_id: (r.tier, r.city, r.card_no, r.last_change_seq) for r in once}
    assert got == {1: ("VIP", "Oslo", "c1", 5), 3: ("BASIC", "Nice", None, 3)}


def test_history_collapses_unchanged_states_and_ends_on_delete(spark):
    members = spark.createDataFrame([(1, "c", "A", None, None, "BASIC", 10, _ts(0))], MEMBER_COLS)
    changes = spark.createDataFrame([
        (1, 1, "U", _ts(1), "BASIC", "e", None, None, 10),
        (2, 1, "U", _ts(2), None, None, None, None, 10),
        (3, 1, "D", _ts(3), None, None, None, None, None),
        (4, 1, "I", _ts(4), None, None, None, None, 10),
        (5, 1, "U", _ts(5), None, "z", None, None, 10),
    ], CHANGE_COLS)
    got = [(r.tier, r.valid_from.hour, r.valid_to.hour if r.valid_to else None, r.is_current)
           for r in member_versions(members, changes).orderBy("valid_from").collect()]
    assert got == [("BASIC", 0, 2, False), (None, 2, 3, False), (None, 4, None, True)]


def test_session_boundary_exactly_one_gap_apart(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)), (1, dt.datetime(2024, 1, 1, 0, 30, tzinfo=UTC)),
            (1, dt.datetime(2024, 1, 1, 1, 0, 0, 1, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "k int, ts timestamp")
    s = df.groupBy(F.session_window("ts", "30 minutes"), "k").count().orderBy("session_window").collect()
    assert [r["count"] for r in s] == [2, 1]


def test_win_back_follows_not_in_with_nulls(spark, tmp_path):
    # Made-up purchases: member 1 bought product 10 again, member 2 an unknown product, member 3 nothing later.
    receipts = [(1, 1, "COMPLETED", "2025-02-01"), (2, 1, "COMPLETED", "2025-05-01"), (3, 2, "COMPLETED", "2025-02-02"),
                (4, 2, "COMPLETED", "2025-06-30"), (5, 3, "COMPLETED", "2025-03-31"), (6, 3, "VOID", "2025-05-01"),
                (7, 3, "COMPLETED", "2025-07-01"), (8, None, "COMPLETED", "2025-02-01")]
    lines = [(1, 10, 1), (1, 11, 2), (2, 10, 1), (3, 10, 1), (4, None, 1), (5, 10, 1), (5, None, 1), (5, 12, -1),
             (6, 10, 1), (7, 10, 1), (8, 10, 1)]
    spark.createDataFrame(receipts, "receipt_id long, member_id long, status string, day string") \
        .withColumn("opened_at", F.col("day").cast("timestamp")).drop("day").write.parquet(str(tmp_path / "receipts.parquet"))
    spark.createDataFrame(lines, "receipt_id long, product_id long, qty long") \
        .withColumn("qty", F.col("qty").cast("decimal(12,3)")).write.parquet(str(tmp_path / "receipt_lines.parquet"))
    got = sorted((r.member_id, r.product_id) for r in members.winback_products(spark, str(tmp_path)).collect())
    assert got == [(1, 11), (3, 10)]


def test_shoppers_of_several_days_count_once(spark):
    # Made-up visits: three members on the first day, two of them and a new one later.
    rows = [(1, "2025-01-01", m) for m in (1, 2, 3, 3)] + [(1, "2025-01-07", 1), (1, "2025-01-08", 4), (1, "2025-03-01", 2),
                                                         (1, "2025-01-02", None), (2, "2025-01-08", 9)]
    receipts = spark.createDataFrame(rows, "store_id long, day string, member_id long") \
        .select("store_id", "member_id", F.col("day").cast("timestamp").alias("opened_at"), F.lit("COMPLETED").alias("status"))
    daily = members.shoppers_by_day(receipts)
    got = daily.select("store_id", "day", *[members.shoppers_up_to(daily, n).alias(f"n{n}") for n in (7, 28, None)]).collect()
    assert sorted((r.store_id, str(r.day)[5:], *r[2:]) for r in got) == [
        (1, "01-01", 3, 3, 3), (1, "01-07", 3, 3, 3), (1, "01-08", 2, 4, 4), (1, "03-01", 1, 1, 4), (2, "01-08", 1, 1, 1)]
