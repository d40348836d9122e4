"""Cleaning rules shared by the till and sensor jobs.

Till data is loaded more than once in places: a receipt row repeated in full is
one receipt, and a repeated line row is one line. Sensor messages are
validated and redeliveries collapsed to the first delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_METRICS = ("temperature", "humidity", "door_open", "people_count", "power_kw")
SENTINEL_VALUE = -999.0
EARLIEST_VALID_EVENT = "2024-01-01 00:00:00"
STAFF_MEMBER_ID = 3000000000000

PAYLOAD_DDL = "bat int, rssi int, gw string, diag struct<err: string, trace: string>"


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt. Copies share receipt_id, so the key alone decides."""
    return receipts.dropDuplicates(["receipt_id"])


def non_void(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("status") != "VOID")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line row; lines that differ in any column all stay.

    Rows are hash-partitioned by receipt_id first: equal rows share a
    receipt_id, so the deduplication needs no second shuffle, and later
    per-receipt aggregates and joins on receipt_id reuse the partitioning.
    """
    return lines.repartition("receipt_id").distinct()


def line_value(qty: str = "qty", price: str = "unit_price", discount: str = "discount") -> Column:
    """Exact decimal value of a till line: qty * unit_price - coalesce(discount, 0)."""
    return F.col(qty) * F.col(price) - F.coalesce(F.col(discount), F.lit(0).cast("decimal(12,2)"))


def normalized_metric(col: str = "metric") -> Column:
    return F.lower(F.trim(F.col(col)))


def payload_is_object(col: str = "payload") -> Column:
    """True when the text parses as a JSON object (cut-short or non-object text is false)."""
    return F.json_object_keys(F.col(col)).isNotNull()


def reading_problem(metric_norm: Column) -> Column:
    """The first reason a sensor message is unusable, or null when it is clean."""
    return (
        F.when(metric_norm.isNull() | ~metric_norm.isin(*VALID_METRICS), F.lit("bad_metric"))
        .when(F.col("value").isNull() | (F.col("value") == SENTINEL_VALUE), F.lit("bad_value"))
        .when(F.col("event_ts").isNull()
              | (F.col("event_ts") < F.lit(EARLIEST_VALID_EVENT).cast("timestamp")),
              F.lit("bad_event_time"))
        .when(F.col("payload").isNotNull() & ~payload_is_object("payload"), F.lit("bad_payload"))
    )


def validate_readings(raw: DataFrame) -> DataFrame:
    """Raw messages with ``metric_norm`` and ``reason`` (null for clean messages)."""
    with_metric = raw.withColumn("metric_norm", normalized_metric("metric"))
    return with_metric.withColumn("reason", reading_problem(F.col("metric_norm")))


def good_readings(raw: DataFrame, payload_fields: bool = True) -> DataFrame:
    """Clean messages with the metric normalised; not deduplicated.

    With ``payload_fields`` the payload is parsed too, once, for its bat, rssi and gw.
    """
    checked = validate_readings(raw).where(F.col("reason").isNull())
    cols = ["msg_id", "device_id", F.col("metric_norm").alias("metric"), "value", "unit",
            "event_ts", "enqueued_ts", "seq"]
    if payload_fields:
        checked = checked.withColumn("_p", F.from_json("payload", "bat int, rssi int, gw string"))
        cols += ["_p.bat", "_p.rssi", "_p.gw"]
    return checked.select(*cols)


def first_delivery(df: DataFrame, key: str = "msg_id", order: str = "enqueued_ts") -> DataFrame:
    """Keep, per key, the copy with the smallest ``order`` value.

    Copies are rare, so combining rows before the shuffle would save nothing;
    rows are dealt out by key first and sorted once.
    """
    cols = [c for c in df.columns if c != key]
    picked = df.repartition(key).groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def clean_readings(raw: DataFrame, *columns: str) -> DataFrame:
    """Validated, deduplicated sensor readings: one row per msg_id, first delivery kept.

    Has msg_id, enqueued_ts and the named ``columns``, of which bat, rssi and gw
    come from the payload; without names, all columns but those three. Name
    what a job needs: only that is shuffled.
    """
    good = good_readings(raw, payload_fields=not {"bat", "rssi", "gw"}.isdisjoint(columns))
    if columns:
        good = good.select("msg_id", "enqueued_ts", *columns)
    return first_delivery(good)


def to_celsius(value: str = "value", unit: str = "unit") -> Column:
    return F.when(F.col(unit) == "F", (F.col(value) - 32) * 5 / 9).otherwise(F.col(value))
