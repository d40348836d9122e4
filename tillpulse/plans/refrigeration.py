"""What refrigeration failures touch beyond the sensors: goods sold while they were too warm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpulse.operators.cleaning import clean_readings, distinct_lines, distinct_receipts
from tillpulse.operators.joins import interval_join
from tillpulse.operators.series import neighbours
from tillpulse.plans.catalog import category_paths
from tillpulse.plans.telemetry import out_of_range
from tillpulse.sources.tables import Tables

#: Top-level category of goods that each kind of sensor watches over.
KEPT_BY = {"fridge_sensor": "Dairy & Chilled", "freezer_sensor": "Frozen"}


def warm_spells(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Excursions above the allowed range: ``device_id``, ``warm_from`` and ``warm_until``,
    the time of the next reading in range (null if none followed).

    An excursion starts at a device's first out-of-range reading or at one that
    follows a reading in range, and is warm if that reading is above the range.
    """
    order = ["event_ts", "seq", "msg_id"]
    limits = devices.where(F.col("max_ok").isNotNull()).select("device_id", "min_ok", "max_ok")
    r = clean_readings(readings, "device_id", "metric", "event_ts", "value", "seq") \
        .where(F.col("metric") == "temperature").join(limits, "device_id").withColumn("out", out_of_range())
    r = neighbours(r, ["device_id"], order, F.date_trunc("hour", "event_ts"), ["out"])
    # Only the readings at which the state changes are put in order per device.
    turns = r.where(F.col("out") != F.coalesce("_prev.out", F.lit(False)))
    back = F.lead("event_ts").over(Window.partitionBy("device_id").orderBy(*order))
    return turns.withColumn("warm_until", back).where(F.col("out") & (F.col("value") > F.col("max_ok"))) \
        .select("device_id", F.col("event_ts").alias("warm_from"), "warm_until")


def warm_storage_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chilled and frozen goods sold while a fridge or freezer of their store was too warm,
    with the buyer to notify and the number of devices that were warm at that moment."""
    t = Tables(spark, base_dir)
    kinds = spark.createDataFrame(list(KEPT_BY.items()), "device_type string, category_name string")
    devices = t.devices.join(kinds, "device_type").select("device_id", "store_id", "device_type", "min_ok", "max_ok")
    spells = warm_spells(t.readings, devices).join(devices.select("device_id", "store_id", "device_type"), "device_id")
    roots = t.categories.join(kinds, "category_name").select(F.col("category_id").alias("root_id"), "device_type")
    chilled = t.products.join(category_paths(spark, base_dir).join(roots, "root_id"), "category_id") \
        .select("product_id", "device_type")
    receipts = distinct_receipts(t.receipts.where(F.col("status") == "COMPLETED")).select("receipt_id", "store_id", "member_id")
    lines = distinct_lines(t.receipt_lines.where(F.col("qty") > 0).join(chilled, "product_id"))
    sold = lines.join(receipts, "receipt_id")
    warm = interval_join(sold, spells, ["store_id", "device_type"], ("scanned_at", "scanned_at"), ("warm_from", "warm_until"))
    return warm.groupBy(*sold.columns).agg(F.count_distinct("device_id").alias("warm_devices")) \
        .select("receipt_id", "line_no", "product_id", "qty", "store_id", "member_id", "scanned_at", "warm_devices")
