"""Typed scans of the retail tables and their declared schemas.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Scans are lazy:
Catalyst prunes columns and pushes filters into the Parquet reader, so jobs
select what they need and never cache wide inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillpulse.session import prepare

READINGS_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("enqueued_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
])

RECEIPTS_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("pos_no", T.IntegerType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("pay_method", T.StringType()),
    T.StructField("installments", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("orig_receipt_id", T.LongType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("ingested_at", T.TimestampType()),
])

MEMBER_UPDATES_SCHEMA = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("tier", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("home_store_id", T.LongType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("home_store_id", T.LongType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("tier", T.StringType()),
    T.StructField("referrer_id", T.LongType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy, typed Parquet scan of one table."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).receipts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = prepare(spark)
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.base_dir, name)
