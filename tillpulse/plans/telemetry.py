"""Batch jobs over sensor messages.

"Clean readings" are validated and deduplicated exactly as the landing stream
does it (see ``tillpulse.operators.cleaning.clean_readings``); these jobs
apply the same rules to the table in batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpulse.functions.udfs import fahrenheit_to_celsius as celsius_udf
from tillpulse.operators.cleaning import (
    PAYLOAD_DDL, SENTINEL_VALUE, EARLIEST_VALID_EVENT, clean_readings, distinct_receipts, first_delivery,
    good_readings,
    non_void, normalized_metric, payload_is_object, to_celsius,
)
from tillpulse.operators.joins import skew_safe_join
from tillpulse.operators.levels import level_runs
from tillpulse.operators.series import last_non_null, neighbours, trailing_totals
from tillpulse.session import cut_lineage, fresh_dir
from tillpulse.sources.tables import Tables
from tillpulse.sources.storage import write_new


def _clean(t: Tables, *columns: str) -> DataFrame:
    return clean_readings(t.readings, *columns)


def _temperatures_c(t: Tables) -> DataFrame:
    r = _clean(t, "device_id", "metric", "value", "unit").where(F.col("metric") == "temperature")
    return r.withColumn("value_c", to_celsius()).join(t.devices.select("device_id", "device_type"), "device_id")


def device_metric_summary(spark: SparkSession, base_dir: str, min_readings: int = 100) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _clean(t, "device_id", "metric", "value").join(t.devices.select("device_id", "device_type"), "device_id")
    return r.groupBy("device_type", "metric").agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    ).where(F.col("n") >= min_readings)


def reading_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All defect counts per device in a single aggregate pass over the raw messages."""
    r = Tables(spark, base_dir).readings
    late = F.col("event_ts").isNotNull() & (F.col("enqueued_ts") > F.col("event_ts") + F.expr("INTERVAL 10 MINUTES"))
    return r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count(F.lit(1)) - F.count_distinct("msg_id")).alias("repeats"),
        F.count_if(F.col("metric").isNull()).alias("null_metric"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("value") == SENTINEL_VALUE).alias("sentinel_value"),
        F.count_if(F.col("event_ts").isNull()
                   | (F.col("event_ts") < F.lit(EARLIEST_VALID_EVENT).cast("timestamp"))).alias("bad_time"),
        F.count_if(F.col("payload").isNotNull() & ~payload_is_object()).alias("bad_payload"),
        F.count_if(late).alias("late"),
    )


def temperature_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = _temperatures_c(t)
    return r.groupBy("device_type").agg(F.count(F.lit(1)).alias("n"),
                                        F.percentile("value_c", [0.5, 0.9, 0.99]).alias("_p")) \
        .select("device_type", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                F.col("_p")[2].alias("p99"))


def temperature_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-degree bins over [-30, 40) with open-ended under- and overflow bins."""
    t = Tables(spark, base_dir)
    v = F.col("value_c")
    b = F.when(v < -30, 0).when(v >= 40, 36).otherwise(F.floor((v + 30) / 2) + 1).cast("int")
    h = _temperatures_c(t).groupBy("device_type", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    lo = F.when(F.col("bin") > 0, -30.0 + 2 * (F.col("bin") - 1)).cast("double")
    hi = F.when(F.col("bin") < 36, -30.0 + 2 * F.col("bin")).cast("double")
    return h.select("device_type", "bin", lo.alias("lo"), hi.alias("hi"), "n")


def hourly_metric_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long readings to one wide row per device and hour: a conditional aggregate per metric."""
    r = _clean(Tables(spark, base_dir), "device_id", "metric", "value", "event_ts")

    def of(metric: str):
        return F.when(F.col("metric") == metric, F.col("value"))

    return r.groupBy("device_id", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.avg(of("temperature")).alias("temperature"), F.avg(of("humidity")).alias("humidity"),
        F.avg(of("power_kw")).alias("power_kw"), F.sum(of("people_count")).alias("people_count"),
        F.max(of("door_open")).alias("door_open"),
    )


def device_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading against the mean and deviation of its device and metric.

    These are a (map-side combined) aggregate joined back, with busy devices
    split over several tasks; a window would put each device in one.
    """
    keys = ["device_id", "metric"]
    r = _clean(Tables(spark, base_dir), *keys, "value").select("msg_id", *keys, "value")
    stats = cut_lineage(r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd")))
    j = skew_safe_join(r, stats.drop("count"), keys, counts=stats.select(*keys, "count"))
    z = F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0), (F.col("value") - F.col("_mean")) / F.col("_sd"))
    return j.select("msg_id", *keys, "value", z.alias("z"))


def fahrenheit_to_celsius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Celsius through the user column function (a pandas UDF)."""
    r = _clean(Tables(spark, base_dir), "device_id", "metric", "unit", "value").where(F.col("metric") == "temperature")
    return r.select("msg_id", "device_id", "unit", "value", celsius_udf(F.col("value"), F.col("unit")).alias("value_c"))


def payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Tables(spark, base_dir).readings.where(payload_is_object()).withColumn("_p", F.from_json("payload", PAYLOAD_DDL))
    out = r.select("msg_id", "enqueued_ts", "_p.bat", "_p.rssi", "_p.gw", F.col("_p.diag.err").alias("diag_err"),
                   F.length("_p.diag.trace").cast("int").alias("trace_len"))
    return out.withColumn("slim", F.to_json(F.struct("bat", "rssi", "gw")))


def quarantine_payloads(raw: DataFrame) -> DataFrame:
    """Parsed payload fields; rows whose payload is not a JSON object keep it raw in ``corrupt``."""
    checked = raw.withColumn("_bad", F.col("payload").isNotNull() & ~payload_is_object()) \
        .withColumn("_p", F.when(~F.col("_bad"), F.from_json("payload", PAYLOAD_DDL)))
    return checked.select("msg_id", "enqueued_ts", "_p.bat", "_p.rssi", "_p.gw", F.col("_p.diag.err").alias("diag_err"),
                          F.when(F.col("_bad"), F.col("payload")).alias("corrupt"))


def run_payload_quarantine(spark: SparkSession, input_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse every payload; write the unparseable ones to ``quarantine_dir``; return all rows."""
    parsed = quarantine_payloads(Tables(spark, input_dir).readings)
    write_new(parsed.where(F.col("corrupt").isNotNull()), quarantine_dir)
    return parsed


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_payload_quarantine(spark, base_dir, fresh_dir(spark, "payload_quarantine"))


_SERIES_ORDER = ("event_ts", "seq", "msg_id")


def _hour(ts: str = "event_ts"):
    return F.date_trunc("hour", F.col(ts))


def reading_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous value and time to the next reading, per device and metric.

    Neighbours are found inside hourly slices of each series and across slice
    edges from per-slice summaries, so a busy device is spread over many tasks.
    """
    r = _clean(Tables(spark, base_dir), "device_id", "metric", "event_ts", "value", "seq").select("msg_id", "device_id", "metric", "event_ts", "value", "seq")
    keys, order = ["device_id", "metric"], list(_SERIES_ORDER)
    r = neighbours(r, keys, order, _hour(), ["value", "event_ts"])
    prev = F.col("_prev")["value"]
    nxt = F.col("_next")["event_ts"]
    return r.select("msg_id", "device_id", "metric", "event_ts", "value", prev.alias("prev_value"),
                    (F.col("value") - prev).alias("delta"),
                    ((F.unix_micros(nxt) - F.unix_micros("event_ts")) / 1_000_000).cast("double").alias("gap_next_s"))


def reading_forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carry the last good value forward over null and sentinel values."""
    raw = Tables(spark, base_dir).readings
    r = raw.withColumn("metric", normalized_metric()).where(F.col("metric").isNotNull() & F.col("event_ts").isNotNull())
    r = first_delivery(r.select("msg_id", "device_id", "metric", "value", "event_ts", "enqueued_ts", "seq"))
    good = F.when(F.col("value").isNotNull() & (F.col("value") != SENTINEL_VALUE), F.col("value"))
    r = last_non_null(r, ["device_id", "metric"], list(_SERIES_ORDER), _hour(), good, "filled_value")
    return r.select("msg_id", "device_id", "metric", "event_ts", "value", "filled_value")


def device_trailing_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _clean(Tables(spark, base_dir), "device_id", "metric", "event_ts", "value").select("msg_id", "device_id", "metric", "event_ts", "value")
    out = trailing_totals(r, ["device_id", "metric"], "event_ts", 86_400_000_000,
                          {"n_24h": F.lit(1), "total": F.col("value").cast("decimal(28,9)")})
    return out.select("msg_id", "device_id", "metric", "event_ts", "n_24h",
                      (F.col("total").cast("double") / F.col("n_24h")).alias("avg_24h"))


def message_loss_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Tables(spark, base_dir).readings
    a = r.groupBy("device_id").agg(F.count_distinct("seq").alias("received"),
                                   (F.max("seq") - F.min("seq") + 1).alias("expected"))
    return a.select("device_id", "received", "expected", (F.col("expected") - F.col("received")).alias("lost"),
                    (100 * (F.col("expected") - F.col("received")) / F.col("expected")).cast("double").alias("loss_pct"))


def gateway_message_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages received and lost per gateway, and the days it served more devices than it is rated for.

    A device numbers its messages; numbers missing before a message count for
    the gateway that passed that message on. Runs of numbers are compared in
    slices of 1,000, so a busy device spreads over many tasks.
    """
    t = Tables(spark, base_dir)
    first = F.min_by(F.struct("payload", "enqueued_ts"), F.struct("enqueued_ts", "msg_id"))
    messages = t.readings.where("device_id is not null and seq is not null") \
        .groupBy("device_id", "seq").agg(first.alias("_m")) \
        .select("device_id", "seq", F.to_date("_m.enqueued_ts").alias("day"),
                F.from_json("_m.payload", "gw string").alias("_p"), payload_is_object("_m.payload").alias("_ok")) \
        .select("device_id", "seq", "day", F.when(F.col("_ok"), F.col("_p.gw")).alias("gw"))
    messages = neighbours(messages, ["device_id"], ["seq"], F.floor(F.col("seq") / 1000), ["seq"])
    missing = F.coalesce(F.col("seq") - F.col("_prev")["seq"] - 1, F.lit(0))
    daily = messages.groupBy("gw", "day").agg(F.count(F.lit(1)).alias("received"), F.sum(missing).alias("lost"),
                                              F.count_distinct("device_id").alias("devices"))
    gateways = t.gateways.groupBy("gw").agg(F.max_by(F.struct("gateway_id", "store_id", "max_devices"), "gateway_id").alias("_g"))
    j = daily.join(gateways, daily["gw"].eqNullSafe(gateways["gw"]), "full_outer") \
        .select(F.coalesce(daily["gw"], gateways["gw"]).alias("gw"), "_g.*", "received", "lost", "devices")
    received, lost = (F.coalesce(F.sum(c), F.lit(0)) for c in ("received", "lost"))
    over = F.when(F.col("max_devices").isNotNull(), F.count_if(F.col("devices") > F.col("max_devices")))
    return j.groupBy("gw", "gateway_id", "store_id", "max_devices").agg(
        received.alias("received"), lost.alias("lost"), over.alias("days_over")) \
        .withColumn("loss_pct", F.try_divide(100.0 * F.col("lost"), F.col("received") + F.col("lost"))) \
        .select("gw", "gateway_id", "store_id", "max_devices", "received", "lost", "loss_pct", "days_over")


def silent_devices(spark: SparkSession, base_dir: str, since: str = "2025-06-24 00:00:00") -> DataFrame:
    """Active devices not heard from since ``since``. Redelivered messages do not
    change when a device was last seen, so one aggregate over valid messages is enough."""
    t = Tables(spark, base_dir)
    last = good_readings(t.readings, payload_fields=False).groupBy("device_id").agg(F.max("event_ts").alias("last_seen"))
    active = t.devices.where(F.col("status") == "active").select("device_id", "store_id", "device_type")
    silent = F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(since).cast("timestamp"))
    return active.join(last, "device_id", "left").where(silent)


def device_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free daily counts: each device's day range is expanded, then counts left-joined."""
    c = _clean(Tables(spark, base_dir), "device_id", "event_ts").withColumn("day", F.to_date("event_ts"))
    daily = c.groupBy("device_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    span = daily.groupBy("device_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = span.select("device_id", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    j = days.join(daily, ["device_id", "day"], "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return j.select("device_id", "day", n.alias("readings"), (n == 0).alias("filled"))


def out_of_range(value: str = "value") -> F.Column:
    v = F.col(value)
    return (F.col("max_ok").isNotNull() & (v > F.col("max_ok"))) | (F.col("min_ok").isNotNull() & (v < F.col("min_ok")))


def cold_chain_minutes(spark: SparkSession, base_dir: str, cap_minutes: float = 30.0) -> DataFrame:
    t = Tables(spark, base_dir)
    dev = t.devices.where(F.col("min_ok").isNotNull() | F.col("max_ok").isNotNull()) \
        .select("device_id", "min_ok", "max_ok")
    r = _clean(t, "device_id", "metric", "event_ts", "value", "seq").where(F.col("metric") == "temperature").join(dev, "device_id")
    r = neighbours(r, ["device_id"], list(_SERIES_ORDER), _hour(), ["event_ts"])
    gap_min = (F.unix_micros(F.col("_next")["event_ts"]) - F.unix_micros("event_ts")) / 60_000_000
    # The last reading has no next one and covers nothing; least() alone would give it the cap.
    r = r.withColumn("_cover", F.when(gap_min.isNotNull(), F.least(gap_min, F.lit(cap_minutes)))) \
        .withColumn("_out", out_of_range())
    return r.groupBy("device_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(F.when(F.col("_out"), F.col("_cover"))), F.lit(0.0)).cast("double").alias("out_minutes"))


def traffic_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    visits = _clean(t, "device_id", "metric", "event_ts", "value").where(F.col("metric") == "people_count") \
        .join(t.devices.select("device_id", "store_id"), "device_id") \
        .groupBy("store_id", F.date_trunc("hour", "event_ts").alias("hour")).agg(F.sum("value").alias("_v"))
    sales = distinct_receipts(non_void(t.receipts)) \
        .groupBy("store_id", F.date_trunc("hour", "opened_at").alias("hour")).agg(F.count(F.lit(1)).alias("_r"))
    j = visits.join(sales, ["store_id", "hour"], "full_outer")
    v = F.coalesce("_v", F.lit(0.0)).cast("double")
    rc = F.coalesce("_r", F.lit(0)).cast("long")
    return j.select("store_id", "hour", v.alias("visitors"), rc.alias("receipts"),
                    F.when(v != 0, rc / v).alias("conversion"))


def store_metric_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = t.readings.select("device_id", normalized_metric().alias("metric")).distinct()
    return r.join(t.devices.select("device_id", "store_id"), "device_id").select("store_id", "metric").distinct()


def readings_device_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join every message to its device with hot devices salted over many tasks."""
    t = Tables(spark, base_dir)
    r = t.readings.select("msg_id", "enqueued_ts", "device_id", "value", "seq", "event_ts")
    d = t.devices.select("device_id", "store_id", "device_type")
    return skew_safe_join(r, d, "device_id").select("msg_id", "enqueued_ts", "device_id", "store_id", "device_type", "value")


LOW_BATTERY = 20


def gateway_daily_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily health of each message gateway: traffic, devices heard, signal
    strength and how many of its devices report a low battery."""
    r = _clean(Tables(spark, base_dir), "device_id", "event_ts", "bat", "rssi", "gw").where(F.col("gw").isNotNull())
    return r.groupBy("gw", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("device_id").alias("devices"),
        F.avg("rssi").alias("avg_rssi"),
        F.min("bat").alias("min_bat"),
        F.count_distinct(F.when(F.col("bat") < LOW_BATTERY, F.col("device_id"))).alias("low_battery_devices"),
    )


def device_uptime_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC day with clean readings: hours heard from (out of 24)
    and the uptime share, for spotting devices that report intermittently."""
    c = _clean(Tables(spark, base_dir), "device_id", "event_ts")
    hours = c.select("device_id", F.to_date("event_ts").alias("day"), F.hour("event_ts").alias("h")).distinct()
    return hours.groupBy("device_id", "day").agg(F.count(F.lit(1)).alias("hours_up")) \
        .withColumn("uptime", F.col("hours_up") / 24.0)


def device_battery_trend(spark: SparkSession, base_dir: str, low: int = LOW_BATTERY, soon_days: int = 30) -> DataFrame:
    """Battery trend per device, from a least-squares line through its reported
    levels, flagging devices that are low or due to run out within ``soon_days``."""
    r = _clean(Tables(spark, base_dir), "device_id", "event_ts", "seq", "bat").where(F.col("bat").isNotNull())

    def days(ts) -> F.Column:
        return F.unix_micros(ts) / F.lit(86_400_000_000.0)

    x, y = days("event_ts"), F.col("bat").cast("double")
    a = r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max(F.struct("event_ts", "seq", "msg_id", "bat")).alias("_last"),
        F.min("event_ts").alias("_first_ts"), (F.min("bat") == F.max("bat")).alias("_flat"),
        F.covar_pop(x, y).alias("_cov"), F.var_pop(x).alias("_var"), F.avg(x).alias("_x"), F.avg(y).alias("_y"))
    slope = F.when(F.col("_first_ts") < F.col("_last.event_ts"),
                   F.when(F.col("_flat"), 0.0).otherwise(F.try_divide("_cov", "_var")))
    a = a.withColumn("slope_per_day", slope)
    level = F.col("_y") + F.col("slope_per_day") * (days("_last.event_ts") - F.col("_x"))
    left = F.when(F.col("slope_per_day") < 0, F.greatest(F.try_divide(level, -F.col("slope_per_day")), F.lit(0.0)))
    return a.withColumn("days_left", left).select(
        "device_id", "readings", F.col("_last.event_ts").alias("last_ts"), F.col("_last.bat").alias("last_bat"),
        "slope_per_day", "days_left",
        ((F.col("_last.bat") < low) | F.coalesce(F.col("days_left") <= soon_days, F.lit(False))).alias("at_risk"))


def _runs_of_series(days: pa.Table) -> pa.Table:
    """The runs of one device's metric; ``days`` holds one mean per date."""
    days = days.sort_by("day")
    values = days["mean"].to_numpy()
    starts = np.array(level_runs(values))
    ends = np.append(starts[1:], len(values))
    level = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
    runs = len(starts)
    return pa.table({
        "device_id": days["device_id"][:runs], "metric": days["metric"][:runs],
        "run_no": pa.array(range(1, runs + 1), pa.int32()), "from_day": days["day"].take(pa.array(starts)),
        "to_day": days["day"].take(pa.array(ends - 1)), "days": pa.array(ends - starts, pa.int64()),
        "level": level, "change": pa.array([None, *np.diff(level)], pa.float64())})


def sensor_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spans of days over which each sensor kept its level, and by how much it shifted between them.

    Readings become one mean per day before they are grouped, so a group has as
    many rows as the sensor has days, however often it reports.
    """
    daily = _clean(Tables(spark, base_dir), "device_id", "metric", "event_ts", "value") \
        .groupBy("device_id", "metric", F.to_date("event_ts").alias("day")).agg(F.avg("value").alias("mean"))
    return daily.groupBy("device_id", "metric").applyInArrow(
        _runs_of_series, "device_id long, metric string, run_no int, from_day date, to_day date, days long, level double, "
                         "change double")
