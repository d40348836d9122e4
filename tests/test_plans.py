"""Physical plans: filters reach the scan, scans read only needed columns, no
accidental Cartesian products, hot keys are not funnelled into one window."""

import pytest

from tillpulse.plans import members, sales, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_receipt_status_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(sales.revenue_report(spark, sf_dir))
    scan = [line for line in plan.split("\n") if "receipts.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,VOID))" in scan
    assert "ReadSchema: struct<receipt_id:bigint,store_id:bigint,opened_at:timestamp,status:string>" in scan


def test_scans_are_pruned_to_needed_columns(spark, sf_dir):
    plan = _plan(members.members_who_bought(spark, sf_dir))
    scan = [line for line in plan.split("\n") if "receipts.parquet" in line][0]
    assert "ReadSchema: struct<member_id:bigint,status:string>" in scan


@pytest.mark.parametrize("fn", [sales.lines_enriched, sales.basket_pairs, sales.store_channel_grid,
                                sales.line_price_asof, telemetry.readings_device_join, members.member_rfm])
def test_no_cartesian_products(spark, sf_dir, fn):
    plan = _plan(fn(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_band_join_broadcasts_only_the_band_table(spark, sf_dir):
    plan = _plan(sales.receipt_amount_bands(spark, sf_dir))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan


def test_device_windows_run_in_time_slices(spark, sf_dir):
    plan = _plan(telemetry.reading_deltas(spark, sf_dir))
    windows = [line for line in plan.split("\n") if line.strip().startswith("+- Window") or line.strip().startswith("Window")]
    assert windows and all("_b#" in line for line in windows if "device_id" in line and "lag" in line)


def test_member_top_two_is_limited_before_the_shuffle(spark, sf_dir):
    plan = _plan(members.member_last_two_receipts(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("fn, column", [(members.buyers_both_quarters, "opened_at"), (members.lapsed_buyers, "opened_at"),
                                        (sales.store_param_query, "store_id")])
def test_filters_pass_below_the_deduplication(spark, sf_dir, fn, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        scans = [line for line in _plan(fn(spark, sf_dir)).split("\n") if "receipts.parquet" in line]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans and all(f"({column}," in line.split("PushedFilters:")[1] for line in scans)


@pytest.mark.parametrize("fn", [telemetry.payload_fields, telemetry.payload_quarantine, telemetry.gateway_daily_health])
def test_payloads_are_parsed_once(spark, sf_dir, fn):
    assert _plan(fn(spark, sf_dir)).count("from_json(") == 1


def test_clean_readings_shuffle_only_needed_columns(spark, sf_dir):
    plan = _plan(telemetry.device_uptime_daily(spark, sf_dir))
    assert plan.count("Sort [msg_id") == 1 and "seq" not in plan and "unit" not in plan
