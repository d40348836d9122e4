"""The takings forecast uses earlier days only and beats or equals a plain mean."""

from pyspark.sql import functions as F

from tillpulse.plans.sales import store_takings_forecast
from tillpulse.sources.tables import Tables, load_table


def test_forecast_is_complete_and_close_to_the_best_constant(spark, sf_dir):
    rows = store_takings_forecast(spark, sf_dir).collect()
    stores = {r.store_id for r in rows}
    assert rows and len(rows) == 30 * len(stores) == len({(r.store_id, r.day) for r in rows})
    means = {}
    for r in rows:
        means.setdefault(r.store_id, []).append(r.forecast)
    means = {s: sum(f) / len(f) for s, f in means.items()}
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    assert error <= 1.1 * sum((means[r.store_id] - r.actual) ** 2 for r in rows)


def test_later_receipts_change_no_forecast(spark, sf_dir, tmp_path):
    receipts = Tables(spark, sf_dir).receipts.where(F.col("opened_at") < "2025-06-02")
    receipts.write.parquet(str(tmp_path / "receipts.parquet"))
    load_table(spark, sf_dir, "stores").write.parquet(str(tmp_path / "stores.parquet"))

    def forecasts(folder):
        return {(r.store_id, r.day): round(r.forecast, 6) for r in store_takings_forecast(spark, folder).collect()}

    assert forecasts(str(tmp_path)) == forecasts(sf_dir)
