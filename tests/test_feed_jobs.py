"""Raw-table, vendor, stock and forecast jobs against DuckDB SQL stating the same rows."""

import pytest

from retail_lake.plans import forecast, raw, stock, vendor

from .conftest import assert_same_rows, data_dir

JOBS = [
    ("sales_distinct_rows", raw.sales_distinct_rows, raw.SALES_DISTINCT_ROWS_SQL),
    ("sales_ingestion_audit", raw.sales_ingestion_audit, raw.SALES_INGESTION_AUDIT_SQL),
    ("region_canonical_map", raw.region_canonical_map, raw.REGION_CANONICAL_MAP_SQL),
    ("expectation_metrics", raw.expectation_metrics, raw.EXPECTATION_METRICS_SQL),
    ("daily_kpis_basic", raw.daily_kpis_basic, raw.DAILY_KPIS_BASIC_SQL),
    ("vendor_revenue_clean", vendor.vendor_revenue_clean, vendor.VENDOR_REVENUE_CLEAN_SQL),
    ("vendor_revenue_quarantine", vendor.vendor_revenue_quarantine, vendor.VENDOR_REVENUE_QUARANTINE_SQL),
    ("vendor_fact_keys", vendor.vendor_fact_keys, vendor.VENDOR_FACT_KEYS_SQL),
    ("stock_flow_batch", stock.stock_flow_batch, stock.STOCK_FLOW_BATCH_SQL),
    ("stock_window_stream", stock.stock_window_stream, stock.STOCK_WINDOW_STREAM_SQL),
    ("latest_stock_windows", stock.latest_stock_windows, stock.LATEST_STOCK_WINDOWS_SQL),
    ("demand_features", forecast.demand_features, forecast.DEMAND_FEATURES_SQL),
    ("region_indicators", forecast.region_indicators, forecast.REGION_INDICATORS_SQL),
    ("temporal_split", forecast.temporal_split, forecast.TEMPORAL_SPLIT_SQL),
    ("lag7_baseline_metrics", forecast.lag7_baseline_metrics, forecast.LAG7_BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), duck, sql)


def test_sales_preview_is_ten_feed_rows(spark, duck):
    preview = raw.sales_preview(spark, data_dir("sf0.01"))
    rows = preview.collect()
    assert len(rows) == 10
    feed = spark.read.parquet(data_dir("sf0.01") + "/sales_feed.parquet")
    assert preview.exceptAll(feed).count() == 0
