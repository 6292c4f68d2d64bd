"""The daily flow's tables against DuckDB SQL stating the same rows."""

import pytest

from retail_lake.operators import kpis, quality
from retail_lake.plans import daily
from retail_lake.plans.daily import DailyRun

from .conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def run(spark):
    return DailyRun.from_feeds(spark, data_dir("sf0.01"), "tests")


TABLES = [
    ("clean_sales", lambda r: r.clean_sales, daily.CLEAN_SALES_SQL),
    ("clean_weather", lambda r: r.clean_weather, daily.CLEAN_WEATHER_SQL),
    ("enriched", lambda r: r.enriched, daily.ENRICH_SALES_WEATHER_SQL),
    ("fact", lambda r: r.fact, daily.FACT_SALES_SQL),
    ("dim_product", lambda r: r.dim_product, daily.DIM_PRODUCT_SQL),
    ("dim_date", lambda r: r.dim_date, daily.DIM_DATE_SQL),
    ("dim_region", lambda r: r.dim_region, daily.DIM_REGION_SQL),
    ("daily_kpis", lambda r: r.daily_kpis, daily.DAILY_KPIS_SQL),
    ("product_kpis", lambda r: r.product_kpis, daily.PRODUCT_KPIS_SQL),
    ("daily_kpis_detailed", lambda r: kpis.daily_kpis_detailed(r.fact), daily.DAILY_KPIS_DETAILED_SQL),
    ("product_kpis_detailed", lambda r: kpis.product_kpis_detailed(r.fact, r.dim_product),
     daily.PRODUCT_KPIS_DETAILED_SQL),
    ("revenue_series", lambda r: kpis.revenue_series(r.daily_kpis), daily.REVENUE_SERIES_SQL),
    ("revenue_by_region", lambda r: kpis.revenue_by_region(r.fact), daily.REVENUE_BY_REGION_SQL),
    ("revenue_by_category_month", lambda r: kpis.revenue_by_category_month(r.fact, r.dim_product, r.dim_date),
     daily.REVENUE_BY_CATEGORY_MONTH_SQL),
    ("weekend_revenue", lambda r: kpis.weekend_revenue_by_macro_region(r.fact, r.dim_date, r.dim_region),
     daily.WEEKEND_REVENUE_BY_MACRO_REGION_SQL),
    ("quarantine_summary", lambda r: quality.quarantine_summary(r.sales_quarantine), daily.QUARANTINE_SUMMARY_SQL),
    ("quarantine_by_file", lambda r: quality.quarantine_by_file(r.sales_quarantine, r.sales_chosen),
     daily.QUARANTINE_BY_FILE_SQL),
    ("fact_key_uniqueness", lambda r: quality.key_uniqueness(r.fact, "order_id"), daily.FACT_KEY_UNIQUENESS_SQL),
    ("oversized_regions", lambda r: quality.oversized_groups(r.fact, ["region"], 1000),
     daily.OVERSIZED_REGION_GROUPS_SQL),
    ("freshness", lambda r: quality.freshness(r.daily_kpis, "date", "2025-04-30"), daily.FRESHNESS_STATUS_SQL),
    ("arrival_lag", lambda r: quality.arrival_lag(r.clean_sales), daily.SALES_ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("name,build,sql", TABLES, ids=[t[0] for t in TABLES])
def test_table_matches_sql(run, duck, name, build, sql):
    assert_same_rows(build(run), duck, sql)


def test_sales_quarantine_matches_sql(run, duck):
    cols = ["order_id", "sale_date", "customer_id", "product_id", "product", "quantity", "amount", "region",
            "channel", "_ingest_ts", "_source_file", "reason"]
    assert_same_rows(run.sales_quarantine, duck, f"WITH {daily.SALES_CTES_SQL} SELECT * FROM sales_quarantine", cols)


def test_sales_without_weather_matches_sql(run, duck):
    cols = ["order_id", "date", "customer_id", "product_id", "product", "quantity", "amount", "region", "_ingest_ts"]
    assert_same_rows(run.sales_without_weather, duck, f"WITH {daily.SALES_CTES_SQL} SELECT * FROM without_weather", cols)


def test_layer_counts_and_balance_laws(spark, duck):
    folder = data_dir("sf0.01")
    assert_same_rows(daily.layer_row_counts(spark, folder), duck, daily.LAYER_ROW_COUNTS_SQL)
    recon = daily.flow_reconciliation(spark, folder)
    assert_same_rows(recon, duck, daily.FLOW_RECONCILIATION_SQL)
    assert all(r["holds"] for r in recon.collect())
