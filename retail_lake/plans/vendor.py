"""Vendor revenue reports: clean table, quarantine and keyed fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators import vendor
from retail_lake.plans.daily import append_new
from retail_lake.sinks.tables import Lake
from retail_lake.sources.feeds import read_feed
from retail_lake.sources.files import ingest_json


class VendorRun:
    def __init__(self, lake: Lake, raw: DataFrame):
        self.lake = lake
        self.raw = raw
        self._chosen = None

    @property
    def chosen(self) -> DataFrame:
        if self._chosen is None:
            self._chosen = self.lake.checkpoint(vendor.chosen_reports(self.raw), "vendor_chosen")
        return self._chosen

    def clean(self) -> DataFrame:
        out = self.lake.overwrite(vendor.accepted(self.chosen), "clean", "vendor_revenue")
        self.quarantine()
        return out

    def quarantine(self) -> DataFrame:
        rejects = vendor.rejected(self.chosen).withColumn("quarantined_at", F.current_timestamp())
        append_new(self.lake, rejects, "clean", "quarantine", ["vendor_id", "sale_date", "_ingest_ts", "reason"])
        return (self.lake.read("clean", "quarantine").filter(F.col("vendor_id").isNotNull())
                .select(*vendor.VENDOR_COLUMNS, "reason"))

    def fact(self) -> DataFrame:
        return self.lake.overwrite(vendor.vendor_fact(self.clean()), "business", "fact_vendor_revenue")


def run_vendor_reports(lake: Lake, landing: str) -> DataFrame:
    """New report files (JSON Lines) to the raw table, then the clean, quarantine, fact and KPI tables; returns the KPIs.

    A file's time of arrival decides which report of a vendor and day is the latest.
    Without new files no table changes.
    """
    raw = ingest_json(lake.spark, landing, lake, "raw", "vendor_revenue", f"{lake.root}/_checkpoints/vendor_revenue", as_text=True)
    landed = raw.agg(F.max("_ingest_ts").alias("landed_until"))
    done = lake.read("clean", "vendor_runs").agg(F.max("landed_until")).first()[0] if lake.exists("clean", "vendor_runs") else None
    if done is None or landed.first()[0] > done:
        fact = VendorRun(lake, raw.withColumn("_ingest_ts", F.col("_file_modified"))).fact()
        lake.overwrite(vendor.vendor_kpis(fact), "business", "kpi_vendor_daily")
        lake.append(landed, "clean", "vendor_runs")
    return lake.read("business", "kpi_vendor_daily")


def _run(spark: SparkSession, data_dir: str, name: str) -> VendorRun:
    return VendorRun(Lake.scratch(spark, name), read_feed(spark, data_dir, "vendor_revenue_feed"))


def vendor_revenue_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest vendor report per day if its revenue is positive and its region present."""
    return _run(spark, data_dir, "vendor_clean").clean()


def vendor_revenue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid latest vendor reports with the first reason that applies."""
    return _run(spark, data_dir, "vendor_quarantine").quarantine()


def vendor_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor revenue fact with a gapless sale id and numbered time and region keys."""
    return _run(spark, data_dir, "vendor_fact").fact()


# Expected rows in DuckDB SQL over the feed tables -------------------------------------

VENDOR_CTES_SQL = """
vendor_typed AS (
  SELECT CAST(vendor_id AS BIGINT) AS vendor_id,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
    CASE lower(trim(region, ' '))
      WHEN 'sudeste' THEN 'Sudeste' WHEN 'sul' THEN 'Sul' WHEN 'nordeste' THEN 'Nordeste'
      WHEN 'norte' THEN 'Norte' WHEN 'centro-oeste' THEN 'Centro-Oeste'
      ELSE array_to_string(list_transform(string_split(lower(trim(region, ' ')), ' '),
                                          lambda w: upper(w[1]) || w[2:]), ' ') END AS region,
    CASE WHEN regexp_full_match(revenue, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(revenue AS DECIMAL(10,2)) END AS revenue,
    _ingest_ts
  FROM vendor_revenue_feed),
vendor_chosen AS (
  SELECT * EXCLUDE (rn), coalesce(revenue > 0, false) AND region IS NOT NULL AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY vendor_id, sale_date ORDER BY _ingest_ts DESC NULLS LAST,
          revenue DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM vendor_typed) WHERE rn = 1),
vendor_clean AS (SELECT vendor_id, sale_date, region, revenue, _ingest_ts FROM vendor_chosen WHERE valid)
"""

VENDOR_REVENUE_CLEAN_SQL = f"WITH {VENDOR_CTES_SQL} SELECT * FROM vendor_clean"

VENDOR_REVENUE_QUARANTINE_SQL = f"""WITH {VENDOR_CTES_SQL}
SELECT vendor_id, sale_date, region, revenue, _ingest_ts,
  CASE WHEN revenue <= 0 THEN 'receita_negativa_ou_zero' WHEN region IS NULL THEN 'regiao_vazia'
       ELSE 'motivo_desconhecido' END AS reason
FROM vendor_chosen WHERE NOT valid"""

VENDOR_FACT_KEYS_SQL = f"""WITH {VENDOR_CTES_SQL}
SELECT row_number() OVER (ORDER BY sale_date, vendor_id) AS sale_id, sale_date, vendor_id, region, revenue,
  dense_rank() OVER (ORDER BY sale_date) AS time_id, dense_rank() OVER (ORDER BY region) AS region_id
FROM vendor_clean"""

VENDOR_KPIS_SQL = f"""WITH {VENDOR_CTES_SQL}
SELECT sale_date, region, count(*) AS reports, sum(revenue) AS revenue,
  round(CAST(sum(revenue) AS DECIMAL(28,10)) / count(*), 6) AS mean_revenue, min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM vendor_clean GROUP BY sale_date, region"""
