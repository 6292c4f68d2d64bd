"""Jobs over the raw tables themselves: audits, previews, spellings, expectation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators import cleaning, kpis, quality, sales
from retail_lake.sinks.tables import Lake
from retail_lake.sources.feeds import read_feed

def hard_expectations() -> dict:
    """Expectations of the declarative sales flow whose failing rows are dropped."""
    return {
        "valor_positivo": F.col("amount") > 0,
        "cliente_informado": F.col("customer_id").isNotNull(),
    }


def soft_expectations() -> dict:
    """Expectations whose failing rows are kept and only counted."""
    return {
        "quantidade_razoavel": F.col("quantity").between(1, 100),
    }


def sales_expectations() -> list[tuple[str, str, object]]:
    return ([(n, "drop", c) for n, c in hard_expectations().items()]
            + [(n, "warn", c) for n, c in soft_expectations().items()])


def typed_for_expectations(raw: DataFrame) -> DataFrame:
    """Typing of the declarative flow: as the clean sales, but the product is not trimmed."""
    return sales.type_sales(raw, region_rule="canonical", trim_product=False)


def sales_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales without exact duplicate lines (all columns equal, NULL equal to NULL)."""
    return cleaning.distinct_rows(read_feed(spark, data_dir, "sales_feed"))


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten raw sales rows, unordered, for a quick look."""
    return read_feed(spark, data_dir, "sales_feed").limit(10)


def sales_ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct landing files, first and last ingest time of the raw sales table."""
    return quality.ingestion_audit(read_feed(spark, data_dir, "sales_feed"))


def region_canonical_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw region spelling of sales and weather with both normalisations and its rows."""
    return quality.region_spellings(read_feed(spark, data_dir, "sales_feed").select("region"),
                                    read_feed(spark, data_dir, "weather_feed").select("region"))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per expectation of the declarative sales flow, over every raw row."""
    typed = typed_for_expectations(read_feed(spark, data_dir, "sales_feed"))
    return quality.expectation_metrics(typed, sales_expectations())


def daily_kpis_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, customers, revenue and mean ticket of the declarative flow's clean rows.

    The expectations are the same column functions the streaming clean stage
    applies, here over the whole raw table in one batch.
    """
    typed = typed_for_expectations(read_feed(spark, data_dir, "sales_feed"))
    kept = quality.expect_drop(typed, hard_expectations())
    lake = Lake.scratch(spark, "daily_kpis_basic")
    return lake.overwrite(kpis.daily_kpis_basic(kept), "business", "kpi_daily_basic")


# Expected rows in DuckDB SQL over the feed tables -------------------------------------

SALES_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM sales_feed"

SALES_INGESTION_AUDIT_SQL = """SELECT count(*) AS rows, count(DISTINCT _source_file) AS files,
  min(_ingest_ts) AS first_ingest, max(_ingest_ts) AS last_ingest FROM sales_feed"""

REGION_CANONICAL_MAP_SQL = """WITH raw AS (
  SELECT region FROM sales_feed WHERE region IS NOT NULL
  UNION ALL SELECT region FROM weather_feed WHERE region IS NOT NULL),
counted AS (SELECT region AS raw_region, count(*) AS rows FROM raw GROUP BY region),
named AS (
  SELECT raw_region, rows,
    array_to_string(list_transform(string_split(lower(trim(raw_region, ' ')), ' '),
                                   lambda w: upper(w[1]) || w[2:]), ' ') AS plain,
    CASE lower(trim(raw_region, ' '))
      WHEN 'sudeste' THEN 'Sudeste' WHEN 'sul' THEN 'Sul' WHEN 'nordeste' THEN 'Nordeste'
      WHEN 'norte' THEN 'Norte' WHEN 'centro-oeste' THEN 'Centro-Oeste' END AS vocab
  FROM counted)
SELECT raw_region, plain, coalesce(vocab, plain) AS canonical,
  coalesce(vocab, plain) IN ('Sudeste', 'Sul', 'Nordeste', 'Norte', 'Centro-Oeste') AS known, rows
FROM named"""

_TYPED_FOR_EXPECTATIONS_SQL = """typed AS (
  SELECT order_id,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS INTEGER) END AS customer_id,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(amount AS DECIMAL(12,2)) END AS amount,
    CASE lower(trim(region, ' '))
      WHEN 'sudeste' THEN 'Sudeste' WHEN 'sul' THEN 'Sul' WHEN 'nordeste' THEN 'Nordeste'
      WHEN 'norte' THEN 'Norte' WHEN 'centro-oeste' THEN 'Centro-Oeste'
      ELSE array_to_string(list_transform(string_split(lower(trim(region, ' ')), ' '),
                                          lambda w: upper(w[1]) || w[2:]), ' ') END AS region
  FROM sales_feed)"""

EXPECTATION_METRICS_SQL = f"""WITH {_TYPED_FOR_EXPECTATIONS_SQL}
SELECT 'valor_positivo' AS expectation, 'drop' AS action,
       count(*) FILTER (WHERE coalesce(amount > 0, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) AS failed FROM typed
UNION ALL
SELECT 'cliente_informado', 'drop', count(*) FILTER (WHERE customer_id IS NOT NULL),
       count(*) FILTER (WHERE customer_id IS NULL) FROM typed
UNION ALL
SELECT 'quantidade_razoavel', 'warn', count(*) FILTER (WHERE coalesce(quantity BETWEEN 1 AND 100, false)),
       count(*) FILTER (WHERE NOT coalesce(quantity BETWEEN 1 AND 100, false)) FROM typed"""

DAILY_KPIS_BASIC_SQL = f"""WITH {_TYPED_FOR_EXPECTATIONS_SQL},
kept AS (SELECT * FROM typed WHERE coalesce(amount > 0, false) AND customer_id IS NOT NULL)
SELECT sale_date, region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
  CAST(CAST(floor((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) / (2 * count(amount))) AS DECIMAL(28,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS mean_ticket
FROM kept GROUP BY sale_date, region"""
