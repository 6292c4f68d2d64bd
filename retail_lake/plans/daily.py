"""The daily batch flow: raw feeds to clean, quarantine, enriched, star and KPI tables.

``DailyRun`` builds each table once, on demand, in dependency order, and
writes it to its lake; later steps read the written table back, so every
step starts from a short plan (lineage is cut at each table) and a lost
executor only re-runs the current step. The chosen sales versions are written
once and both the clean table and the quarantine are filtered from that copy,
instead of re-running the deduplication shuffle per output.

The module-level functions taking ``(spark, data_dir)`` each run one flow
step over the feed tables in ``data_dir`` in a fresh lake and return the
resulting table.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators import enrich, kpis, quality, sales, star, weather
from retail_lake.sinks.tables import Lake
from retail_lake.sources.feeds import read_feed

# Business day the daily jobs report as of, unless a run says otherwise.
AS_OF = _dt.date(2025, 5, 15)
# Rows over which a region counts as oversized in a join.
OVERSIZED_REGION_ROWS = 1000

# Key of a row in the shared quarantine (NULL-safe): identifies a rejected sale,
# a rejected weather reading or a sale without weather, per arrival.
QUARANTINE_KEY = ["order_id", "date", "region", "_ingest_ts", "reason"]


QUARANTINE_COLUMNS = ["order_id", "sale_date", "date", "customer_id", "product_id", "product", "quantity", "amount",
                      "region", "channel", "avg_temp", "rain_mm", "humidity_pct", "_ingest_ts", "_source_file",
                      "reason", "quarantined_at"]


def append_new(lake: Lake, df: DataFrame, layer: str, table: str, keys: list[str],
               probe: Column | None = None) -> None:
    """Append only rows whose key (NULL-safe) is not in the table yet, so reruns add nothing.

    The key columns a frame lacks count as NULL, which lets differently shaped
    reject sets share one table and one key. ``probe`` limits the existing
    rows compared (e.g. to the increment's ingest times), so the check stays
    proportional to the increment, not to the table's history.
    """
    if lake.exists(layer, table):
        existing = lake.read(layer, table)
        if probe is not None:
            existing = existing.filter(probe)
        present = [k for k in keys if k in existing.columns]
        probe = existing.select(*[F.col(k).alias(f"_k_{k}") for k in present]).distinct()
        tagged = df.withColumns({f"_q_{k}": (F.col(k) if k in df.columns else F.lit(None).cast(existing.schema[k].dataType))
                                 for k in present})
        cond = None
        for k in present:
            c = tagged[f"_q_{k}"].eqNullSafe(probe[f"_k_{k}"])
            cond = c if cond is None else cond & c
        df = tagged.join(probe, cond, "left_anti").drop(*[f"_q_{k}" for k in present])
    lake.append(df, layer, table)


class DailyRun:
    """One run of the daily flow over raw sales and weather frames."""

    def __init__(self, lake: Lake, sales_raw: DataFrame, weather_raw: DataFrame,
                 as_of: _dt.date | str = AS_OF, at: Column | None = None):
        self.lake = lake
        self.sales_raw = sales_raw
        self.weather_raw = weather_raw
        self.as_of = as_of
        self.at = at if at is not None else F.current_timestamp()

    @classmethod
    def from_feeds(cls, spark: SparkSession, data_dir: str, name: str = "daily",
                   as_of: _dt.date | str = AS_OF) -> "DailyRun":
        return cls(Lake.scratch(spark, name), read_feed(spark, data_dir, "sales_feed"),
                   read_feed(spark, data_dir, "weather_feed"), as_of)

    @classmethod
    def of_state(cls, lake: Lake, versions: DataFrame, weather_raw: DataFrame, arrival: _dt.datetime | None = None) -> "DailyRun":
        """A run over the sales as they stood after ``arrival`` (the latest, if None), from a written ``sales.version_history``.

        So several states of the tables need the raw sales typed and brought together only once.
        """
        run = cls(lake, versions, weather_raw)
        run.sales_chosen = sales.in_force(versions, arrival)
        return run

    # clean layer ---------------------------------------------------------------
    @cached_property
    def sales_chosen(self) -> DataFrame:
        return self.lake.checkpoint(sales.chosen_sales(self.sales_raw, self.as_of), "sales_chosen")

    @cached_property
    def clean_sales(self) -> DataFrame:
        out = self.lake.overwrite(sales.accepted(self.sales_chosen), "clean", "sales")
        self.sales_quarantine  # rejects are written in the same step
        return out

    @cached_property
    def sales_quarantine(self) -> DataFrame:
        rejects = sales.rejected(self.sales_chosen, self.at)
        append_new(self.lake, rejects, "clean", "sales_quarantine", ["order_id", "_ingest_ts"])
        append_new(self.lake, rejects, "clean", "quarantine", QUARANTINE_KEY)
        return self.lake.read("clean", "sales_quarantine")

    @cached_property
    def weather_chosen(self) -> DataFrame:
        return self.lake.checkpoint(weather.chosen_weather(self.weather_raw), "weather_chosen")

    @cached_property
    def clean_weather(self) -> DataFrame:
        out = self.lake.overwrite(weather.accepted(self.weather_chosen), "clean", "weather")
        self.weather_quarantine
        return out

    @cached_property
    def weather_quarantine(self) -> DataFrame:
        rejects = weather.rejected(self.weather_chosen, self.at)
        append_new(self.lake, rejects, "clean", "quarantine", QUARANTINE_KEY)
        return (self.lake.read("clean", "quarantine")
                .filter(F.col("reason") == F.lit(weather.WEATHER_INVALID))
                .select(*weather.WEATHER_COLUMNS, "reason", "quarantined_at"))

    @cached_property
    def weather_side(self) -> DataFrame:
        return enrich.weather_side(self.clean_weather)

    @cached_property
    def enriched(self) -> DataFrame:
        out = self.lake.overwrite(enrich.enrich_with_weather(self.clean_sales, self.weather_side),
                                  "clean", "sales_enriched")
        self.sales_without_weather
        return out

    @cached_property
    def sales_without_weather(self) -> DataFrame:
        missing = enrich.without_weather(self.clean_sales, self.weather_side, self.at)
        append_new(self.lake, missing, "clean", "quarantine", QUARANTINE_KEY)
        return (self.lake.read("clean", "quarantine")
                .filter(F.col("reason") == F.lit(enrich.WEATHER_NOT_FOUND))
                .select(*enrich.UNMATCHED_COLUMNS, "reason", "quarantined_at"))

    @cached_property
    def quarantine(self) -> DataFrame:
        self.sales_quarantine, self.weather_quarantine, self.sales_without_weather
        return self.lake.read("clean", "quarantine").select(*QUARANTINE_COLUMNS)

    # business layer --------------------------------------------------------------
    @cached_property
    def dim_product(self) -> DataFrame:
        return self.lake.overwrite(star.dim_product(self.enriched), "business", "dim_product")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.lake.overwrite(star.dim_date(self.enriched), "business", "dim_date")

    @cached_property
    def dim_region(self) -> DataFrame:
        return self.lake.overwrite(star.dim_region(self.enriched), "business", "dim_region")

    @cached_property
    def fact(self) -> DataFrame:
        return self.lake.overwrite(star.fact_sales(self.enriched), "business", "fact_sales",
                                   cluster_by=["date", "region", "order_id"])

    def fact_rows(self) -> DataFrame:
        """The rows of the fact for a single further step, which needs neither them nor the enriched sales as tables."""
        self.sales_without_weather
        return star.fact_sales(enrich.enrich_with_weather(self.clean_sales, self.weather_side))

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return self.lake.overwrite(kpis.daily_kpis(self.fact), "business", "kpi_daily")

    @cached_property
    def product_kpis(self) -> DataFrame:
        return self.lake.overwrite(kpis.product_kpis(self.fact), "business", "kpi_product")

    def run_all(self) -> DataFrame:
        """Every table in dependency order: dimensions and fact before the KPIs."""
        self.clean_sales, self.clean_weather, self.enriched
        self.dim_product, self.dim_date, self.dim_region, self.fact
        self.product_kpis
        return self.daily_kpis


# Jobs over the feed tables of ``data_dir`` ----------------------------------------

def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales: typed, normalised, latest version per order, passing the five rules."""
    return DailyRun.from_feeds(spark, data_dir, "clean_sales").clean_sales


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen sales versions failing a rule, with every failed rule named in order."""
    return DailyRun.from_feeds(spark, data_dir, "sales_quarantine").sales_quarantine


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid weather readings, one per date and region (the latest reading decides)."""
    return DailyRun.from_feeds(spark, data_dir, "clean_weather").clean_weather


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen weather readings failing the weather rules, reason ``clima_invalido``."""
    return DailyRun.from_feeds(spark, data_dir, "weather_quarantine").weather_quarantine


def enrich_sales_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales with the day's regional weather attached."""
    return DailyRun.from_feeds(spark, data_dir, "enrich").enriched


def sales_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales without a weather reading, reason ``clima_nao_encontrado``."""
    return DailyRun.from_feeds(spark, data_dir, "no_weather").sales_without_weather


def quarantine_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared quarantine holding rejected sales, rejected weather and sales without weather."""
    return DailyRun.from_feeds(spark, data_dir, "quarantine").quarantine


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one name per product and a keyword category."""
    return DailyRun.from_feeds(spark, data_dir, "dim_product").dim_product


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the observed sale dates."""
    return DailyRun.from_feeds(spark, data_dir, "dim_date").dim_date


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension with the macro region."""
    return DailyRun.from_feeds(spark, data_dir, "dim_region").dim_region


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-grain sales fact with weather measures and unit price, clustered by date and region."""
    return DailyRun.from_feeds(spark, data_dir, "fact_sales").fact


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue KPIs per region."""
    return DailyRun.from_feeds(spark, data_dir, "daily_kpis").daily_kpis


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product orders, units and revenue."""
    return DailyRun.from_feeds(spark, data_dir, "product_kpis").product_kpis


def daily_kpis_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and customers, units, revenue, mean ticket, temperature and rain per order."""
    run = DailyRun.from_feeds(spark, data_dir, "daily_kpis_detailed")
    return run.lake.overwrite(kpis.daily_kpis_detailed(run.fact), "business", "kpi_daily_detailed")


def product_kpis_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with name and category: units, revenue, mean unit price, customers."""
    run = DailyRun.from_feeds(spark, data_dir, "product_kpis_detailed")
    return run.lake.overwrite(kpis.product_kpis_detailed(run.fact, run.dim_product),
                              "business", "kpi_product_detailed")


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region from the daily KPI table, newest first for charts."""
    run = DailyRun.from_feeds(spark, data_dir, "revenue_series")
    return kpis.revenue_series(run.daily_kpis).orderBy(F.col("date").desc(), "region")


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive revenue per region, highest first."""
    run = DailyRun.from_feeds(spark, data_dir, "revenue_by_region")
    return kpis.revenue_by_region(run.fact).orderBy(F.col("revenue").desc(), "region")


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, units and revenue per product category."""
    run = DailyRun.from_feeds(spark, data_dir, "revenue_by_category_month")
    return kpis.revenue_by_category_month(run.fact, run.dim_product, run.dim_date)


def weekend_revenue_by_macro_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday orders, revenue and mean ticket per macro region."""
    run = DailyRun.from_feeds(spark, data_dir, "weekend_revenue")
    return kpis.weekend_revenue_by_macro_region(run.fact, run.dim_date, run.dim_region)


def daily_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact orders per date and region."""
    run = DailyRun.from_feeds(spark, data_dir, "daily_customers_approx")
    return kpis.daily_customers_approx(run.fact)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sales per full reason text, most frequent first."""
    run = DailyRun.from_feeds(spark, data_dir, "quarantine_summary")
    return quality.quarantine_summary(run.sales_quarantine).orderBy(F.col("rows").desc(), "reason")


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per landing file and rule, with their share of the file's orders."""
    run = DailyRun.from_feeds(spark, data_dir, "quarantine_by_file")
    return quality.quarantine_by_file(run.sales_quarantine, run.sales_chosen)


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders per arrival lag in days (ingest day minus sale day) and their share."""
    run = DailyRun.from_feeds(spark, data_dir, "arrival_lag")
    return quality.arrival_lag(run.clean_sales)


def freshness_status(spark: SparkSession, data_dir: str, as_of: _dt.date | str = _dt.date(2025, 4, 30)) -> DataFrame:
    """Alert check: ``OK`` when the daily KPIs reach ``as_of``, else ``FALHOU``."""
    run = DailyRun.from_feeds(spark, data_dir, "freshness")
    return quality.freshness(run.daily_kpis, "date", as_of)


def fact_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows against distinct orders."""
    run = DailyRun.from_feeds(spark, data_dir, "fact_key_uniqueness")
    return quality.key_uniqueness(run.fact, "order_id")


def oversized_region_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with more than 1,000 fact rows, largest first."""
    run = DailyRun.from_feeds(spark, data_dir, "oversized_regions")
    return (quality.oversized_groups(run.fact, ["region"], OVERSIZED_REGION_ROWS)
            .orderBy(F.col("rows").desc(), "region"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the feeds and every table of the daily flow, with their layer."""
    run = DailyRun.from_feeds(spark, data_dir, "layer_row_counts")
    run.run_all()
    return quality.row_counts([
        ("sales_feed", "raw", run.sales_raw),
        ("weather_feed", "raw", run.weather_raw),
        ("clean_sales", "clean", run.clean_sales),
        ("sales_quarantine", "quarantine", run.sales_quarantine),
        ("clean_weather", "clean", run.clean_weather),
        ("weather_quarantine", "quarantine", run.weather_quarantine),
        ("enrich_sales_weather", "clean", run.enriched),
        ("sales_without_weather", "quarantine", run.sales_without_weather),
        ("fact_sales", "business", run.fact),
        ("daily_kpis", "business", run.daily_kpis),
        ("product_kpis", "business", run.product_kpis),
    ])


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance laws of the flow: orders and weather splits, KPI revenue against fact revenue.

    Every side of every law is a one-row aggregate tagged ``(check, side)``;
    the tagged rows are unioned and summed per check, so no frame is joined
    with another and nothing is collected.
    """
    run = DailyRun.from_feeds(spark, data_dir, "flow_reconciliation")
    run.run_all()
    money = "decimal(38,2)"
    rows = F.count(F.lit(1))

    def part(check: str, side: str, df: DataFrame, value: Column) -> DataFrame:
        return df.agg(value.cast(money).alias("v")).select(
            F.lit(check).alias("check"), F.lit(side).alias("side"), "v")

    parts = [
        part("orders_split", "left", run.sales_raw, F.count_distinct("order_id")),
        part("orders_split", "right", run.clean_sales, rows),
        part("orders_split", "right", run.sales_quarantine, rows),
        part("weather_split", "left", run.clean_sales, rows),
        part("weather_split", "right", run.enriched, rows),
        part("weather_split", "right", run.sales_without_weather, rows),
        part("daily_revenue", "left", run.daily_kpis, F.coalesce(F.sum("revenue"), F.lit(0))),
        part("daily_revenue", "right", run.fact, F.coalesce(F.sum("amount"), F.lit(0))),
        part("product_revenue", "left", run.product_kpis, F.coalesce(F.sum("revenue"), F.lit(0))),
        part("product_revenue", "right", run.fact, F.coalesce(F.sum("amount"), F.lit(0))),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    out = tagged.groupBy("check").agg(
        F.sum(F.when(F.col("side") == "left", F.col("v"))).cast(money).alias("left_value"),
        F.sum(F.when(F.col("side") == "right", F.col("v"))).cast(money).alias("right_value"))
    return out.withColumn("holds", F.coalesce(F.col("left_value") == F.col("right_value"), F.lit(False)))


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily batch over the feed tables; returns the daily KPI table."""
    return DailyRun.from_feeds(spark, data_dir, "daily_batch").run_all()


# Expected rows in DuckDB SQL over the feed tables (views named after them) ---------
# Money is kept in integer cents where a quotient is rounded, because DuckDB
# divides decimals in floating point; ``x // y`` with ``2x + y`` rounds half up.

REGION_SQL = """CASE lower(trim({c}, ' '))
      WHEN 'sudeste' THEN 'Sudeste' WHEN 'sul' THEN 'Sul' WHEN 'nordeste' THEN 'Nordeste'
      WHEN 'norte' THEN 'Norte' WHEN 'centro-oeste' THEN 'Centro-Oeste'
      ELSE array_to_string(list_transform(string_split(lower(trim({c}, ' ')), ' '),
                                          lambda w: upper(w[1]) || w[2:]), ' ') END"""

SALES_CTES_SQL = f"""
sales_typed AS (
  SELECT order_id,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS INTEGER) END AS customer_id,
    CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') THEN TRY_CAST(product_id AS INTEGER) END AS product_id,
    trim(product, ' ') AS product,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(amount AS DECIMAL(12,2)) END AS amount,
    {REGION_SQL.format(c="region")} AS region,
    channel, _ingest_ts, _source_file
  FROM sales_feed),
sales_chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingest_ts DESC NULLS LAST,
      amount DESC NULLS LAST, quantity DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST,
      customer_id DESC NULLS LAST, region DESC NULLS LAST, product DESC NULLS LAST,
      _source_file DESC NULLS LAST, channel DESC NULLS LAST) AS rn
    FROM sales_typed) WHERE rn = 1),
sales_flagged AS (
  SELECT *,
    concat_ws('; ',
      CASE WHEN NOT coalesce(amount > 0, false) THEN 'valor_positivo' END,
      CASE WHEN NOT coalesce(quantity BETWEEN 1 AND 100, false) THEN 'quantidade_valida' END,
      CASE WHEN customer_id IS NULL THEN 'cliente_informado' END,
      CASE WHEN NOT coalesce(sale_date <= DATE '2025-05-15', false) THEN 'data_nao_futura' END,
      CASE WHEN NOT coalesce(region IN ('Sudeste', 'Sul', 'Nordeste', 'Norte', 'Centro-Oeste'), false)
           THEN 'regiao_conhecida' END) AS reason
  FROM sales_chosen),
clean_sales AS (
  SELECT order_id, sale_date, customer_id, product_id, product, quantity, amount, region, channel,
         _ingest_ts, _source_file
  FROM sales_flagged WHERE reason = ''),
sales_quarantine AS (
  SELECT order_id, sale_date, customer_id, product_id, product, quantity, amount, region, channel,
         _ingest_ts, _source_file, reason
  FROM sales_flagged WHERE reason <> ''),
weather_typed AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS date,
    {REGION_SQL.format(c="region")} AS region,
    avg_temp, rain_mm, TRY_CAST(humidity_pct AS INTEGER) AS humidity_pct, _ingest_ts
  FROM weather_feed),
weather_chosen AS (
  SELECT * EXCLUDE (rn),
    avg_temp IS NOT NULL AND coalesce(rain_mm >= 0, false) AND coalesce(humidity_pct BETWEEN 0 AND 100, false)
      AND coalesce(region IN ('Sudeste', 'Sul', 'Nordeste', 'Norte', 'Centro-Oeste'), false) AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY date, region ORDER BY _ingest_ts DESC NULLS LAST,
          avg_temp DESC NULLS LAST, rain_mm DESC NULLS LAST, humidity_pct DESC NULLS LAST) AS rn
        FROM weather_typed) WHERE rn = 1),
clean_weather AS (
  SELECT date, region, avg_temp, rain_mm, humidity_pct, _ingest_ts FROM weather_chosen WHERE valid),
enriched AS (
  SELECT s.order_id, s.sale_date AS date, s.customer_id, s.product_id, s.product, s.quantity, s.amount,
         s.region, w.avg_temp, w.rain_mm, w.humidity_pct, s._ingest_ts
  FROM clean_sales s JOIN clean_weather w ON s.sale_date = w.date AND s.region = w.region),
without_weather AS (
  SELECT s.order_id, s.sale_date AS date, s.customer_id, s.product_id, s.product, s.quantity, s.amount,
         s.region, s._ingest_ts
  FROM clean_sales s ANTI JOIN clean_weather w ON s.sale_date = w.date AND s.region = w.region),
fact AS (
  SELECT order_id, date, customer_id, product_id, region, quantity, amount, avg_temp, rain_mm,
    CASE WHEN quantity IS NOT NULL AND quantity <> 0 THEN
      CAST(CAST(floor((2 * CAST(amount * 100 AS HUGEINT) + quantity) / (2 * quantity)) AS DECIMAL(18,0))
           * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) END AS unit_price
  FROM enriched),
dim_product AS (
  SELECT product_id, min(product) AS product_name,
    CASE WHEN regexp_matches(lower(min(product)), 'fone|headset') THEN 'Audio'
         WHEN regexp_matches(lower(min(product)), 'mouse|teclado') THEN 'Perifericos'
         WHEN regexp_matches(lower(min(product)), 'cabo|hub|carregador') THEN 'Acessorios'
         ELSE 'Outros' END AS category
  FROM enriched GROUP BY product_id),
dim_date AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
    dayname(date) AS weekday_name, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_number,
    dayofweek(date) IN (0, 6) AS weekend, strftime(date, '%Y-%m') AS year_month
  FROM (SELECT DISTINCT date FROM enriched)),
dim_region AS (
  SELECT region, CASE WHEN region IN ('Sudeste', 'Sul') THEN 'Sul-Sudeste' ELSE 'Norte-Nordeste-Centro' END
         AS macro_region
  FROM (SELECT DISTINCT region FROM enriched)),
daily_kpis AS (
  SELECT date, region, count(*) AS orders, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
    CAST(CAST(floor((2 * CAST(sum(amount) * 100 AS HUGEINT) * 10000 + count(*)) / (2 * count(*))) AS DECIMAL(28,0))
         * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6)) AS mean_amount,
    min(amount) AS min_amount, max(amount) AS max_amount
  FROM fact GROUP BY date, region),
product_kpis AS (
  SELECT product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
  FROM fact GROUP BY product_id)
"""

CLEAN_SALES_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM clean_sales"
CLEAN_WEATHER_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM clean_weather"
WEATHER_QUARANTINE_SQL = f"""WITH {SALES_CTES_SQL}
SELECT date, region, avg_temp, rain_mm, humidity_pct, _ingest_ts, 'clima_invalido' AS reason FROM weather_chosen WHERE NOT valid"""
# All columns of the shared quarantine but the time of the run.
QUARANTINE_UNION_SQL = f"""WITH {SALES_CTES_SQL}, rejects AS (
  SELECT * FROM sales_quarantine
  UNION ALL BY NAME SELECT * EXCLUDE (valid), 'clima_invalido' AS reason FROM weather_chosen WHERE NOT valid
  UNION ALL BY NAME SELECT *, 'clima_nao_encontrado' AS reason FROM without_weather)
SELECT {", ".join(QUARANTINE_COLUMNS[:-1])} FROM rejects"""
ENRICH_SALES_WEATHER_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM enriched"
FACT_SALES_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM fact"
DIM_PRODUCT_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM dim_product"
DIM_DATE_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM dim_date"
DIM_REGION_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM dim_region"
DAILY_KPIS_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM daily_kpis"
PRODUCT_KPIS_SQL = f"WITH {SALES_CTES_SQL} SELECT * FROM product_kpis"

DAILY_KPIS_DETAILED_SQL = f"""WITH {SALES_CTES_SQL}
SELECT date, region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
  CAST(CAST(floor((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) / (2 * count(amount))) AS DECIMAL(28,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS mean_ticket,
  CAST(floor((2 * sum(CAST(round(avg_temp * 1000000) AS HUGEINT)) + count(avg_temp) * 100000)
             / (2 * count(avg_temp) * 100000)) AS DOUBLE) / 10 AS mean_temp,
  CAST(floor((2 * sum(CAST(round(rain_mm * 1000000) AS HUGEINT)) + count(DISTINCT order_id) * 10000)
             / (2 * count(DISTINCT order_id) * 10000)) AS DOUBLE) / 100 AS rain_per_order
FROM fact GROUP BY date, region"""

PRODUCT_KPIS_DETAILED_SQL = f"""WITH {SALES_CTES_SQL}
SELECT f.product_id, d.product_name, d.category, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue,
  CAST(CAST(floor((2 * CAST(sum(f.unit_price) * 100 AS HUGEINT) + count(f.unit_price)) / (2 * count(f.unit_price)))
            AS DECIMAL(28,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS mean_unit_price,
  count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN dim_product d ON f.product_id = d.product_id
GROUP BY f.product_id, d.product_name, d.category"""

REVENUE_SERIES_SQL = f"""WITH {SALES_CTES_SQL}
SELECT date, region, CAST(sum(revenue) AS DECIMAL(32,2)) AS total FROM daily_kpis GROUP BY date, region"""

REVENUE_BY_REGION_SQL = f"""WITH {SALES_CTES_SQL}
SELECT region, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM fact WHERE amount > 0 GROUP BY region"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""WITH {SALES_CTES_SQL}
SELECT d.year_month, p.category, count(*) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue
FROM fact f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_date d ON f.date = d.date
GROUP BY d.year_month, p.category"""

WEEKEND_REVENUE_BY_MACRO_REGION_SQL = f"""WITH {SALES_CTES_SQL}
SELECT r.macro_region, d.weekend, count(*) AS orders, CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue,
  CAST(CAST(floor((2 * CAST(sum(f.amount) * 100 AS HUGEINT) + count(*)) / (2 * count(*))) AS DECIMAL(28,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS mean_ticket
FROM fact f JOIN dim_date d ON f.date = d.date JOIN dim_region r ON f.region = r.region
GROUP BY r.macro_region, d.weekend"""

QUARANTINE_SUMMARY_SQL = f"""WITH {SALES_CTES_SQL}
SELECT reason, count(*) AS rows FROM sales_quarantine GROUP BY reason"""

QUARANTINE_BY_FILE_SQL = f"""WITH {SALES_CTES_SQL},
rules AS (SELECT _source_file, unnest(string_split(reason, '; ')) AS rule FROM sales_quarantine),
per_file AS (SELECT _source_file, count(DISTINCT order_id) AS n FROM sales_chosen GROUP BY _source_file)
SELECT r._source_file, r.rule, count(*) AS rows, CAST(count(*) AS DOUBLE) / max(p.n) AS share
FROM rules r LEFT JOIN per_file p ON r._source_file = p._source_file
GROUP BY r._source_file, r.rule"""

SALES_ARRIVAL_LAG_SQL = f"""WITH {SALES_CTES_SQL}
SELECT CAST(CAST(_ingest_ts AS DATE) - sale_date AS INTEGER) AS lag_days, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean_sales) AS share
FROM clean_sales GROUP BY 1"""

FRESHNESS_STATUS_SQL = f"""WITH {SALES_CTES_SQL}
SELECT CASE WHEN max(date) = DATE '2025-04-30' THEN 'OK' ELSE 'FALHOU' END AS status, max(date) AS last_date
FROM daily_kpis"""

FACT_KEY_UNIQUENESS_SQL = f"""WITH {SALES_CTES_SQL}
SELECT count(*) AS fact_rows, count(DISTINCT order_id) AS distinct_orders,
       count(*) = count(DISTINCT order_id) AS "unique" FROM fact"""

OVERSIZED_REGION_GROUPS_SQL = f"""WITH {SALES_CTES_SQL}
SELECT region, count(*) AS rows FROM fact GROUP BY region HAVING count(*) > 1000"""

LAYER_ROW_COUNTS_SQL = f"""WITH {SALES_CTES_SQL}
SELECT 'sales_feed' AS table_name, 'raw' AS layer, (SELECT count(*) FROM sales_feed) AS rows
UNION ALL SELECT 'weather_feed', 'raw', (SELECT count(*) FROM weather_feed)
UNION ALL SELECT 'clean_sales', 'clean', (SELECT count(*) FROM clean_sales)
UNION ALL SELECT 'sales_quarantine', 'quarantine', (SELECT count(*) FROM sales_quarantine)
UNION ALL SELECT 'clean_weather', 'clean', (SELECT count(*) FROM clean_weather)
UNION ALL SELECT 'weather_quarantine', 'quarantine', (SELECT count(*) FROM weather_chosen WHERE NOT valid)
UNION ALL SELECT 'enrich_sales_weather', 'clean', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'sales_without_weather', 'quarantine', (SELECT count(*) FROM without_weather)
UNION ALL SELECT 'fact_sales', 'business', (SELECT count(*) FROM fact)
UNION ALL SELECT 'daily_kpis', 'business', (SELECT count(*) FROM daily_kpis)
UNION ALL SELECT 'product_kpis', 'business', (SELECT count(*) FROM product_kpis)"""

FLOW_RECONCILIATION_SQL = f"""WITH {SALES_CTES_SQL},
checks AS (
  SELECT 'orders_split' AS "check", CAST((SELECT count(DISTINCT order_id) FROM sales_feed) AS DECIMAL(38,2)) AS left_value,
         CAST((SELECT count(*) FROM clean_sales) + (SELECT count(*) FROM sales_quarantine) AS DECIMAL(38,2)) AS right_value
  UNION ALL
  SELECT 'weather_split', CAST((SELECT count(*) FROM clean_sales) AS DECIMAL(38,2)),
         CAST((SELECT count(*) FROM enriched) + (SELECT count(*) FROM without_weather) AS DECIMAL(38,2))
  UNION ALL
  SELECT 'daily_revenue', CAST((SELECT sum(revenue) FROM daily_kpis) AS DECIMAL(38,2)),
         CAST((SELECT sum(amount) FROM fact) AS DECIMAL(38,2))
  UNION ALL
  SELECT 'product_revenue', CAST((SELECT sum(revenue) FROM product_kpis) AS DECIMAL(38,2)),
         CAST((SELECT sum(amount) FROM fact) AS DECIMAL(38,2)))
SELECT "check", left_value, right_value, coalesce(left_value = right_value, false) AS holds FROM checks"""
