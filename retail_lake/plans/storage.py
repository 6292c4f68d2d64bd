"""Storage jobs on the sales fact and clean sales: layout, guards, exports, set-up."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_lake.operators import quality, sales, star
from retail_lake.plans.daily import DailyRun
from retail_lake.sinks.files import export_by_day, read_export
from retail_lake.sinks.tables import Lake

# Z-order compaction: target rows per output file.
COMPACT_ROWS_PER_FILE = 1_000_000


def compact_zorder(lake: Lake, layer: str, table: str, columns: list[str],
                   rows_per_file: int = COMPACT_ROWS_PER_FILE) -> DataFrame:
    """Rewrite a table into fewer files laid out along a Z-order curve of ``columns``.

    The rows are range-partitioned on the Morton key (each output file holds
    one contiguous key range, hence a narrow range of every column), sorted
    within each file and swapped in as a new snapshot: readers see the old
    files or the new ones, never a mix. Rows and values are unchanged.
    """
    current = lake.read(layer, table)
    rows = current.count()
    files = max(1, min(-(-rows // rows_per_file), len(current.inputFiles())))
    keyed = star.with_zorder_key(current, columns)
    # The hash splits rows with one key over several files when they are too many for one.
    laid_out = (keyed.repartitionByRange(files, "_zorder", F.xxhash64(*current.columns))
                     .sortWithinPartitions("_zorder").drop("_zorder"))
    return lake.overwrite(laid_out, layer, table)


def compact_fact_zorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact rewritten into fewer files Z-ordered on date and region."""
    run = DailyRun.from_feeds(spark, data_dir, "compact_fact")
    run.fact
    return compact_zorder(run.lake, "business", "fact_sales", ["date", "region"])


def replace_recent(lake: Lake, new_rows: DataFrame, layer: str, table: str, date_col: str,
                   as_of: _dt.date, days: int = 7) -> DataFrame:
    """Replace only the last ``days`` days (``date >= as_of - days``) of a date-partitioned table.

    New rows outside the slice are ignored; slice days are swapped partition
    by partition, days outside the slice keep their files untouched.
    """
    start = as_of - _dt.timedelta(days=days)
    return lake.replace_partitions(new_rows, layer, table, date_col, F.col(date_col) >= F.lit(start))


def write_checked(lake: Lake, df: DataFrame, layer: str, table: str, check_name: str, condition) -> DataFrame:
    """Overwrite a table only if every row passes ``condition`` (NULL passes).

    The guard raises inside the write job, before the snapshot is swapped in,
    so a violating input leaves the table as it was.
    """
    return lake.overwrite(quality.enforce(df, check_name, condition), layer, table)


def enforce_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact written under the check ``amount > 0``."""
    run = DailyRun.from_feeds(spark, data_dir, "enforce_amount")
    return write_checked(run.lake, run.fact, "business", "fact_sales_checked",
                         "amount_positive", F.col("amount") > 0)


def export_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales exported as one gzipped CSV file per sale day, read back with the clean types."""
    run = DailyRun.from_feeds(spark, data_dir, "export_sales")
    clean = run.clean_sales
    folder = f"{run.lake.root}/landing/export/sales_daily"
    export_by_day(clean, folder, "sale_date", "csv", compression="gzip")
    return read_export(spark, folder, "csv", clean.schema)


# Table layout of the layers, created empty by ``setup_layers``.
LAYER_TABLES = {
    ("raw", "sales"): "order_id string, sale_date string, customer_id string, product_id string, "
                      "product string, quantity string, amount string, region string, channel string, "
                      "_ingest_ts timestamp, _source_file string, _file_size bigint",
    ("raw", "weather"): "date string, region string, avg_temp double, rain_mm double, humidity_pct bigint, "
                        "_ingest_ts timestamp, _source_file string",
    ("clean", "sales"): "order_id string, sale_date date, customer_id int, product_id int, product string, "
                        "quantity int, amount decimal(12,2), region string, channel string, "
                        "_ingest_ts timestamp, _source_file string",
    ("clean", "weather"): "date date, region string, avg_temp double, rain_mm double, humidity_pct int, "
                          "_ingest_ts timestamp",
    ("business", "kpi_daily"): "date date, region string, orders bigint, revenue decimal(22,2), "
                               "mean_amount decimal(16,6), min_amount decimal(12,2), max_amount decimal(12,2)",
}


def setup_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and their empty tables with comments, plus a three-row smoke table.

    Returns the listing of every table with its layer, comment and columns.
    The smoke table is loaded from the sales feed's first arrival (three rows),
    so the set-up checks that the feed is readable too.
    """
    lake = Lake.scratch(spark, "setup")
    for layer in ("landing", "raw", "clean", "business"):
        lake.database(layer)
    for (layer, table), ddl in LAYER_TABLES.items():
        empty = spark.createDataFrame([], StructType.fromDDL(ddl))
        lake.overwrite(empty, layer, table)
        lake.comment(layer, table, f"{layer} {table}", {"layer": layer})
    feed = spark.read.parquet(f"{data_dir.rstrip('/')}/sales_feed.parquet")
    first = feed.agg(F.min("_ingest_ts")).first()[0]
    smoke = (feed.filter(F.col("_ingest_ts") == F.lit(first))
                 .select(F.col("order_id").alias("id"), F.col("amount").alias("amount"),
                         F.col("_ingest_ts").alias("ingested_at"))
                 .orderBy("id").limit(3))
    lake.overwrite(smoke, "landing", "smoke")
    lake.comment("landing", "smoke", "three raw rows that prove the lake is writable", {"layer": "landing"})
    listing = []
    for layer in ("landing", "raw", "clean", "business"):
        db = lake.database(layer)
        for t in spark.catalog.listTables(db):
            cols = spark.catalog.listColumns(f"{db}.{t.name}")
            rows = lake.read(layer, t.name).count()
            listing.append((layer, t.name, t.description or "", ", ".join(f"{c.name} {c.dataType}" for c in cols), rows))
    return spark.createDataFrame(listing, "layer string, table_name string, comment string, columns string, rows bigint")
