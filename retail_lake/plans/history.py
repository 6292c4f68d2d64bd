"""Every version of every order with the time it was current, so that sales can be read as of any past moment.

A version is what one arrival says about an order. It is current until the order's next
arrival. The table has a part for each day of arrival, so a load writes only the days on which
its orders have versions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.operators import sales
from retail_lake.plans.daily import AS_OF, SALES_CTES_SQL
from retail_lake.plans.incremental import merge_versions
from retail_lake.sales_columns import SALES_COLUMNS
from retail_lake.sinks.tables import Lake
from retail_lake.sources.feeds import read_feed

VERSIONS = ("clean", "order_versions")
PAYLOAD = [c for c in SALES_COLUMNS if c not in ("order_id", "_ingest_ts")]
HISTORY_COLUMNS = ["order_id", "valid_from", "valid_to", "accepted", *PAYLOAD]


def arrived_versions(raw: DataFrame, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """One version per order and arrival, chosen like the latest one of an order, and whether it passes the rules."""
    chosen = sales.choose_versions(sales.type_sales(raw), per=("_ingest_ts",))
    return sales.with_verdict(chosen, as_of).select(
        "order_id", F.col("_ingest_ts").alias("valid_from"), F.col("_accepted").alias("accepted"), *PAYLOAD,
        F.to_date("_ingest_ts").alias("arrival_day"))


class OrderHistory:
    """The versions of all orders in one lake."""

    def __init__(self, lake: Lake, as_of: _dt.date | str = AS_OF):
        self.lake = lake
        self.as_of = as_of

    def load(self, raw: DataFrame) -> DataFrame:
        """Add whole arrivals, each ending the version before it; returns the history.

        Arrivals may come in any order, and one that comes again changes nothing.
        """
        new = arrived_versions(raw, self.as_of)
        next_arrival = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
        if not self.lake.exists(*VERSIONS):
            self.lake.overwrite(new.withColumn("valid_to", next_arrival), *VERSIONS, partition_by="arrival_day")
            return self.versions()
        new = self.lake.checkpoint(new, "arrived_versions")
        earlier = self.lake.read(*VERSIONS).drop("valid_to").join(new.select("order_id"), "order_id", "left_semi")
        versions = earlier.join(new.select("order_id", "valid_from"), ["order_id", "valid_from"], "left_anti").unionByName(new)
        ended = self.lake.checkpoint(versions.withColumn("valid_to", next_arrival), "ended_versions")
        merge_versions(self.lake, *VERSIONS, "arrival_day", ended, new)
        return self.versions()

    def versions(self) -> DataFrame:
        return self.lake.read(*VERSIONS).select(*HISTORY_COLUMNS)

    def clean_sales(self, moment: _dt.datetime) -> DataFrame:
        """The accepted sales as they were known at ``moment``."""
        at = F.lit(moment)
        # Parts of later days are not read.
        current = (F.col("arrival_day") <= F.to_date(at)) & (F.col("valid_from") <= at) & \
                  (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        return self.lake.read(*VERSIONS).filter(current & F.col("accepted")) \
                   .withColumnRenamed("valid_from", "_ingest_ts").select(*SALES_COLUMNS)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order, with the time it was current."""
    return OrderHistory(Lake.scratch(spark, "order_history")).load(read_feed(spark, data_dir, "sales_feed"))


# Expected rows in DuckDB SQL over the feed tables -------------------------------------

ORDER_VERSIONS_SQL = f"""WITH {SALES_CTES_SQL},
versions AS (
  SELECT * FROM sales_typed QUALIFY row_number() OVER (PARTITION BY order_id, _ingest_ts ORDER BY
    amount DESC NULLS LAST, quantity DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST,
    region DESC NULLS LAST, product DESC NULLS LAST, _source_file DESC NULLS LAST, channel DESC NULLS LAST) = 1)
SELECT order_id, _ingest_ts AS valid_from, lead(_ingest_ts) OVER (PARTITION BY order_id ORDER BY _ingest_ts) AS valid_to,
  coalesce(amount > 0, false) AND coalesce(quantity BETWEEN 1 AND 100, false) AND customer_id IS NOT NULL
    AND coalesce(sale_date <= DATE '2025-05-15', false)
    AND coalesce(region IN ('Sudeste', 'Sul', 'Nordeste', 'Norte', 'Centro-Oeste'), false) AS accepted,
  sale_date, customer_id, product_id, product, quantity, amount, region, channel, _source_file
FROM versions"""
