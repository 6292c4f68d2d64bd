"""When products were out of stock in a store, from counts and movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.streaming.store_stock import COUNT, KEY, counting, moved


def stock_levels(events: DataFrame) -> DataFrame:
    """Stock of each product and store after every time at which something happened, from its first count on.

    ``events`` are decoded topic records with their ``value``; one that was delivered again
    counts once. A count replaces what was known, and movements at the same time are part of it.
    """
    # All steps work within a product and store, so the events are shuffled once.
    once = counting(events).repartition(*KEY).dropDuplicates([*KEY, "event_ts", "value"])
    times = once.groupBy(*KEY, "event_ts").agg(
        F.max(F.when(F.col("event_kind") == COUNT, F.col("quantity"))).cast("long").alias("_counted"), F.sum(moved()).alias("_moved"))
    counts = F.count("_counted").over(Window.partitionBy(*KEY).orderBy("event_ts"))
    since_count = Window.partitionBy(*KEY, "_count").orderBy("event_ts")
    return times.withColumn("_count", counts).filter("_count > 0") \
                .select(*KEY, "event_ts", F.sum(F.coalesce("_counted", "_moved")).over(since_count).alias("stock"))


def out_of_stock(levels: DataFrame) -> DataFrame:
    """One row per unbroken time with a stock of 0 or less: ``out_from``, ``out_until`` (NULL if it lasts), ``lowest_stock``."""
    times = Window.partitionBy(*KEY).orderBy("event_ts")
    begins = (F.col("stock") <= 0) & (F.coalesce(F.lag("stock").over(times), F.lit(1)) > 0)
    # A stock-out and the levels that follow it share a number until the next one begins.
    numbered = levels.withColumn("_begins", begins).withColumn("_number", F.count_if("_begins").over(times)).filter("_number > 0")
    return numbered.groupBy(*KEY, "_number").agg(
        F.min("event_ts").alias("out_from"), F.min(F.when(F.col("stock") > 0, F.col("event_ts"))).alias("out_until"),
        F.min("stock").alias("lowest_stock")).drop("_number")
