"""Batch reads of the raw feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("sales_feed", "weather_feed", "stock_feed", "stock_messages", "vendor_revenue_feed")


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw feed table (Parquet) of ``data_dir``; scans prune columns and push filters."""
    return spark.read.parquet(feed_path(data_dir, name))


def stream_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same table as a stream."""
    # Spark streams a table that is one file only if its path is a pattern.
    pattern = f"{data_dir.rstrip('/')}/{name}[.]parquet"
    return spark.readStream.schema(read_feed(spark, data_dir, name).schema).parquet(pattern)
