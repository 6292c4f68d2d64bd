"""Order history, stock-outs, regional stock, price periods and products that share buyers."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_lake.operators import sales, stockouts
from retail_lake.plans import history, stock
from retail_lake.sinks.tables import Lake
from retail_lake.sources.feeds import read_feed
from retail_lake.sources.kafka import decode_events
from tests.conftest import data_dir, rows_of_spark


def test_history_grows_by_arrivals_in_any_order(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "sales_feed")
    days = [r[0] for r in feed.select("_ingest_ts").distinct().orderBy("_ingest_ts").collect()]
    early, late = days[len(days) // 2], days[-20]
    orders = history.OrderHistory(Lake.scratch(spark, "history_test"))
    arrived = F.col("_ingest_ts")
    for part in (arrived <= early, arrived > late, (arrived > early) & (arrived <= late), arrived > late):
        orders.load(feed.filter(part))
    whole = history.OrderHistory(Lake.scratch(spark, "history_whole")).load(feed)
    assert rows_of_spark(orders.versions()) == rows_of_spark(whole)
    for moment in (early, late):
        known = sales.accepted(sales.chosen_sales(feed.filter(arrived <= moment), history.AS_OF))
        assert rows_of_spark(orders.clean_sales(moment)) == rows_of_spark(known)
    assert orders.clean_sales(days[0] - dt.timedelta(days=1)).count() == 0


def test_stockouts_of_one_product(spark):
    at = lambda minute: dt.datetime(2025, 1, 1, 8, minute)
    # Invented events: minute, kind and quantity.
    happened = [(1, "venda", 9), (5, "contagem", 2), (5, "venda", 2), (6, "venda", 2), (7, "venda", 1), (7, "venda", 1), (8, "reposicao", 1),
                (9, "reposicao", 4), (10, "contagem", 0), (11, "outro", 7), (12, "contagem", 3), (12, "contagem", 1), (13, "venda", 3)]
    values = [json.dumps({"event_id": f"e{i}", "timestamp": at(m).isoformat(), "store_id": "A", "product_id": 1, "quantity": q, "event_kind": k})
              for i, (m, k, q) in enumerate(happened)]
    records = spark.createDataFrame([(v.encode(), at(59), 0, i) for i, v in enumerate([*values, *values[3:6], "{}", "no event"])],
                                    "value binary, timestamp timestamp, partition int, offset long").repartition(3)
    levels = stockouts.stock_levels(decode_events(records, "value"))
    assert [(r["event_ts"].minute, r["stock"]) for r in levels.orderBy("event_ts").collect()] == \
        [(5, 2), (6, 0), (7, -2), (8, -1), (9, 3), (10, 0), (11, 0), (12, 3), (13, 0)]
    found = stockouts.out_of_stock(levels).orderBy("out_from").collect()
    assert [tuple(r) for r in found] == [("A", 1, at(6), at(9), -2), ("A", 1, at(10), at(12), 0), ("A", 1, at(13), None, 0)]


def test_lasting_stockouts_are_those_of_the_stock_table(spark):
    folder = data_dir("sf0.001")
    lasting = stock.stockout_periods(spark, folder).filter("out_until is null").select("store_id", "product_id")
    assert rows_of_spark(lasting) == rows_of_spark(stock.store_stock_run(spark, folder).filter("stock <= 0").select("store_id", "product_id"))


def test_regional_stream_goes_on_after_a_stop(spark):
    """Two runs of the stream, with events of the first delivered again in the second, give the windows of one run."""
    feed = read_feed(spark, data_dir("sf0.001"), "stock_feed")
    stores = read_feed(spark, data_dir("sf0.001"), "store_directory")
    arrivals = [r[0] for r in feed.select("_ingest_ts").distinct().orderBy("_ingest_ts").collect()]
    middle, next_arrival = arrivals[len(arrivals) // 2:][:2]
    early, late = feed.filter(F.col("_ingest_ts") <= middle), feed.filter(F.col("_ingest_ts") > middle)
    again = early.filter(F.col("_ingest_ts") == middle).withColumns({"_ingest_ts": F.lit(next_arrival), "_source_file": F.lit("again")})
    payload = [c for c in feed.columns if c not in stock.LINEAGE]

    def windows(*deliveries):
        lake = Lake.scratch(spark, "regional_test")
        folder = f"{lake.root}/landing/stock"
        for rows in deliveries:
            rows.coalesce(1).write.mode("append").parquet(folder)
            out = stock.run_window_stream(lake, spark.readStream.schema(feed.schema).parquet(folder), spark.read.parquet(folder), "business",
                                          "regional", f"{lake.root}/_ck", prepare=stock.placed_in_regions(stores, payload))
        return rows_of_spark(out)

    once = windows(early.union(late))
    assert once and windows(early, late.union(again)) == once
