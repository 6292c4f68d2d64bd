"""The stock event topic as a stream: every record to a raw table, and the stock of each store kept up to date.

A micro-batch is one part of the raw table, so a batch that is repeated after a stop writes
the same part again: no record is repeated or lost. The stock table remembers in each
row which batch changed it last, so a repeated batch doesn't count twice there either.

The stock of a product is its latest count plus what came and went since. Events may arrive in
any order. A late movement is added if it happened after the count. A late count that is newer than
the known one replaces it, and only then the movements since are read again from the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.sinks.tables import Lake
from retail_lake.sources.files import drain
from retail_lake.sources.kafka import decode_events, read_kafka

COUNT, IN, OUT = "contagem", "reposicao", "venda"
KEY = ["store_id", "product_id"]
# Stores share this many parts of the stock table; only parts with news are written.
BUCKETS = 32
TOPIC = ("raw", "stock_events_topic")
STOCK = ("business", "store_stock")


def stream_topic(lake: Lake, records: DataFrame, checkpoint: str, keep_stock: bool = True) -> DataFrame:
    """Drain the topic's new records into the raw topic table, and into the stock table; returns the raw table."""
    def take_in(batch: DataFrame, number: int) -> None:
        events = decode_events(batch, "value").withColumns({"_ingest_ts": F.current_timestamp(), "_batch": F.lit(number).cast("long")})
        lake.replace_partitions(events, *TOPIC, "_batch", F.col("_batch") == number)
        if keep_stock:
            update_stock(lake, number)

    drain(records.writeStream.foreachBatch(take_in), checkpoint)
    return lake.read(*TOPIC)


def run_from_broker(lake: Lake, bootstrap_servers: str, topic: str, username: str | None = None, password: str | None = None) -> DataFrame:
    """The same from a message broker; the credentials are only passed on to the connection. Returns the stock table."""
    records = read_kafka(lake.spark, bootstrap_servers, topic, username, password)
    stream_topic(lake, records, f"{lake.root}/_checkpoints/topic-{topic}")
    return store_stock(lake)


def counting(events: DataFrame) -> DataFrame:
    """Events that say what happened to which product, where and when."""
    return events.dropna(subset=[*KEY, "quantity", "event_kind", "event_ts"])


def moved() -> Column:
    """What an event adds to the stock."""
    return F.when(F.col("event_kind") == IN, F.col("quantity")).when(F.col("event_kind") == OUT, -F.col("quantity")).otherwise(0).cast("long")


def update_stock(lake: Lake, number: int) -> None:
    """Bring the stock of all products in batch ``number`` of the topic up to date."""
    topic = lake.read(*TOPIC)
    fresh = counting(topic.filter(F.col("_batch") == number))
    first, last = fresh.agg(F.min("event_ts"), F.max("event_ts")).first()
    if first is None:
        return
    # An event that is delivered again has the same time, so only that stretch of the history can hold it.
    earlier = topic.filter((F.col("_batch") < number) & F.col("event_ts").between(F.lit(first), F.lit(last))).select("value").distinct()
    new = lake.checkpoint(fresh.dropDuplicates(["value"]).join(earlier, "value", "left_anti"), "new_stock_events")
    counted = F.max(F.when(F.col("event_kind") == COUNT, F.struct(F.col("event_ts").alias("at"), F.col("quantity").alias("quantity"))))
    touched = new.groupBy(*KEY).agg(counted.alias("_count"), F.count("*").alias("_events"))

    known = lake.read(*STOCK) if lake.exists(*STOCK) else None
    if known is not None:
        touched = touched.join(known, KEY, "left").filter(F.col("_batch").isNull() | (F.col("_batch") < number))
    else:
        touched = touched.withColumns({"last_count": F.lit(None).cast("struct<at:timestamp,quantity:int>"),
                                       "stock": F.lit(None).cast("long"), "events": F.lit(None).cast("long")})
    latest = F.greatest("last_count", "_count")
    state = lake.checkpoint(touched.select(
        *KEY, latest.alias("last_count"), "stock", (F.coalesce("events", F.lit(0)) + F.col("_events")).alias("events"),
        (~latest.eqNullSafe(F.col("last_count"))).alias("_recount")), "touched_stock")

    since = state.filter("_recount").agg(F.min("last_count.at")).first()[0]
    counts = state.select(*KEY, "last_count", "_recount")
    after = F.col("event_ts") > F.col("last_count.at")
    moves = new.join(counts.filter("not _recount"), KEY).filter(after)
    if since is not None:
        history = counting(topic.filter((F.col("_batch") <= number) & (F.col("event_ts") > F.lit(since)))).dropDuplicates(["value"])
        moves = moves.select(*KEY, "event_kind", "quantity").unionByName(
            history.join(counts.filter("_recount"), KEY).filter(after).select(*KEY, "event_kind", "quantity"))
    moves = moves.groupBy(*KEY).agg(F.sum(moved()).alias("_moved"))
    base = F.when(F.col("_recount"), F.col("last_count.quantity").cast("long")).otherwise(F.col("stock"))
    bucket = F.pmod(F.xxhash64("store_id"), F.lit(BUCKETS)).cast("int")
    rows = state.join(moves, KEY, "left").select(*KEY, (base + F.coalesce("_moved", F.lit(0))).alias("stock"), "last_count", "events",
                                                 F.lit(number).cast("long").alias("_batch"), bucket.alias("bucket"))
    if known is None:
        lake.overwrite(rows, *STOCK, partition_by="bucket")
        return
    written = F.col("bucket").isin([r[0] for r in rows.select("bucket").distinct().collect()])
    kept = known.filter(written).join(state.select(*KEY), KEY, "left_anti")
    lake.replace_partitions(kept.unionByName(rows), *STOCK, "bucket", written)


def store_stock(lake: Lake) -> DataFrame:
    """Stock of every product in every store, with the time of its latest count and its number of events."""
    return lake.read(*STOCK).select(*KEY, "stock", F.col("last_count.at").alias("counted_at"), "events")
