"""Stock events from a message topic.

``read_kafka`` subscribes to a topic with Spark's Kafka source (the
``spark-sql-kafka`` package must be on the cluster's classpath); credentials
are arguments, never stored. ``decode_events`` turns topic records (binary
JSON ``value`` plus broker metadata) into typed event rows and works on any
frame of that shape, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.functions.parsing import parse_local_datetime_utc

# Payload of a stock event message.
EVENT_SCHEMA = ("event_id STRING, timestamp STRING, store_id STRING, product_id INT, "
                "quantity INT, event_kind STRING")
EVENT_FIELDS = ["event_id", "timestamp", "store_id", "product_id", "quantity", "event_kind"]


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, username: str | None = None,
               password: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Stream the records of ``topic`` from the earliest offset (SASL/SSL when credentials are given)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if username is not None:
        jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password}";')
        reader = (reader.option("kafka.security.protocol", "SASL_SSL")
                        .option("kafka.sasl.mechanism", "PLAIN")
                        .option("kafka.sasl.jaas.config", jaas))
    return reader.load()


def decode_events(records: DataFrame, *also: str) -> DataFrame:
    """Typed events from topic records, with broker time, partition, offset and event time (and ``also`` columns).

    A payload that is not one complete JSON object gives NULL in every field
    (``from_json`` in permissive mode); missing fields are NULL, unknown ones
    are ignored.
    """
    text = F.col("value").cast("string")
    whole_object = F.trim(text).rlike(r"(?s)^\s*\{.*\}\s*\z")
    parsed = F.when(whole_object, F.from_json(text, EVENT_SCHEMA, {"mode": "PERMISSIVE"}))
    return (records.select(parsed.alias("e"), F.col("timestamp").alias("broker_ts"),
                           F.col("partition").cast("int").alias("partition"),
                           F.col("offset").cast("bigint").alias("offset"), *also)
            .select(*[F.col(f"e.{f}").alias(f) for f in EVENT_FIELDS], "broker_ts", "partition", "offset", *also)
            .withColumn("event_ts", parse_local_datetime_utc("timestamp")))
