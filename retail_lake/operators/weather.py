"""Weather feed: typing, one reading per day and region, validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.parsing import parse_date
from retail_lake.functions.rules import WEATHER_INVALID, all_hold, weather_rules
from retail_lake.functions.text import canonical_region
from retail_lake.operators.cleaning import latest_per_key
from retail_lake.operators.sales import version_order

WEATHER_COLUMNS = ["date", "region", "avg_temp", "rain_mm", "humidity_pct", "_ingest_ts"]
WEATHER_VERSION_ORDER = ["_ingest_ts", "avg_temp", "rain_mm", "humidity_pct"]


def type_weather(raw: DataFrame, canonical: bool = True) -> DataFrame:
    region = canonical_region("region") if canonical else F.initcap(F.lower(F.trim("region")))
    arrival = [F.col("_file_modified")] if "_file_modified" in raw.columns else []
    return raw.select(
        parse_date("date").alias("date"),
        region.alias("region"),
        F.col("avg_temp").try_cast("double").alias("avg_temp"),
        F.col("rain_mm").try_cast("double").alias("rain_mm"),
        F.col("humidity_pct").try_cast("int").alias("humidity_pct"),
        F.col("_ingest_ts"),
        *arrival,
    )


def chosen_weather(raw: DataFrame) -> DataFrame:
    """Latest reading per (date, region), with ``_accepted``; the chosen one decides."""
    typed = type_weather(raw)
    chosen = latest_per_key(typed, ["date", "region"], version_order(typed, WEATHER_VERSION_ORDER))
    return chosen.withColumn("_accepted", all_hold(weather_rules()))


def accepted(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("_accepted")).select(*WEATHER_COLUMNS)


def rejected(flagged: DataFrame, at: Column | None = None) -> DataFrame:
    stamp = at if at is not None else F.current_timestamp()
    return (flagged.filter(~F.col("_accepted"))
                   .select(*WEATHER_COLUMNS, F.lit(WEATHER_INVALID).alias("reason"),
                           stamp.alias("quarantined_at")))
