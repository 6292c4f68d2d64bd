"""Sales enriched with the day's regional weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.rules import WEATHER_NOT_FOUND

# A weather table holds one row per day and region; this bound allows ~500
# years of daily readings for 5,000 regions, still a few hundred MB at most.
WEATHER_BROADCAST_ROWS = 1_000_000

ENRICHED_COLUMNS = ["order_id", "date", "customer_id", "product_id", "product", "quantity",
                    "amount", "region", "avg_temp", "rain_mm", "humidity_pct", "_ingest_ts"]
UNMATCHED_COLUMNS = ["order_id", "date", "customer_id", "product_id", "product", "quantity",
                     "amount", "region", "_ingest_ts"]


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join
    falls back to a shuffle join (which AQE may still convert at run time).
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def weather_side(weather: DataFrame) -> DataFrame:
    """The weather readings as a join side, marked for broadcast after the size check."""
    side = weather.select(F.col("date").alias("_w_date"), F.col("region").alias("_w_region"),
                          "avg_temp", "rain_mm", "humidity_pct")
    return bounded_broadcast(side, WEATHER_BROADCAST_ROWS)


def _side(weather: DataFrame) -> DataFrame:
    return weather if "_w_date" in weather.columns else weather_side(weather)


def _match(sales: DataFrame, side: DataFrame) -> Column:
    return (sales["sale_date"] == side["_w_date"]) & (sales["region"] == side["_w_region"])


def enrich_with_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Accepted sales that found a weather reading for their day and region.

    ``weather`` is the clean weather table or a ``weather_side`` of it (which
    lets two joins share one size check).
    """
    side = _side(weather)
    joined = sales.join(side, _match(sales, side), "inner")
    return joined.select(*[F.col("sale_date").alias("date") if c == "date" else F.col(c)
                           for c in ENRICHED_COLUMNS])


def without_weather(sales: DataFrame, weather: DataFrame, at: Column | None = None) -> DataFrame:
    """Accepted sales with no weather reading for their day and region, with the reason."""
    side = _side(weather)
    missing = sales.join(side, _match(sales, side), "left_anti")
    stamp = at if at is not None else F.current_timestamp()
    return missing.select(*[F.col("sale_date").alias("date") if c == "date" else F.col(c)
                            for c in UNMATCHED_COLUMNS],
                          F.lit(WEATHER_NOT_FOUND).alias("reason"), stamp.alias("quarantined_at"))
