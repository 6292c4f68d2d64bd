"""Retail lakehouse jobs on Apache Spark.

Sales, weather and stock feeds are landed into raw tables, typed, normalised,
deduplicated and validated (rejects go to a quarantine with their reasons),
joined into a star schema with daily and per-product KPIs, aggregated into
event-time stock windows and turned into a regional revenue forecast.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can push filters down, prune columns and
plan the shuffles; I/O lives at the edges (``sources``, ``sinks``).
"""

__version__ = "0.1.0"
