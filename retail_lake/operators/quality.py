"""Data-quality checks, expectations, audits and quarantine reports."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.rules import holds
from retail_lake.functions.text import REGIONS, canonical_region, plain_region


def split_valid(df: DataFrame, rules: Mapping[str, Column], on_null: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Split rows into those passing every rule and the rest (with ``reason``).

    ``on_null="fail"`` treats a NULL condition as a failure, so every row lands
    on exactly one side. ``on_null="drop"`` keeps plain SQL filtering, where a
    row whose verdict is NULL passes neither the filter nor its negation and
    is in neither output.
    """
    from retail_lake.functions.rules import all_hold, failed_rules

    if on_null == "fail":
        verdict = all_hold(rules)
    elif on_null == "drop":
        verdict = F.lit(True)
        for cond in rules.values():
            verdict = verdict & cond
    else:
        raise ValueError(f"on_null must be 'fail' or 'drop', not {on_null!r}")
    flagged = df.withColumns({"_verdict": verdict, "reason": failed_rules(rules)})
    ok = flagged.filter(F.col("_verdict")).drop("_verdict", "reason")
    bad = flagged.filter(~F.col("_verdict")).drop("_verdict")
    return ok, bad


def expect_drop(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Keep only rows where every hard expectation holds (NULL fails); batch or stream."""
    keep = F.lit(True)
    for cond in rules.values():
        keep = keep & holds(cond)
    return df.filter(keep)


def expectation_counts(rules: Mapping[str, Column]) -> list[Column]:
    """Per-rule failure counters for ``DataFrame.observe`` (NULL counts as a failure)."""
    return [F.count_if(~holds(cond)).alias(f"failed_{name}") for name, cond in rules.items()]


def expectation_metrics(df: DataFrame, expectations: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Passed and failed row counts per ``(name, action, condition)``, one pass over ``df``.

    One aggregate computes every counter (partial counts per partition), and
    the single result row is unpivoted into one row per expectation.
    """
    aggs = []
    for name, _, cond in expectations:
        aggs.append(F.count_if(holds(cond)).alias(f"{name}__passed"))
        aggs.append(F.count_if(~holds(cond)).alias(f"{name}__failed"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("expectation"), F.lit(action).alias("action"),
                              F.col(f"{name}__passed").alias("passed"),
                              F.col(f"{name}__failed").alias("failed"))
                     for name, action, _ in expectations])
    return counts.select(F.inline(rows))


def enforce(df: DataFrame, check_name: str, condition: Column) -> DataFrame:
    """Fail the job on the first row violating ``condition``; NULL passes, as in SQL CHECKs.

    Put it right in front of a sink: the write raises before it commits.
    """
    violated = F.coalesce(~condition, F.lit(False))
    guard = F.when(violated, F.raise_error(F.lit(f"CHECK constraint {check_name} violated")))
    return df.filter(guard.isNull())


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rows per full reason text (most frequent first when presented)."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_by_file(quarantine: DataFrame, chosen: DataFrame, sep: str = "; ") -> DataFrame:
    """Rejections per landing file and single rule, with their share of the file's orders.

    ``chosen`` holds one chosen row per order with its ``_source_file``; the
    denominator is the number of orders whose chosen row came from the file.
    """
    rules = (quarantine.select("_source_file", "order_id",
                               F.explode(F.split(F.col("reason"), sep)).alias("rule"))
                       .filter(F.col("rule") != ""))
    per_rule = rules.groupBy("_source_file", "rule").agg(F.count(F.lit(1)).alias("rows"))
    per_file = chosen.groupBy("_source_file").agg(F.count_distinct("order_id").alias("_orders"))
    return (per_rule.join(per_file, "_source_file", "left")
                    .select("_source_file", "rule", "rows",
                            (F.col("rows") / F.col("_orders")).cast("double").alias("share")))


def arrival_lag(sales: DataFrame, date_col: str = "sale_date", ts_col: str = "_ingest_ts") -> DataFrame:
    """Orders per arrival lag in whole days (arrival day minus sale day), with their share.

    Sizes the look-back an incremental load or a recent-days refresh needs:
    the share of orders that arrive more than N days after the sale. The
    arrival day is the UTC day, whatever the session time zone.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
    lag = F.datediff(utc_day, F.col(date_col))
    counted = sales.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("orders"))
    total = sales.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counted.withColumn("share", (F.col("orders") / F.lit(max(total, 1))).cast("double"))


def ingestion_audit(raw: DataFrame) -> DataFrame:
    """Rows, distinct landing files, first and last ingest time of a raw table."""
    return raw.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("_source_file").alias("files"),
                   F.min("_ingest_ts").alias("first_ingest"),
                   F.max("_ingest_ts").alias("last_ingest"))


def freshness(df: DataFrame, date_col: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """``OK`` when the latest date equals ``as_of`` (today by default), else ``FALHOU``."""
    target = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    last = df.agg(F.max(date_col).alias("last_date"))
    status = F.when(F.col("last_date") == target, F.lit("OK")).otherwise(F.lit("FALHOU"))
    return last.select(status.alias("status"), "last_date")


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Row count beside distinct key count, and whether they agree."""
    out = df.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct(key).alias("distinct_orders"))
    return out.withColumn("unique", F.col("fact_rows") == F.col("distinct_orders"))


def oversized_groups(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Groups with more than ``threshold`` rows (join fan-out candidates)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") > threshold))


def row_counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row count per ``(name, layer, frame)``; each count is its own small aggregate."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "rows")
             for name, layer, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_quarantines(*frames: DataFrame) -> DataFrame:
    """Differently shaped reject sets in one frame, aligned by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def region_spellings(*columns: DataFrame, vocabulary: Sequence[str] = REGIONS) -> DataFrame:
    """Every raw region text with its plain and canonical normalisation and row count.

    Each input is a one-column frame of raw region values; they are counted
    per value first, then the small per-value counts are combined.
    """
    counted = None
    for df in columns:
        part = df.toDF("raw_region").filter(F.col("raw_region").isNotNull()) \
                 .groupBy("raw_region").agg(F.count(F.lit(1)).alias("rows"))
        counted = part if counted is None else counted.unionByName(part)
    totals = counted.groupBy("raw_region").agg(F.sum("rows").cast("bigint").alias("rows"))
    canonical = canonical_region("raw_region", vocabulary)
    return totals.select("raw_region",
                         plain_region("raw_region").alias("plain"),
                         canonical.alias("canonical"),
                         canonical.isin(list(vocabulary)).alias("known"),
                         "rows")
