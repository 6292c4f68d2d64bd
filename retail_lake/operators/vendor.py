"""Vendor revenue reports: typing, latest report per vendor and day, verdict, keyed fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.parsing import parse_date, parse_decimal
from retail_lake.functions.rules import (REGION_MISSING, REVENUE_NOT_POSITIVE, UNKNOWN_REASON,
                                         all_hold, first_failure, vendor_rules)
from retail_lake.functions.text import canonical_region
from retail_lake.operators.cleaning import desc_nulls_last, latest_per_key
from retail_lake.operators.enrich import bounded_broadcast
from retail_lake.operators.kpis import exact_mean

VENDOR_COLUMNS = ["vendor_id", "sale_date", "region", "revenue", "_ingest_ts"]
# Partition counts of one range-partitioned sort; bounded by the cluster's parallelism.
PARTITION_BROADCAST_ROWS = 1_000_000
DIMENSION_BROADCAST_ROWS = 1_000_000
PLACE_BITS = 33  # of Spark's increasing ids, for the rows of one partition


def type_vendor_revenue(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("vendor_id").cast("bigint").alias("vendor_id"),
        parse_date("sale_date").alias("sale_date"),
        canonical_region("region").alias("region"),
        parse_decimal("revenue", 10, 2).alias("revenue"),
        F.col("_ingest_ts"),
    )


def chosen_reports(raw: DataFrame) -> DataFrame:
    """Latest report per (vendor, day), ties to the greatest revenue then region; with verdict."""
    chosen = latest_per_key(type_vendor_revenue(raw), ["vendor_id", "sale_date"],
                            desc_nulls_last("_ingest_ts", "revenue", "region"))
    return chosen.withColumn("_accepted", all_hold(vendor_rules()))


def accepted(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("_accepted")).select(*VENDOR_COLUMNS)


def rejected(flagged: DataFrame) -> DataFrame:
    """Invalid chosen reports with the first reason that applies."""
    reason = first_failure([(F.col("revenue") <= 0, REVENUE_NOT_POSITIVE),
                            (F.col("region").isNull(), REGION_MISSING)], UNKNOWN_REASON)
    return flagged.filter(~F.col("_accepted")).select(*VENDOR_COLUMNS, reason.alias("reason"))


def gapless_ids(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Number rows 1..n without gaps in ``order_by`` order, without a single-partition sort.

    The rows are range-partitioned on the sort key (Spark samples the key to
    balance the ranges, so a hot value is split across partitions) and sorted. A
    row's place in its partition, plus the rows of all earlier partitions, is its
    number; so one shuffle does. Only one count per partition goes through an ordered window.
    Needs a checkpoint directory (``retail_lake.session.shared_folder``).
    """
    keys = [F.col(c) for c in order_by]
    place = F.monotonically_increasing_id()  # the partition above the lower bits, the place in it below
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place)
    # Materialised (reliable checkpoint) so the counts and the numbered rows
    # come from one and the same partitioning, also after a lost executor.
    local = ranged.withColumns({"_part": F.shiftright("_place", PLACE_BITS),
                                "_local": F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1}).drop("_place").checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = local.join(bounded_broadcast(offsets, PARTITION_BROADCAST_ROWS), "_part")
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("bigint")) \
                   .drop("_part", "_local", "_offset")


def numbered_dimension(values: DataFrame, col: str, id_col: str) -> DataFrame:
    """Distinct values of ``col`` numbered 1, 2, ... in ascending order."""
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    return gapless_ids(distinct, [col], id_col)


def vendor_fact(clean: DataFrame) -> DataFrame:
    """Clean reports with a gapless ``sale_id`` (by date, vendor) and time and region keys."""
    time_dim = numbered_dimension(clean, "sale_date", "time_id")
    region_dim = numbered_dimension(clean, "region", "region_id")
    with_ids = gapless_ids(clean, ["sale_date", "vendor_id"], "sale_id")
    keyed = (with_ids.join(bounded_broadcast(time_dim, DIMENSION_BROADCAST_ROWS), "sale_date", "left")
                     .join(bounded_broadcast(region_dim, DIMENSION_BROADCAST_ROWS), "region", "left"))
    return keyed.select("sale_id", "sale_date", "vendor_id", "region", "revenue", "time_id", "region_id")


def vendor_kpis(fact: DataFrame) -> DataFrame:
    """Reports and revenue per day and region; an empty region and a missing date are groups of their own."""
    totals = fact.groupBy("sale_date", "region").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.min("revenue").alias("min_revenue"), F.max("revenue").alias("max_revenue"))
    return totals.select("sale_date", "region", "reports", "revenue",
                         exact_mean(F.col("revenue"), F.col("reports"), 6, 14).alias("mean_revenue"), "min_revenue", "max_revenue")
