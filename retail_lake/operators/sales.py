"""Sales feed: typing, version choice and the accept/reject verdict."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.parsing import parse_date, parse_decimal, parse_int
from retail_lake.functions.rules import all_hold, failed_rules, sales_rules
from retail_lake.functions.text import canonical_region, plain_region, trim_spaces
from retail_lake.operators.cleaning import desc_nulls_last, latest_per_key
from retail_lake.sales_columns import SALES_COLUMNS


# Which version of a re-sent order wins: newest arrival, then the payload
# (NULL lowest), so the choice is the same under any partitioning.
SALES_VERSION_ORDER = ["_ingest_ts", "amount", "quantity", "product_id", "sale_date",
                       "customer_id", "region", "product", "_source_file", "channel"]


def type_sales(raw: DataFrame, region_rule: str = "canonical", trim_product: bool = True) -> DataFrame:
    """Type the raw text columns; normalise region (and trim the product name).

    ``region_rule``: ``canonical`` (the allow-list spelling), ``plain`` (the
    capitalising rule, which turns ``CENTRO-OESTE`` into ``Centro-oeste`` and
    so fails the region rule) or ``raw`` (the text as landed).
    """
    rules = {"canonical": canonical_region("region"), "plain": plain_region("region"), "raw": F.col("region")}
    region = rules[region_rule]
    product = trim_spaces("product") if trim_product else F.col("product")
    channel = F.col("channel") if "channel" in raw.columns else F.lit(None).cast("string")
    arrival = [F.col("_file_modified")] if "_file_modified" in raw.columns else []
    return raw.select(
        F.col("order_id"),
        parse_date("sale_date").alias("sale_date"),
        parse_int("customer_id").alias("customer_id"),
        parse_int("product_id").alias("product_id"),
        product.alias("product"),
        parse_int("quantity").alias("quantity"),
        parse_decimal("amount", 12, 2).alias("amount"),
        region.alias("region"),
        channel.alias("channel"),
        F.col("_ingest_ts"),
        F.col("_source_file"),
        *arrival,
    )


def version_order(df: DataFrame, order: list[str]) -> list:
    """``order`` with the file arrival time right after the ingest time, when the rows carry it."""
    if "_file_modified" in df.columns:
        order = [order[0], "_file_modified", *order[1:]]
    return desc_nulls_last(*order)


def choose_versions(typed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``order_id`` (and ``per``): the latest arrival, ties broken on the payload.

    Few orders are re-sent, so ranking before the shuffle would drop almost nothing, but sort
    all rows of a scan task. Rows meet by order first and are sorted once, in smaller tasks; later
    steps per order find them together.
    """
    together = typed.repartition("order_id")
    return latest_per_key(together, ["order_id", *per], version_order(typed, SALES_VERSION_ORDER))


def with_verdict(df: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Add ``_accepted`` (every rule holds) and ``reason`` (every failed rule, in order)."""
    rules = sales_rules(as_of)
    return df.withColumns({"_accepted": all_hold(rules), "reason": failed_rules(rules)})


def chosen_sales(raw: DataFrame, as_of: _dt.date | str | Column | None = None,
                 normalize: bool = True, dedup: bool = True) -> DataFrame:
    """Typed, normalised, one version per order, with the verdict columns.

    ``normalize=False`` keeps region and product text as landed (only typed);
    ``dedup=False`` validates every raw row instead of one version per order.
    Both exist to reproduce older loads for comparison.
    """
    typed = type_sales(raw, region_rule="canonical" if normalize else "raw", trim_product=normalize)
    return with_verdict(choose_versions(typed) if dedup else typed, as_of)


def version_history(raw: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """The choice of every arrival per order, with the verdict and the arrival that replaced it (``_replaced_at``)."""
    chosen = choose_versions(type_sales(raw), per=("_ingest_ts",))
    next_arrival = F.lead("_ingest_ts").over(Window.partitionBy("order_id").orderBy("_ingest_ts"))
    return with_verdict(chosen.withColumn("_replaced_at", next_arrival), as_of)


def in_force(versions: DataFrame, arrival: _dt.datetime | None = None) -> DataFrame:
    """One version per order: of a ``version_history``, those that ``chosen_sales`` gives for the rows up to ``arrival`` (all, if None)."""
    last = F.col("_replaced_at").isNull()
    if arrival is None:
        return versions.filter(last)
    return versions.filter((F.col("_ingest_ts") <= F.lit(arrival)) & (last | (F.col("_replaced_at") > F.lit(arrival))))


def accepted(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("_accepted")).select(*SALES_COLUMNS)


def rejected(flagged: DataFrame, at: Column | None = None) -> DataFrame:
    stamp = at if at is not None else F.current_timestamp()
    return (flagged.filter(~F.col("_accepted"))
                   .select(*SALES_COLUMNS, "reason", stamp.alias("quarantined_at")))
