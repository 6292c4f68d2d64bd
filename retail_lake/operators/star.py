"""Star schema: product, date and region dimensions and the sales fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.text import classify, group_values
from retail_lake.operators.enrich import bounded_broadcast

# Product categories by keyword in the product name: first match wins, case ignored.
PRODUCT_CATEGORIES = [
    ("fone|headset", "Audio"),
    ("mouse|teclado", "Perifericos"),
    ("cabo|hub|carregador", "Acessorios"),
]
OTHER_CATEGORY = "Outros"

# Macro regions: Sudeste and Sul form the south-east block; any other value is the rest.
MACRO_REGIONS = {"Sul-Sudeste": ["Sudeste", "Sul"]}
OTHER_MACRO_REGION = "Norte-Nordeste-Centro"

# Distinct values of a text column in a Z-order layout.
RANKED_BROADCAST_ROWS = 1_000_000

FACT_COLUMNS = ["order_id", "date", "customer_id", "product_id", "region", "quantity",
                "amount", "avg_temp", "rain_mm", "unit_price"]


def dim_product(enriched: DataFrame) -> DataFrame:
    """One row per product: the least name by code point and its keyword category."""
    names = enriched.groupBy("product_id").agg(F.min("product").alias("product_name"))
    return names.withColumn("category", classify("product_name", PRODUCT_CATEGORIES, OTHER_CATEGORY))


def calendar_columns(date: Column) -> dict[str, Column]:
    weekday = F.dayofweek(date)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "quarter": F.quarter(date),
        "weekday_name": F.date_format(date, "EEEE"),
        "weekday_number": weekday,
        "weekend": weekday.isin(1, 7),
        "year_month": F.date_format(date, "yyyy-MM"),
    }


def dim_date(enriched: DataFrame) -> DataFrame:
    """One row per observed date (no gap filling), with calendar attributes."""
    dates = enriched.select("date").filter(F.col("date").isNotNull()).distinct()
    return dates.withColumns(calendar_columns(F.col("date")))


def dim_region(enriched: DataFrame) -> DataFrame:
    regions = enriched.select("region").distinct()
    return regions.withColumn("macro_region",
                              group_values("region", MACRO_REGIONS, OTHER_MACRO_REGION))


def unit_price(amount: Column, quantity: Column) -> Column:
    """Line total over quantity, exact decimal, half-up to cents; NULL for 0 or NULL."""
    return F.round(F.try_divide(amount, quantity.cast("decimal(10,0)")), 2).cast("decimal(12,2)")


def fact_sales(enriched: DataFrame) -> DataFrame:
    """Order-grain fact: keys, measures, weather and unit price (name and humidity dropped)."""
    return enriched.select(*[unit_price(F.col("amount"), F.col("quantity")).alias(c)
                             if c == "unit_price" else F.col(c) for c in FACT_COLUMNS])


def _scaled(df: DataFrame, c: str, bits: int) -> tuple[DataFrame, Column]:
    """An order-preserving integer in [0, 2**bits) for column ``c``.

    Numbers, dates and timestamps are scaled linearly between the column's
    minimum and maximum (one small aggregate). Text is scaled by the rank of
    its value among the column's distinct values, so a few regions weigh as much
    in the layout as many dates; clustering columns are low-cardinality, so the
    ranked set stays small.
    """
    dtype = df.schema[c].dataType.typeName()
    top = (1 << bits) - 1
    if dtype in ("string", "binary", "boolean"):
        values = df.select(F.col(c).alias("_v")).distinct()
        place = F.percent_rank().over(Window.orderBy(F.col("_v").asc_nulls_first()))
        ranked = values.withColumn("_r", (place * top).cast("long"))
        # Without the broadcast all rows of one value would meet in one task.
        joined = df.join(bounded_broadcast(ranked, RANKED_BROADCAST_ROWS), df[c].eqNullSafe(F.col("_v")), "left").drop("_v")
        return joined, F.col("_r")
    if dtype == "date":
        num = F.unix_date(F.col(c)).cast("double")
    elif dtype == "timestamp":
        num = F.unix_micros(F.col(c)).cast("double")
    else:
        num = F.col(c).cast("double")
    lo, hi = df.agg(F.min(num), F.max(num)).first()
    if lo is None:
        return df, F.lit(0).cast("long")
    span = max(hi - lo, 1.0)
    scaled = F.coalesce(((num - F.lit(lo)) * F.lit(top / span)).cast("long"), F.lit(0).cast("long"))
    return df, scaled


def with_zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 16,
                    key: str = "_zorder") -> DataFrame:
    """Add a Z-order (Morton) key interleaving the bits of ``columns``.

    Each column is first mapped to an order-preserving ``bits``-bit integer
    (``_scaled``); the integers' bits are interleaved with ``shiftleft`` and
    ``bitwiseOR``, so rows close in every column get close keys and a range
    of keys covers a narrow range of each column.
    """
    out = df
    scaled = []
    for i, c in enumerate(columns):
        out, s = _scaled(out, c, bits)
        name = f"_z{i}"
        out = out.withColumn(name, s).drop("_r")
        scaled.append(name)
    n = len(scaled)
    z = F.lit(0).cast("long")
    for b in range(bits):
        for i, name in enumerate(scaled):
            bit = F.shiftright(F.col(name), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + i))
    return out.withColumn(key, z).drop(*scaled)
