"""Business KPIs over the sales fact and its dimensions.

Money stays in ``DECIMAL``: sums widen to ``DECIMAL(22,2)`` and means are
computed as exact decimal quotients (sum over count) and rounded half up once,
so a value exactly halfway always rounds up. All aggregations are plain
``groupBy().agg()``; Spark computes partial aggregates before the shuffle, so
hot keys (a big region, a busy day) are pre-combined per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, scale: int, precision: int = 16) -> Column:
    """``total / count`` as an exact decimal quotient, half-up to ``scale`` places."""
    quotient = F.try_divide(total, count.cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def decimal_mean(c: Column, scale: int, precision: int = 16) -> Column:
    """Mean of a decimal column (NULLs ignored), exact, half-up to ``scale`` places."""
    return exact_mean(F.sum(c), F.count(c), scale, precision)


def double_mean(c: Column, scale: int, work_scale: int = 6) -> Column:
    """Mean of a double column taken as decimals, half-up to ``scale``, as double."""
    as_decimal = c.cast(f"decimal(24,{work_scale})")
    return exact_mean(F.sum(as_decimal), F.count(as_decimal), scale, 38).cast("double")


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Per date and region: fact rows, revenue, exact mean, smallest and largest sale."""
    out = fact.groupBy("date", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("revenue"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return out.select("date", "region", "orders", "revenue",
                      exact_mean(F.col("revenue"), F.col("orders"), 6).alias("mean_amount"),
                      "min_amount", "max_amount")


def daily_kpis_detailed(fact: DataFrame) -> DataFrame:
    """Orders and distinct customers, units, revenue, mean ticket, mean temperature, rain per order.

    The fact has one row per order, so orders are counted without a second distinct count.
    """
    rain = F.col("rain_mm").cast("decimal(24,6)")
    out = fact.groupBy("date", "region").agg(
        F.count("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("amount").alias("revenue"),
        decimal_mean(F.col("amount"), 2).alias("mean_ticket"),
        double_mean(F.col("avg_temp"), 1).alias("mean_temp"),
        F.sum(rain).alias("_rain"),
    )
    rain_per_order = exact_mean(F.col("_rain"), F.col("orders"), 2, 38).cast("double")
    return out.select("date", "region", "orders", "customers", "units", "revenue",
                      "mean_ticket", "mean_temp", rain_per_order.alias("rain_per_order"))


def daily_kpis_basic(sales: DataFrame) -> DataFrame:
    """Per sale date and region of the streamed clean sales: distinct orders and customers,
    revenue and mean ticket (copies count in revenue and mean, once in orders).

    Orders and customers are so many that combining them before the shuffle would only fill the
    memory of the scan tasks. Each kind is first brought together, then counted in smaller tasks.
    """
    day = ["sale_date", "region"]
    orders = sales.select(*day, "order_id", "amount").repartition(*day, "order_id").groupBy(*day, "order_id").agg(
        F.sum("amount").alias("revenue"), F.count("amount").alias("amounts"))
    customers = sales.select(*day, "customer_id").repartition(*day, "customer_id").distinct()
    counted = orders.unionByName(customers, allowMissingColumns=True).groupBy(*day).agg(
        F.count("order_id").alias("orders"), F.count("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.coalesce(F.sum("amounts"), F.lit(0)).alias("amounts"))
    return counted.select(*day, "orders", "customers", "revenue", exact_mean(F.col("revenue"), F.col("amounts"), 2).alias("mean_ticket"))


def product_kpis(fact: DataFrame) -> DataFrame:
    """Per product: fact rows, units and revenue (ranked by revenue when presented)."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("amount").alias("revenue"),
    )


def product_kpis_detailed(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product with name and category: units, revenue, plain mean unit price, customers.

    The product dimension has one row per product, so it joins the fact
    without fan-out; it is joined after aggregation, on one row per product.
    """
    per_product = fact.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("amount").alias("revenue"),
        decimal_mean(F.col("unit_price"), 2).alias("mean_unit_price"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return (per_product.join(dim_product, "product_id", "inner")
            .select("product_id", "product_name", "category", "units", "revenue",
                    "mean_unit_price", "customers"))


def revenue_series(kpis: DataFrame) -> DataFrame:
    """Revenue per date and region re-summed from a KPI table, for a line chart."""
    return kpis.groupBy("date", "region").agg(F.sum("revenue").alias("total"))


def revenue_by_region(fact: DataFrame) -> DataFrame:
    """Sum of positive amounts per region."""
    return (fact.filter(F.col("amount") > 0)
                .groupBy("region").agg(F.sum("amount").alias("revenue")))


def revenue_by_category_month(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and product category.

    The fact is first reduced to (date, product) groups, and only those are
    joined with the dimensions, so the joins see days x products rows, not orders.
    """
    per_day = fact.groupBy("date", "product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("amount").alias("revenue"),
    )
    joined = (per_day.join(dim_product.select("product_id", "category"), "product_id")
                     .join(dim_date.select("date", "year_month"), "date"))
    return joined.groupBy("year_month", "category").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def weekend_revenue_by_macro_region(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Orders, revenue and mean ticket per macro region, weekend against weekday."""
    per_day = fact.groupBy("date", "region").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    joined = (per_day.join(dim_date.select("date", "weekend"), "date")
                     .join(dim_region.select("region", "macro_region"), "region"))
    out = joined.groupBy("macro_region", "weekend").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return out.withColumn("mean_ticket", exact_mean(F.col("revenue"), F.col("orders"), 2))


def daily_customers_approx(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per date and region, with exact orders.

    The sketch is merged across partitions like any partial aggregate, so it
    needs no shuffle of customer ids and a fixed amount of memory per group.
    """
    return fact.groupBy("date", "region").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("customers_approx"),
        F.count(F.lit(1)).alias("orders"))
