"""Regional revenue forecasting with Spark ML.

Features are built with window functions per region over the daily KPI rows
(one row per day and region, so the per-region windows stay small whatever
the order volume). Training, scoring and metrics run as Spark jobs; no frame
is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.text import REGIONS
from retail_lake.operators.star import calendar_columns

# Smallest denominator of the percentage error, as in common MAPE implementations.
MAPE_EPSILON = 2.220446049250313e-16
HELD_OUT_DAYS = 2

# Gradient-boosted trees of the revenue model.
GBT_PARAMS = {"maxIter": 200, "maxDepth": 4, "stepSize": 0.05, "seed": 42, "lossType": "squared"}

FEATURE_COLUMNS = ["date", "region", "revenue", "orders", "mean_amount", "weekday_number", "weekend",
                   "month", "revenue_lag1", "revenue_lag7", "mean_prev7"]


def with_lags(df: DataFrame, col: str, keys: Sequence[str], order: str, lags: Sequence[int]) -> DataFrame:
    """``col`` from ``n`` rows earlier within each key (rows, not calendar days)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumns({f"{col}_lag{n}": F.lag(col, n).over(w) for n in lags})


def trailing_mean(df: DataFrame, col: str, keys: Sequence[str], order: str, n: int, name: str) -> DataFrame:
    """Mean of up to ``n`` preceding rows within each key, current row excluded.

    A decimal column is summed exactly and divided once, so the mean does not
    depend on the order in which values are added.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-n, -1)
    if df.schema[col].dataType.typeName() == "decimal":
        return df.withColumn(name, F.sum(col).over(w).cast("double") / F.count(col).over(w))
    return df.withColumn(name, F.avg(col).over(w))


def demand_features(daily_kpis: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, calendar fields, 1- and 7-row lags and the previous-7-row mean per region.

    Rows with any NULL are dropped, so each region loses its first 7 rows.
    """
    base = (daily_kpis.join(dim_date.select("date", "weekday_number", "weekend", "month"), "date", "inner")
            .select("date", "region", F.col("revenue").alias("_revenue"),
                    F.col("revenue").cast("double").alias("revenue"), "orders",
                    F.col("mean_amount").cast("double").alias("mean_amount"),
                    "weekday_number", "weekend", "month"))
    lagged = with_lags(base, "revenue", ["region"], "date", [1, 7])
    meaned = trailing_mean(lagged, "_revenue", ["region"], "date", 7, "mean_prev7")
    return meaned.select(*FEATURE_COLUMNS).dropna(how="any")


def region_indicators(df: DataFrame, regions: Sequence[str] = REGIONS, col: str = "region") -> DataFrame:
    """0/1 indicator per region, leaving out the alphabetically first (the baseline)."""
    kept = sorted(regions)[1:]
    return df.withColumns({f"{col}_{r.lower().replace('-', '_')}": (F.col(col) == F.lit(r)).cast("int")
                           for r in kept})


def split_cutoff(df: DataFrame, date_col: str = "date", days: int = HELD_OUT_DAYS) -> _dt.date | None:
    """Latest date minus ``days``: one scalar aggregate."""
    latest = df.agg(F.max(date_col)).first()[0]
    return None if latest is None else latest - _dt.timedelta(days=days)


def temporal_split(df: DataFrame, date_col: str = "date", days: int = HELD_OUT_DAYS) -> DataFrame:
    """``split`` = train up to the cutoff, test after it (the last ``days`` dates)."""
    cutoff = split_cutoff(df, date_col, days)
    label = F.lit("train") if cutoff is None else F.when(F.col(date_col) <= F.lit(cutoff), "train").otherwise("test")
    return df.withColumn("split", label)


def regression_metrics(scored: DataFrame, label: str = "revenue", prediction: str = "prediction",
                       split: str = "split", exact_scale: int | None = None) -> DataFrame:
    """MAE and MAPE (a fraction) over the test rows, with train and test row counts.

    With ``exact_scale`` (label and prediction are both decimals of that
    scale held as doubles, e.g. a lagged revenue), absolute errors are summed
    as exact decimals and divided once, so the MAE does not depend on the
    order in which rows are added.
    """
    is_test = F.col(split) == "test"
    err = F.abs(F.col(label) - F.col(prediction))
    ape = err / F.greatest(F.abs(F.col(label)), F.lit(MAPE_EPSILON))
    if exact_scale is None:
        mae = F.avg(F.when(is_test, err))
    else:
        dec = f"decimal(24,{exact_scale})"
        exact_err = F.abs(F.col(label).cast(dec) - F.col(prediction).cast(dec))
        mae = F.sum(F.when(is_test, exact_err)).cast("double") / F.count_if(is_test)
    return scored.agg(
        mae.alias("mae"),
        F.avg(F.when(is_test, ape)).alias("mape"),
        F.count_if(F.col(split) == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
    )


def model_inputs(df: DataFrame) -> list[str]:
    """Every feature column but the date, the region and the label."""
    return [c for c in df.columns if c not in ("date", "region", "revenue", "split")]


def revenue_pipeline(features: Sequence[str], params: dict | None = None) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="revenue", predictionCol="prediction",
                       **{**GBT_PARAMS, **(params or {})})
    return Pipeline(stages=[assembler, gbt])


def train_demand(train: DataFrame, params: dict | None = None) -> PipelineModel:
    """Fit the boosted-tree revenue model on the training rows only."""
    prepared = train.withColumn("weekend", F.col("weekend").cast("int"))
    return revenue_pipeline(model_inputs(prepared), params).fit(prepared)


def score_demand(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model predictions beside the actual revenue."""
    prepared = rows.withColumn("weekend", F.col("weekend").cast("int"))
    return model.transform(prepared).select("date", "region", "revenue", "prediction", *(
        ["split"] if "split" in rows.columns else []))


# What nobody knows of a day before it is over.
UNKNOWN_AHEAD = ("orders", "mean_amount")
RECENT_ROWS = 7


def recent_revenue(daily_kpis: DataFrame, features: DataFrame) -> DataFrame:
    """``recent``, the last seven revenues of each region that has features, oldest first, and the last ``date`` of all."""
    newest = Window.partitionBy("region").orderBy(F.desc("date"))
    last = daily_kpis.withColumn("_row", F.row_number().over(newest)).filter(F.col("_row") <= RECENT_ROWS)
    rows = F.sort_array(F.collect_list(F.struct("date", F.col("revenue").cast("double").alias("revenue"))))
    recent = last.groupBy("region").agg(F.transform(rows, lambda r: r["revenue"]).alias("recent"))
    return recent.join(features.select("region").distinct(), "region").withColumn("date", F.lit(features.agg(F.max("date")).first()[0]))


def next_day(state: DataFrame, model: PipelineModel) -> DataFrame:
    """The day after ``date`` per region: its prediction, which then counts as the latest of the ``recent`` revenues."""
    day = F.date_add("date", 1)
    calendar = calendar_columns(day)
    mean = F.aggregate("recent", F.lit(0.0), lambda a, b: a + b) / F.size("recent")
    rows = state.select("region", "recent", day.alias("date"), calendar["weekday_number"].alias("weekday_number"),
                        calendar["weekend"].cast("int").alias("weekend"), calendar["month"].alias("month"),
                        F.element_at("recent", -1).alias("revenue_lag1"), F.element_at("recent", 1).alias("revenue_lag7"),
                        mean.alias("mean_prev7"))
    scored = model.transform(region_indicators(rows))
    return scored.select("date", "region", "revenue_lag7", "prediction", F.concat(
        F.slice("recent", 2, RECENT_ROWS - 1), F.array("prediction")).alias("recent"))
