"""The forecast job: daily KPIs to features, split, model, metrics and forecasts.

The model is saved to the lake folder with its parameters and metrics, and
scoring always loads it back from storage.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators import forecast, kpis, star
from retail_lake.plans.daily import DailyRun
from retail_lake.sinks.tables import Lake


class ForecastRun:
    """Features, split, model and forecasts of one daily run's KPIs."""

    def __init__(self, daily: DailyRun, params: dict | None = None):
        self.daily = daily
        self.lake: Lake = daily.lake
        self.params = params
        self._features = None
        self._split = None

    @cached_property
    def daily_kpis(self) -> DataFrame:
        """The run's daily KPIs. If it has none yet, they come straight from the clean tables, as no forecast reads single orders."""
        if "daily_kpis" in vars(self.daily):
            return self.daily.daily_kpis
        return self.lake.overwrite(kpis.daily_kpis(self.daily.fact_rows()), "business", "kpi_daily")

    @property
    def features(self) -> DataFrame:
        if self._features is None:
            # The KPIs have a row for every day with sales, so the calendar needs no other table.
            dates = self.lake.overwrite(star.dim_date(self.daily_kpis), "business", "dim_date")
            built = forecast.demand_features(self.daily_kpis, dates)
            self._features = self.lake.overwrite(built, "business", "demand_features")
        return self._features

    @property
    def split(self) -> DataFrame:
        """Features with region indicators and the train/test label."""
        if self._split is None:
            labelled = forecast.temporal_split(forecast.region_indicators(self.features))
            self._split = self.lake.checkpoint(labelled, "demand_split")
        return self._split

    @property
    def model_path(self) -> str:
        return f"{self.lake.root}/models/demand_revenue"

    def train(self) -> DataFrame:
        """Fit on train rows, save model plus parameters and metrics; return the metrics row."""
        train = self.split.filter(F.col("split") == "train").drop("split")
        model = forecast.train_demand(train, self.params)
        model.write().overwrite().save(self.model_path)
        scored = forecast.score_demand(PipelineModel.load(self.model_path), self.split)
        metrics = forecast.regression_metrics(scored)
        params = json.dumps({**forecast.GBT_PARAMS, **(self.params or {})}, sort_keys=True)
        record = metrics.withColumns({"model_path": F.lit(self.model_path), "params": F.lit(params),
                                      "trained_at": F.current_timestamp()})
        self.lake.append(record, "business", "demand_model_runs")
        return (self.lake.read("business", "demand_model_runs")
                .filter(F.col("model_path") == self.model_path)
                .orderBy(F.col("trained_at").desc()).limit(1)
                .select("mae", "mape", "train_rows", "test_rows"))

    def score(self) -> DataFrame:
        """Load the saved model, score the test rows and overwrite the forecast table."""
        model = PipelineModel.load(self.model_path)
        test = self.split.filter(F.col("split") == "test")
        scored = forecast.score_demand(model, test).select("date", "region", "revenue", "prediction")
        return self.lake.overwrite(scored, "business", "demand_forecast")


    def outlook(self, days: int = 7) -> DataFrame:
        """Forecast the days after the last one on record, each from the ones before it, and write the forecast table.

        The model knows all days so far, but no feature of which the value only turns out on the day.
        """
        known = forecast.region_indicators(self.features).drop(*forecast.UNKNOWN_AHEAD)
        path = f"{self.model_path}_outlook"
        forecast.train_demand(known, self.params).write().overwrite().save(path)
        model = PipelineModel.load(path)
        state, found = forecast.recent_revenue(self.daily_kpis, self.features), None
        for number in range(1, days + 1):
            # One row per region; written, so that a day isn't worked out again for each later one.
            state = self.lake.checkpoint(forecast.next_day(state, model), f"outlook_day_{number}")
            found = state if found is None else found.unionByName(state)
        return self.lake.overwrite(found.drop("recent"), "business", "demand_outlook")


def _run(spark: SparkSession, data_dir: str, name: str) -> ForecastRun:
    return ForecastRun(DailyRun.from_feeds(spark, data_dir, name))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regional revenue with calendar fields, row lags and the previous-7-row mean."""
    return _run(spark, data_dir, "demand_features").features


def region_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand features with 0/1 region columns (the alphabetically first region left out)."""
    return forecast.region_indicators(_run(spark, data_dir, "region_indicators").features)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test label per feature row: the last two dates are held out."""
    return _run(spark, data_dir, "temporal_split").split.select("date", "region", "split")


def lag7_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MAPE of the naive forecast (revenue seven rows earlier) on the held-out days."""
    split = _run(spark, data_dir, "lag7_baseline").split
    return forecast.regression_metrics(split.withColumn("prediction", F.col("revenue_lag7")), exact_scale=2)


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree revenue model and report its held-out error."""
    return _run(spark, data_dir, "train_demand").train()


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out days with the saved model and write the forecast table."""
    run = _run(spark, data_dir, "score_demand")
    run.train()
    return run.score()


def demand_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecast job; returns the model's metrics row."""
    run = _run(spark, data_dir, "demand_forecast")
    metrics = run.train()
    run.score()
    return metrics


def demand_outlook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each region for the seven days after the last day on record, with the naive forecast beside it."""
    return _run(spark, data_dir, "demand_outlook").outlook()


# Expected rows in DuckDB SQL over the feed tables -------------------------------------

def _features_sql() -> str:
    from retail_lake.plans.daily import SALES_CTES_SQL

    return f"""{SALES_CTES_SQL},
base AS (
  SELECT k.date, k.region, k.revenue AS revenue_exact, CAST(k.revenue AS DOUBLE) AS revenue, k.orders,
         CAST(k.mean_amount AS DOUBLE) AS mean_amount,
         d.weekday_number, d.weekend, d.month
  FROM daily_kpis k JOIN dim_date d ON k.date = d.date),
lagged AS (
  SELECT *, lag(revenue, 1) OVER w AS revenue_lag1, lag(revenue, 7) OVER w AS revenue_lag7,
         CAST(sum(revenue_exact) OVER p7 AS DOUBLE) / count(revenue_exact) OVER p7 AS mean_prev7
  FROM base WINDOW w AS (PARTITION BY region ORDER BY date),
              p7 AS (PARTITION BY region ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
features AS (
  SELECT * FROM lagged WHERE revenue IS NOT NULL AND orders IS NOT NULL AND mean_amount IS NOT NULL
    AND weekday_number IS NOT NULL AND weekend IS NOT NULL AND month IS NOT NULL AND revenue_lag1 IS NOT NULL
    AND revenue_lag7 IS NOT NULL AND mean_prev7 IS NOT NULL),
split AS (
  SELECT *, CASE WHEN date <= (SELECT max(date) FROM features) - INTERVAL 2 DAY THEN 'train' ELSE 'test' END AS split
  FROM features)"""


DEMAND_FEATURES_SQL = f"WITH {_features_sql()} SELECT * EXCLUDE (revenue_exact) FROM features"

REGION_INDICATORS_SQL = f"""WITH {_features_sql()}
SELECT * EXCLUDE (revenue_exact), CAST(region = 'Nordeste' AS INTEGER) AS region_nordeste, CAST(region = 'Norte' AS INTEGER) AS region_norte,
       CAST(region = 'Sudeste' AS INTEGER) AS region_sudeste, CAST(region = 'Sul' AS INTEGER) AS region_sul
FROM features"""

TEMPORAL_SPLIT_SQL = f"WITH {_features_sql()} SELECT date, region, split FROM split"

LAG7_BASELINE_METRICS_SQL = f"""WITH {_features_sql()}
SELECT CAST(sum(abs(CAST(revenue AS DECIMAL(24,2)) - CAST(revenue_lag7 AS DECIMAL(24,2))))
            FILTER (WHERE split = 'test') AS DOUBLE) / count(*) FILTER (WHERE split = 'test') AS mae,
       avg(abs(revenue - revenue_lag7) / greatest(abs(revenue), 2.220446049250313e-16)) FILTER (WHERE split = 'test') AS mape,
       count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM split"""
