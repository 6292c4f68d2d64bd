"""Forecast operators on a learnable synthetic series; the approximate distinct count's error bound."""

import datetime as dt

from pyspark.sql import functions as F

from retail_lake.operators import forecast, kpis


def _series(spark, days=40):
    # Synthetic daily revenue per region: a weekly pattern plus a regional level.
    rows = []
    for r_i, region in enumerate(["Centro-Oeste", "Nordeste", "Norte", "Sudeste", "Sul"]):
        for d in range(days):
            date = dt.date(2025, 1, 1) + dt.timedelta(days=d)
            revenue = 1000.0 * (r_i + 1) + 100.0 * (date.weekday() in (5, 6))
            rows.append((date, region, revenue, 10 + r_i, revenue / (10 + r_i),
                         (date.isoweekday() % 7) + 1, date.weekday() in (5, 6), date.month))
    return spark.createDataFrame(rows, "date date, region string, revenue double, orders bigint, mean_amount double, "
                                       "weekday_number int, weekend boolean, month int")


def test_lags_count_rows_and_split_holds_out_last_two_days(spark):
    base = _series(spark).filter(~((F.col("region") == "Sul") & (F.col("date") == dt.date(2025, 1, 5))))
    lagged = forecast.trailing_mean(forecast.with_lags(base, "revenue", ["region"], "date", [1, 7]),
                                    "revenue", ["region"], "date", 7, "mean_prev7").dropna()
    per_region = {r["region"]: r["count"] for r in lagged.groupBy("region").count().collect()}
    assert per_region["Sul"] == 39 - 7 and per_region["Norte"] == 40 - 7
    split = forecast.temporal_split(lagged)
    test_dates = {r["date"] for r in split.filter(F.col("split") == "test").collect()}
    assert test_dates == {dt.date(2025, 2, 8), dt.date(2025, 2, 9)}


def test_model_learns_the_series_without_seeing_test_rows(spark):
    feats = forecast.trailing_mean(forecast.with_lags(_series(spark), "revenue", ["region"], "date", [1, 7]),
                                   "revenue", ["region"], "date", 7, "mean_prev7").dropna()
    split = forecast.temporal_split(forecast.region_indicators(feats))
    train = split.filter(F.col("split") == "train").drop("split")
    model = forecast.train_demand(train, {"maxIter": 15})
    metrics = forecast.regression_metrics(forecast.score_demand(model, split)).collect()[0]
    assert metrics["test_rows"] == 10 and metrics["train_rows"] == train.count()
    assert 0 <= metrics["mape"] < 0.1


def test_region_indicators_leave_out_first_region(spark):
    df = spark.createDataFrame([("Centro-Oeste",), ("Sul",)], "region string")
    rows = {r["region"]: r for r in forecast.region_indicators(df).collect()}
    assert [c for c in rows["Sul"].asDict() if c.startswith("region_")] == [
        "region_nordeste", "region_norte", "region_sudeste", "region_sul"]
    assert rows["Sul"]["region_sul"] == 1 and sum(rows["Centro-Oeste"][c] for c in rows["Sul"].asDict()
                                                  if c.startswith("region_")) == 0


def test_approximate_customers_within_five_percent(spark):
    df = spark.range(200000).select(F.lit(dt.date(2025, 1, 1)).alias("date"),
                                    (F.col("id") % 3).cast("string").alias("region"),
                                    (F.col("id") % 40000).cast("int").alias("customer_id"))
    approx = {r["region"]: r for r in kpis.daily_customers_approx(df).collect()}
    exact = {r["region"]: r["n"] for r in df.groupBy("region").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for region, n in exact.items():
        assert abs(approx[region]["customers_approx"] - n) <= 0.05 * n
