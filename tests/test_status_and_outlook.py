"""Rejects in force, forecasts of days to come, numbering and counts of long streams."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_lake.operators import forecast as features
from retail_lake.operators import vendor
from retail_lake.plans import forecast
from retail_lake.plans.daily import SALES_CTES_SQL, DailyRun
from retail_lake.sinks.tables import Lake
from retail_lake.streaming.expectations import run_clean_stage
from tests.conftest import data_dir


def test_outlook_feeds_each_day_into_the_next(spark):
    daily = DailyRun.from_feeds(spark, data_dir("sf0.001"), "outlook_test")
    run = forecast.ForecastRun(daily, {"maxIter": 3})
    rows = run.outlook().collect()
    last = run.features.agg(F.max("date")).first()[0]
    history = {}
    for r in daily.daily_kpis.orderBy("date").collect():
        history.setdefault(r["region"], []).append(float(r["revenue"]))
    regions = {r["region"] for r in run.features.select("region").distinct().collect()}
    assert {(r["region"], r["date"]) for r in rows} == {(g, last + dt.timedelta(days=n)) for g in regions for n in range(1, 8)}
    assert len(rows) == 7 * len(regions)
    for r in rows:
        assert r["revenue_lag7"] == history[r["region"]][-7:][(r["date"] - last).days - 1]
    # The saved model gives the same again, from features put together here.
    model = forecast.PipelineModel.load(f"{run.model_path}_outlook")
    found = {(r["region"], r["date"]): r["prediction"] for r in rows}
    again = []
    for region in regions:
        known = history[region] + [found[region, last + dt.timedelta(days=n)] for n in range(1, 7)]
        for n in range(1, 8):
            recent = known[len(history[region]) + n - 8:len(history[region]) + n - 1]
            day = last + dt.timedelta(days=n)
            again.append((region, day, day.isoweekday() % 7 + 1, int(day.isoweekday() > 5), day.month, recent[-1], recent[0], sum(recent) / 7))
    frame = spark.createDataFrame(again, "region string, date date, weekday_number int, weekend int, month int, revenue_lag1 double, "
                                         "revenue_lag7 double, mean_prev7 double")
    for r in model.transform(features.region_indicators(frame)).collect():
        assert r["prediction"] == pytest.approx(found[r["region"], r["date"]])


def test_numbering_shuffles_once(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("a"), "id")
    local = []
    checkpoint = type(rows).checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(rows), "checkpoint", lambda df, *a: local.append(df) or checkpoint(df, *a))
        numbered = vendor.gapless_ids(rows, ["a", "id"], "n").orderBy("a", "id").collect()
    assert [r["n"] for r in numbered] == list(range(1, 1001))
    plan = local[0]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "Window" not in plan


def test_counts_of_all_micro_batches(spark):
    lake = Lake.scratch(spark, "many_batches")
    folder = f"{lake.root}/landing/sales"
    row = {"order_id": "P", "sale_date": "2025-01-01", "customer_id": "5", "product_id": "1", "product": "Mouse", "quantity": "1",
           "amount": "-1.00", "region": "Sul", "channel": None, "_source_file": "a"}
    rows = spark.range(105).select(*[F.lit(v).cast("string").alias(k) for k, v in row.items()], F.current_timestamp().alias("_ingest_ts"), "id")
    rows.repartitionByRange(105, "id").write.parquet(folder)
    source = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    log = run_clean_stage(lake, source.drop("id"), "clean", "flow_sales", f"{lake.root}/_ck/many")
    counts = {r["expectation"]: (r["failed"], r["rows"]) for r in log.collect()}
    assert counts == {"valor_positivo": (105, 105), "cliente_informado": (0, 105), "quantidade_razoavel": (0, 105)}


def test_vendor_totals(spark):
    day = dt.date(2025, 1, 1)
    fact = spark.createDataFrame([(day, "Sul", Decimal("1.00")), (day, "Sul", Decimal("2.00")), (day, "", Decimal("5.00")), (None, "Sul", Decimal("7.00"))],
                                 "sale_date date, region string, revenue decimal(10,2)")
    got = {(r["sale_date"], r["region"]): (r["reports"], r["revenue"], r["mean_revenue"]) for r in vendor.vendor_kpis(fact).collect()}
    assert got == {(day, "Sul"): (2, Decimal("3.00"), Decimal("1.5")), (day, ""): (1, Decimal("5.00"), Decimal("5")), (None, "Sul"): (1, Decimal("7.00"), Decimal("7"))}
