"""Steps over whole tables: how often rows are moved, and that no scan task has to hold or sort them."""

import datetime as dt

from pyspark.sql import functions as F

from retail_lake.operators import kpis, sales, star
from retail_lake.plans.daily import AS_OF, DailyRun
from retail_lake.plans.forecast import ForecastRun
from retail_lake.plans.history import OrderHistory
from retail_lake.plans.incremental import IncrementalSales
from retail_lake.sinks.tables import Lake
from retail_lake.sources.files import ingest_json

RAW = ("order_id string, sale_date string, customer_id string, product_id string, product string, quantity string, amount string, "
       "region string, channel string, _ingest_ts timestamp, _source_file string")


def raw_sales(spark):
    at = lambda day: dt.datetime(2025, 3, day, 6, tzinfo=dt.timezone.utc)
    row = lambda order, amount, day: (order, "2025-03-01", "7", "1", "Mouse", "1", amount, "Sul", None, at(day), f"{day}.csv")
    return spark.createDataFrame([row("a", "1.00", 1), row("a", "2.00", 2), row("b", "3.00", 1), row("b", "3.00", 1)], RAW)


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_versions_are_ranked_once_after_one_shuffle(spark, capsys):
    chosen = sales.choose_versions(sales.type_sales(raw_sales(spark)))
    text = plan(chosen, capsys)
    assert text.count("Exchange") == 1 and "WindowGroupLimit" not in text[text.index("Exchange"):]
    assert sorted((r["order_id"], str(r["amount"])) for r in chosen.collect()) == [("a", "2.00"), ("b", "3.00")]


def test_first_load_of_the_history_writes_only_the_history(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "first_history")
    got = OrderHistory(lake).load(raw_sales(spark)).select("order_id", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")).collect()
    assert sorted(map(tuple, got), key=str) == [("a", 1, 2), ("a", 2, None), ("b", 1, None)]
    assert not (tmp_path / "work").exists()


def test_orders_and_customers_are_counted_after_they_meet(spark, capsys):
    rows = [(None, None, "x", 1, "1.00"), (None, None, "x", 1, "2.00"), (None, None, "y", 1, None), ("d", "Sul", "z", None, None)]
    sold = spark.createDataFrame(rows, "sale_date string, region string, order_id string, customer_id int, amount string") \
                .withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    out = kpis.daily_kpis_basic(sold)
    assert "Expand" not in plan(out, capsys)
    assert dict(out.dtypes)["revenue"] == "decimal(22,2)" and dict(out.dtypes)["mean_ticket"] == "decimal(16,2)"
    got = [[v if v is None else str(v) for v in r] for r in out.collect()]
    assert sorted(got, key=str) == [["d", "Sul", "1", "0", None, None], [None, None, "2", "1", "3.00", "1.50"]]


def test_zorder_ranks_travel_to_the_rows(spark, capsys):
    rows = spark.range(100).select(F.when(F.col("id") > 0, F.concat(F.lit("r"), F.col("id") % 5)).alias("region"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table whose size is not known to be small
    try:
        text = plan(star.with_zorder_key(rows, ["region"]), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def rejected_and_put_right(spark):
    """Order c is rejected twice for its amount, then accepted twice; order d stays rejected."""
    at = lambda day: dt.datetime(2025, 3, day, 6, tzinfo=dt.timezone.utc)
    row = lambda order, amount, day: (order, "2025-03-01", "7", "1", "Mouse", "1", amount, "Sul", None, at(day), f"{day}.csv")
    later = [row("c", "-1.00", 1), row("c", "-2.00", 2), row("c", "5.00", 3), row("c", "6.00", 4), row("d", "7.00", 1), row("d", None, 2)]
    return raw_sales(spark).union(spark.createDataFrame(later, RAW))


def test_states_of_the_fact_come_from_one_history_without_tables_between(spark, tmp_path):
    raw = rejected_and_put_right(spark)
    readings = spark.createDataFrame([("2025-03-01", "Sul", 20.0, 0.0, 50, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))],
                                     "date string, region string, avg_temp double, rain_mm double, humidity_pct bigint, _ingest_ts timestamp")
    versions = Lake(spark, f"{tmp_path}/history", "one_history").checkpoint(sales.version_history(raw, AS_OF), "versions")
    for day in (1, 2, 3, None):
        arrival = day and dt.datetime(2025, 3, day, 6, tzinfo=dt.timezone.utc)
        run = DailyRun.of_state(Lake(spark, f"{tmp_path}/{day}", f"state_{day}"), versions, readings, arrival)
        got = sorted(run.fact_rows().collect())
        assert not (tmp_path / f"{day}/work/sales_chosen").exists() and not (tmp_path / f"{day}/clean/sales_enriched").exists()
        some = raw.filter(F.col("_ingest_ts") <= F.lit(arrival)) if arrival else raw
        whole = DailyRun(Lake(spark, f"{tmp_path}/{day}_whole", f"whole_{day}"), some, readings)
        assert got == sorted(whole.fact.collect()) and got
        assert run.sales_quarantine.count() == whole.sales_quarantine.count()


def test_tables_are_packed_with_zstandard(spark, tmp_path):
    lake, rows = Lake(spark, str(tmp_path), "packed"), spark.range(10).withColumn("day", F.col("id") % 2)
    lake.overwrite(rows, "clean", "whole")
    lake.append(rows, "clean", "whole")
    lake.overwrite(rows, "clean", "in_parts", partition_by="day")
    files = list(tmp_path.rglob("part-*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_many_landing_files_are_listed_in_few_tasks(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for n in range(70):
        (tmp_path / f"landing/{n}.json").write_text(f'{{"n": {n}}}\n')
    before = spark.sparkContext._jsc.sc().dagScheduler().nextJobId()
    raw = ingest_json(spark, f"{tmp_path}/landing", Lake(spark, f"{tmp_path}/lake", "few_tasks"), "raw", "numbers", f"{tmp_path}/checkpoint", as_text=False)
    assert raw.count() == 70
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in range(before, spark.sparkContext._jsc.sc().dagScheduler().nextJobId())]
    stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) <= 64


def test_rows_of_another_table_in_parts_are_written_without_a_shuffle(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "from_parts")
    source = lake.overwrite(spark.range(40).withColumn("day", F.col("id") % 4), "clean", "source", partition_by="day")
    tracker, scheduler = spark.sparkContext.statusTracker(), spark.sparkContext._jsc.sc().dagScheduler()

    def stages(table, **how):
        before = scheduler.nextJobId()
        lake.replace_partitions(source, "clean", table, "day", F.lit(True), **how)
        return sum(len(tracker.getJobInfo(job).stageIds) for job in range(before, scheduler.nextJobId()))

    assert stages("direct", from_parts=True) < stages("gathered")
    # Day 1 loses all its rows, day 2 some, and day 3 isn't replaced.
    rest = source.filter("day <> 1 AND id <> 2")
    lake.replace_partitions(rest, "clean", "direct", "day", F.col("day") < 3, from_parts=True)
    got = sorted(r["id"] for r in lake.read("clean", "direct").collect())
    assert got == [n for n in range(40) if n % 4 != 1 and n != 2]


def test_forecasts_need_no_table_of_single_orders_beyond_the_clean_ones(spark, tmp_path):
    at = dt.datetime(2025, 3, 20, 6, tzinfo=dt.timezone.utc)
    days = [f"2025-03-{n:02d}" for n in range(1, 11)]
    sold = spark.createDataFrame([(day, day, "7", "1", "Mouse", "1", f"{n}.00", "Sul", None, at, "a.csv") for n, day in enumerate(days, 1)], RAW)
    readings = spark.createDataFrame([(day, "Sul", 20.0, 0.0, 50, at) for day in days],
                                     "date string, region string, avg_temp double, rain_mm double, humidity_pct bigint, _ingest_ts timestamp")
    run = ForecastRun(DailyRun(Lake(spark, f"{tmp_path}/new", "forecast_new"), sold, readings))
    got = sorted(run.features.collect())
    assert [(r["revenue"], r["revenue_lag7"]) for r in got] == [(8.0, 1.0), (9.0, 2.0), (10.0, 3.0)]
    assert not (tmp_path / "new/business/fact_sales").exists() and not (tmp_path / "new/clean/sales_enriched").exists()
    known = DailyRun(Lake(spark, f"{tmp_path}/known", "forecast_known"), sold, readings)
    known.run_all()
    assert sorted(ForecastRun(known).features.collect()) == got
