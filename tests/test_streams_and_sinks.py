"""Streams (late data, restarts, file ingestion) and sinks (swaps, guards, slices, layout) on small rows."""

import datetime as dt
import gzip
import json
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from retail_lake.operators import quality, vendor
from retail_lake.plans import incremental, storage
from retail_lake.plans.daily import append_new
from retail_lake.plans.incremental import IncrementalSales
from retail_lake.sinks.files import export_by_day, read_export
from retail_lake.sinks.tables import Lake
from retail_lake.sources import files
from retail_lake.sources.kafka import decode_events

UTC = dt.timezone.utc


@pytest.fixture()
def lake(spark):
    return Lake.scratch(spark, "t")


def _write_lines(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))
    return path


def _stock_line(ts, qty=1, direction="entrada", product=1, region="Sul"):
    return json.dumps({"timestamp": ts, "product_id": product, "quantity": qty, "direction": direction,
                       "region": region})


def test_json_columns_get_wider_types(spark, lake):
    landing = tempfile.mkdtemp(prefix="weather-landing-")
    for i, line in enumerate(['{"t": 20, "h": 1}', '{"t": 20.5, "h": null}', '{"t": 3, "new": "x"}']):
        _write_lines(landing, f"{i}.json", [line], 1_700_000_000 + i)
        table = files.ingest_json(spark, landing, lake, "raw", "weather", f"{lake.root}/_ck/weather", as_text=False)
    assert sorted(r["t"] for r in table.collect()) == [3.0, 20.0, 20.5]
    assert dict(table.dtypes)["h"] == "bigint"
    assert table.filter("new = 'x'").count() == 1


def test_csv_binds_by_header_and_adopts_new_columns(spark, lake):
    landing = tempfile.mkdtemp(prefix="sales-landing-")
    _write_lines(landing, "a.csv", ["order_id,amount,region", "P1,10.00,Sul", "P2,,Norte"], 1_700_000_000)
    files.ingest_csv(spark, landing, lake, "raw", "sales", f"{lake.root}/_ck/sales")
    _write_lines(landing, "b.csv", ["region,channel,order_id,amount", "Sudeste,app,P3,5.50"], 1_700_000_100)
    files.ingest_csv(spark, landing, lake, "raw", "sales", f"{lake.root}/_ck/sales")
    files.ingest_csv(spark, landing, lake, "raw", "sales", f"{lake.root}/_ck/sales")  # nothing new
    rows = {r["order_id"]: r for r in lake.read("raw", "sales").collect()}
    assert set(rows) == {"P1", "P2", "P3"}
    assert rows["P3"]["region"] == "Sudeste" and rows["P3"]["amount"] == "5.50" and rows["P3"]["channel"] == "app"
    assert rows["P1"]["channel"] is None and rows["P2"]["amount"] is None
    assert rows["P1"]["_source_file"].endswith("/a.csv") and rows["P1"]["_file_size"] > 0


def test_json_adopts_fields_of_later_files(spark, lake):
    landing = tempfile.mkdtemp(prefix="weather-landing-")
    _write_lines(landing, "d1.json", ['{"date": "2025-01-01", "avg_temp": 20.5}'], 1_700_000_000)
    files.ingest_json(spark, landing, lake, "raw", "weather", f"{lake.root}/_ck/w", as_text=False)
    _write_lines(landing, "d2.json", ['{"date": "2025-01-02", "avg_temp": 21.0, "humidity_pct": 80}'],
                 1_700_000_100)
    table = files.ingest_json(spark, landing, lake, "raw", "weather", f"{lake.root}/_ck/w", as_text=False)
    rows = {r["date"]: r for r in table.collect()}
    assert rows["2025-01-01"]["humidity_pct"] is None and rows["2025-01-02"]["humidity_pct"] == 80


def test_overwrite_is_a_swap_and_a_failed_check_keeps_the_table(spark, lake):
    good = spark.createDataFrame([(1, Decimal("5.00")), (2, None)], "id int, amount decimal(12,2)")
    storage.write_checked(lake, good, "business", "fact", "amount_positive", F.col("amount") > 0)
    bad = spark.createDataFrame([(3, Decimal("-1.00"))], "id int, amount decimal(12,2)")
    with pytest.raises(Exception, match="amount_positive"):
        storage.write_checked(lake, bad, "business", "fact", "amount_positive", F.col("amount") > 0)
    assert sorted(r["id"] for r in lake.read("business", "fact").collect()) == [1, 2]


def test_replace_recent_days_only(spark, lake):
    old = spark.createDataFrame([("A", dt.date(2025, 4, 20), 1), ("B", dt.date(2025, 4, 23), 1),
                                 ("C", dt.date(2025, 4, 25), 1), ("N", None, 1)], "k string, date date, v int")
    lake.overwrite(old, "business", "fact", partition_by="date")
    new = spark.createDataFrame([("A", dt.date(2025, 4, 20), 2), ("B", dt.date(2025, 4, 23), 2),
                                 ("D", dt.date(2025, 4, 29), 2)], "k string, date date, v int")
    out = storage.replace_recent(lake, new, "business", "fact", "date", dt.date(2025, 4, 30), 7)
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [("A", 1), ("B", 2), ("D", 2), ("N", 1)]


def test_compaction_keeps_rows_in_fewer_files(spark, lake):
    df = spark.range(2000).select(F.col("id").cast("int").alias("id"),
                                  F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 40).cast("int")).alias("date"),
                                  F.element_at(F.array(*[F.lit(r) for r in ("Norte", "Sul", "Sudeste")]),
                                               (F.col("id") % 3 + 1).cast("int")).alias("region"))
    lake.overwrite(df.repartition(16), "business", "fact")
    before = len(lake.read("business", "fact").inputFiles())
    out = storage.compact_zorder(lake, "business", "fact", ["date", "region"], rows_per_file=1000)
    assert len(out.inputFiles()) < before
    assert sorted(r[0] for r in out.select("id").collect()) == list(range(2000))


def test_export_one_file_per_day_round_trip(spark, lake):
    df = spark.createDataFrame([("P1", dt.date(2025, 1, 1), "a  "), ("P2", dt.date(2025, 1, 1), ""),
                                ("P3", dt.date(2025, 1, 2), None)], "order_id string, sale_date date, product string")
    folder = f"{lake.root}/export"
    export_by_day(df, folder, "sale_date")
    days = sorted(d for d in os.listdir(folder.replace("file:", "")) if d.startswith("day="))
    assert days == ["day=2025-01-01", "day=2025-01-02"]
    for d in days:
        assert len([f for f in os.listdir(f"{folder}/{d}") if f.endswith(".csv")]) == 1
    back = {r["order_id"]: r["product"] for r in read_export(spark, folder, "csv", df.schema).collect()}
    assert back == {"P1": "a  ", "P2": None, "P3": None}


def test_export_packs_the_file_of_each_day(spark, lake):
    df = spark.createDataFrame([("a", dt.date(2025, 3, 1)), ("b", dt.date(2025, 3, 1)), ("c", dt.date(2025, 3, 2))], "order_id string, sale_date date")
    folder = f"{lake.root}/export_packed"
    export_by_day(df, folder, "sale_date", compression="gzip")
    files = sorted(Path(folder.removeprefix("file:")).glob("day=*/part-*"))
    assert [f.parent.name for f in files] == ["day=2025-03-01", "day=2025-03-02"]
    assert [gzip.decompress(f.read_bytes()).splitlines()[0] for f in files] == [b"order_id,sale_date"] * 2
    assert sorted(read_export(spark, folder, "csv", df.schema).collect()) == sorted(df.collect())


def test_append_new_is_idempotent(spark, lake):
    df = spark.createDataFrame([("P1", "x"), (None, "y")], "order_id string, reason string")
    append_new(lake, df, "clean", "q", ["order_id", "reason"])
    append_new(lake, df, "clean", "q", ["order_id", "reason"])
    assert lake.read("clean", "q").count() == 2


def test_incremental_rerun_changes_nothing_and_matches_full_load(spark):
    rows = [("P1", "2025-01-01", "5", "1", "Mouse", "1", "10.00", "Sul", None, dt.datetime(2025, 1, 1, 6, tzinfo=UTC), "a"),
            ("P2", "2025-01-01", "5", "1", "Mouse", "1", "-1.00", "Sul", None, dt.datetime(2025, 1, 1, 6, tzinfo=UTC), "a"),
            ("P1", "2025-01-01", "5", "1", "Mouse", "1", "-3.00", "Sul", None, dt.datetime(2025, 1, 2, 6, tzinfo=UTC), "b"),
            ("P2", "2025-01-02", "5", "1", "Mouse", "2", "7.00", "Sul", None, dt.datetime(2025, 1, 2, 6, tzinfo=UTC), "b")]
    raw = spark.createDataFrame(rows, "order_id string, sale_date string, customer_id string, product_id string, "
                                      "product string, quantity string, amount string, region string, channel string, "
                                      "_ingest_ts timestamp, _source_file string")
    job = IncrementalSales(Lake.scratch(spark, "inc"), as_of="2025-05-15")
    job.load(raw.filter(F.col("_source_file") == "a"))
    clean = job.load(raw)
    assert sorted((r["order_id"], str(r["amount"])) for r in clean.collect()) == [("P2", "7.00")]
    quarantine = job.lake.read("clean", "sales_quarantine").count()
    job.load(raw)
    assert job.lake.read("clean", "sales_quarantine").count() == quarantine == 2
    assert job.lake.read("clean", "sales").count() == 1

    # The replay of all arrivals in one pass leaves what the loads one by one left.
    replayed = IncrementalSales(Lake.scratch(spark, "replay"), as_of="2025-05-15")
    columns = ["order_id", "_ingest_ts", "reason"]
    assert (sorted(replayed.replay(raw).select(columns).collect())
            == sorted(job.lake.read("clean", "sales_quarantine").select(columns).collect()))
    assert replayed.lake.read("clean", "sales").select("order_id", "amount").collect() == [("P2", Decimal("7.00"))]
    first = replayed.clean_after(dt.datetime(2025, 1, 1, 6, tzinfo=UTC))
    assert first.select("order_id", "amount").collect() == [("P1", Decimal("10.00"))]
    assert replayed.mark() == job.mark()


def test_load_that_stopped_before_the_quarantine_is_repeated(spark, monkeypatch):
    raw = spark.createDataFrame(
        [("P1", "2025-01-01", "5", "1", "Mouse", "1", "-1.00", "Sul", None, dt.datetime(2025, 1, 1, 6, tzinfo=UTC), "a"),
         ("P2", "2025-01-01", "5", "1", "Mouse", "1", "2.00", "Sul", None, dt.datetime(2025, 1, 1, 6, tzinfo=UTC), "a")],
        "order_id string, sale_date string, customer_id string, product_id string, product string, quantity string, "
        "amount string, region string, channel string, _ingest_ts timestamp, _source_file string")
    job = IncrementalSales(Lake.scratch(spark, "stopped"), as_of="2025-05-15")

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(incremental, "append_new", stop)
        job.load(raw)
    job.load(raw)
    assert [r["order_id"] for r in job.lake.read("clean", "sales_quarantine").collect()] == ["P1"]
    assert [r["order_id"] for r in job.lake.read("clean", "sales").collect()] == ["P2"]


def test_decode_topic_records(spark):
    # Made-up topic records: a good payload, one cut off mid-object, one with an unknown field.
    values = [b'{"event_id":"EVT-1","timestamp":"2025-01-01T00:00:01.5","store_id":"LOJA-001","product_id":3,'
              b'"quantity":4,"event_kind":"venda"}',
              b'{"event_id":"EVT-2","timestamp":"2025-01-01T00:0',
              b'{"event_id":"EVT-3","store_id":"LOJA-002",\n"quantity":1,"extra":true}\n']
    records = spark.createDataFrame([(None, v, "t", 0, i, dt.datetime(2025, 1, 1, tzinfo=UTC), 0)
                                     for i, v in enumerate(values)],
                                    "key binary, value binary, topic string, partition int, offset bigint, "
                                    "timestamp timestamp, timestamp_type int")
    rows = {r["offset"]: r for r in decode_events(records).collect()}
    assert rows[0]["product_id"] == 3 and rows[0]["event_ts"] is not None
    assert all(rows[1][f] is None for f in ("event_id", "timestamp", "quantity"))
    assert rows[2]["event_id"] == "EVT-3" and rows[2]["product_id"] is None and rows[2]["event_ts"] is None


def test_gapless_ids_with_a_hot_key(spark):
    df = spark.range(3000).select(F.when(F.col("id") < 1000, F.lit(dt.date(2025, 1, 1)))
                                  .otherwise(F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 30).cast("int")))
                                  .alias("sale_date"), F.col("id").alias("vendor_id"))
    out = vendor.gapless_ids(df, ["sale_date", "vendor_id"], "sale_id")
    got = sorted((r["sale_date"], r["vendor_id"], r["sale_id"]) for r in out.collect())
    ordered = sorted((d, v) for d, v, _ in got)
    assert [(d, v, i + 1) for i, (d, v) in enumerate(ordered)] == sorted(got, key=lambda x: x[2])


def test_expectation_metrics_counts_nulls_as_failures(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (None,), (Decimal("-1.00"),)], "amount decimal(12,2)")
    out = quality.expectation_metrics(df, [("positive", "drop", F.col("amount") > 0)]).collect()[0]
    assert (out["passed"], out["failed"]) == (1, 2)


DAYS = "k string, date date, v int"


def test_days_are_replaced_whole_and_only_after_success(spark, lake):
    day = lambda n: dt.date(2025, 1, n)
    table = lake.overwrite(spark.createDataFrame([("a", day(1), 1), ("b", day(2), 1), ("c", None, 1)], DAYS), "business", "days",
                           partition_by="date")
    second = F.col("date") == F.lit(day(2))
    # Worked out from the table itself: the second day loses its only row.
    lake.replace_partitions(table.filter("k <> 'b'"), "business", "days", "date", second)
    assert sorted(r["k"] for r in lake.read("business", "days").collect()) == ["a", "c"]
    failing = lake.read("business", "days").withColumn("v", F.when(F.col("k") == "a", F.raise_error(F.lit("stopped"))).otherwise(F.col("v")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        lake.replace_partitions(failing, "business", "days", "date", F.lit(True))
    lake.append(spark.createDataFrame([("d", day(2), 2)], DAYS), "business", "days")
    # Another catalog, as after a restart, finds the same rows.
    again = Lake(spark, lake.root, namespace=f"{lake.namespace}_again")
    assert sorted(r["k"] for r in again.read("business", "days").collect()) == ["a", "c", "d"]
    assert again.read("business", "days").schema == table.schema
    empty = again.overwrite(table.limit(0), "business", "none", partition_by="date")
    assert empty.count() == 0 and empty.schema == table.schema
