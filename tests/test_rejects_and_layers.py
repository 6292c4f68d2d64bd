"""Rows of the shared quarantine, the empty layers and the layout of the compacted fact."""

from pyspark.sql import functions as F

from retail_lake.plans import daily, storage
from retail_lake.sinks.tables import Lake
from tests.conftest import assert_same_rows, data_dir


def test_rejected_weather_and_all_rejects(spark, duck):
    run = daily.DailyRun.from_feeds(spark, data_dir("sf0.01"), "rejects_test")
    assert_same_rows(run.quarantine.drop("quarantined_at"), duck, daily.QUARANTINE_UNION_SQL)
    assert_same_rows(run.weather_quarantine.drop("quarantined_at"), duck, daily.WEATHER_QUARANTINE_SQL)
    assert run.quarantine.filter("quarantined_at is null").count() == 0


def test_layers_start_with_their_tables(spark):
    rows = storage.setup_layers(spark, data_dir("sf0.001")).collect()
    assert {(r["layer"], r["table_name"]): r["rows"] for r in rows} == dict.fromkeys(storage.LAYER_TABLES, 0) | {("landing", "smoke"): 3}


def test_compacted_files_cover_narrow_ranges(spark):
    lake = Lake.scratch(spark, "compact_test")
    rows = spark.range(4000).select(F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 40).cast("int")).alias("date"),
                                    F.concat(F.lit("r"), (F.col("id") * 7 % 5).cast("string")).alias("region"), "id")
    lake.overwrite(rows.repartition(8, "id"), "business", "sales")
    before = len(lake.read("business", "sales").inputFiles())
    out = storage.compact_zorder(lake, "business", "sales", ["date", "region"], rows_per_file=1000)
    files = out.groupBy(F.input_file_name().alias("file")).agg(F.count_distinct("date", "region").alias("cells"), F.count("*").alias("n")).collect()
    assert 1 < len(files) <= 4 < before
    # Scattered rows would put nearly all 40 cells into each file.
    cells = rows.select("date", "region").distinct().count()
    assert sum(f["cells"] for f in files) <= cells + len(files) and sum(f["n"] for f in files) == 4000
    assert out.exceptAll(rows).count() == 0
