"""The declarative sales flow: raw stream, typed clean stage with expectations, daily KPIs.

Hard expectations drop failing rows inside the stream; soft expectations
keep them. Failure counters of every expectation ride along the stream as
observed metrics (``DataFrame.observe``), are summed over all of the run's
micro-batches and appended to an expectation log table, so every run leaves
its dropped and warned counts behind.
"""

from __future__ import annotations

from threading import Event
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from retail_lake.functions.rules import holds
from retail_lake.operators import kpis, quality
from retail_lake.plans.raw import hard_expectations, soft_expectations, typed_for_expectations
from retail_lake.sales_columns import SALES_COLUMNS
from retail_lake.sinks.tables import COMPRESSION, Lake

METRICS_NAME = "sales_expectations"


def clean_stage(raw: DataFrame) -> DataFrame:
    """Typed rows minus hard-expectation failures, observed for every expectation's failures."""
    typed = typed_for_expectations(raw).select(*SALES_COLUMNS)
    rules = {**hard_expectations(), **soft_expectations()}
    observed = typed.observe(METRICS_NAME, F.count(F.lit(1)).alias("rows"),
                             *[F.count_if(~holds(c)).alias(n) for n, c in rules.items()])
    return quality.expect_drop(observed, hard_expectations())


class ObservedTotals(StreamingQueryListener):
    """Sums the observed counts of all micro-batches of one query; a query itself only keeps the last hundred."""

    def __init__(self, name: str) -> None:
        self.name, self.totals = name, {}
        self.queries, self.ended = set(), Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(self.name)
        if metrics is not None:
            counts = self.totals.setdefault(str(event.progress.runId), {})
            for key, value in metrics.asDict().items():
                counts[key] = counts.get(key, 0) + int(value or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.queries.add(str(event.runId))
        self.ended.set()

    def of(self, run_id: str, timeout: float = 60.0) -> dict[str, int]:
        """The counts of an ended query. Its end is reported after all of its progress."""
        until = monotonic() + timeout
        while run_id not in self.queries:
            if not self.ended.wait(max(until - monotonic(), 0)):
                raise TimeoutError(f"no report of the end of stream {run_id}")
            self.ended.clear()
        return self.totals.get(run_id, {})


def run_clean_stage(lake: Lake, source: DataFrame, layer: str, table: str, checkpoint: str) -> DataFrame:
    """Drain the raw stream into the clean table; log the expectation counts; return the log rows."""
    spark = lake.spark
    kept = clean_stage(source)
    if not lake.exists(layer, table):
        lake.overwrite(spark.createDataFrame([], kept.schema), layer, table)
    path = f"{lake.folder(layer, table)}/stream"
    observed = ObservedTotals(METRICS_NAME)
    spark.streams.addListener(observed)
    query = (kept.writeStream.format("parquet").option("compression", COMPRESSION).outputMode("append").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
        counts = observed.of(str(query.runId))
    finally:
        spark.streams.removeListener(observed)
    if not lake.location(layer, table).rstrip("/").endswith("/stream"):
        lake.relocate(layer, table, path)
    spark.catalog.refreshTable(f"{lake.database(layer)}.{table}")
    hard, soft = hard_expectations(), soft_expectations()
    totals = {name: counts.get(name, 0) for name in ("rows", *hard, *soft)}
    entries = ([(n, "drop", totals[n]) for n in hard] + [(n, "warn", totals[n]) for n in soft])
    log = spark.createDataFrame(entries, "expectation string, action string, failed bigint") \
               .withColumns({"rows": F.lit(totals["rows"]).cast("bigint"), "run_id": F.lit(str(query.runId)),
                             "logged_at": F.current_timestamp()})
    lake.append(log, "clean", f"{table}_expectations")
    return log


def kpi_stage(lake: Lake, clean_layer: str, clean_table: str, layer: str, table: str) -> DataFrame:
    """Daily KPIs over the whole clean stage (a batch overwrite)."""
    return lake.overwrite(kpis.daily_kpis_basic(lake.read(clean_layer, clean_table)), layer, table)
