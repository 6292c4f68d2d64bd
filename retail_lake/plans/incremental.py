"""Incremental sales load: only rows that arrived after the last processed ingest time.

The high-water mark is the latest ``_ingest_ts`` that a finished run has
processed, accepted or not. It is written after both tables, so a run that
stopped half-way is repeated; a missing target means a full load. The increment
is read with a literal filter that reaches the Parquet scan.

The clean table is partitioned by sale date. An increment rewrites only the
dates it touches: the dates of its accepted rows and of the older accepted
versions it replaces. A newly chosen version removes the older accepted row
whether or not it passes itself. Rejected rows are appended to the quarantine
once per (order, arrival), so a rerun with nothing new changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.operators import sales
from retail_lake.plans.daily import AS_OF, append_new
from retail_lake.sales_columns import SALES_COLUMNS
from retail_lake.sinks.tables import Lake

# Mark used when the target cannot be read.
EPOCH_MARK = _dt.datetime(2000, 1, 1, tzinfo=_dt.timezone.utc)


def high_water_mark(*tables: DataFrame, ts_col: str = "_ingest_ts") -> _dt.datetime | None:
    """Greatest ``ts_col`` over the given tables (None when all are empty)."""
    marks = [t.agg(F.max(ts_col)).first()[0] for t in tables]
    marks = [m for m in marks if m is not None]
    return max(marks) if marks else None


def rows_since(source: DataFrame, mark: _dt.datetime | None, ts_col: str = "_ingest_ts") -> DataFrame:
    """Rows ingested strictly after ``mark`` (every row when there is no mark)."""
    return source if mark is None else source.filter(F.col(ts_col) > F.lit(mark))


def increment_since_target(source: DataFrame, lake: Lake, layer: str, table: str) -> DataFrame:
    """Rows of ``source`` newer than the target table's latest ingest time (2000-01-01 if none)."""
    mark = None
    if lake.exists(layer, table):
        mark = high_water_mark(lake.read(layer, table))
    return rows_since(source, mark or EPOCH_MARK)


def merge_versions(lake: Lake, layer: str, table: str, part: str, fresh: DataFrame, chosen: DataFrame,
                   before_write: Callable[[list], None] = lambda parts: None) -> None:
    """Put ``fresh`` into a table in parts, in place of all rows of the orders in ``chosen``.

    Only the parts that lose or gain rows are written; ``before_write`` gets their values.
    """
    keys = chosen.select("order_id")
    gained = fresh.select(part)
    if not lake.exists(layer, table):
        before_write([r[0] for r in gained.distinct().collect()])
        lake.overwrite(fresh, layer, table, partition_by=part)
        return
    old = lake.read(layer, table)
    lost = old.join(keys, "order_id", "left_semi").select(part)
    touched = [r[0] for r in gained.union(lost).distinct().collect()]
    if touched:
        before_write(touched)
        in_slice = F.col(part).isin(touched)
        kept = old.filter(in_slice).join(keys, "order_id", "left_anti")
        lake.replace_partitions(kept.unionByName(fresh), layer, table, part, in_slice)


class IncrementalSales:
    """Clean sales and quarantine maintained by increments in one lake."""

    def __init__(self, lake: Lake, as_of: _dt.date | str = AS_OF, at: Column | None = None):
        self.lake = lake
        self.as_of = as_of
        self.at = at

    def mark(self) -> _dt.datetime | None:
        """Latest arrival that a finished run has processed."""
        if not (self.lake.exists("clean", "sales") and self.lake.exists("clean", "sales_mark")):
            return None
        return self.lake.read("clean", "sales_mark").first()[0]

    def _set_mark(self, processed: DataFrame) -> None:
        self.lake.overwrite(processed.agg(F.max("_ingest_ts").alias("_ingest_ts")), "clean", "sales_mark")

    def load(self, raw: DataFrame, mark: _dt.datetime | None | str = "auto") -> DataFrame:
        """Process the rows after the mark (or after ``mark`` when given); return the clean table."""
        if mark == "auto":
            mark = self.mark()
        new = rows_since(raw, mark)
        # Materialised once (reliable checkpoint): the choice feeds four steps.
        return self.apply(sales.chosen_sales(new, self.as_of).checkpoint())

    def apply(self, flagged: DataFrame) -> DataFrame:
        """Merge one increment's chosen versions (with verdicts) into the clean table and quarantine."""
        lake = self.lake
        first_arrival = flagged.agg(F.min("_ingest_ts")).first()[0]
        if first_arrival is None:
            return lake.read("clean", "sales").select(*SALES_COLUMNS) if lake.exists("clean", "sales") else None
        merge_versions(lake, "clean", "sales", "sale_date", sales.accepted(flagged), flagged)
        append_new(lake, sales.rejected(flagged, self.at), "clean", "sales_quarantine", ["order_id", "_ingest_ts"],
                   probe=F.col("_ingest_ts") >= F.lit(first_arrival))
        self._set_mark(flagged)
        return lake.read("clean", "sales").select(*SALES_COLUMNS)

    def replay(self, raw: DataFrame) -> DataFrame:
        """Rebuild both tables as one load per distinct arrival, in order, would; returns the quarantine.

        A load chooses among its own arrival's rows, and its choice takes the
        place of the order's earlier one. So an accepted version is in the clean
        table from its arrival until the order's next one, and all loads can be
        worked out in one pass. ``clean.sales_versions`` keeps them, and
        ``clean_after`` reads the clean table as any of the loads left it.
        """
        versions = self.lake.overwrite(sales.version_history(raw, self.as_of), "clean", "sales_versions")
        self.lake.overwrite(sales.accepted(sales.in_force(versions)), "clean", "sales", partition_by="sale_date")
        self.lake.overwrite(sales.rejected(versions, self.at), "clean", "sales_quarantine")
        self._set_mark(versions)
        return self.lake.read("clean", "sales_quarantine")

    def clean_after(self, arrival: _dt.datetime) -> DataFrame:
        """The clean table as the load of ``arrival`` left it, after a replay."""
        return sales.accepted(sales.in_force(self.lake.read("clean", "sales_versions"), arrival))

    def after_rejections(self) -> DataFrame:
        """The versions that took the place of a rejected one (``order_id`` and ``_ingest_ts``), after a replay."""
        replaced = self.lake.read("clean", "sales_versions").filter(~F.col("_accepted") & F.col("_replaced_at").isNotNull())
        return replaced.select("order_id", F.col("_replaced_at").alias("_ingest_ts"))


def sales_increment_since(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """Raw rows strictly newer than the target's latest ingest time (2000-01-01 without a target)."""
    mark = high_water_mark(target) if target is not None else None
    return rows_since(source, mark or EPOCH_MARK)
