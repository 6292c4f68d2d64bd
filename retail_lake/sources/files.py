"""Incremental ingestion of landing files into raw tables.

Each feed is a Structured Streaming query over its landing folder with its
own checkpoint: the file source's log remembers which files were read, so a
rerun or a restart after a failure reads no file twice, and ``availableNow``
processes whatever is new and stops (a daily job, not a server).

A small table beside the raw one records the files read. So a batch that is repeated
after a stop, or read anew after a lost checkpoint, adds no file twice. A file is
recorded before and after its rows are written; only of files that lack the second
entry the raw table itself is asked, from the time of the first entry on.

Lineage comes from the file source's hidden ``_metadata`` column: the file
path and size of every row, plus the run's ``current_timestamp()``.

The stream only tracks *which* files are new (a ``binaryFile`` listing that never
reads file contents); every micro-batch then reads its files by name of column.
CSV files are grouped by header line, as Spark's CSV reader binds by position.
The schema of JSON files is inferred from those of the batch. Fields that first
appear in later files become new (NULL-backfilled) columns, and a column whose
later values don't fit its type gets a wider one.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructField, StructType

from retail_lake.session import session_settings
from retail_lake.sinks.tables import Lake, align_to


# Fixed schema of Spark's binaryFile source; only ``path`` is selected, so no content is read.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


# Spark lists many paths in a job with one task for each, and a batch is listed several times. A task can list many.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def lineage(size: bool = True, path_col: str = "_source_file") -> dict[str, Column]:
    """Ingest time of the run, source file path, its size (optional) and modification time.

    ``_file_modified`` orders files that one run reads together (a run that
    catches up on several days of files stamps them all with one ingest time),
    so later arrivals still win over earlier versions of the same key.
    """
    cols = {"_ingest_ts": F.current_timestamp(), path_col: F.col("_metadata.file_path")}
    if size:
        cols["_file_size"] = F.col("_metadata.file_size")
    cols["_file_modified"] = F.col("_metadata.file_modification_time")
    return cols


def merge_schemas(known: StructType, new: StructType) -> StructType:
    """Known fields keep their place, with a type that also holds the new values; new fields follow."""
    later = {f.name: f.dataType for f in new.fields}
    fields = [StructField(f.name, wider_type(f.dataType, later.get(f.name, f.dataType))) for f in known.fields]
    return StructType(fields + [f for f in new.fields if f.name not in known.fieldNames()])


def wider_type(known: DataType, new: DataType) -> DataType:
    """A double for two kinds of number, text for other types that differ."""
    if known == new:
        return known
    return DoubleType() if isinstance(known, NumericType) and isinstance(new, NumericType) else StringType()


def drain(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (resumes from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def _unread(lake: Lake, batch: DataFrame, layer: str, table: str, record: str) -> DataFrame:
    """Files of ``batch`` whose rows are not in the table yet."""
    if not lake.exists(layer, record):
        if not lake.exists(layer, table):
            return batch
        in_doubt = lake.read(layer, table)  # written before there was a record
    else:
        known = lake.read(layer, record)
        done = known.filter("loaded").select("_source_file").distinct()
        batch = batch.join(done, "_source_file", "left_anti")
        started = known.join(done, "_source_file", "left_anti").agg(F.min("noted_at")).first()[0]
        if started is None or not lake.exists(layer, table):
            return batch
        in_doubt = lake.read(layer, table).filter(F.col("_ingest_ts") >= F.lit(started))
    return batch.join(in_doubt.select("_source_file").distinct(), "_source_file", "left_anti")


def _ingest(lake: Lake, landing: str, layer: str, table: str, checkpoint: str,
            load: Callable[[list[str]], None], max_files_per_trigger: int | None, record: str | None = None) -> DataFrame | None:
    """Hand every micro-batch's files that aren't in the table yet to ``load``; returns the table, if there is one."""
    record = record or f"{table}_files"
    listing = lake.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        listing = listing.option("maxFilesPerTrigger", max_files_per_trigger)
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        new = sorted(map(tuple, _unread(lake, batch, layer, table, record).select("path", "_source_file").collect()))
        if new:
            names = lake.spark.createDataFrame([(name,) for _, name in new], "_source_file string")
            note = lambda loaded: lake.append(names.select("_source_file", F.current_timestamp().alias("noted_at"),
                                                           F.lit(loaded).alias("loaded")), layer, record)
            note(False)
            load([path for path, _ in new])
            note(True)

    with session_settings(lake.spark, LISTING_SETTINGS):
        files = listing.load(landing).select("path", F.col("_metadata.file_path").alias("_source_file"))
        drain(files.writeStream.foreachBatch(load_batch), checkpoint)
    return lake.read(layer, table) if lake.exists(layer, table) else None


def ingest_json(spark: SparkSession, landing: str, lake: Lake, layer: str, table: str, checkpoint: str,
                as_text: bool, transform: Callable[[DataFrame], DataFrame] | None = None,
                file_size: bool = False, max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Append new JSON Lines files of ``landing`` to a raw table; returns the table.

    ``as_text`` keeps every field as its JSON text (no type inference).
    ``transform`` derives columns (e.g. a parsed event time) from a batch. A column
    that needs a wider type has the table written anew, once.
    """
    def load(paths: list[str]) -> None:
        current = lake.read(layer, table).schema if lake.exists(layer, table) else StructType()
        known = StructType([f for f in current.fields if not f.name.startswith("_") and f.name != "event_ts"])
        # A field without any value says nothing about the type of a known column.
        inferred = (spark.read.option("primitivesAsString", as_text).option("dropFieldIfAllNull", bool(known.fields))
                         .json(paths).schema)
        schema = merge_schemas(known, StructType([f for f in inferred.fields if f.name != "_corrupt_record"]))
        if not schema.fields:
            return
        if any(schema[f.name].dataType != f.dataType for f in known.fields):
            wide = StructType([schema[f.name] if f.name in known.fieldNames() else f for f in current.fields])
            lake.overwrite(align_to(lake.read(layer, table), wide), layer, table)
        # Lineage columns come first, while the rows still know their files.
        rows = spark.read.schema(schema).json(paths).withColumns(lineage(size=file_size))
        lake.append(transform(rows) if transform else rows, layer, table)

    return _ingest(lake, landing, layer, table, checkpoint, load, max_files_per_trigger)


def csv_headers(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of each header line, as its column names, in one job over the first lines. Empty files have none."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
                                          F.col("_metadata.file_block_start").alias("block")).filter("block = 0")
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in lines.groupBy("file").agg(F.min_by("value", "line")).collect():
        groups.setdefault(tuple(next(csv.reader([header.removeprefix("\ufeff")]), ())), []).append(unquote(file))
    return {header: sorted(files) for header, files in sorted(groups.items())}


def read_csv_by_header(spark: SparkSession, paths: list[str], options: dict[str, str] | None = None) -> DataFrame | None:
    """Read CSV files binding every value to its column by the file's own header.

    Files are grouped by header; each group is one read with an all-text
    schema in that header's order, and the groups are unioned by name (a
    column a group lacks is NULL there).
    """
    out = None
    for header, files in csv_headers(spark, paths).items():
        schema = StructType([StructField(c, StringType()) for c in header])
        part = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
                     .options(**(options or {})).csv(files)
                     .withColumns(lineage(size=True)))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def ingest_csv(spark: SparkSession, landing: str, lake: Lake, layer: str, table: str, checkpoint: str,
               columns: list[str] | None = None, max_files_per_trigger: int | None = None,
               record: str | None = None) -> DataFrame | None:
    """Append new CSV files of ``landing`` to a raw text table, binding columns by header name.

    ``columns`` fixes the leading column order of a new table; columns that
    appear later are appended (the table is widened by name). ``record`` names the
    table of files read, if not ``<table>_files``.
    """
    def load(paths: list[str]) -> None:
        rows = read_csv_by_header(spark, paths)
        if rows is None:
            return
        lead = [c for c in (columns or []) if c in rows.columns]
        lake.append(rows.select(*lead, *[c for c in rows.columns if c not in lead]), layer, table)

    return _ingest(lake, landing, layer, table, checkpoint, load, max_files_per_trigger, record)
