"""Layered tables on Parquet with snapshot swaps through the Spark catalog.

A ``Lake`` is a root folder plus one catalog database per layer (``landing``,
``raw``, ``clean``, ``business``). Every table is an external Parquet table.

Parquet has no transaction log, so a full replace never rewrites files in
place: the new rows go to a fresh snapshot folder and the catalog entry is then
pointed at it (``ALTER TABLE ... SET LOCATION``). Readers resolve the location
when they plan a query, so they see the old snapshot or the new one, never a
mix, and a failed write leaves the table as it was. Earlier snapshots are left
in place; removing them is a retention decision for whoever runs the lake.

Appends add files to the current snapshot and widen the table by name first
(``ALTER TABLE ADD COLUMNS``); older files simply read NULL for new columns.

Tables of which parts are replaced, such as single days, have one folder per value of a
column instead. Spark's dynamic partition overwrite replaces the parts when a write
has succeeded; until then, and after a failed one, readers find the old rows. Their
catalog entry is a view over the folder, so nothing has to be kept in step with the files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_lake.session import session_settings, shared_folder

LAYERS = ("landing", "raw", "clean", "business")
# A part that has lost all its rows is replaced by one row with this column set, which readers don't see.
EMPTIED = "_emptied"
# Tables are written far more often than their size would suggest, each step of a flow into its own. Zstandard
# packs the many order numbers and names in them better than Parquet's default.
COMPRESSION = "zstd"


def _ddl(schema: StructType, skip: tuple[str, ...] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in schema.fields if f.name not in skip)


def _snapshot_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, casting, NULL where ``df`` lacks one."""
    have = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        col = F.col(f"`{f.name}`") if f.name in have else F.lit(None)
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# A table in parts has many small files, for which Spark's defaults are too coarse: one task would
# write them all, and a job would list a few dozen folders.
PARTS_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
                  "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
# With a writer for each part, a task doesn't sort its rows first. One that reads whole files gets about 32 at most.
WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def _gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of one table partition in few tasks, so few files; large ones are still split."""
    return df.hint("rebalance", *columns)


class Lake:
    """Tables of one lake: ``root/<layer>/<table>`` and ``<namespace>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "lake"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._databases: set[str] = set()
        # Location and column of the parts (if any) per table, as last set by this object.
        self._layout: dict[tuple[str, str], tuple[str, str | None]] = {}
        # Columns of the files of tables in parts, by location.
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "run") -> "Lake":
        """A new, empty lake under the shared working folder."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, f"{shared_folder(spark)}/retail_lake/{name}-{tag}", f"{name}_{tag}")

    # names and places -------------------------------------------------------
    def database(self, layer: str) -> str:
        db = f"{self.namespace}_{layer}"
        if db not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
            self._databases.add(db)
        return db

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def folder(self, layer: str, table: str) -> str:
        """Where a table's files are; those of ``<table>__next`` become snapshots of ``table``."""
        return f"{self.root}/{layer}/{table.removesuffix('__next')}"

    def parts_folder(self, layer: str, table: str) -> str:
        return f"{self.folder(layer, table)}/parts"

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table is in the catalog or can be found again on storage."""
        return (self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")
                or self._find_again(layer, table))

    def _find_again(self, layer: str, table: str) -> bool:
        """Register the newest complete snapshot of a table that this session's catalog doesn't know.

        A catalog kept in memory ends with its session, while the files stay.
        Snapshots are named by time, and Spark marks a finished write. A table in parts
        has a folder of its own. An unfinished ``__next`` table starts anew.
        """
        if table.endswith("__next"):
            return False
        try:
            with session_settings(self.spark, PARTS_SETTINGS):
                schema = self.spark.read.parquet(self.parts_folder(layer, table)).schema
        except AnalysisException:
            pass
        else:
            self._show_parts(layer, table, schema)
            return True
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.folder(layer, table))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = files.globStatus(hadoop.Path(folder, "snapshot-*/_SUCCESS")) or []
        if not found:
            return False
        path = max(str(status.getPath().getParent()) for status in found)
        # Appends may have widened the table, so the schema is that of all its files.
        schema = self.spark.read.option("mergeSchema", True).parquet(path).schema
        self._create(layer, table, schema, path)
        return True

    def location(self, layer: str, table: str) -> str:
        if (layer, table) in self._layout:
            return self._layout[(layer, table)][0]
        rows = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}")
                .filter(F.col("col_name") == "Location").collect())
        return rows[0]["data_type"]

    def read(self, layer: str, table: str) -> DataFrame:
        self.exists(layer, table)
        with session_settings(self.spark, PARTS_SETTINGS):
            if self._layout.get((layer, table), (None, None))[1]:
                return self._parts(layer, table)
            return self.spark.table(self.name(layer, table))

    def _parts(self, layer: str, table: str) -> DataFrame:
        """A table in parts as its view shows it, without looking for its schema in the files again."""
        path, part = self._layout[(layer, table)]
        rows = self.spark.read.schema(self._schemas[path]).parquet(path)
        return rows.filter(F.col(EMPTIED).isNull()).drop(EMPTIED)

    def part_column(self, layer: str, table: str) -> str | None:
        """The column whose values have a folder each, for a table in parts."""
        if not self.exists(layer, table):
            return None
        if (layer, table) not in self._layout:
            if self.spark.catalog.getTable(f"{self.database(layer)}.{table}").tableType != "VIEW":
                return None
            self._show_parts(layer, table, self.spark.read.parquet(self.parts_folder(layer, table)).schema)
        return self._layout[(layer, table)][1]

    # writes -------------------------------------------------------------------
    def _create(self, layer: str, table: str, schema: StructType, path: str) -> None:
        name = self.name(layer, table)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
        self._layout[(layer, table)] = (path, None)

    def _show_parts(self, layer: str, table: str, schema: StructType) -> None:
        """Enter a table in parts into the catalog. In ``schema`` its column follows ``EMPTIED``."""
        path, part = self.parts_folder(layer, table), schema.fieldNames()[-1]
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name != EMPTIED)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, table)} AS "
                       f"SELECT {columns} FROM parquet.`{path}` WHERE {EMPTIED} IS NULL")
        self._layout[(layer, table)], self._schemas[path] = (path, part), schema

    def overwrite(self, df: DataFrame, layer: str, table: str, *,
                  partition_by: str | None = None,
                  cluster_by: list[str] | None = None,
                  files: int | None = None) -> DataFrame:
        """Replace the table with ``df`` through a snapshot swap; return the new table.

        ``partition_by`` makes it a table in parts, one for each value of the column,
        which it then stays.
        ``cluster_by`` range-partitions the rows and sorts each file on those
        columns, so every file covers a narrow key range (min/max statistics
        then let readers skip files). ``files`` bounds the number of output
        files for a clustered write.
        """
        part = partition_by or self.part_column(layer, table)
        if part:
            return self.replace_partitions(df, layer, table, part, F.lit(True))
        path = f"{self.folder(layer, table)}/{_snapshot_id()}"
        out = df
        if cluster_by:
            keys = [F.col(c) for c in cluster_by]
            out = (out.repartitionByRange(files, *keys) if files else out.repartitionByRange(*keys))
            out = out.sortWithinPartitions(*keys)
        out.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        if self.exists(layer, table):
            if self.read(layer, table).schema.simpleString() == df.schema.simpleString():
                self.relocate(layer, table, path)
                return self.read(layer, table)
            self.forget(layer, table)
        self._create(layer, table, df.schema, path)
        return self.read(layer, table)

    def append(self, df: DataFrame, layer: str, table: str, *, widen: bool = True) -> None:
        """Append ``df`` by column name; widen the table with new columns first."""
        if not self.exists(layer, table):
            self.overwrite(df, layer, table)
            return
        name = self.name(layer, table)
        current = self.read(layer, table).schema
        part = self.part_column(layer, table)
        if part:
            rows = align_to(df, current).withColumn(EMPTIED, F.lit(None).cast("boolean"))
            _gathered(rows, [part]).write.mode("append").partitionBy(part).parquet(self.parts_folder(layer, table), compression=COMPRESSION)
            return
        new = [f for f in df.schema.fields if f.name not in current.fieldNames()]
        if new:
            if not widen:
                raise ValueError(f"columns {[f.name for f in new]} are not in {name}")
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(StructType(new))})")
            self.spark.catalog.refreshTable(f"{self.database(layer)}.{table}")
            current = self.read(layer, table).schema
        align_to(df, current).write.mode("append").parquet(self.location(layer, table), compression=COMPRESSION)
        self.spark.catalog.refreshTable(f"{self.database(layer)}.{table}")

    def replace_partitions(self, df: DataFrame, layer: str, table: str,
                           partition_col: str, in_slice: Column, *, from_parts: bool = False) -> DataFrame:
        """Replace exactly the parts of the table selected by ``in_slice`` with ``df``'s rows of these.

        Parts outside the slice keep their files. ``df`` may be worked out from the
        table itself; what was read from it before has to be read anew afterwards. Every part that exists gets one ``EMPTIED`` row, so that one without
        new rows is replaced too.

        ``from_parts`` says that ``df`` was read from another table with the same parts. A task then has few
        of them already, so its rows are written without a shuffle.
        """
        path, known = self.parts_folder(layer, table), self.exists(layer, table)
        in_parts = known and self.part_column(layer, table) is not None
        columns = [c for c in df.columns if c != partition_col]
        rows = df.filter(in_slice).select(*columns, F.lit(None).cast("boolean").alias(EMPTIED), partition_col)
        if in_parts:
            old = self.read(layer, table).select(partition_col).filter(in_slice).distinct()
        else:
            # A new table gets an emptied part too, so that it has a file even without rows.
            old = df.sparkSession.range(1).select(F.lit(None).cast(df.schema[partition_col].dataType).alias(partition_col))
        emptied = old.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns], F.lit(True).alias(EMPTIED), partition_col)
        if from_parts and in_parts:
            # A file of its own for the mark is only worth while where there is no other.
            filled = rows.select(F.col(partition_col).alias("_filled")).distinct()
            emptied = emptied.join(filled, F.col(partition_col).eqNullSafe(F.col("_filled")), "left_anti")
        with session_settings(self.spark, {**PARTS_SETTINGS, **(WRITE_UNSORTED if from_parts else {})}):
            (rows.union(emptied) if from_parts else _gathered(rows.union(emptied), [partition_col])).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path, compression=COMPRESSION)
            if known and not in_parts:
                self.forget(layer, table)
            if not in_parts or self._schemas[path] != rows.schema:
                self._show_parts(layer, table, rows.schema)
        return self.read(layer, table)

    def register(self, layer: str, table: str, schema: StructType, path: str) -> None:
        """Register an existing (or empty) folder as an unpartitioned table."""
        self._create(layer, table, schema, path)

    def relocate(self, layer: str, table: str, path: str) -> None:
        """Point the table at another folder of the same schema (an atomic swap)."""
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{path}'")
        self._layout[(layer, table)] = (path, None)
        self.spark.catalog.refreshTable(f"{self.database(layer)}.{table}")

    def forget(self, layer: str, table: str) -> None:
        """Remove the table from the catalog; its files stay where they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self._layout.pop((layer, table), None)

    def comment(self, layer: str, table: str, text: str, properties: dict[str, str] | None = None) -> None:
        name = self.name(layer, table)
        escaped = text.replace("'", "\\'")
        self.spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")
        if properties:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")

    def checkpoint(self, df: DataFrame, label: str) -> DataFrame:
        """Cut lineage by writing ``df`` to a work table and reading it back."""
        return self.overwrite(df, "work", label)
