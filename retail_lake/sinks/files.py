"""File exports: one folder (and one file) per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY_COLUMN = "day"


def export_by_day(df: DataFrame, folder: str, date_col: str, fmt: str = "csv", compression: str = "none") -> None:
    """Write ``df`` as one file per distinct ``date_col`` value, in a folder per day.

    A copy of the date drives the folder layout (``day=yyyy-MM-dd``), so the
    date itself stays a column inside every file. Hash-partitioning on the
    copy sends each day to exactly one task, which writes exactly one file;
    days are many and similar in size, so the tasks stay balanced.
    ``compression`` (e.g. ``gzip``) packs each file, which is several times smaller then.
    """
    out = df.withColumn(DAY_COLUMN, F.date_format(F.col(date_col), "yyyy-MM-dd"))
    writer = out.repartition(DAY_COLUMN).write.mode("errorifexists").partitionBy(DAY_COLUMN).option("compression", compression)
    if fmt == "csv":
        # Empty text is written bare, like NULL, so both read back as NULL;
        # leading and trailing white space inside values is kept.
        (writer.option("header", True).option("emptyValue", "")
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder))
    elif fmt == "json":
        writer.json(folder)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")


def read_export(spark: SparkSession, folder: str, fmt: str, schema: StructType) -> DataFrame:
    """Read an export back with ``schema`` (empty text fields come back as NULL)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = (reader.option("header", True).option("enforceSchema", False)
                    .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder))
    else:
        df = reader.json(folder)
    return df.select(*schema.fieldNames())
