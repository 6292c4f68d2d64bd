"""Generic cleaning: latest version per key, exact-duplicate removal, complete rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (e.g. newest ingest first).

    ``row_number() == 1`` lets Spark plan a per-partition top-1 before the
    shuffle (``WindowGroupLimit``), so a key repeated across many partitions
    ships one candidate per partition, not all of its rows. Give ``order_by``
    enough tie-breakers for a total order, or the survivor depends on the
    partitioning.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def distinct_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Exact-duplicate removal over all columns (NULL equals NULL), or one row per key."""
    return df.distinct() if not keys else df.dropDuplicates(list(keys))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column."""
    return df.dropna(how="any")


def desc_nulls_last(*names: str) -> list[Column]:
    """Descending sort keys with NULL lowest, the tie-break order of the feeds."""
    return [F.col(n).desc_nulls_last() for n in names]
