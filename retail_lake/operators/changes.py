"""Differences between two states of a table, so that copies elsewhere can follow it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def changes_between(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key that was inserted, updated or deleted: ``change`` and the row's last known values.

    Both states have the same columns and each key once. A row counts as updated if any column
    differs, NULL being equal to NULL. One join finds all three kinds.
    """
    # Both states may come from the same table, so their columns are packed under names of their own.
    before = old.select(F.struct(*new.columns).alias("_old"), *[F.col(k).alias(f"_old_{k}") for k in keys])
    after = new.select(F.struct(*new.columns).alias("_new"), *[F.col(k).alias(f"_new_{k}") for k in keys])
    same_key = [F.col(f"_old_{k}") == F.col(f"_new_{k}") for k in keys]
    change = F.when(F.col("_old").isNull(), INSERT).when(F.col("_new").isNull(), DELETE).otherwise(UPDATE)
    return before.join(after, same_key, "full_outer").filter(~F.col("_old").eqNullSafe(F.col("_new"))) \
                 .select(change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select("change", "_row.*")


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The state after ``changes_between(old, new, keys)``, that is ``new``."""
    kept = old.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.filter(F.col("change") != DELETE).drop("change"))
