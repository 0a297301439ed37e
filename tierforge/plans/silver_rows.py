"""Metadata columns stored alongside the mapped columns in silver. Shared by batch and streaming loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.operators.merge import (
    ACTION_COLUMN,
    AUDIT_COLUMNS,
    CHANGED_COLUMN,
    INSERTED,
    Rank,
)
from tierforge.operators.versions import get_latest_records, precedence
from tierforge.plans.merging import MergeTarget
from tierforge.sources.table import Keys, Table

# True if a silver row is unchanged since it was inserted, false once a later load has modified it.
INSERT_FLAG = "insert_flag"

# Struct of the source row's ordering columns that the dimension does not already store. Used to determine
# whether an incoming record is newer than the stored one.
SOURCE_VERSION = "source_version"


def build_silver_target(
    table: Table, keys: Keys, newer_by: Rank | None = None
) -> MergeTarget:
    return MergeTarget(
        table, keys, _with_insert_flag, newer_by, bookkeeping=(SOURCE_VERSION,)
    )


def source_version(order_columns: Sequence[str], columns: Sequence[str]) -> Column:
    # Parquet does not support empty structs, so fall back to a placeholder field.
    fields = [column(name) for name in order_columns if name not in columns] or [
        F.lit(True).alias("complete")
    ]
    return F.struct(fields).alias(SOURCE_VERSION)


def rank_by_source_order(order_columns: Sequence[str], columns: Sequence[str]) -> Rank:
    """Return a function that ranks dimension rows in the same order as their wide source rows."""

    def build_sort_key(row: Column) -> Column:
        return F.struct(
            *(
                (row if name in columns else row[SOURCE_VERSION])[name].alias(name)
                for name in order_columns
            )
        )

    return build_sort_key


def build_dimension_rows(
    wide_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, with the given columns and its ``source_version``."""
    order_columns = precedence(wide_df, keys, columns=columns)
    return get_latest_records(wide_df, keys, columns=[*keys, *order_columns]).select(
        *map(column, columns), source_version(order_columns, columns)
    )


def _with_insert_flag(merged: DataFrame) -> DataFrame:
    was_unchanged = (
        F.coalesce(INSERT_FLAG, F.lit(True))
        if INSERT_FLAG in merged.columns
        else F.lit(True)
    )
    flag = (F.col(ACTION_COLUMN) == INSERTED) | (was_unchanged & ~F.col(CHANGED_COLUMN))
    return merged.withColumn(INSERT_FLAG, flag).drop(*AUDIT_COLUMNS)
