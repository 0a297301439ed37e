"""Load text batches into a typed table, quarantining rows that fail to cast."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierforge.operators.conform import FAILED_COLUMNS, cast_text_to_schema
from tierforge.session import run_concurrently
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer
from tierforge.sources.table import Keys, Table

QUARANTINE_SUFFIX = "_quarantine"


def recreate_table(
    layer: Layer, table_name: str, schema: str | StructType, keys: Keys | None = None
) -> Table:
    """Create or replace an empty table with the given schema, and truncate its quarantine table if it exists."""
    table = layer.create().table(table_name)
    quarantine = layer.table(table_name + QUARANTINE_SUFFIX)
    table.replace(create_local_dataframe(layer.spark, [], schema), keys or Keys())
    if quarantine.exists():
        quarantine.replace(quarantine.read().limit(0))
    return table


def append_text(
    layer: Layer, table_name: str, batch_df: DataFrame, label: str | None = None
) -> None:
    """Cast a text batch to the table's schema and append it by column name.

    Rows that fail to cast are written unchanged to ``<table_name>_quarantine`` with the failed column names.
    """
    table = layer.adopt(table_name)
    typed_df = cast_text_to_schema(batch_df, table.schema, original_as="_line")
    is_valid = F.col(FAILED_COLUMNS) == ""
    dfs_by_table = {
        table: typed_df.filter(is_valid).drop(FAILED_COLUMNS, "_line"),
        layer.table(table_name + QUARANTINE_SUFFIX): typed_df.filter(~is_valid).select(
            "_line.*", FAILED_COLUMNS
        ),
    }
    run_concurrently(
        layer.spark,
        lambda target: target.append(dfs_by_table[target], label),
        dfs_by_table,
    )


def reload_table(
    layer: Layer,
    table_name: str,
    schema: str | StructType,
    batches: Iterable[DataFrame],
) -> DataFrame:
    """Recreate a table, append each text batch to it and read it back."""
    table = recreate_table(layer, table_name, schema)
    for batch_df in batches:
        append_text(layer, table_name, batch_df)
    return table.read()


def split_into_file_batches(
    df: DataFrame, file_column: str, max_batches: int
) -> list[DataFrame]:
    """Split rows into at most ``max_batches`` batches of whole files, with roughly equal file counts."""
    file_hash = F.xxhash64(file_column).cast("double")
    hashes_df = df.select(file_hash.alias("position")).distinct()
    upper_bounds = sorted(
        set(
            hashes_df.approxQuantile(
                "position", [(i + 1) / max_batches for i in range(max_batches)], 0.001
            )
        )
    )
    lower_bounds = [float("-inf"), *upper_bounds]
    return [
        df.filter((file_hash > lower) & (file_hash <= upper))
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
