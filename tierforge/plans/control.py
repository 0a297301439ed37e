"""The control table, which defines the raw tables to load and their primary keys.

It has the columns ``table_name``, ``primary_key`` (comma-separated column names) and ``table_creation``.
It is maintained manually, so names may vary in case and whitespace, and rows may be duplicated or conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import normalize, normalized

CONTROL_SCHEMA = "table_name string, primary_key string, table_creation string"

# The only flag value that enables a table, and the substrings that distinguish raw and bronze table names.
ENABLED = "Y"
RAW_WORD, BRONZE_WORD = "RAW", "BRONZE"


def get_enabled_tables(control: DataFrame) -> DataFrame:
    """Return one row per enabled table, with its normalized ``name``, ``primary_key`` and parsed ``key_columns``.

    If a table's enabled rows have conflicting keys, the minimum is used to keep the result deterministic.
    """
    enabled_df = control.filter(
        (F.col("table_creation") == ENABLED) & F.col("table_name").isNotNull()
    )
    tables_df = enabled_df.groupBy(normalized("table_name").alias("name")).agg(
        F.min("primary_key").alias("primary_key")
    )
    return tables_df.withColumn(
        "key_columns",
        F.array_distinct(F.transform(F.split("primary_key", ","), normalized)),
    )


def get_key_columns(
    control: DataFrame, table_names: list[str]
) -> dict[str, list[str] | None]:
    """Map each enabled table in ``table_names`` to its key columns, or to None if no key is configured."""
    return dict(
        get_enabled_tables(control)
        .filter(F.col("name").isin(table_names))
        .select("name", "key_columns")
        .collect()
    )


def to_bronze_name(raw_name: str) -> str:
    return normalize(raw_name).replace(RAW_WORD.lower(), BRONZE_WORD.lower())
