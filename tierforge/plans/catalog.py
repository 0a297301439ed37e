"""Audits of the control and mapping tables against a multi-database column catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import normalized
from tierforge.operators.skew import join_lookup
from tierforge.plans.control import BRONZE_WORD, RAW_WORD, get_enabled_tables
from tierforge.plans.mapping import mapped_columns
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer
from tierforge.sources.schemas import VERSION_COLUMN

RAW_SCHEMA, BRONZE_SCHEMA = "RAW", "BRONZE"

# The catalog has one row per column.
CATALOG_SCHEMA = """
    table_catalog string, table_schema string, table_name string, column_name string, data_type string,
    ordinal_position int, numeric_precision int, numeric_scale int"""

_TABLE_KEYS = ["table_catalog", "table_name"]


def declared_type() -> Column:
    """Return a column's DDL type, mapping the catalog's TEXT to VARCHAR."""
    return F.when(F.col("data_type") == "TEXT", "VARCHAR").otherwise(F.col("data_type"))


def format_type_with_precision(type_name: Column) -> Column:
    """Append ``(precision,scale)`` to a type name when the catalog provides both."""
    suffix = F.concat(
        F.lit("("), "numeric_precision", F.lit(","), "numeric_scale", F.lit(")")
    )
    return F.concat_ws("", type_name, suffix)


def bronze_table_name() -> Column:
    return F.replace("table_name", F.lit(RAW_WORD), F.lit(BRONZE_WORD))


def filter_by_schema(catalog: DataFrame, schema: str) -> DataFrame:
    return catalog.filter(F.col("table_schema") == schema)


def build_catalog(database: str, layers: Mapping[str, Layer]) -> DataFrame:
    """Build a database's column catalog from its layers, keyed by schema name, so that it can be audited too."""
    rows = []
    for schema, layer in layers.items():
        for name in layer.names():
            for position, field in enumerate(layer.read(name).schema, start=1):
                names = (
                    text.upper()
                    for text in (
                        database,
                        schema,
                        name,
                        field.name,
                        field.dataType.typeName(),
                    )
                )
                precision_and_scale = (
                    getattr(field.dataType, attr, None)
                    for attr in ("precision", "scale")
                )
                rows.append((*names, position, *precision_and_scale))
    return create_local_dataframe(
        next(iter(layers.values())).spark, rows, CATALOG_SCHEMA
    )


def build_column_lists(catalog: DataFrame, schema: str = RAW_SCHEMA) -> DataFrame:
    """Return each table's columns and types as a DDL string, both without and with precision."""
    definition = F.struct(
        "ordinal_position",
        "column_name",
        F.concat_ws(" ", "column_name", declared_type()).alias("short"),
        F.concat_ws(
            " ", "column_name", format_type_with_precision(declared_type())
        ).alias("full"),
    )
    sorted_definitions = F.sort_array(F.collect_list(definition))
    return (
        filter_by_schema(catalog, schema)
        .groupBy(*_TABLE_KEYS)
        .agg(
            F.count("*").alias("column_count"),
            F.array_join(sorted_definitions["short"], ", ").alias("columns_with_types"),
            F.array_join(sorted_definitions["full"], ", ").alias(
                "columns_with_full_types"
            ),
        )
    )


def check_merge_eligibility(catalog: DataFrame, control: DataFrame) -> DataFrame:
    """Report whether each enabled raw table in each database has the key and version columns required to merge."""
    columns_df = filter_by_schema(catalog, RAW_SCHEMA).withColumn(
        "name", normalized("table_name")
    )
    enabled_df = join_lookup(columns_df, get_enabled_tables(control), ["name"], "inner")
    column_name = normalized("column_name")
    matched_keys = F.collect_set(
        F.when(F.array_contains("key_columns", column_name), column_name)
    )
    tables_df = enabled_df.groupBy(
        *_TABLE_KEYS,
        bronze_table_name().alias("bronze_table"),
        "primary_key",
        "key_columns",
    ).agg(
        (
            F.col("primary_key").isNotNull()
            & (F.size(matched_keys) == F.size("key_columns"))
        ).alias("key_found"),
        F.bool_or(column_name == VERSION_COLUMN).alias("has_version"),
    )
    return tables_df.drop("key_columns")


def get_mapped_key_roles(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each mapped column's key role and data type (null if absent) in every database with its source table."""
    unqualified_source = F.regexp_replace(
        normalized("source_table"), "^" + re.escape(f"{BRONZE_SCHEMA.lower()}."), ""
    )
    mapped_df = mapped_columns(mapping.withColumn("source_table", unqualified_source))
    columns_df = filter_by_schema(catalog, BRONZE_SCHEMA).select(
        "table_catalog",
        normalized("table_name").alias("source_table"),
        normalized("column_name").alias("column_name"),
        "data_type",
    )
    types_df = columns_df.groupBy("table_catalog", "source_table", "column_name").agg(
        F.min("data_type").alias("data_type")
    )
    expected_df = join_lookup(
        columns_df.select("table_catalog", "source_table").distinct(),
        mapped_df,
        ["source_table"],
        "inner",
    )
    is_primary = F.col("is_primary_key")
    is_foreign = F.col("is_foreign_key")
    role = (
        F.when(is_primary & is_foreign, "both")
        .when(is_primary, "primary")
        .when(is_foreign, "foreign")
        .otherwise("plain")
    )
    return expected_df.join(
        types_df, ["table_catalog", "source_table", "column_name"], "left"
    ).select(
        "table_catalog",
        "source_table",
        "target_table",
        "column_name",
        role.alias("key_role"),
        "data_type",
    )


def get_mapping_coverage(catalog: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each bronze column with its first silver target by name, or ``unmapped`` if it has none."""
    first_targets_df = (
        mapped_columns(mapping)
        .groupBy(
            F.col("source_table").alias("_table"), F.col("column_name").alias("_column")
        )
        .agg(
            F.min("target_table").alias("target_table"),
            F.min_by("is_primary_key", "target_table").alias("is_primary_key"),
            F.sum("entries").alias("match_count"),
        )
    )
    columns_df = filter_by_schema(catalog, BRONZE_SCHEMA).select(
        *_TABLE_KEYS,
        "column_name",
        normalized("table_name").alias("_table"),
        normalized("column_name").alias("_column"),
    )
    coverage_df = join_lookup(columns_df, first_targets_df, ["_table", "_column"]).drop(
        "_table", "_column"
    )
    return coverage_df.fillna(
        {"target_table": "unmapped", "is_primary_key": False, "match_count": 0}
    )


def detect_schema_drift(catalog: DataFrame) -> DataFrame:
    """Return the schema differences between raw and bronze tables that would fail a merge or lose precision."""
    join_keys = ["table_catalog", "bronze_table"]
    full_type = format_type_with_precision(F.col("data_type"))
    raw_df = filter_by_schema(catalog, RAW_SCHEMA).select(
        *_TABLE_KEYS,
        bronze_table_name().alias("bronze_table"),
        "column_name",
        full_type.alias("raw_type"),
    )
    bronze_df = filter_by_schema(catalog, BRONZE_SCHEMA).select(
        "table_catalog",
        F.col("table_name").alias("bronze_table"),
        "column_name",
        full_type.alias("bronze_type"),
    )
    raw_tables_df = raw_df.select(*_TABLE_KEYS, "bronze_table").distinct()
    bronze_tables_df = bronze_df.select(join_keys).distinct()

    matched_raw_df = join_lookup(raw_df, bronze_tables_df, join_keys, "left_semi")
    matched_bronze_df = join_lookup(bronze_df, raw_tables_df, join_keys, "inner")
    joined_df = matched_raw_df.join(
        matched_bronze_df, [*_TABLE_KEYS, "column_name"], "full_outer"
    )
    drift = (
        F.when(F.col("bronze_type").isNull(), "only_in_raw")
        .when(F.col("raw_type").isNull(), "only_in_bronze")
        .when(F.col("raw_type") != F.col("bronze_type"), "type_changed")
    )
    drift_df = joined_df.select(
        *_TABLE_KEYS, "column_name", drift.alias("drift"), "raw_type", "bronze_type"
    )
    unmatched_df = raw_tables_df.join(bronze_tables_df, join_keys, "left_anti")
    unmatched_df = unmatched_df.select(
        *_TABLE_KEYS, F.lit("no_bronze_table").alias("drift")
    )
    return drift_df.filter(F.col("drift").isNotNull()).unionByName(
        unmatched_df, allowMissingColumns=True
    )
