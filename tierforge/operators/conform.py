"""Conform a batch to the schema of its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierforge.functions.casting import has_text, parse_text
from tierforge.functions.names import (
    index_by_normalized_name,
    column,
    concat_matching_names,
    normalize,
)

FAILED_COLUMNS = "failed_columns"


def align_to_schema(
    df: DataFrame, schema: StructType, fill_missing: bool = True
) -> DataFrame:
    """Rename, reorder and cast columns to match the schema.

    Missing columns are filled with nulls, or omitted if ``fill_missing`` is False. Columns that are not in the
    schema raise a ``ValueError``, since the load would otherwise drop them.
    """
    source_names = index_by_normalized_name(df.columns)
    target_names = index_by_normalized_name(schema.names)
    extra_columns = [
        name for key, name in source_names.items() if key not in target_names
    ]
    if extra_columns:
        raise ValueError(f"the target has no column {', '.join(extra_columns)}")
    column_map = {
        field.name: column(source_names[normalize(field.name)])
        for field in schema
        if normalize(field.name) in source_names
    }
    fields = [
        field
        for field in schema.toNullable()
        if fill_missing or field.name in column_map
    ]
    return df.select(
        [
            column_map.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        ]
    )


def cast_text_to_schema(
    df: DataFrame, schema: StructType, original_as: str | None = None
) -> DataFrame:
    """Cast string columns to the schema's types without dropping any rows.

    A value that fails to parse becomes null and its column is listed in ``failed_columns``. Blank strings become
    null and do not count as failures. If ``original_as`` is set, the raw row is kept in a struct of that name.
    """
    source_types = {normalize(field.name): field.dataType for field in df.schema}
    cast_columns, cast_failures = [], {}
    for field in schema:
        raw_value = column(field.name)
        if isinstance(
            source_types.get(normalize(field.name)), StringType
        ) and not isinstance(field.dataType, StringType):
            cast_value = parse_text(raw_value, field.dataType)
            cast_failures[field.name] = has_text(raw_value) & cast_value.isNull()
        else:
            cast_value = raw_value.cast(field.dataType)
        cast_columns.append(cast_value.alias(field.name))
    original_row = [F.struct("*").alias(original_as)] if original_as else []
    return df.select(
        *cast_columns,
        concat_matching_names(cast_failures).alias(FAILED_COLUMNS),
        *original_row,
    )
