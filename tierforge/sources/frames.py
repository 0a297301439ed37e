"""Helpers for building small DataFrames from Python values, for settings and reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    schema = as_struct(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark re-analyzes the plan on each union, so a balanced tree avoids quadratic time with hundreds of inputs.
    left = dfs[: len(dfs) // 2]
    right = dfs[len(dfs) // 2 :]
    return union_all(left).unionByName(union_all(right), allowMissingColumns=True)
