"""Data quality checks for key constraints, which Parquet does not enforce, and reconciliation between layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column, concat_matching_names
from tierforge.functions.numbers import weighted_mode
from tierforge.functions.rows import all_not_null
from tierforge.operators.skew import find_hot_keys, join_lookup_salted
from tierforge.sources.schemas import VERSION_COLUMN


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null (``null_key``) or are duplicated (``repeated``).

    ``distinct_rows`` distinguishes exact duplicates from conflicting rows. For a cheaper check, pass a DataFrame
    with only the key columns.
    """
    if set(df.columns) == set(keys):
        key_counts = df.groupBy(*map(column, keys)).agg(F.count("*").alias("row_count"))
        key_counts = key_counts.withColumn("distinct_rows", F.lit(1).cast("bigint"))
    else:
        distinct_rows = df.groupBy(*map(column, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        key_counts = distinct_rows.groupBy(*map(column, keys)).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )
    violation_type = F.when(~all_not_null(keys), "null_key").when(
        F.col("row_count") > 1, "repeated"
    )
    checked_keys = key_counts.select(
        *map(column, keys),
        violation_type.alias("problem"),
        "row_count",
        "distinct_rows",
    )
    return checked_keys.filter(F.col("problem").isNotNull())


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null foreign keys that are missing from the parent, with their child row counts.

    Both sides are reduced to one row per key before they are compared, so skew adds no cost. A union followed by
    one aggregation stores each key once, whereas a join task would need two hash tables and two sorts. A join is
    used only when the key types differ, because unions and comparisons follow different type coercion rules.
    """
    key_columns = [column(key) for key in keys]
    child_keys = child.filter(all_not_null(keys)).select(key_columns)
    parent_keys = parent.select(key_columns)
    if [field.dataType for field in child_keys.schema] != [
        field.dataType for field in parent_keys.schema
    ]:
        key_counts = child_keys.groupBy(key_columns).agg(
            F.count("*").alias("row_count")
        )
        return key_counts.join(parent_keys.distinct(), list(keys), "left_anti")
    all_keys = child_keys.withColumn("_held", F.lit(False)).union(
        parent_keys.withColumn("_held", F.lit(True))
    )
    key_counts = all_keys.groupBy(key_columns).agg(
        F.count("*").alias("row_count"), F.bool_or("_held").alias("_held")
    )
    return key_counts.filter(~F.col("_held")).drop("_held")


def find_attribute_conflicts(
    df: DataFrame, dimensions: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Find dimension keys with multiple values for an attribute, where extracting the dimension would lose data.

    ``dimensions`` maps each dimension name to its key and attributes. All dimensions are checked in a single scan.
    """
    attribute_structs = [
        F.struct(
            F.lit(name).alias("dimension_name"),
            column(key).cast("string").alias("key_value"),
            F.lit(attribute).alias("attribute_name"),
            column(attribute).cast("string").alias("value"),
        )
        for name, (key, attributes) in dimensions.items()
        for attribute in attributes
    ]
    group_keys = ["dimension_name", "key_value", "attribute_name"]
    value_counts = (
        df.select(F.inline(F.array(*attribute_structs)))
        .dropna()
        .groupBy(*group_keys, "value")
        .count()
    )
    summary = value_counts.groupBy(*group_keys).agg(
        F.count("*").alias("value_count"),
        F.sum("count").alias("row_count"),
        weighted_mode("value", "count").alias("top_value"),
        F.max("count").alias("top_rows"),
    )
    return summary.filter(F.col("value_count") > 1)


def with_transfer_status(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    version_col: str = VERSION_COLUMN,
) -> DataFrame:
    """Flag whether each source row's version was transferred to the target, is superseded there, or is pending.

    Rows with a null key or version are flagged as ``unusable``.
    """
    version_keys = [*keys, version_col]
    target_versions = (
        target.select(*map(column, version_keys))
        .distinct()
        .withColumn("_arrived", F.lit(True))
    )
    latest_versions = target.groupBy(*map(column, keys)).agg(
        F.max(column(version_col)).alias("_greatest")
    )
    status = (
        F.when(~all_not_null(version_keys), "unusable")
        .when(F.col("_arrived"), "transferred")
        .when(F.col("_greatest") > column(version_col), "superseded")
        .otherwise("pending")
    )
    joined = join_lookup_salted(
        source, target_versions, version_keys, find_hot_keys(source, version_keys)
    )
    joined = join_lookup_salted(
        joined, latest_versions, keys, find_hot_keys(source, keys)
    )
    status_columns = {
        "transfer_status": status,
        "is_transferred": F.col("_arrived").isNotNull(),
    }
    return joined.withColumns(status_columns).drop("_arrived", "_greatest")


def reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], table_names: tuple[str, str]
) -> DataFrame:
    """Compare two tables with one row per key and return the missing or mismatched keys and the differing columns."""
    value_columns = [name for name in left.columns if name not in keys]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *map(column, keys), F.struct(*map(column, value_columns)).alias(name)
        )

    left_row = F.col("_left")
    right_row = F.col("_right")
    joined = pack_values(left, "_left").join(
        pack_values(right, "_right"), list(keys), "full_outer"
    )
    unmatched_label = F.when(right_row.isNull(), f"only_in_{table_names[0]}").when(
        left_row.isNull(), f"only_in_{table_names[1]}"
    )
    diff_columns = concat_matching_names(
        {name: ~left_row[name].eqNullSafe(right_row[name]) for name in value_columns}
    )
    return joined.filter(~left_row.eqNullSafe(right_row)).select(
        *map(column, keys),
        F.coalesce(unmatched_label, F.lit("different")).alias("finding"),
        F.when(unmatched_label.isNull(), diff_columns).alias("differing_columns"),
    )
