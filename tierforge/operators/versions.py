"""Operators for change logs: tables with multiple versions per key.

The latest record is the one with the highest version. Ties are broken by the highest values of the
remaining columns in schema order, with nulls ranked lowest. The result is therefore deterministic
regardless of row order, partitioning or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.functions.numbers import sum_or_zero
from tierforge.functions.rows import all_not_null, is_comparable, sort_keys
from tierforge.functions.text import as_text
from tierforge.operators.ordering import SlicedOrder
from tierforge.operators.skew import find_hot_keys, join_lookup_salted
from tierforge.sources.schemas import VERSION_COLUMN


def filter_valid_records(
    df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN
) -> DataFrame:
    """Return the records that can be merged: those with no nulls in the key or version columns."""
    return df.filter(all_not_null([*keys, version]))


def precedence(
    df: DataFrame,
    keys: Sequence[str],
    version: str = VERSION_COLUMN,
    columns: Sequence[str] | None = None,
) -> list[str]:
    """Return the ordering columns that determine the latest record per key, most significant first.

    If ``columns`` is given, ordering columns ranked below all of them are omitted, as they cannot affect the result.
    """
    order_columns = sorted(
        (name for name in df.columns if name not in keys),
        key=lambda n: n.lower() != version.lower(),
    )
    while columns is not None and order_columns and order_columns[-1] not in columns:
        order_columns.pop()
    return order_columns


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version: str = VERSION_COLUMN,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest record per key, optionally selecting only ``columns``.

    Uses an aggregation, so each task shuffles one row per key regardless of how many versions it reads.
    """
    columns = df.columns if columns is None else columns
    order_columns = precedence(df, keys, version, columns)
    if not order_columns:
        return df.select(*map(column, keys)).distinct().select(*map(column, columns))
    latest_df = df.groupBy(*map(column, keys)).agg(
        _max_struct(df, order_columns).alias("_row")
    )
    return latest_df.select(*map(column, keys), "_row.*").select(*map(column, columns))


def get_current_records(
    df: DataFrame,
    keys: Sequence[str],
    version: str = VERSION_COLUMN,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the current state of a change log: the latest valid record per key."""
    return get_latest_records(
        filter_valid_records(df, keys, version), keys, version, columns
    )


def get_current_records_with_metrics(
    df: DataFrame,
    keys: Sequence[str],
    observation: Observation,
    version: str = VERSION_COLUMN,
) -> DataFrame:
    """Like ``get_current_records``, but also observe ``source_rows`` and ``dropped`` (invalid) counts in the same pass.

    Null versions rank lowest, so a key's latest record is invalid only if all of its records are.
    """
    latest_row = _max_struct(df, precedence(df, keys, version)).alias("_row")
    key_counts = F.count("*").alias("_rows"), F.count_if(
        ~all_not_null([*keys, version])
    ).alias("_dropped")
    metrics = sum_or_zero("_rows").alias("source_rows"), sum_or_zero("_dropped").alias(
        "dropped"
    )
    latest_df = (
        df.groupBy(*map(column, keys))
        .agg(latest_row, *key_counts)
        .observe(observation, *metrics)
    )
    return filter_valid_records(
        latest_df.select(*map(column, keys), "_row.*").select(*map(column, df.columns)),
        keys,
        version,
    )


def get_latest_with_ties(
    df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN
) -> DataFrame:
    """Return all valid records at the latest version of each key, including duplicates.

    A window rank needs only one shuffle, but sends all tied rows of a key to one task, so it is not used on hot keys.
    """
    df = filter_valid_records(df, keys, version)
    if find_hot_keys(df, keys) is not None:
        return join_latest_version(df, keys, version)
    rank = F.rank().over(
        Window.partitionBy(*map(column, keys)).orderBy(column(version).desc())
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def join_latest_version(
    df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN
) -> DataFrame:
    """Compute ``get_latest_with_ties`` with a semi join on each key's max version, salted where many rows tie."""
    df = filter_valid_records(df, keys, version)
    join_keys = [*keys, version]
    max_versions_df = df.groupBy(*map(column, keys)).agg(
        F.max(column(version)).alias(version)
    )
    return join_lookup_salted(
        df, max_versions_df, join_keys, find_hot_keys(df, join_keys), "left_semi"
    )


def summarize_versions(
    df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN
) -> DataFrame:
    """Summarize each key, including null keys: row count, versions, and distinct rows tied at the latest version."""
    key_columns = [column(key) for key in keys]
    version_column = column(version)
    distinct_df = df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    versions_df = distinct_df.groupBy(*key_columns, version_column).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_tied")
    )
    return versions_df.groupBy(*key_columns).agg(
        F.sum("_rows").alias("row_count"),
        F.count(version_column).alias("version_count"),
        F.min(version_column).alias("first_version"),
        F.max(version_column).alias("last_version"),
        F.coalesce(F.max_by("_tied", version_column), F.lit(0)).alias("tied_rows"),
    )


def get_records_as_of(
    df: DataFrame, keys: Sequence[str], as_of: Column, version: str = VERSION_COLUMN
) -> DataFrame:
    """Return the latest record per key strictly before ``as_of``, with the next version as ``replaced_at``."""
    is_earlier = column(version) < as_of
    row = F.struct(*map(column, precedence(df, keys, version)))
    states_df = (
        filter_valid_records(df, keys, version)
        .groupBy(*map(column, keys))
        .agg(
            F.max(F.when(is_earlier, row)).alias("_row"),
            F.min(F.when(~is_earlier, column(version))).alias("replaced_at"),
        )
    )
    snapshot_df = states_df.filter(F.col("_row").isNotNull()).select("*", "_row.*")
    return snapshot_df.select(*map(column, df.columns), "replaced_at")


def get_column_changes(
    df: DataFrame, keys: Sequence[str], version: str = VERSION_COLUMN
) -> DataFrame:
    """Return one row per column changed between consecutive versions, with the old and new values as strings."""
    tracked_types = {
        name: type_name for name, type_name in df.dtypes if name not in (*keys, version)
    }
    order = SlicedOrder(filter_valid_records(df, keys, version), keys, version)
    versions_df = order.annotate(
        get_current_records(df, [*keys, version], version),
        previous={"_before": F.struct(*map(column, tracked_types))},
    )

    def build_change_struct(name: str) -> Column:
        old, new = F.col("_before")[name], column(name)
        values = as_text(old, tracked_types[name]).alias("old_value"), as_text(
            new, tracked_types[name]
        ).alias("new_value")
        return F.when(
            ~old.eqNullSafe(new), F.struct(F.lit(name).alias("column_name"), *values)
        )

    changes_df = versions_df.filter(F.col("_before").isNotNull()).select(
        *map(column, [*keys, version]),
        F.inline(F.array(*map(build_change_struct, tracked_types))),
    )
    return changes_df.filter(F.col("column_name").isNotNull())


def _max_struct(df: DataFrame, order_columns: Sequence[str]) -> Column:
    """Build a max aggregate over a struct of the columns. Maps and variants are not orderable and compare as strings."""
    row = F.struct(*map(column, order_columns))
    if is_comparable(df.schema.simpleString()):
        return F.max(row)
    return F.max_by(row, F.struct(sort_keys(df, order_columns)))
