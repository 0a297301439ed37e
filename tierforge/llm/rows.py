"""DataFrame helpers that handle heavily duplicated rows and arbitrary input column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import unused_name
from tierforge.operators.skew import join_lookup
from tierforge.session import task_slots
from tierforge.sources.scratch import stage

COPIES_PER_BUNDLE = 10_000


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``lookup_df`` and add or replace columns derived from the matching row.

    ``on`` maps lookup column names to the expressions they must equal; the comparison is null-safe. ``derive``
    receives the matching row as a struct, or null if there is no match. Both sides of the join come directly
    from a shuffle, so adaptive query execution can split a skewed key.
    """
    match_col = unused_name(df.columns, "_match")
    join_conditions = [
        value.eqNullSafe(F.col(match_col)[key]) for key, value in on.items()
    ]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(match_col)), join_conditions, "left"
    )
    return joined.withColumns(derive(F.col(match_col))).drop(match_col)


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. Keys sort by id, nulls last."""
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def bundle_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Collapse identical rows into bundles, each representing the copies numbered ``first_copy`` to ``last_copy``.

    Hash partitioning would send all copies of a row to one task. Bundles have distinct ranges and a bounded size,
    so they can be spread across tasks. Only rows with a duplicate value of the narrow ``key_cols`` are aggregated.
    """
    dup_keys = stage(df.groupBy(*key_cols).count().filter("count > 1").drop("count"))
    unique, dups = (
        join_lookup(df, dup_keys, key_cols, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    counts = dups.groupBy(df.columns).agg(F.count("*").alias("last_copy"))
    bundles = counts.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(1), "last_copy", F.lit(COPIES_PER_BUNDLE))),
    )
    bundles = bundles.withColumn(
        "last_copy", F.least("last_copy", F.col("first_copy") + COPIES_PER_BUNDLE - 1)
    )
    bundles = stage(
        bundles.repartition(task_slots(df.sparkSession), *key_cols, "first_copy")
    )
    return unique.withColumns(
        {"first_copy": F.lit(1), "last_copy": F.lit(1)}
    ).unionByName(bundles)


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode each bundle into one row per ``copy`` number."""
    return bundles.withColumn(
        "copy", F.explode(F.sequence("first_copy", "last_copy"))
    ).drop("first_copy", "last_copy")
