"""Upsert implemented as a full outer join."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.names import index_by_normalized_name, column, normalize
from tierforge.functions.rows import is_comparable
from tierforge.operators.conform import align_to_schema
from tierforge.operators.skew import (
    SALT,
    SALT_COUNT,
    replicate_hot_rows,
    salt_hot_rows,
    split_by_batch_keys,
)

ACTION_COLUMN = "merge_action"
CHANGED_COLUMN = "is_changed"
AUDIT_COLUMNS = (ACTION_COLUMN, CHANGED_COLUMN)

INSERTED, UPDATED, STALE, KEPT = ACTIONS = ("inserted", "updated", "stale", "kept")

# Maps a row struct to the ordering value that determines which of two rows is newer.
Rank = Callable[[Column], Column]


def ranked_by(column_names: Sequence[str]) -> Rank:
    return lambda row: F.struct(*(row[name].alias(name) for name in column_names))


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    newer_by: str | Rank | None = None,
    hot_keys: DataFrame | None = None,
    metadata_columns: Sequence[str] = (),
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert a source with one row per key into the target, adding ``merge_action`` and ``is_changed``.

    Matched target rows are updated with the source's values, including nulls. Columns missing from the source are
    left unchanged. New keys are inserted and nothing is deleted, so duplicate keys in the target are preserved.
    If ``newer_by`` (a column name or a ``Rank``) is set, a match is updated only if the source value is greater or
    the target value is null; otherwise it is marked ``stale``. Any ``metadata_columns`` in the source are added to
    the target if missing, and are excluded from change detection.

    Each side is shuffled once. Spark cannot split skewed partitions in a full outer join, so the target's
    ``hot_keys``, as returned by ``find_hot_keys``, are salted. ``source_keys`` should be cheap to read and must
    contain every source key (duplicates are allowed). If provided, nearly all unmatched target rows skip the shuffle.
    """
    new_fields = (
        field
        for field in source.schema
        if field.name in metadata_columns and field.name not in target.columns
    )
    target = target.drop(*AUDIT_COLUMNS).withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in new_fields}
    )
    source = align_to_schema(source, target.schema, fill_missing=False)
    source_names = index_by_normalized_name(source.columns)
    missing = [
        name
        for name in (*keys, newer_by)
        if isinstance(name, str) and normalize(name) not in source_names
    ]
    if missing:
        raise ValueError(f"the source has no column {', '.join(missing)}")
    keys = [source_names[normalize(key)] for key in keys]
    value_columns = [name for name in source.columns if name not in keys]

    value_struct = F.struct(*map(column, value_columns))
    existing = target.withColumn("_stored", F.lit(True))
    incoming = source.select(*map(column, keys), value_struct.alias("_incoming"))
    if source_keys is not None:
        batch_keys = align_to_schema(source_keys, target.schema, fill_missing=False)
        existing, unmatched = split_by_batch_keys(batch_keys, existing, keys)
    if hot_keys is None:
        joined = existing.join(incoming, keys, "full_outer")
    else:
        joined = _salted_join(existing, incoming, keys, hot_keys)
    if source_keys is not None:
        joined = joined.unionByName(unmatched, allowMissingColumns=True)

    action = F.col(ACTION_COLUMN)
    is_upserted = action.isin(INSERTED, UPDATED)
    merged_columns = {
        name: F.when(is_upserted, F.col("_incoming")[name])
        .otherwise(column(name))
        .alias(name)
        for name in value_columns
    }
    old, new = map(
        ranked_by([name for name in value_columns if name not in metadata_columns]),
        (value_struct, F.col("_incoming")),
    )
    if not is_comparable(source.schema.simpleString()):
        old, new = F.to_json(old), F.to_json(new)
    is_changed = (action == UPDATED) & ~old.eqNullSafe(new)
    return joined.withColumn(
        ACTION_COLUMN, _merge_action(value_struct, newer_by)
    ).select(
        *(merged_columns.get(name, column(name)) for name in target.columns),
        action,
        is_changed.alias(CHANGED_COLUMN),
    )


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the source with a runtime assertion that fails the job on duplicate keys, which make a merge ambiguous.

    The check reuses the shuffle and sort that the merge already requires.
    """
    key_columns = [column(key) for key in keys]
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*key_columns)
    )
    error_message = F.concat(
        F.lit("the source repeats the key "), F.to_json(F.struct(*key_columns))
    )
    first_two_per_key = source.withColumn("_copy", row_number).filter(
        F.col("_copy") <= 2
    )
    return first_two_per_key.filter(
        F.assert_true(F.col("_copy") == 1, error_message).isNull()
    ).drop("_copy")


def action_counts() -> list[Column]:
    """Return aggregate expressions that count the rows for each merge action."""
    return [
        F.count_if(F.col(ACTION_COLUMN) == action).alias(action) for action in ACTIONS
    ]


def _merge_action(target_values: Column, newer_by: str | Rank | None) -> Column:
    unmatched_action = F.when(F.col("_stored").isNull(), INSERTED).when(
        F.col("_incoming").isNull(), KEPT
    )
    if newer_by is None:
        return unmatched_action.otherwise(UPDATED)
    get_rank = itemgetter(newer_by) if isinstance(newer_by, str) else newer_by
    target_rank = get_rank(target_values)
    source_rank = get_rank(F.col("_incoming"))
    is_newer = target_rank.isNull() | (source_rank > target_rank)
    return unmatched_action.when(is_newer, UPDATED).otherwise(STALE)


def _salted_join(
    existing: DataFrame, incoming: DataFrame, keys: list[str], hot_keys: DataFrame
) -> DataFrame:
    salted = salt_hot_rows(existing, keys, hot_keys)
    replicated = replicate_hot_rows(incoming, keys, hot_keys)
    joined = salted.join(replicated, [*keys, SALT], "full_outer")
    # Hot keys exist in the target by definition, so unmatched replicas of a source row must not become inserts.
    return joined.filter(F.col("_stored").isNotNull() | F.col(SALT_COUNT).isNull())
