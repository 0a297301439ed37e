"""Raw to bronze: load the latest record per key for every table enabled in the control table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation

from tierforge.functions.names import index_by_normalized_name
from tierforge.operators.merge import INSERTED, KEPT, UPDATED
from tierforge.operators.versions import (
    get_current_records_with_metrics,
    get_current_records,
)
from tierforge.plans.control import to_bronze_name, get_key_columns
from tierforge.plans.merging import MergeTarget
from tierforge.plans.outcomes import ERROR, SKIPPED, TableOutcome, run_per_table
from tierforge.session import run_concurrently
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer
from tierforge.sources.schemas import VERSION_COLUMN
from tierforge.sources.table import Keys

MERGED = "merged"
NO_KEY = "no_key"

MIRROR_SCHEMA = "table_name string, bronze_table string, status string, column_list string, row_count bigint"

_MISSING_KEY_MESSAGE = "the control table gives no key"


def mirror_tables(raw: Layer, bronze: Layer, control: DataFrame) -> DataFrame:
    """Create a keyed bronze table and run its initial load for each enabled raw table that has none yet.

    A table without a valid key is created empty. Existing tables are never modified. Returns one row per raw
    table, describing the resulting bronze table.
    """

    def mirror_table(name: str, key_columns: list[str] | None) -> TableOutcome:
        if bronze.has(to_bronze_name(name)):
            return TableOutcome(name, "exists")
        raw_df = raw.read(name)
        table = bronze.table(to_bronze_name(name))
        try:
            keys = _resolve_merge_keys(raw_df, key_columns)
        except ValueError as error:
            table.replace(raw_df.limit(0))
            return TableOutcome(name, "created_empty", message=str(error))
        table.replace(get_current_records(raw_df, keys), Keys(keys))
        return TableOutcome(name, "created")

    def build_report_row(outcome: TableOutcome) -> tuple:
        name = to_bronze_name(outcome.table_name)
        if outcome.status in (SKIPPED, ERROR):
            return outcome.table_name, name, outcome.status, None, None
        bronze_df = bronze.read(name)
        return (
            outcome.table_name,
            name,
            outcome.status,
            ",".join(bronze_df.columns),
            bronze_df.count(),
        )

    outcomes = _run_for_enabled_tables(raw, bronze, control, mirror_table)
    return create_local_dataframe(
        raw.spark,
        run_concurrently(raw.spark, build_report_row, outcomes),
        MIRROR_SCHEMA,
    )


def sync_tables(
    raw: Layer, bronze: Layer, control: DataFrame, run_id: str | None = None
) -> list[TableOutcome]:
    """Upsert the latest raw record per key into bronze, and return one outcome per raw table.

    A table that fails is left unchanged and does not stop the others. Runs are idempotent;
    rerunning with the same ``run_id`` also skips merges that already completed.
    """

    def sync_table(name: str, raw_df: DataFrame, keys: tuple[str, ...]) -> TableOutcome:
        table = bronze.adopt(to_bronze_name(name))
        table_keys = replace(table.keys, primary=keys) if table.exists() else Keys(keys)
        source_observation = Observation()
        # Spark may prune an empty input from the plan, along with its observation.
        observations = [] if raw_df.isEmpty() else [source_observation]
        metrics = MergeTarget(table, table_keys).merge_unique(
            get_current_records_with_metrics(raw_df, keys, source_observation),
            run_id,
            observations,
        )
        counts = (
            metrics.get(metric, 0)
            for metric in ("source_rows", "dropped", INSERTED, UPDATED, KEPT)
        )
        return TableOutcome(
            name, MERGED, *counts, f"merged into {table.name} on {', '.join(keys)}"
        )

    return merge_enabled_tables(raw, bronze, control, sync_table)


def merge_enabled_tables(
    raw: Layer,
    bronze: Layer,
    control: DataFrame,
    merge_fn: Callable[[str, DataFrame, tuple[str, ...]], TableOutcome],
) -> list[TableOutcome]:
    """Call ``merge_fn(name, raw_df, keys)`` for each raw table that can be merged, and report why the others cannot."""

    def merge_table(name: str, key_columns: list[str] | None) -> TableOutcome:
        if key_columns is None:
            return TableOutcome(name, NO_KEY, message=_MISSING_KEY_MESSAGE)
        raw_df = raw.read(name)
        return merge_fn(name, raw_df, _resolve_merge_keys(raw_df, key_columns))

    return _run_for_enabled_tables(raw, bronze, control, merge_table)


def _run_for_enabled_tables(
    raw: Layer,
    bronze: Layer,
    control: DataFrame,
    job: Callable[[str, list[str] | None], TableOutcome],
) -> list[TableOutcome]:
    if not raw.exists():
        raise ValueError(f"there is no raw layer at {raw.path}")
    bronze.create()
    names = raw.names()
    enabled_tables = get_key_columns(control, names)

    def run_if_enabled(name: str) -> TableOutcome:
        if name not in enabled_tables:
            return TableOutcome(
                name, SKIPPED, message="not enabled in the control table"
            )
        collisions = [
            other
            for other in enabled_tables
            if other != name and to_bronze_name(other) == to_bronze_name(name)
        ]
        if collisions:
            raise ValueError(
                f"{', '.join(collisions)} would be loaded into the same bronze table"
            )
        return job(name, enabled_tables[name])

    return run_per_table(
        raw.spark, {name: partial(run_if_enabled, name) for name in names}
    )


def _resolve_merge_keys(
    df: DataFrame, key_columns: list[str] | None
) -> tuple[str, ...]:
    """Resolve the key columns to their names in ``df``. Raises if a key or version column is missing."""
    if key_columns is None:
        raise ValueError(_MISSING_KEY_MESSAGE)
    columns = index_by_normalized_name(df.columns)
    missing = [name for name in (*key_columns, VERSION_COLUMN) if name not in columns]
    if missing:
        raise ValueError(f"the raw table has no column {', '.join(map(repr, missing))}")
    return tuple(columns[name] for name in key_columns)
