"""Column-level schema and profiling reports for stored silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column, normalize
from tierforge.plans.mapping import Target
from tierforge.plans.outcomes import ERROR, TableOutcome
from tierforge.plans.silver import LOADED, SilverBuild
from tierforge.session import run_concurrently
from tierforge.sources.frames import create_local_dataframe

_COLUMN_ID_SCHEMA = "source_table string, target_table string, column_name string"
DEFINITION_SCHEMA = f"{_COLUMN_ID_SCHEMA}, column_position int, data_type string, is_primary_key boolean, parent_table string"
CONTENT_SCHEMA = f"{_COLUMN_ID_SCHEMA}, status string, row_count bigint, filled bigint, distinct_count bigint"


def get_table_definitions(build: SilverBuild) -> DataFrame:
    """Return the columns, types and keys of the stored tables. A target without a table gets one row of nulls."""
    rows = []
    for target, table in build.tables.items():
        if not table.exists():
            rows.append((target.source, target.name, None, None, None, None, None))
            continue
        for position, field in enumerate(table.schema, start=1):
            definition = normalize(field.name), position, field.dataType.simpleString()
            key_roles = field.name in table.keys.primary, table.keys.foreign.get(
                field.name
            )
            rows.append((target.source, target.name, *definition, *key_roles))
    return create_local_dataframe(build.spark, rows, DEFINITION_SCHEMA)


def profile_mapped_columns(
    build: SilverBuild, outcomes: Sequence[TableOutcome]
) -> DataFrame:
    """Return the row, non-null and distinct counts for each mapped column after a load.

    Columns absent from the source get the status ``missing``; columns of a table that failed to load get ``error``.
    """
    failed_tables = {
        outcome.table_name for outcome in outcomes if outcome.status == ERROR
    }

    def profile_target(target: Target) -> list[tuple]:
        if not target.columns or target.stored_as in failed_tables:
            stats = dict.fromkeys(target.column_names, (ERROR, None, None, None))
        else:
            stats = _compute_column_stats(
                build.tables[target].read(), target.column_names
            )
        stats |= dict.fromkeys(target.missing, ("missing", None, None, None))
        return [
            (target.source, target.name, normalize(name), *values)
            for name, values in stats.items()
        ]

    return create_local_dataframe(
        build.spark,
        chain.from_iterable(
            run_concurrently(build.spark, profile_target, build.targets)
        ),
        CONTENT_SCHEMA,
    )


def _compute_column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    counts = (
        F.struct(F.count(column(name)), F.count_distinct(column(name)))
        for name in columns
    )
    row_count, *counts = df.agg(F.count("*"), *counts).first()
    return {
        name: (LOADED, row_count, *column_counts)
        for name, column_counts in zip(columns, counts, strict=True)
    }
