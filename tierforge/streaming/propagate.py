"""Streaming updates from raw to bronze and to the dimension and fact tables of a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierforge.operators.skew import filter_by_batch_keys
from tierforge.operators.versions import precedence, filter_valid_records
from tierforge.plans.silver_rows import (
    SOURCE_VERSION,
    build_dimension_rows,
    build_silver_target,
    rank_by_source_order,
)
from tierforge.plans.star import StarSchema, StarTable
from tierforge.session import run_concurrently
from tierforge.sources.layer import Layer
from tierforge.sources.table import Keys, Table
from tierforge.streaming.runner import Schedule, start_update_stream
from tierforge.streaming.state import LatestRowTracker, Versions
from tierforge.streaming.targets import StreamTarget
from tierforge.streaming.upsert import bronze_target, raw_versions


def propagate(
    versions: DataFrame,
    star: StarSchema,
    bronze: Layer,
    silver: Layer,
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to bronze, then to the dimensions, then to the fact table.

    This order preserves referential integrity. Dimensions are updated from every record version, including
    superseded ones, while the fact table mirrors bronze. The tables have the same columns as after a batch
    load, so batch and streaming jobs can alternate writing to them.
    """
    dim_versions = {
        dimension: _dimension_versions(
            dimension, filter_valid_records(versions, [star.fact.key])
        )
        for dimension in star.dimensions
    }
    tracker = LatestRowTracker(
        raw_versions(versions, [star.fact.key]), *dim_versions.values()
    )
    bronze_sink = bronze_target(versions, bronze, star.bronze_table, [star.fact.key])
    dim_sinks = [_dimension_target(silver, *entry) for entry in dim_versions.items()]
    tiers = [[bronze_sink], dim_sinks, [_fact_target(silver, star.fact, bronze_sink)]]
    input_indexes = {target: index for index, target in enumerate(dim_sinks, start=1)}

    def write_batch(batch_df: DataFrame, label: str) -> None:
        def stage_changes(target: StreamTarget) -> None:
            changes = tracker.changes(batch_df, input_indexes.get(target, 0))
            target.upserts.append(changes.select(target.upserts.schema.names), label)

        for targets in tiers:
            run_concurrently(silver.spark, stage_changes, targets)

    return start_update_stream(
        tracker.stream, silver, star.fact.name, write_batch, tiers, schedule
    )


def _dimension_versions(dimension: StarTable, versions: DataFrame) -> Versions:
    order_by = precedence(versions, [dimension.key], columns=dimension.columns)
    return Versions(
        versions.select(dimension.key, *order_by).dropna(subset=dimension.key),
        [dimension.key],
        order_by,
    )


def _dimension_target(
    silver: Layer, dimension: StarTable, dim_versions: Versions
) -> StreamTarget:
    table = silver.adopt(dimension.name, dimension.keys)
    if (
        table.exists()
        and SOURCE_VERSION not in table.schema.names
        and not table.read().isEmpty()
    ):
        raise ValueError(
            f"{table.name} has no {SOURCE_VERSION}, so the age of its rows is unknown"
        )
    newer_by = rank_by_source_order(dim_versions.precedence, dimension.columns)
    target = build_silver_target(table, _resolve_keys(table, dimension.keys), newer_by)
    return StreamTarget(
        silver,
        target,
        dim_versions.rows.schema,
        lambda upserts: build_dimension_rows(
            upserts, dim_versions.keys, dimension.columns
        ),
    )


def _fact_target(
    silver: Layer, fact: StarTable, bronze_sink: StreamTarget
) -> StreamTarget:
    """Build the fact target. Facts are unversioned, so each upserted key takes its current row from bronze."""

    def build_fact_rows(upserts: DataFrame) -> DataFrame:
        return fact.rows_from(
            filter_by_batch_keys(upserts, bronze_sink.table.read(), [fact.key])
        )

    table = silver.adopt(fact.name, fact.keys)
    schema = StructType([bronze_sink.upserts.schema[name] for name in fact.columns])
    return StreamTarget(
        silver,
        build_silver_target(table, _resolve_keys(table, fact.keys)),
        schema,
        build_fact_rows,
    )


def _resolve_keys(table: Table, keys: Keys) -> Keys:
    """Return the keys to use. An existing table must match the given primary key and keeps its foreign keys."""
    return table.create(table.schema, keys).keys if table.exists() else keys
