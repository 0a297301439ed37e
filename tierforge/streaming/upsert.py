"""Streaming upserts that maintain the latest row per key.

Each micro-batch is compared with Spark's state store and only new or updated rows are written, without
rescanning raw or reading bronze.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierforge.functions.numbers import sum_or_zero
from tierforge.functions.rows import all_not_null
from tierforge.operators.merge import INSERTED, UPDATED, ranked_by
from tierforge.operators.versions import (
    get_latest_records,
    precedence,
    filter_valid_records,
)
from tierforge.plans.merging import MergeTarget
from tierforge.sources.layer import Layer
from tierforge.sources.schemas import VERSION_COLUMN
from tierforge.sources.table import Keys, Table
from tierforge.streaming.runner import Schedule, start_update_stream
from tierforge.streaming.state import IS_NEW, SEEN, LatestRowTracker, Versions, arrival
from tierforge.streaming.targets import StreamTarget

BATCH_LOG_SCHEMA = (
    "batch string, source_rows bigint, dropped bigint, inserted bigint, updated bigint"
)


def raw_versions(versions: DataFrame, keys: Sequence[str]) -> Versions:
    return Versions(
        filter_valid_records(versions, keys), keys, precedence(versions, keys)
    )


def bronze_target(
    versions: DataFrame, bronze: Layer, name: str, keys: Sequence[str]
) -> StreamTarget:
    """Build the bronze target for ``versions``. Its conditional merge preserves newer rows written by batch jobs."""
    table = bronze.adopt(name, Keys(tuple(keys))).create(
        versions.schema, Keys(tuple(keys))
    )
    target = MergeTarget(
        table, table.keys, newer_by=ranked_by(precedence(versions, keys))
    )
    return StreamTarget(
        bronze,
        target,
        versions.schema,
        lambda upserts: get_latest_records(upserts, keys),
    )


def batch_log(layer: Layer, name: str) -> Table:
    """Return the log table, with one row per micro-batch. A key counts as inserted when the stream first sees it."""
    return layer.table(f"_{name}_batches").create(BATCH_LOG_SCHEMA)


def upsert_stream(
    versions: DataFrame,
    bronze: Layer,
    name: str,
    keys: Sequence[str],
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Upsert a stream of raw versions into a bronze table, logging each batch's counts in its ``batch_log``."""
    target = bronze_target(versions, bronze, name, keys)
    log_table = batch_log(bronze, name)
    arrivals = versions.select(
        arrival().alias("at"), all_not_null([*keys, VERSION_COLUMN]).alias("is_usable")
    )
    tracker = LatestRowTracker(
        raw_versions(versions, keys), Versions(arrivals, arrivals.columns, [])
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        observation, is_new = Observation(), F.col(IS_NEW)
        metrics = F.count_if(is_new).alias(INSERTED), F.count_if(~is_new).alias(UPDATED)
        changes = (
            tracker.changes(batch_df, 0)
            .observe(observation, *metrics)
            .drop(IS_NEW, SEEN)
        )
        upsert_counts = target.upserts.append(changes, label, [observation]).counts
        log_entry = tracker.changes(batch_df, 1).agg(
            F.lit(label).alias("batch"),
            sum_or_zero(SEEN).alias("source_rows"),
            sum_or_zero(F.when(~F.col("is_usable"), F.col(SEEN))).alias("dropped"),
            *(F.lit(count).alias(action) for action, count in upsert_counts.items()),
        )
        log_table.append(log_entry, label)

    return start_update_stream(
        tracker.stream, bronze, name, write_batch, [[target]], schedule
    )
