"""Helpers for starting streaming queries with exactly-once table writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierforge.session import is_local, overridden, run_concurrently
from tierforge.sources.layer import Layer
from tierforge.streaming.targets import StreamTarget

# A query copies the session config at startup. The lock keeps one query's overrides from leaking into another.
_START_LOCK = threading.Lock()

_QUERY_ID_KEY = "sql.streaming.queryId"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Used unless the session configures a state store. RocksDB keeps state on disk, so it can exceed executor memory.
ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Schedule:
    """Trigger interval (None to process available data and stop) and number of micro-batches between merges."""

    interval: str | None = "1 minute"
    batches_per_merge: int = 60


def start_foreach_batch(
    stream: DataFrame,
    layer: Layer,
    name: str,
    write_batch: BatchWriter,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, label)`` for each micro-batch, resuming from a checkpoint in the layer.

    Spark may replay a batch after a failure. A replayed batch has the same label, so table writes that use
    the label are idempotent. Labels include the checkpoint's query ID, so they never collide with those from
    a previous checkpoint.

    With an ``interval`` such as '1 minute', the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits state, so it must happen exactly once, even if every write is skipped.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            write_batch(
                batch_df,
                f"{batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)}/{batch_id}",
            )
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{layer.create().path}/_checkpoints/{name}"
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _START_LOCK, overridden(layer.spark, _state_settings(layer.spark)):
        return writer.outputMode(output_mode).start()


def start_update_stream(
    updates: DataFrame,
    layer: Layer,
    name: str,
    write_batch: BatchWriter,
    tiers: Sequence[Sequence[StreamTarget]],
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Run a stateful stream in update mode with ``start_foreach_batch``, merging its targets in tier order.

    Without a ``schedule``, block until all available data has been processed and merged.
    """

    def merge_targets() -> None:
        for targets in tiers:
            run_concurrently(layer.spark, StreamTarget.merge, targets)

    def write_and_merge_if_due(batch_df: DataFrame, label: str) -> None:
        write_batch(batch_df, label)
        if schedule and int(label.rpartition("/")[2]) % schedule.batches_per_merge == 0:
            merge_targets()

    query = start_foreach_batch(
        updates,
        layer,
        name,
        write_and_merge_if_due,
        schedule and schedule.interval,
        "update",
    )
    if schedule is None:
        query.awaitTermination()
        merge_targets()
    return query


def append_stream(
    stream: DataFrame, layer: Layer, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append every row of a stream to a table, exactly once."""
    return start_foreach_batch(
        stream, layer, name, layer.adopt(name).create(stream.schema).append, interval
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config overrides for stateful queries.

    Every batch commits one state store per partition, so local mode uses only one partition per core.
    """
    store_conf = (
        {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else ROCKSDB_STATE_SETTINGS
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return store_conf | shuffle_conf if is_local(spark) else store_conf
