"""Streaming jobs for chat messages and service responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierforge.assistant.messages import (
    HISTORY_LENGTH,
    MESSAGE_KEY,
    USER,
    message_text,
    format_transcript_line,
)
from tierforge.assistant.responses import FIRST_ERROR_STATUS
from tierforge.operators.versions import get_latest_records
from tierforge.plans.merging import MergeTarget
from tierforge.sources.layer import Layer
from tierforge.sources.table import Keys
from tierforge.streaming.runner import Schedule, start_update_stream
from tierforge.streaming.state import SIGN, track_top_n_per_key
from tierforge.streaming.targets import StreamTarget

# Maximum time a user waits for a response before the request times out.
REPLY_TIMEOUT = timedelta(seconds=50)

# Messages are stored newest first, so a conversation's more recent array always compares as greater.
MEMORY_TABLE = "conversation_memory"
MEMORY_SCHEMA = "conv_id bigint, messages array<struct<turn: bigint, line: string>>"


def timely_replies(
    messages: DataFrame,
    responses: DataFrame,
    timeout: timedelta = REPLY_TIMEOUT,
    lateness: str | None = None,
) -> DataFrame:
    """Return a stream of responses received within ``timeout`` of their question, regardless of arrival order.

    By default there is no watermark, so state grows without bound. Set ``lateness`` (e.g. '2 days') to add
    one: rows delayed beyond it are dropped and older state is evicted. Only deduplicated IDs and timestamps
    are retained.
    """
    questions = messages.filter(F.col("role") == USER).select(
        *MESSAGE_KEY, _to_utc_instant("sent_at")
    )
    replies = responses.select(
        "response_id", *MESSAGE_KEY, "status", _to_utc_instant("received_at")
    )
    if lateness:
        questions = questions.withWatermark("sent_at", lateness)
        replies = replies.withWatermark("received_at", lateness)
    questions, replies = questions.dropDuplicates(), replies.dropDuplicates()

    sent_at = F.col("sent_at")
    received_at = F.col("received_at")
    key_conditions = [replies[name] == questions[name] for name in MESSAGE_KEY]
    joined = replies.join(
        questions,
        [
            *key_conditions,
            received_at >= sent_at,
            received_at <= sent_at + F.lit(timeout),
        ],
    )
    return joined.select(
        "response_id",
        *(replies[name] for name in MESSAGE_KEY),
        F.floor((F.unix_micros(received_at) - F.unix_micros(sent_at)) / 1000).alias(
            "latency_ms"
        ),
        (F.col("status") >= FIRST_ERROR_STATUS).alias("is_error"),
    )


def track_conversation_memory(
    messages: DataFrame,
    layer: Layer,
    length: int = HISTORY_LENGTH,
    schedule: Schedule | None = None,
) -> StreamingQuery:
    """Maintain each conversation's latest ``length`` messages by turn, regardless of arrival order.

    A reply depends on the preceding messages, so every micro-batch is merged, ignoring ``batches_per_merge``.
    """
    lines = messages.select(
        *MESSAGE_KEY, format_transcript_line(message_text()).alias("line")
    )
    target = _memory_target(layer)
    latest_lines = track_top_n_per_key(
        lines, "conv_id", ["turn", "line"], length
    ).filter(F.col(SIGN) > 0)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        newest_first = F.sort_array(F.collect_list(F.struct("turn", "line")), asc=False)
        target.upserts.append(
            batch_df.groupBy("conv_id").agg(newest_first.alias("messages")), label
        )
        target.merge()

    return start_update_stream(
        latest_lines, layer, MEMORY_TABLE, write_batch, [[target]], schedule
    )


def read_conversation_memory(layer: Layer) -> DataFrame:
    """Return each conversation's retained messages as a transcript, as of the last micro-batch."""
    return (
        _memory_target(layer)
        .table.read()
        .select(
            "conv_id",
            F.size("messages").alias("kept_messages"),
            F.array_min("messages.turn").alias("first_turn"),
            F.array_max("messages.turn").alias("last_turn"),
            F.array_join(F.reverse("messages.line"), "\n").alias("memory"),
        )
    )


def _memory_target(layer: Layer) -> StreamTarget:
    table = layer.table(MEMORY_TABLE).create(MEMORY_SCHEMA, Keys(("conv_id",)))
    target = MergeTarget(table, table.keys, newer_by="messages")
    return StreamTarget(
        layer,
        target,
        table.schema,
        lambda upserts: get_latest_records(upserts, ["conv_id"], "messages"),
    )


def _to_utc_instant(col_name: str) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Watermarks need instants, and the session time zone may have DST gaps."""
    since_epoch = F.col(col_name) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(20,6)")).alias(col_name)
