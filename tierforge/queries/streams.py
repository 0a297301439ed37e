"""Streaming jobs that replay a stored table in micro-batches and run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.numbers import sum_or_zero
from tierforge.queries.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    CURRENT_WEATHER_SQL,
    MESSAGES_SQL,
    RETAIL_STAR,
    VALID_TRANSACTIONS_SQL,
    WEATHER_KEY,
    read,
    read_sales_with_names,
    sales_with_names_sql,
)
from tierforge.sources import schemas
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import scratch_layer, scratch_path
from tierforge.sources.streams import csv_stream, write_landing_csv, replay
from tierforge.streaming.chat import (
    read_conversation_memory,
    track_conversation_memory,
    timely_replies,
)
from tierforge.streaming.propagate import propagate
from tierforge.streaming.runner import append_stream
from tierforge.streaming.totals import (
    DAILY_REVENUE_TABLE,
    HOURLY_READINGS_TABLE,
    track_daily_revenue,
    track_hourly_readings,
)
from tierforge.streaming.upsert import upsert_stream

LANDING_BATCH_COUNT = 2


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return replay(spark, Layer(spark, data_dir).location(table_name), schema)


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw weather changes into the bronze weather table."""
    bronze = scratch_layer(spark, "bronze")
    changes = _replay_table(spark, data_dir, "raw_weather", schemas.WEATHER_SCHEMA)
    upsert_stream(changes, bronze, "bronze_weather", WEATHER_KEY).awaitTermination()
    return bronze.read("bronze_weather")


STREAM_BRONZE_UPSERT_SQL = f"SELECT * FROM {CURRENT_WEATHER_SQL}"


def stream_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw transactions through bronze into the retail star schema and return sales with dimension names."""
    changes = _replay_table(
        spark, data_dir, "raw_transactions", schemas.TRANSACTIONS_SCHEMA
    )
    silver = scratch_layer(spark, "silver")
    propagate(
        changes, RETAIL_STAR, scratch_layer(spark, "bronze"), silver
    ).awaitTermination()
    return read_sales_with_names(silver)


STREAM_PROPAGATE_SQL = sales_with_names_sql(
    CURRENT_TRANSACTIONS_SQL, VALID_TRANSACTIONS_SQL
)


def stream_landing_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the staged lines as CSV batches, restarting the stream for each, and return per-file ingestion metrics."""
    staged_lines = read(spark, data_dir, "staged_transactions")
    landing_path = scratch_path(spark, "landing")
    raw = scratch_layer(spark, "raw")
    for batch in staged_lines.randomSplit([1.0] * LANDING_BATCH_COUNT, seed=0):
        write_landing_csv(batch, landing_path)
        append_stream(
            csv_stream(spark, landing_path, schemas.STAGED_TRANSACTIONS_SCHEMA),
            raw,
            "landed_lines",
        ).awaitTermination()
    return (
        raw.read("landed_lines")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_id").alias("first_line"),
            F.max("line_id").alias("last_line"),
            F.count_if(F.coalesce("transaction_id", F.lit("")) == "").alias(
                "keyless_lines"
            ),
            sum_or_zero(F.length("customer_name")).alias("name_chars"),
            sum_or_zero(F.length("product_description")).alias("description_chars"),
        )
    )


STREAM_LANDING_APPEND_SQL = """
    SELECT file_name, count(*) AS line_count, min(line_id) AS first_line, max(line_id) AS last_line,
           count(*) - count(nullif(transaction_id, '')) AS keyless_lines,
           CAST(coalesce(sum(length(customer_name)), 0) AS BIGINT) AS name_chars,
           CAST(coalesce(sum(length(product_description)), 0) AS BIGINT) AS description_chars
    FROM staged_transactions GROUP BY 1"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per state from a stream of transactions and their corrections."""
    gold = scratch_layer(spark, "gold")
    changes = _replay_table(
        spark, data_dir, "raw_transactions", schemas.TRANSACTIONS_SCHEMA
    )
    track_daily_revenue(changes, gold).awaitTermination()
    return gold.read(DAILY_REVENUE_TABLE)


STREAM_DAILY_REVENUE_SQL = f"""
    SELECT transaction_date, upper(trim(state, ' ')) AS state, count(*) AS transactions,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM {CURRENT_TRANSACTIONS_SQL} GROUP BY 1, 2"""


def stream_readings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly aggregates per machine from a stream of readings."""
    gold = scratch_layer(spark, "gold")
    track_hourly_readings(
        _replay_table(spark, data_dir, "raw_readings", schemas.READINGS), gold
    ).awaitTermination()
    return gold.read(HOURLY_READINGS_TABLE)


STREAM_READINGS_HOURLY_SQL = """
    SELECT machine_id, date_trunc('hour', ts) AS hour_start, count(DISTINCT ts) AS readings,
           count(DISTINCT ts) FILTER (status IN ('Maintenance', 'Offline')) AS down_readings,
           max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
           max(vibration) FILTER (isfinite(vibration)) AS max_vibration
    FROM raw_readings WHERE machine_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""


def stream_reply_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming questions to responses received within the timeout and compute their latency."""
    messages = _replay_table(spark, data_dir, "chat_messages", schemas.MESSAGES_SCHEMA)
    responses = _replay_table(
        spark, data_dir, "analyst_responses", schemas.RESPONSES_SCHEMA
    )
    chat = scratch_layer(spark, "chat")
    append_stream(
        timely_replies(messages, responses), chat, "timely_replies"
    ).awaitTermination()
    return chat.read("timely_replies")


STREAM_REPLY_MATCH_SQL = """
    SELECT DISTINCT response_id, conv_id, turn, (epoch_us(received_at) - epoch_us(sent_at)) // 1000 AS latency_ms,
           status >= 400 AS is_error
    FROM analyst_responses JOIN chat_messages USING (conv_id, turn)
    WHERE role = 'user' AND received_at BETWEEN sent_at AND sent_at + INTERVAL 50 SECOND"""


def stream_conversation_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last five messages of each conversation from a message stream."""
    chat = scratch_layer(spark, "chat")
    track_conversation_memory(
        _replay_table(spark, data_dir, "chat_messages", schemas.MESSAGES_SCHEMA), chat
    ).awaitTermination()
    return read_conversation_memory(chat)


STREAM_CONVERSATION_MEMORY_SQL = f"""
    SELECT conv_id, CAST(count(*) AS INTEGER) AS kept_messages, min(turn) AS first_turn, max(turn) AS last_turn,
           string_agg(role || ': ' || text, chr(10) ORDER BY turn) AS memory
    FROM (FROM {MESSAGES_SQL} QUALIFY rank() OVER (PARTITION BY conv_id ORDER BY turn DESC) <= 5) GROUP BY 1"""
