"""Queries that parse analyst service responses, execute their SQL and chart the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.assistant.answer_charts import write_answer_charts
from tierforge.assistant.answers import ResultCache, answer_responses
from tierforge.assistant.chart_choice import CHOICE_COLUMNS, choose_charts
from tierforge.assistant.insights import describe_answers
from tierforge.assistant.messages import (
    MESSAGE_KEY,
    SQL,
    filter_items_by_type,
    message_text,
)
from tierforge.assistant.responses import (
    HISTORY_SCHEMA,
    append_replies,
    daily_error_rates,
    parse_responses,
)
from tierforge.plans.sql import SqlRunner
from tierforge.queries.inputs import MESSAGES_SQL, read
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import scratch_layer

_PARSED_RESPONSES_SQL = """(
    WITH bodies AS (
        SELECT DISTINCT *, if(json_type(try_cast(content AS JSON)) = 'OBJECT', try_cast(content AS JSON), NULL) AS body
        FROM analyst_responses)
    SELECT *, CASE WHEN status < 400 AND json_type(body, '$.message.content') = 'ARRAY' THEN 'ok'
                   WHEN status >= 400 AND body IS NOT NULL THEN 'error' ELSE 'malformed' END AS outcome,
           if(outcome = 'ok', json_extract(body, '$.message.content[*]'), NULL) AS items,
           if(outcome = 'malformed', NULL, body ->> 'request_id') AS request_id,
           if(outcome = 'error', body ->> 'error_code', NULL) AS error_code,
           if(outcome = 'error', body ->> 'message', NULL) AS error_message
    FROM bodies)"""


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "analyst_responses")


def _create_readings_cache(spark: SparkSession, data_dir: str) -> ResultCache:
    return ResultCache(
        scratch_layer(spark, "answers"),
        SqlRunner(spark).expose(Layer(spark, data_dir), ["raw_readings"]),
    )


def response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response into typed columns and classify it as ok, error or malformed."""
    parsed_df = parse_responses(
        _read_responses(spark, data_dir).select("response_id", "status", "content")
    )
    first_statement = F.get(
        F.array_compact(filter_items_by_type(SQL, "items")["statement"]), 0
    )
    return parsed_df.select(
        "response_id",
        "status",
        "outcome",
        "request_id",
        F.array_size("items").alias("item_count"),
        first_statement.alias("first_statement"),
        "error_code",
        "error_message",
    ).distinct()


RESPONSE_PARSE_SQL = f"""
    SELECT response_id, status, outcome, request_id, CAST(len(items) AS INTEGER) AS item_count,
           list_any_value([i ->> 'statement' FOR i IN items IF (i ->> 'type') = 'sql']) AS first_statement,
           error_code, error_message
    FROM {_PARSED_RESPONSES_SQL}"""


def response_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analyst service's error rate and most frequent error code per day."""
    return daily_error_rates(_read_responses(spark, data_dir))


RESPONSE_ERROR_RATES_SQL = f"""
    WITH coded AS (
        SELECT CAST(received_at AS DATE) AS response_day,
               if(status >= 400, coalesce(error_code, 'unknown'), NULL) AS code,
               count(code) OVER (PARTITION BY response_day, code) AS n
        FROM {_PARSED_RESPONSES_SQL})
    SELECT response_day, count(*) AS responses, count(code) AS errors, errors / responses AS error_rate,
           first(code ORDER BY n DESC, code) AS top_error_code
    FROM coded GROUP BY 1"""


def analyst_reply_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append analyst replies for unanswered questions to the chat history, and return all messages."""
    chat_layer = scratch_layer(spark, "chat")
    history_table = chat_layer.table("history").attach(
        Layer(spark, data_dir).location("chat_messages"), schema=HISTORY_SCHEMA
    )
    append_replies(
        history_table,
        _read_responses(spark, data_dir),
        chat_layer.table("unreadable_responses"),
    )
    messages_df = history_table.read().select(
        *MESSAGE_KEY,
        "role",
        F.coalesce("origin", F.lit("stored")).alias("origin"),
        F.coalesce(F.array_size("content"), F.lit(0)).alias("item_count"),
        message_text().alias("message_text"),
    )
    return messages_df.distinct()


ANALYST_REPLY_APPEND_SQL = f"""
    WITH stored AS {MESSAGES_SQL},
    latest AS (SELECT DISTINCT ON (conv_id, turn) * FROM {_PARSED_RESPONSES_SQL} ORDER BY received_at DESC, response_id DESC)
    SELECT conv_id, turn, role, 'stored' AS origin, CAST(coalesce(len(content), 0) AS INTEGER) AS item_count,
           text AS message_text
    FROM stored
    UNION ALL
    SELECT conv_id, turn + 1, 'analyst', if(outcome = 'ok', 'reply', 'error'), CAST(coalesce(len(items), 1) AS INTEGER),
           if(outcome = 'ok',
              coalesce(list_aggregate([i ->> 'text' FOR i IN items IF (i ->> 'type') = 'text'],
                                      'string_agg', chr(10)), ''),
              concat('response code: ', status, '; request-id: ', request_id, '; error code: ', error_code,
                     '; message: ', error_message))
    FROM latest r
    WHERE outcome <> 'malformed'
      AND EXISTS (FROM stored s WHERE s.conv_id = r.conv_id AND s.turn = r.turn AND role = 'user')
      AND NOT EXISTS (FROM stored s WHERE s.conv_id = r.conv_id AND s.turn = r.turn + 1)"""


def analyst_answer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each response's SQL against the readings and record the outcome: rows, empty result, error or rejection."""
    answers_df = answer_responses(
        _read_responses(spark, data_dir), _create_readings_cache(spark, data_dir)
    )
    outcome_columns = "outcome", "row_count", "column_count", "chartable", "message"
    return answers_df.select(
        "response_id", "item_index", *MESSAGE_KEY, *outcome_columns
    )


def _select_charts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ResultCache]:
    cache = _create_readings_cache(spark, data_dir)
    chart_specs_table = scratch_layer(spark, "charts").table("chart_choices")
    answers_df = answer_responses(_read_responses(spark, data_dir), cache)
    chart_specs_table.replace(
        choose_charts(answers_df, read(spark, data_dir, "chat_messages"), cache)
    )
    return chart_specs_table.read(), cache


def answer_chart_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the chart type and axes for each answer based on both its question and its query result."""
    chart_specs_df, _ = _select_charts(spark, data_dir)
    return chart_specs_df.select("response_id", "item_index", *CHOICE_COLUMNS)


def chart_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate axis labels and three or four insights per measure for each answer that returned rows."""
    return describe_answers(
        *_select_charts(spark, data_dir),
        scratch_layer(spark, "charts").table("insights"),
    )


def answer_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for all series and measures of the chart selected for each distinct answer."""
    points_table = scratch_layer(spark, "charts").table("answer_points")
    write_answer_charts(*_select_charts(spark, data_dir), points_table)
    return points_table.read()
