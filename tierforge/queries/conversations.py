"""Queries over the stored chat history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierforge.assistant import conversations, rules
from tierforge.assistant.messages import user_questions
from tierforge.assistant.standalone import build_standalone_queries
from tierforge.assistant.translation import simplify_questions
from tierforge.queries.inputs import (
    INFERRED_QUESTION_MARKER_SQL,
    MESSAGES_SQL,
    read,
    terms_sql,
)

_QUESTION_TERMS_SQL = f"(SELECT conv_id, turn, {terms_sql('question')} AS terms FROM {MESSAGES_SQL} WHERE role = 'user')"


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "chat_messages")


def content_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages into one row per text item, suggestion or SQL statement."""
    return conversations.explode_content_items(_read_messages(spark, data_dir))


CONTENT_EXPLODE_SQL = f"""
    WITH items AS (
        SELECT conv_id, turn, role, generate_subscripts(content, 1) - 1 AS item_index, unnest(content) AS item
        FROM {MESSAGES_SQL})
    SELECT conv_id, turn, CAST(item_index AS INTEGER) AS item_index,
           CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS suggestion_index, role, item.type AS item_type,
           unnest(entries) AS item_value
    FROM (SELECT *, CASE item.type WHEN 'text' THEN [item.text] WHEN 'sql' THEN [item.statement]
                                   WHEN 'suggestions' THEN item.suggestions END AS entries FROM items)"""


def conversation_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each conversation's JSON request payload for the question-answering service."""
    return conversations.build_request_payloads(_read_messages(spark, data_dir))


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with up to five preceding messages as context text."""
    return conversations.questions_with_history(_read_messages(spark, data_dir))


HISTORY_WINDOW_SQL = f"""
    SELECT conv_id, turn, text AS question, CAST(count(*) OVER w AS INTEGER) AS history_count,
           coalesce(string_agg(role || ': ' || text, chr(10)) OVER w, '') AS history
    FROM {MESSAGES_SQL} WINDOW w AS (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY role = 'user'"""


def question_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user message into the original and inferred questions, and derive the search text."""
    return conversations.split_questions(_read_messages(spark, data_dir))


QUESTION_SPLIT_SQL = f"""
    SELECT conv_id, turn, parts[1] AS asked,
           CASE WHEN len(parts) > 1 THEN content[1].text[length(asked || {INFERRED_QUESTION_MARKER_SQL}) + 1:] END AS inferred,
           trim(replace(coalesce(inferred, asked), '''', ''), ' ') AS search_text
    FROM (SELECT *, string_split(content[1].text, {INFERRED_QUESTION_MARKER_SQL}) AS parts FROM {MESSAGES_SQL}) WHERE role = 'user'"""


def chart_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a chart type and axes for each question using fixed precedence rules."""
    return rules.recommend_charts(user_questions(_read_messages(spark, data_dir))).drop(
        "question"
    )


CHART_RECOMMEND_SQL = f"""
    WITH chosen AS (
        SELECT conv_id, turn,
               CASE WHEN terms && ['trend', 'trends', 'daily', 'hourly']
                      OR contains(' ' || array_to_string(terms, ' ') || ' ', ' over time ') THEN 'line'
                    WHEN terms && ['correlation', 'relationship'] THEN 'scatter'
                    WHEN terms && ['distribution', 'spread', 'variation'] THEN 'histogram'
                    WHEN terms && ['percentage', 'proportion', 'breakdown'] THEN 'pie' ELSE 'bar' END AS chart_type,
               [t FOR t IN terms IF t IN ('temperature', 'vibration', 'power', 'pressure', 'humidity', 'units',
                                          'defects', 'downtime')] AS measures
        FROM {_QUESTION_TERMS_SQL})
    SELECT conv_id, turn, chart_type,
           CASE WHEN chart_type = 'line' THEN 'ts' WHEN chart_type IN ('scatter', 'histogram') THEN measures[1]
                ELSE 'machine_type' END AS x_axis,
           CASE chart_type WHEN 'scatter' THEN [m FOR m IN measures IF m <> measures[1]][1]
                           WHEN 'histogram' THEN 'count' ELSE measures[1] END AS y_axis
    FROM chosen"""


def intent_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each question as a data, suggestion or action request using only the label descriptions."""
    return rules.classify_by_description(
        user_questions(_read_messages(spark, data_dir))
    ).drop("question")


_INTENT_SCORES_SQL = ", ".join(
    f"len(list_intersect(terms, {[intent, *description.split()]}))"
    for intent, description in rules.INTENTS.items()
)

INTENT_CLASSIFY_SQL = f"""
    SELECT conv_id, turn,
           CASE WHEN score > 0 THEN {list(rules.INTENTS)}[list_position(scores, score)] END AS intent, score
    FROM (SELECT *, [{_INTENT_SCORES_SQL}] AS scores, CAST(list_max(scores) AS INTEGER) AS score FROM {_QUESTION_TERMS_SQL})"""


def suggestion_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each suggested question is offered and accepted."""
    return conversations.suggestion_acceptance_rates(_read_messages(spark, data_dir))


SUGGESTION_UPTAKE_SQL = f"""
    WITH offers AS (
        SELECT DISTINCT conv_id, turn + 1 AS turn, unnest(item.suggestions) AS suggestion
        FROM (SELECT conv_id, turn, unnest(content) AS item FROM chat_messages WHERE role = 'analyst')
        WHERE item.type = 'suggestions')
    SELECT suggestion, count(*) AS offered, count(*) FILTER (role = 'user' AND question = suggestion) AS taken,
           taken / offered AS take_rate
    FROM offers LEFT JOIN {MESSAGES_SQL} USING (conv_id, turn) WHERE suggestion IS NOT NULL GROUP BY 1"""


def statement_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uses of each generated SQL statement and the executions a cache would save."""
    return conversations.statement_usage(_read_messages(spark, data_dir))


STATEMENT_REUSE_SQL = f"""
    SELECT item.statement AS statement, count(*) AS uses, count(DISTINCT conv_id) AS conversations,
           count(*) - 1 AS saved_runs, min(sent_at) AS first_used, max(sent_at) AS last_used
    FROM (SELECT conv_id, sent_at, unnest(content) AS item FROM {MESSAGES_SQL})
    WHERE item.type = 'sql' AND item.statement IS NOT NULL GROUP BY 1"""


def question_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each user question as one simple sentence about the factory readings."""
    return simplify_questions(_read_messages(spark, data_dir))


def history_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each question and its recent history into a standalone search query."""
    return build_standalone_queries(_read_messages(spark, data_dir))
