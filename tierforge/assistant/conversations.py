"""Flatten, reassemble and summarise stored chat history. Redelivered messages are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.messages import (
    ANALYST,
    HISTORY_LENGTH,
    MESSAGE_KEY,
    SQL,
    SUGGESTIONS,
    TEXT,
    USER,
    after_marker,
    before_marker,
    filter_items_by_type,
    message_text,
    first_item_text,
    format_transcript_line,
    user_questions,
)
from tierforge.functions.text import without
from tierforge.operators.ordering import SlicedOrder, top_n_per_group

TURNS_PER_PAGE = 1024


def explode_content_items(messages: DataFrame) -> DataFrame:
    """Explode message content into one row per text, suggestion or SQL statement. Other item types are dropped."""
    deduplicated = messages.select(*MESSAGE_KEY, "role", "content").distinct()
    items = deduplicated.select(
        "*", F.posexplode("content").alias("item_index", "item")
    )
    item_type = F.col("item.type")
    values = (
        F.when(item_type == TEXT, F.array("item.text"))
        .when(item_type == SQL, F.array("item.statement"))
        .when(item_type == SUGGESTIONS, F.col("item.suggestions"))
    )
    return items.select(
        "*", F.posexplode(values).alias("suggestion_index", "item_value")
    ).select(
        *MESSAGE_KEY,
        "item_index",
        "suggestion_index",
        "role",
        item_type.alias("item_type"),
        "item_value",
    )


def split_questions(messages: DataFrame) -> DataFrame:
    """Split each user message into the original question and its rewrite, and derive the document search text."""
    texts = (
        messages.filter(F.col("role") == USER)
        .select(*MESSAGE_KEY, first_item_text().alias("text"))
        .distinct()
    )
    original = before_marker(F.col("text"))
    rewritten = after_marker(F.col("text"))
    search_text = F.trim(without(F.coalesce(rewritten, original), "'"))
    return texts.select(
        *MESSAGE_KEY,
        original.alias("asked"),
        rewritten.alias("inferred"),
        search_text.alias("search_text"),
    )


def questions_with_history(
    messages: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each user message with a transcript of up to ``history_length`` preceding messages."""
    texts = messages.select(
        *MESSAGE_KEY, "role", message_text().alias("question")
    ).distinct()
    order = SlicedOrder(messages, ["conv_id"], "turn")
    return (
        order.preceding(
            texts, "lines", format_transcript_line("question"), history_length
        )
        .filter(F.col("role") == USER)
        .select(
            *MESSAGE_KEY,
            "question",
            F.size("lines").alias("history_count"),
            F.array_join("lines", "\n").alias("history"),
        )
    )


def get_pending_questions(
    messages: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """For each conversation ending in a user message, return that message and its history as ``query_text``."""
    texts = messages.select(
        *MESSAGE_KEY, "role", message_text().alias("text")
    ).distinct()
    recent_messages = top_n_per_group(
        texts, ["conv_id"], [F.desc("turn")], history_length + 1
    )
    transcript = F.array_join(
        F.sort_array(F.collect_list(F.struct("turn", "text")))["text"], " "
    )
    conversations = recent_messages.groupBy("conv_id").agg(
        F.max_by("role", "turn").alias("role"),
        without(transcript, "'").alias("query_text"),
    )
    return conversations.filter(F.col("role") == USER).drop("role")


def build_request_pages(
    messages: DataFrame, turns_per_page: int = TURNS_PER_PAGE
) -> DataFrame:
    """Serialise each conversation's messages to JSON, in pages of consecutive turns to bound the group size."""
    document = F.to_json(
        F.struct("role", "content", "request_id"), {"ignoreNullFields": "true"}
    )
    serialised = messages.select(
        *MESSAGE_KEY, "role", "semantic_model", document.alias("document")
    ).distinct()
    model = F.when(
        F.col("semantic_model").isNotNull(), F.struct("turn", "semantic_model")
    )
    return serialised.groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_page).alias("page")
    ).agg(
        F.count("*").alias("message_count"),
        _concat_ordered("role", "turn").alias("roles"),
        _concat_ordered("document", "turn").alias("documents"),
        F.max(model).alias("model"),
    )


def build_request_payloads(
    messages: DataFrame, turns_per_page: int = TURNS_PER_PAGE
) -> DataFrame:
    """Build each conversation's JSON request from its ordered messages and most recently selected semantic model.

    Pages are serialised and sorted in parallel, then concatenated into a single value. Conversations that exceed
    Spark's 2 GB limit per value must be sent in pages using ``build_request_pages``.
    """
    conversations = (
        build_request_pages(messages, turns_per_page)
        .groupBy("conv_id")
        .agg(
            F.sum("message_count").alias("message_count"),
            _concat_ordered("roles", "page").alias("roles"),
            _concat_ordered("documents", "page").alias("documents"),
            F.max("model")["semantic_model"].alias("model"),
        )
    )
    model_json = F.to_json(
        F.struct(F.concat(F.lit("@"), "model").alias("semantic_model_file"))
    )
    json_suffix = F.when(F.col("model").isNull(), "}").otherwise(
        F.overlay(model_json, F.lit(","), 1)
    )
    return conversations.select(
        "conv_id",
        "message_count",
        "roles",
        F.substring_index("model", "/", -1).alias("model_file"),
        F.concat(F.lit('{"messages":['), "documents", F.lit("]"), json_suffix).alias(
            "request"
        ),
    )


def suggestion_acceptance_rates(messages: DataFrame) -> DataFrame:
    """Compute how often each suggested question was offered and how often the user asked it in the next turn."""
    offered = F.array_distinct(
        F.array_compact(
            F.flatten(F.array_compact(filter_items_by_type(SUGGESTIONS)["suggestions"]))
        )
    )
    offers = messages.filter(F.col("role") == ANALYST).select(
        *MESSAGE_KEY, offered.alias("offered")
    )
    offers = offers.filter(F.size("offered") > 0).distinct()
    replies = user_questions(messages).withColumn("turn", F.col("turn") - 1)
    outcomes = offers.join(replies, MESSAGE_KEY, "left").select(
        F.explode("offered").alias("suggestion"), "question"
    )
    counts = outcomes.groupBy("suggestion").agg(
        F.count("*").alias("offered"),
        F.count_if(F.col("question") == F.col("suggestion")).alias("taken"),
    )
    return counts.withColumn("take_rate", F.col("taken") / F.col("offered"))


def statement_usage(messages: DataFrame) -> DataFrame:
    """Count the occurrences of each SQL statement and the executions saved by caching on its exact text."""
    statements = F.array_compact(filter_items_by_type(SQL)["statement"])
    uses = messages.select(
        *MESSAGE_KEY, "sent_at", F.posexplode(statements).alias("position", "statement")
    ).distinct()
    return uses.groupBy("statement").agg(
        F.count("*").alias("uses"),
        F.count_distinct("conv_id").alias("conversations"),
        (F.count("*") - 1).alias("saved_runs"),
        F.min("sent_at").alias("first_used"),
        F.max("sent_at").alias("last_used"),
    )


def _concat_ordered(value_column: str, order_column: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_column, value_column)))[
            value_column
        ],
        ",",
    )
