"""Column expressions for chat messages, whose ``content`` is an array of text, suggestions and SQL items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These columns identify a message. Rows with the same key are duplicates of one delivery.
MESSAGE_KEY = ["conv_id", "turn"]

# The service's wire values: roles, item types, and the delimiter between the original and rewritten question.
USER, ANALYST = "user", "analyst"
TEXT = "text"
SUGGESTIONS = "suggestions"
SQL = "sql"
REWORDING_MARKER = "\n Inferred question: "

# Number of preceding messages included in a question's context.
HISTORY_LENGTH = 5


def filter_items_by_type(item_type: str, content: Column | str = "content") -> Column:
    return F.filter(content, lambda item: item["type"] == item_type)


def message_text() -> Column:
    """Join a message's text items with newlines, returning an empty string if there are none."""
    return F.concat_ws("\n", filter_items_by_type(TEXT)["text"])


def format_transcript_line(text: Column | str) -> Column:
    return F.concat("role", F.lit(": "), text)


def first_item_text() -> Column:
    """Return the first item's text. In a user message, this is the question and usually its rewritten form."""
    return F.get("content", 0)["text"]


def before_marker(text: Column) -> Column:
    return F.substring_index(text, REWORDING_MARKER, 1)


def after_marker(text: Column) -> Column:
    """Return the text after the first marker, or null if there is no marker."""
    marker_position = F.instr(text, REWORDING_MARKER)
    return F.when(
        marker_position > 0, F.substr(text, marker_position + len(REWORDING_MARKER))
    )


def original_question() -> Column:
    """Return the question as the user typed it, without the rewrite, or an empty string if there is no text."""
    return F.coalesce(before_marker(first_item_text()), F.lit(""))


def user_questions(messages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per user message, with its ``question`` and any ``extra_columns``."""
    user_messages = messages.filter(F.col("role") == USER)
    return user_messages.select(
        *MESSAGE_KEY, original_question().alias("question"), *extra_columns
    ).distinct()
