"""Format chat transcripts as training text with a loss mask, using only native Spark expressions.

The template is ChatML. Consecutive turns with the same role are merged into one message and delimited by a
separator, so the original turns can still be parsed::

    <|im_start|>user
    Hello<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes<|im_end|>

Every special token begins with ``<|``. In message text, that sequence is escaped by inserting a backslash between
the two characters, in addition to any already there, so the text cannot open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.llm.digests import streamed_digests
from tierforge.operators.ordering import SlicedOrder
from tierforge.sources.scratch import stage

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_MESSAGES = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: bigint, length: bigint>>"


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 512,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Format turns into rows of ``conv_id``, ``segment``, ``is_last``, ``text``, ``n_messages`` and ``loss_spans``.

    Loss spans (zero-based start and length, in code points) cover exactly the text of ``trained_roles``. Each
    conversation produces one row, segment 0, unless it has more than ``turns_per_segment`` turns. Longer
    conversations are split into multiple segments, which are formatted in parallel.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null conversation id form a single conversation.
    """
    content = (
        F.coalesce(column(name), F.lit("")).alias(alias)
        for name, alias in ((role, "role"), (text, "text"))
    )
    sort_key = F.struct(
        column(turn).isNull().alias("unnumbered"),
        column(turn).alias("number"),
        *content,
    )
    rows = _assign_segments(
        turns.select(column(conv_id).alias("conv_id"), sort_key.alias("turn")),
        turns_per_segment,
    )
    collected_turns = F.flatten(F.collect_list(F.array_repeat("turn", F.col("copies"))))
    segments = rows.groupBy("conv_id", "segment").agg(
        F.bool_or("is_last").alias("is_last"),
        F.sort_array(collected_turns).alias("turns"),
    )
    return segments.withColumn("messages", _merge_adjacent(F.col("turns"))).select(
        "conv_id",
        "segment",
        "is_last",
        F.array_join(F.transform("messages", _render_message), "").alias("text"),
        F.size("messages").cast("bigint").alias("n_messages"),
        _compute_loss_spans(F.col("messages"), trained_roles).alias("loss_spans"),
    )


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from formatted text, for auditing against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256`` covers the text
    in the loss spans. Single-segment conversations are hashed within their row. Longer ones are hashed
    incrementally, so no task has to hold all their segments in memory.
    """
    turns = formatted.withColumn("turns", parse_turns(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = turns.withColumns(
        {
            "said": F.array_join(lines, ""),
            "trained": extract_masked_text(F.col("text"), F.col("loss_spans")),
        }
    )
    digest_cols = {"turns_sha256": "said", "loss_sha256": "trained"}
    is_unsplit = F.expr("segment = 0 AND is_last")
    segments = stage(
        parsed.select(
            "conv_id",
            "segment",
            "n_messages",
            F.size("turns").alias("n_turns"),
            F.length("trained").alias("loss_chars"),
            F.length("text").alias("formatted_chars"),
            *(
                F.when(is_unsplit, F.sha2(text, 256)).alias(digest)
                for digest, text in digest_cols.items()
            ),
            *(
                F.when(~is_unsplit, F.col(text)).alias(text)
                for text in digest_cols.values()
            ),
        )
    )
    multi_segment_digests = streamed_digests(
        segments.dropna(subset="said"), "conv_id", "segment", digest_cols
    )
    conversations = segments.unionByName(
        multi_segment_digests, allowMissingColumns=True
    ).groupBy("conv_id")
    return conversations.agg(
        F.sum("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        F.max("loss_sha256").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into individual, unescaped turns as ``array<struct<role, text>>``."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(START) + 1)))
        texts = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(END)), ""), parse_message
        )
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text in the loss spans."""
    texts = F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _assign_segments(turns: DataFrame, size: int) -> DataFrame:
    """Assign turns to segments by position, returning the number of ``copies`` per distinct turn and ``segment``.

    Duplicates are counted before the shuffle, and very large conversations are numbered in slices.
    """
    counts = SlicedOrder(turns, ["conv_id"], "turn").annotate(
        turns.groupBy("conv_id", "turn").count(),
        following={"next": F.col("count")},
        running_sum={"end": F.col("count")},
    )
    start = F.col("end") - F.col("count")
    end = F.col("end")
    segment = F.col("segment")
    exploded = counts.withColumn(
        "segment",
        F.explode(F.sequence(F.floor(start / size), F.floor((end - 1) / size))),
    )
    copies = F.least(end, (segment + 1) * size) - F.greatest(start, segment * size)
    is_last = F.col("next").isNull() & (end <= (segment + 1) * size)
    return exploded.select(
        "conv_id",
        "segment",
        "turn",
        copies.cast("int").alias("copies"),
        is_last.alias("is_last"),
    )


def _merge_adjacent(turns: Column) -> Column:
    def merge_turn(messages: Column, turn: Column) -> Column:
        role = F.url_encode(turn["role"])
        texts = F.array(escape(turn["text"]))
        last = F.try_element_at(messages, F.lit(-1))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        merged = F.array_append(
            preceding, last.withField("texts", F.concat(last["texts"], texts))
        )
        appended = F.array_append(
            messages, F.struct(role.alias("role"), texts.alias("texts"))
        )
        return F.when(last["role"] == role, merged).otherwise(appended)

    return F.aggregate(turns, F.array().cast(_MESSAGES), merge_turn)


def _render_message(message: Column) -> Column:
    return F.concat(
        F.lit(START),
        message["role"],
        F.lit("\n"),
        F.array_join(message["texts"], SEPARATOR),
        F.lit(END),
    )


def _compute_loss_spans(messages: Column, trained_roles: Sequence[str]) -> Column:
    """Compute the text spans of ``trained_roles`` by folding over the messages with a running offset."""

    def advance(acc: Column, num_chars: Column | int) -> Column:
        return acc.withField("offset", acc["offset"] + num_chars)

    def add_message(outer_acc: Column, message: Column) -> Column:
        def add_text(acc: Column, text: Column) -> Column:
            span = F.struct(
                acc["offset"].alias("start"),
                F.length(text).cast("bigint").alias("length"),
            )
            spans = F.when(
                message["role"].isin(*trained_roles), F.array_append(acc["spans"], span)
            )
            return advance(acc, F.length(text) + len(SEPARATOR)).withField(
                "spans", F.coalesce(spans, acc["spans"])
            )

        after_header = advance(outer_acc, F.length(message["role"]) + len(START) + 1)
        return F.aggregate(
            message["texts"],
            after_header,
            add_text,
            lambda acc: advance(acc, len(END) - len(SEPARATOR)),
        )

    initial = F.struct(
        F.lit(0).cast("bigint").alias("offset"), F.array().cast(_SPANS).alias("spans")
    )
    return F.aggregate(messages, initial, add_message)["spans"]
