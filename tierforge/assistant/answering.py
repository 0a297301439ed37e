"""Answer new questions: translate them to SQL, run the queries and append the replies to the chat history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierforge.assistant.answers import ResultCache, paginate_statements
from tierforge.assistant.messages import (
    ANALYST,
    MESSAGE_KEY,
    REWORDING_MARKER,
    SQL,
    SUGGESTIONS,
    TEXT,
    USER,
    user_questions,
)
from tierforge.assistant.translation import translate
from tierforge.functions.names import column
from tierforge.operators.skew import filter_by_batch_keys, join_lookup
from tierforge.plans.sql import EMPTY, ROWS
from tierforge.session import run_concurrently
from tierforge.sources.frames import union_all
from tierforge.sources.schemas import CONTENT_ITEM_TYPE
from tierforge.sources.scratch import stage
from tierforge.sources.table import Table

FIGURE_SCHEMA = "statement_id string, group_label string, figure double"


def answer_questions(
    questions: DataFrame, vocabulary: DataFrame, cache: ResultCache, history: Table
) -> DataFrame:
    """Deduplicate and answer rows of ``conv_id``, ``turn``, ``question``, ``semantic_model`` and ``sent_at``.

    Each question is appended to the history, with its reply at the next turn. Existing turns are skipped, so reruns
    are idempotent. Follow-ups can use previously stored questions as context. Returns the translations with their
    ``outcome``: ``rows``, ``empty``, ``suggestions`` or ``error``.
    """
    batch = stage(
        questions.select(
            *MESSAGE_KEY, "question", "semantic_model", "sent_at"
        ).distinct()
    )
    existing_messages = stage(filter_by_batch_keys(batch, history.read(), ["conv_id"]))
    previous = user_questions(existing_messages, "semantic_model", "sent_at").join(
        batch, MESSAGE_KEY, "left_anti"
    )
    translated = translate(
        batch.unionByName(previous).withColumn("model_path", F.col("semantic_model")),
        vocabulary,
    )
    answers = stage(
        cache.run(translated.join(batch, MESSAGE_KEY, "left_semi")).fillna(
            {"outcome": SUGGESTIONS}
        )
    )

    question_text = F.concat_ws(
        REWORDING_MARKER, F.coalesce("question", F.lit("")), "interpretation"
    )
    questions = _build_messages(
        answers, USER, 0, [_build_item(TEXT, text=question_text)]
    )
    replies = _build_messages(answers, ANALYST, 1, _build_reply_items()).join(
        batch, MESSAGE_KEY, "left_anti"
    )
    new_messages = questions.union(replies).join(
        existing_messages, MESSAGE_KEY, "left_anti"
    )
    if not new_messages.isEmpty():
        history.append(new_messages)
    return answers


def with_figures(answers: DataFrame, cache: ResultCache, figures: Table) -> DataFrame:
    """Join each answer to the group label and first measure of every result row. Answers without rows get nulls."""

    def extract_figures(result: Row) -> DataFrame:
        df = cache.result(result.statement_id).read()
        *group_columns, figure = map(column, df.columns[: result.group_count + 1])
        label = F.when(
            F.lit(bool(group_columns)),
            F.concat_ws(" / ", *(col.cast("string") for col in group_columns)),
        )
        return df.select(F.lit(result.statement_id), label, figure.cast("double")).toDF(
            *figures.schema.names
        )

    results = (
        answers.filter(F.col("outcome") == ROWS)
        .select("statement_id", "group_count")
        .distinct()
    )
    for page in paginate_statements(
        results.join(figures.create(FIGURE_SCHEMA).read(), "statement_id", "left_anti")
    ):
        figures.append(
            union_all(
                run_concurrently(answers.sparkSession, extract_figures, page)
            ).hint("rebalance")
        )
    return join_lookup(answers, figures.read(), ["statement_id"])


def _build_messages(
    answers: DataFrame, role: str, turn_offset: int, items: list[Column]
) -> DataFrame:
    return answers.select(
        "conv_id",
        (F.col("turn") + turn_offset).alias("turn"),
        F.lit(role).alias("role"),
        F.array_compact(F.array(items)).alias("content"),
        "semantic_model",
        "sent_at",
    )


def _build_reply_items() -> list[Column]:
    outcome = F.col("outcome")
    text = (
        F.when(outcome == ROWS, F.col("interpretation"))
        .when(
            outcome == EMPTY,
            F.concat("interpretation", F.lit(" There is no such data.")),
        )
        .when(outcome != SUGGESTIONS, F.concat(F.lit("The query failed: "), "message"))
        .when(
            F.size("suggestions") == 0,
            "This conversation has no usable semantic model.",
        )
        .otherwise(
            F.concat_ws(
                " Not understood: ",
                F.lit("I cannot answer that from the data."),
                "ignored",
            )
        )
    )
    return [
        _build_item(TEXT, text=text),
        F.when(
            outcome.isin(ROWS, EMPTY), _build_item(SQL, statement=F.col("statement"))
        ),
        F.when(
            outcome == SUGGESTIONS,
            _build_item(SUGGESTIONS, suggestions=F.col("suggestions")),
        ),
    ]


def _build_item(item_type: str, **fields: Column) -> Column:
    values = (F.lit(fields.get(name)) for name in ("text", "suggestions", "statement"))
    return F.struct(F.lit(item_type), *values).cast(CONTENT_ITEM_TYPE)
