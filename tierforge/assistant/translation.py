"""Translate questions into a plain sentence or SQL, with suggestions for those that cannot be answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.interpretation import interpret
from tierforge.assistant.messages import MESSAGE_KEY, SQL, SUGGESTIONS, user_questions
from tierforge.assistant.semantics import (
    AGGREGATE_WORDS,
    DIMENSION,
    FACTORY_MODEL,
    MEASURE,
    ROWS,
    SemanticModel,
)
from tierforge.assistant.statements import (
    PORTION,
    RANKING,
    form,
    group_count,
    with_statement,
)
from tierforge.assistant.wordings import (
    COMPARISONS,
    FREQUENCY,
    LISTING,
    RELATION,
    SHARE,
    SPREAD,
    SUMMARY,
)
from tierforge.functions.text import (
    fill_chosen_template,
    fill_template,
    listed,
    map_lookup,
)
from tierforge.operators.skew import join_lookup
from tierforge.sources.frames import union_all
from tierforge.sources.scratch import stage

SENTENCE_TEMPLATES = {
    SUMMARY: "Show the {figures}{for_each}{scope}.",
    RANKING: "List the {ranked} with the {direction} {figures}{scope}.",
    RELATION: "Show the correlation between {names}{for_each}{scope}.",
    SPREAD: "Show the distribution of {names}{for_each}{scope}.",
    SHARE: "Show the share of total {names}{for_each}{scope}.",
    PORTION: "Show the share of total {names}{scope}.",
    FREQUENCY: "Count the readings with any {names}{for_each}{scope}.",
    LISTING: "List every reading of {names} with its time{for_each}{scope}.",
}
OPERATOR_WORDS = {
    "IN": "is",
    "NOT IN": "is not",
    "BETWEEN": "is between",
    **{operator: f"is {phrases[0]}" for operator, phrases in COMPARISONS.items()},
}

SUGGESTED_QUESTIONS = (
    "What is the maximum {first}?",
    "What is the average {last} per {dimension}?",
    "Which {dimension} has the highest {first}?",
)


def simplify_questions(
    messages: DataFrame, model: SemanticModel = FACTORY_MODEL
) -> DataFrame:
    """Rewrite each user question as one sentence that refers only to data in the model's table.

    ``ignored`` lists the omitted parts of the question. Non-data questions become requests for suggestions,
    with ``is_about_data`` set to false.
    """
    questions = stage(
        user_questions(messages, "sent_at", F.lit(model.path).alias("model_path"))
    )
    parsed = interpret(questions, model.vocabulary(messages.sparkSession))
    is_about_data = F.col("is_for_data") & (F.size("figures") > 0)
    topic = F.coalesce(
        F.nullif(_format_measure_labels(), F.lit("")), F.lit(f"the {model.rows_are}")
    )
    simplified = F.when(is_about_data, _render_sentence()).otherwise(
        F.format_string("Suggest questions about %s.", topic)
    )
    return parsed.select(
        *MESSAGE_KEY,
        "question",
        simplified.alias("simplified"),
        is_about_data.alias("is_about_data"),
        _format_ignored_parts(),
    )


def translate(
    questions: DataFrame, vocabulary: DataFrame, values: DataFrame | None = None
) -> DataFrame:
    """Add a SQL ``statement`` to each question, or ``suggestions`` that its model can answer.

    Takes the same inputs as ``interpret``. ``interpretation`` describes what the SQL computes, ``group_count`` is its
    number of grouping columns, and ``ignored`` lists the unsupported parts of the question. A question only gets SQL
    if all of its ignored parts are ``asides``.
    """
    translated = join_lookup(
        with_statement(interpret(questions, vocabulary, values)),
        _build_suggestions(vocabulary),
        ["model_path"],
    )
    is_answerable = (F.size("figures") > 0) & (F.size("obstacles") == 0)
    return translated.select(
        *questions.columns,
        F.when(is_answerable, SQL).otherwise(SUGGESTIONS).alias("reply_type"),
        F.when(is_answerable, _render_sentence()).alias("interpretation"),
        F.when(is_answerable, F.col("statement")).alias("statement"),
        F.when(is_answerable, group_count()).alias("group_count"),
        F.when(~is_answerable, F.coalesce("suggestions", F.array())).alias(
            "suggestions"
        ),
        _format_ignored_parts(),
    )


def translate_conversations(
    messages: DataFrame,
    table: DataFrame,
    vocabulary: DataFrame | None = None,
    fallback: SemanticModel = FACTORY_MODEL,
) -> DataFrame:
    """Answer each conversation's latest question with SQL or with newline-separated suggested questions.

    Each question is parsed with its own ``semantic_model`` if that is in the vocabulary, otherwise with ``fallback``.
    Dimension values found in ``table`` are also recognised.
    """
    vocabulary = stage(
        union_all(
            filter(None, [fallback.vocabulary(messages.sparkSession), vocabulary])
        )
    )
    known_models = vocabulary.select(
        F.col("model_path").alias("semantic_model"), "model_path"
    ).distinct()
    questions = join_lookup(
        user_questions(messages, "sent_at", "semantic_model"),
        known_models,
        ["semantic_model"],
    )
    questions = stage(questions.fillna({"model_path": fallback.path}))
    last_turns = questions.groupBy("conv_id").agg(F.max("turn").alias("turn"))
    replies = translate(questions, vocabulary, fallback.values_in(table)).join(
        last_turns, MESSAGE_KEY, "left_semi"
    )
    suggestions = F.array_join("suggestions", "\n").alias("suggestions")
    return replies.select(
        *MESSAGE_KEY,
        "question",
        "reply_type",
        "interpretation",
        "statement",
        suggestions,
        "ignored",
    )


def _format_ignored_parts() -> Column:
    return F.nullif(
        F.array_join(F.concat("obstacles", "asides"), ", "), F.lit("")
    ).alias("ignored")


def _format_measure_labels() -> Column:
    return F.array_join(F.array_distinct("figures.entry.label"), " and ")


def _render_sentence() -> Column:
    def describe_metric(metric: Column) -> Column:
        return F.concat_ws(
            " ",
            map_lookup(metric["function"], AGGREGATE_WORDS),
            metric["entry"]["label"],
        )

    def describe_condition(condition: Column) -> Column:
        operator = condition["operator"]
        operands = condition["operands"]
        values = F.call_function(
            "array_join",
            operands,
            F.when(operator == "BETWEEN", " and ").otherwise(" or "),
        )
        return F.concat_ws(
            " ",
            condition["entry"]["label"],
            map_lookup(operator, OPERATOR_WORDS),
            values,
        )

    dimensions = F.nullif(F.array_join("dimensions.label", " and "), F.lit(""))
    top_n = F.col("ranking.top")
    group_label = F.coalesce(dimensions, "grain")
    plural_label = F.concat(F.regexp_replace(group_label, "s$", "se"), F.lit("s"))
    period = F.regexp_replace(
        F.regexp_replace("period.words", r"^(?=\d)", "on "), "^(?=past)", "in the "
    )
    filter_text = F.nullif(listed("conditions", describe_condition, " and "), F.lit(""))
    fields = {
        "figures": listed("figures", describe_metric, " and "),
        "names": _format_measure_labels(),
        "for_each": F.concat_ws(
            "",
            F.concat(F.lit(" per "), "grain"),
            F.concat(F.lit(" for each "), dimensions),
        ),
        "ranked": F.when(top_n == 1, group_label).otherwise(
            F.format_string("%d %s", top_n, plural_label)
        ),
        "direction": F.col("ranking.direction"),
        "scope": F.concat_ws(
            "", F.concat(F.lit(" "), period), F.concat(F.lit(" where "), filter_text)
        ),
    }
    return fill_chosen_template(form(), SENTENCE_TEMPLATES, fields)


def _build_suggestions(vocabulary: DataFrame) -> DataFrame:
    """Build suggested questions for each model from its vocabulary entries."""
    entries = vocabulary.filter((F.col("holds") != ROWS) & (F.size("phrases") > 0))
    measure, dimension = (
        F.when(F.col("kind") == kind, F.get("phrases", 0))
        for kind in (MEASURE, DIMENSION)
    )
    fields = {
        "first": F.min(measure),
        "last": F.max(measure),
        "dimension": F.max(
            F.when(
                dimension.isNotNull(),
                F.struct(F.array_size("sample_values"), dimension),
            )
        )["col2"],
    }
    questions = F.array(
        *(fill_template(template, fields) for template in SUGGESTED_QUESTIONS)
    )
    limit = (
        F.when(fields["first"].isNull(), 0)
        .when(fields["dimension"].isNull(), 1)
        .otherwise(F.size(questions))
    )
    return entries.groupBy("model_path").agg(
        F.slice(questions, 1, limit).alias("suggestions")
    )
