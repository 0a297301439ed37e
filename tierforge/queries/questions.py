"""Queries that load semantic models and use them to answer natural-language questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierforge.assistant.answering import answer_questions, with_figures
from tierforge.assistant.answers import ResultCache
from tierforge.assistant.messages import MESSAGE_KEY
from tierforge.assistant.model_entries import (
    ENTRY_KEY,
    VOCABULARY,
    validate_entries,
    load_semantic_models,
    profile_entries,
    filter_valid_entries,
)
from tierforge.assistant.translation import translate_conversations
from tierforge.plans.sql import SqlRunner
from tierforge.queries.inputs import create_scratch_layer, read
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import scratch_layer

SEMANTIC_MODEL_TABLES = ("raw_readings", "machine_lines", "machine_faults")


def _read_semantic_model_tables(source_layer: Layer) -> dict[str, DataFrame]:
    return {
        name: source_layer.read(name)
        for name in SEMANTIC_MODEL_TABLES
        if source_layer.has(name)
    }


def semantic_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate semantic model entries against their tables, publish the valid ones, and profile all entries."""
    source_layer = Layer(spark, data_dir)
    tables = _read_semantic_model_tables(source_layer)
    validated_df = load_semantic_models(
        source_layer.read("semantic_models"), tables, scratch_layer(spark, "models")
    )
    report_columns = (
        "status",
        "is_ambiguous",
        "filled_rows",
        "stale_values",
        "unlisted_values",
    )
    return profile_entries(validated_df, tables).select(*ENTRY_KEY, *report_columns)


_UNPIVOTED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS t, c, v
        FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR), '' AS "*" FROM {table}) ON COLUMNS(*) INTO NAME c VALUE v)"""
    for table in SEMANTIC_MODEL_TABLES
)

SEMANTIC_MODEL_LOAD_SQL = f"""
    WITH cells AS ({_UNPIVOTED_VALUES_SQL}),
    columns AS (SELECT table_name AS t, column_name AS c, data_type FROM information_schema.columns),
    entries AS (
        SELECT DISTINCT *, lower(trim(table_name, ' ')) AS t, coalesce(lower(trim(column_name, ' ')), '*') AS c,
               [lower(trim(p, ' ')) FOR p IN list_prepend(entry_name, synonyms) IF p IS NOT NULL] AS phrases,
               list_distinct(coalesce(sample_values, [])) AS samples
        FROM semantic_models),
    checked AS (
        SELECT *, CASE WHEN t IS NULL OR t NOT IN {SEMANTIC_MODEL_TABLES} THEN 'no_table'
                       WHEN column_name IS NULL AND default_aggregate = 'count' THEN 'ok'
                       WHEN data_type IS NULL THEN 'no_column'
                       WHEN kind = 'measure' AND data_type NOT IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'wrong_type'
                       WHEN kind = 'time' AND data_type <> 'TIMESTAMP' THEN 'wrong_type' ELSE 'ok' END AS status
        FROM entries LEFT JOIN columns USING (t, c)),
    held AS (
        SELECT t, c, count(*) AS filled, list(DISTINCT v) AS values_held FROM cells LEFT JOIN columns USING (t, c)
        WHERE data_type IS DISTINCT FROM 'DOUBLE' OR v NOT LIKE '%nan' GROUP BY 1, 2)
    SELECT model_path, entry_name, status,
           EXISTS (FROM entries o WHERE o.model_path = e.model_path AND o.entry_name <> e.entry_name
                                    AND list_has_any(o.phrases, e.phrases)) AS is_ambiguous,
           if(status = 'ok', coalesce(filled, 0), NULL) AS filled_rows,
           if(status = 'ok' AND data_type = 'VARCHAR', len(samples) - found, NULL) AS stale_values,
           if(status = 'ok' AND data_type = 'VARCHAR', coalesce(len(values_held), 0) - found, NULL) AS unlisted_values
    FROM (SELECT *, coalesce(len(list_intersect(samples, values_held)), 0) AS found
          FROM checked LEFT JOIN held USING (t, c)) e"""


def question_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each conversation's last question to SQL using its semantic model, or suggest alternative questions."""
    source_layer = Layer(spark, data_dir)
    vocabulary_df = None
    if source_layer.has("semantic_models"):
        vocabulary_df = filter_valid_entries(
            validate_entries(
                source_layer.read("semantic_models"),
                _read_semantic_model_tables(source_layer),
            )
        )
    return translate_conversations(
        source_layer.read("chat_messages"),
        source_layer.read("raw_readings"),
        vocabulary_df,
    )


def question_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer new questions, append them and their replies to the chat history, and return the result values."""
    source_layer = Layer(spark, data_dir)
    chat_layer = create_scratch_layer(spark, data_dir, "chat", "chat_messages")
    tables = _read_semantic_model_tables(source_layer)
    load_semantic_models(source_layer.read("semantic_models"), tables, chat_layer)
    cache = ResultCache(
        scratch_layer(spark, "answers"), SqlRunner(spark).expose(source_layer, tables)
    )
    questions_df = read(spark, data_dir, "new_questions")
    answers_df = answer_questions(
        questions_df,
        chat_layer.read(VOCABULARY),
        cache,
        chat_layer.table("chat_messages"),
    )
    return with_figures(answers_df, cache, chat_layer.table("figures")).select(
        *MESSAGE_KEY, "outcome", "group_label", "figure"
    )
