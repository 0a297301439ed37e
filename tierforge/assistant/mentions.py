"""Match semantic model phrases in questions, using a join to scale to any number of models and values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.semantics import DIMENSION, EXACT, MEASURE, ROWS, TIME
from tierforge.functions.text import without
from tierforge.operators.skew import filter_by_batch_keys, join_lookup
from tierforge.sources.frames import union_all
from tierforge.sources.scratch import stage

# Each mention is replaced by a placeholder: its tag, '#' and its index in the question's mentions.
MEASURE_TAG, ROWS_TAG, DIMENSION_TAG, NUMBERED_TAG, TIME_TAG, VALUE_TAG, UNIT_TAG = (
    "mcdntvu"
)

DATE = r"\d{4}-\d\d-\d\d"
NUMBER = r"-?\d{1,18}(?:\.\d{1,18})?"
_TOKEN = rf"{DATE}|(?<![\p{{L}}\p{{N}}]){NUMBER}(?![\p{{L}}\p{{N}}])|[\p{{L}}\p{{N}}]+|[<>]=?|!?="

# Calendar terms have the same meaning in every model.
_CALENDAR_WORDS = "time hour hourly day daily week weekly month monthly".split()

# Measure names at least this long also match with one letter missing. Any measure name matches
# when it follows one of the words below without a space.
MIN_FUZZY_MATCH_LENGTH = 6
_MISSING_SPACE_WORDS = "and in is of the to".split()


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens (dates, numbers, words and comparison operators), removing apostrophes."""
    return F.regexp_extract_all(
        F.lower(without(F.coalesce(text, F.lit("")), "'’")), F.lit(_TOKEN), 0
    )


def entry_struct() -> Column:
    """Build a struct of the vocabulary fields needed for SQL translation."""
    source_columns = {
        "label": "entry_name",
        "table": "table_name",
        "column": "column_name",
        "aggregate": "default_aggregate",
    }
    return F.struct(
        *(F.col(source).alias(name) for name, source in source_columns.items()),
        "expression",
        "holds",
    )


def tag_mentions(
    questions: DataFrame,
    vocabulary: DataFrame,
    dimension_values: DataFrame | None = None,
) -> DataFrame:
    """Add ``mentions``, and a ``wording`` with their placeholders, to distinct ``(model_path, question)`` rows.

    Overlaps resolve to the leftmost-longest match. ``dimension_values`` optionally supplements the dimensions'
    sample values with ``(table_name, column_name, value)`` rows.
    """
    lexicon = stage(_build_lexicon(vocabulary, dimension_values))
    max_phrase_tokens = (
        lexicon.agg(F.max(F.size(F.split("phrase", " ")))).first()[0] or 1
    )
    tokenized = questions.withColumns(
        {"_id": F.sha2(F.to_json(F.struct("*")), 256), "_tokens": tokenize("question")}
    )
    tokenized = stage(tokenized)

    ngrams = tokenized.select(
        "_id", "model_path", "_tokens", F.posexplode("_tokens").alias("start", "_token")
    )
    ngrams = ngrams.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(max_phrase_tokens)))
    )
    ngrams = ngrams.filter(F.col("start") + F.col("length") <= F.size("_tokens"))
    phrase = F.array_join(F.slice("_tokens", F.col("start") + 1, F.col("length")), " ")
    ngrams = ngrams.select(
        "_id", "model_path", "start", "length", phrase.alias("phrase")
    )
    matches = join_lookup(
        filter_by_batch_keys(lexicon, ngrams, ["phrase"]),
        lexicon,
        ["model_path", "phrase"],
        "inner",
    )
    mention = F.struct(
        "start",
        (-F.col("length")).alias("brevity"),
        "length",
        "phrase",
        "tag",
        "entry",
        "values",
    )
    matches = matches.groupBy("_id").agg(
        F.sort_array(F.collect_list(mention)).alias("mentions")
    )

    def append_if_disjoint(acc: Column, mention: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        return F.when(
            mention["start"] < previous["start"] + previous["length"], acc
        ).otherwise(F.array_append(acc, mention))

    def tag_token(token: Column, position: Column) -> Column:
        mention_index = (
            F.size(F.filter("mentions.start", lambda start: start <= position)) - 1
        )
        mention = F.get("mentions", mention_index)
        placeholder = F.when(
            mention["start"] == position,
            F.concat(mention["tag"], F.lit("#"), mention_index),
        )
        return F.when(
            position < mention["start"] + mention["length"], placeholder
        ).otherwise(token)

    empty_mentions = F.array().cast(matches.schema["mentions"].dataType.simpleString())
    disjoint_mentions = F.aggregate(
        F.coalesce("mentions", empty_mentions), empty_mentions, append_if_disjoint
    )
    tokenized = tokenized.join(matches, "_id", "left").withColumn(
        "mentions", disjoint_mentions
    )
    return tokenized.withColumn(
        "wording", F.array_join(F.transform("_tokens", tag_token), " ")
    ).drop("_id", "_tokens")


def get_tagged_mentions(text: Column, tags: str) -> Column:
    """Return the mentions in a ``wording`` fragment that have one of the given tags."""
    indices = F.regexp_extract_all(text, F.lit(rf"[{tags}]#(\d+)"), 1)
    return F.transform(indices, lambda index: F.get("mentions", index.cast("int")))


def untagged(text: Column) -> Column:
    """Replace the placeholders in a ``wording`` fragment with the user's phrases."""

    def untag_token(token: Column) -> Column:
        return F.coalesce(
            F.get(
                "mentions", F.split_part(token, F.lit("#"), F.lit(2)).try_cast("int")
            )["phrase"],
            token,
        )

    return F.array_join(F.transform(F.split(text, " "), untag_token), " ")


def _build_lexicon(
    vocabulary: DataFrame, dimension_values: DataFrame | None
) -> DataFrame:
    """Build each model's phrase lookup. Precedence is names, values, units, then misspellings; ties are dropped as ambiguous."""
    kind, value_type = F.col("kind"), F.col("holds")
    tag = (
        F.when(
            kind == MEASURE, F.when(value_type == ROWS, ROWS_TAG).otherwise(MEASURE_TAG)
        )
        .when(value_type == ROWS, None)
        .when(
            kind == DIMENSION,
            F.when(value_type == EXACT, NUMBERED_TAG).otherwise(DIMENSION_TAG),
        )
        .when(kind == TIME, TIME_TAG)
    )
    entries = vocabulary.withColumns({"tag": tag, "entry": entry_struct()}).dropna(
        subset="tag"
    )
    names = entries.withColumn("text", F.explode("phrases"))
    dimensions = entries.filter(F.col("tag") == DIMENSION_TAG).withColumn(
        "tag", F.lit(VALUE_TAG)
    )
    value_dfs = [dimensions.withColumn("value", F.explode("sample_values"))]
    value_dfs += (
        []
        if dimension_values is None
        else [
            join_lookup(
                dimension_values, dimensions, ["table_name", "column_name"], "inner"
            )
        ]
    )
    sources = (
        names.filter((F.col("tag") != TIME_TAG) | ~F.col("text").isin(_CALENDAR_WORDS)),
        union_all(value_dfs).withColumn("text", F.col("value")),
        entries.select(
            "model_path", F.lit(UNIT_TAG).alias("tag"), F.col("unit").alias("text")
        ),
        names.filter(kind == MEASURE).withColumn(
            "text", F.explode(_generate_misspellings(F.col("text")))
        ),
    )
    phrases = union_all(
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(sources)
    )
    candidates = phrases.groupBy(
        "model_path",
        F.array_join(tokenize("text"), " ").alias("phrase"),
        "rank",
        "tag",
        "entry",
    )
    candidates = candidates.agg(
        F.sort_array(F.collect_set("value")).alias("values")
    ).groupBy("model_path", "phrase")
    ranked = candidates.agg(
        F.sort_array(F.collect_list(F.struct("rank", "tag", "entry", "values"))).alias(
            "meanings"
        )
    )
    unambiguous = ranked.filter(
        ~F.get("meanings.rank", 0).eqNullSafe(F.get("meanings.rank", 1))
    )
    return unambiguous.select(
        "model_path", "phrase", F.inline(F.slice("meanings", 1, 1))
    )


def _generate_misspellings(word: Column) -> Column:
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda position: F.overlay(word, F.lit(""), position, 1),
    )
    concatenations = F.array(
        *(F.concat(F.lit(prefix), word) for prefix in _MISSING_SPACE_WORDS)
    )
    return F.when(
        F.length(word) >= MIN_FUZZY_MATCH_LENGTH, F.concat(deletions, concatenations)
    ).otherwise(concatenations)
