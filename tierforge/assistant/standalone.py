"""Build standalone search queries by expanding each question with terms from its conversation history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.messages import (
    HISTORY_LENGTH,
    MESSAGE_KEY,
    USER,
    message_text,
    original_question,
)
from tierforge.assistant.semantics import FACTORY_MODEL, SemanticModel
from tierforge.functions.text import terms, without, words
from tierforge.operators.ordering import SlicedOrder, top_n_per_group
from tierforge.operators.skew import join_lookup, spread
from tierforge.sources.scratch import stage

CONTEXT_TERMS = 5

# A term's weight halves for each message further back. Terms from the semantic model are boosted.
DECAY = 0.5
TOPIC_BOOST = 4.0

# English function words and conversational filler, which carry no topic information.
STOP_WORDS = """
    a about across after again against all an and any are as at be between by can cant could did do does each for
    from give had has have here heres hi how i in is it its list me most my near need of often ok on one or our out
    per please plot quick re same say should show since so than thanks that the their then there these this to until
    us was we were what whats when where which while who why will with would you your"""

# Exclude bare numbers and single letters, which are meaningless out of context. Keep codes such as e2807.
WORD_OR_CODE = r"\p{L}.|.\p{L}"


def build_standalone_queries(
    messages: DataFrame,
    model: SemanticModel = FACTORY_MODEL,
    max_terms: int = CONTEXT_TERMS,
) -> DataFrame:
    """Build a self-contained ``search_query`` for each user question.

    Appends the ``max_terms`` highest-weighted terms from earlier messages that are not already in the question.
    Terms are weighted by recency and by inverse document frequency across all messages. Replies are mostly
    boilerplate, so they only contribute terms from the semantic model.
    """
    topics = [m.word for m in model.measures] + [
        value.lower() for d in model.dimensions for value in d.values
    ]
    is_question = F.col("role") == USER
    text = without(
        F.when(is_question, original_question()).otherwise(message_text()), "'"
    )
    texts = spread(
        messages.select(*MESSAGE_KEY, "role", text.alias("question")).distinct()
    )
    keywords = F.filter(
        F.array_except(terms("question"), F.split(F.lit(STOP_WORDS), r"\s+")),
        lambda term: term.rlike(WORD_OR_CODE),
    )
    topic_terms = F.array_intersect(terms("question"), F.lit(topics))
    texts = stage(
        texts.withColumn("terms", F.when(is_question, keywords).otherwise(topic_terms))
    )
    doc_freq = (
        texts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("used_by"))
    )

    with_history = SlicedOrder(texts, ["conv_id"], "turn").preceding(
        texts, "history", F.col("terms"), HISTORY_LENGTH
    )
    history = with_history.filter(is_question).select(
        "*", F.posexplode(F.reverse("history")).alias("age", "said")
    )
    mentions = history.select(
        *MESSAGE_KEY, "age", F.explode(F.array_except("said", "terms")).alias("term")
    )

    idf = F.log1p(texts.count() / F.col("used_by"))
    weight = (
        F.pow(F.lit(DECAY), "age")
        * idf
        * F.when(F.col("term").isin(topics), TOPIC_BOOST).otherwise(1.0)
    )
    scored = (
        join_lookup(mentions, doc_freq, ["term"])
        .groupBy(*MESSAGE_KEY, "term")
        .agg(F.max(weight).alias("weight"))
    )
    top_terms = top_n_per_group(
        scored, MESSAGE_KEY, [F.desc("weight"), "term"], max_terms, rank_as="rank"
    )
    context = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"], " "
    )
    contexts = top_terms.groupBy(MESSAGE_KEY).agg(context.alias("context"))

    with_context = texts.filter(is_question).join(contexts, MESSAGE_KEY, "left")
    search_query = F.concat_ws(
        " ", words("question"), F.concat(F.lit("(about "), "context", F.lit(")"))
    )
    return with_context.select(
        *MESSAGE_KEY, "question", "context", search_query.alias("search_query")
    )
