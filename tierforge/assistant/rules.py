"""Rule-based question classification: detect the intent and recommend a chart type from keywords."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.semantics import FACTORY_MODEL, SemanticModel
from tierforge.functions.text import terms

# Intent labels and their descriptions. Ties go to the one listed first.
INTENTS = {
    "data": "specific requests for underlying data",
    "suggestion": "requests asking to interpret based on data or unrelated requests",
    "action": "asking to perform definite action other than fetching data or answering question",
}

# Keywords for each chart type, in order of precedence. Defaults to a bar chart when none match.
LINE = "line"
SCATTER = "scatter"
HISTOGRAM = "histogram"
PIE = "pie"
BAR = "bar"
CHART_KEYWORDS = {
    LINE: ("trend", "trends", "daily", "hourly", "over time"),
    SCATTER: ("correlation", "relationship"),
    HISTOGRAM: ("distribution", "spread", "variation"),
    PIE: ("percentage", "proportion", "breakdown"),
}


def whole_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex matching any of the phrases as whole space-separated terms. Phrases may be regexes."""
    return f"(^| )({'|'.join(phrases)})( |$)"


def first_keyword_match(
    text: Column, keywords: Mapping[str, tuple[str, ...]]
) -> Column:
    """Return the first label with a keyword in ``text``, or null if none match."""
    matches = (
        F.when(text.rlike(whole_phrase_pattern(phrases)), label)
        for label, phrases in keywords.items()
    )
    return F.coalesce(*matches)


def chart_type(question_terms: Column) -> Column:
    return F.coalesce(
        first_keyword_match(F.array_join(question_terms, " "), CHART_KEYWORDS),
        F.lit(BAR),
    )


def recommend_charts(
    questions: DataFrame, model: SemanticModel = FACTORY_MODEL
) -> DataFrame:
    """Add a recommended ``chart_type`` for each ``question``, with axes based on the measures it mentions."""
    charts = questions.withColumn("_terms", terms("question")).withColumn(
        "chart_type", chart_type(F.col("_terms"))
    )
    measures = F.array_intersect(
        "_terms", F.lit([measure.word for measure in model.measures])
    )
    first = F.get(measures, 0)
    second = F.get(measures, 1)
    chart = F.col("chart_type")
    x_axis = (
        F.when(chart == LINE, model.time)
        .when(chart.isin(SCATTER, HISTOGRAM), first)
        .otherwise(model.compare_by)
    )
    y_axis = (
        F.when(chart == SCATTER, second)
        .when(chart == HISTOGRAM, "count")
        .otherwise(first)
    )
    return charts.withColumns({"x_axis": x_axis, "y_axis": y_axis}).drop("_terms")


def classify_by_description(
    questions: DataFrame, labels: Mapping[str, str] = INTENTS
) -> DataFrame:
    """Add the ``intent`` whose name and description share the most terms with the question; null if none overlap."""
    overlaps = [
        F.size(F.array_intersect("_terms", terms(F.lit(f"{name} {text}"))))
        for name, text in labels.items()
    ]
    scored = questions.withColumn("_terms", terms("question")).withColumn(
        "_scores", F.array(*overlaps)
    )
    max_score = F.array_max("_scores")
    intent = F.element_at(
        F.lit(list(labels)), F.array_position("_scores", max_score).cast("int")
    )
    return scored.withColumns(
        {"intent": F.when(max_score > 0, intent), "score": max_score}
    ).drop("_terms", "_scores")
