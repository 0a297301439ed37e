"""Select one chart per answer from its question and result schema. Chart points and insights both use this choice."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierforge.assistant.answers import ResultCache, paginate_statements
from tierforge.assistant.messages import MESSAGE_KEY, original_question
from tierforge.assistant.rules import (
    BAR,
    CHART_KEYWORDS,
    HISTOGRAM,
    LINE,
    PIE,
    SCATTER,
    whole_phrase_pattern,
)
from tierforge.assistant.semantics import FACTORY_MODEL, SemanticModel
from tierforge.functions.names import column
from tierforge.functions.numbers import finite_or_null
from tierforge.functions.rows import all_not_null
from tierforge.functions.text import terms
from tierforge.operators.skew import join_lookup
from tierforge.plans.sql import ROWS
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.scratch import scratch_layer

NO_CHART = "none"
CHOICE_COLUMNS = ("chart_type", "x_column", "y_column")

# The column roles required by each chart's axes, and the fallback order when no requested chart fits the result.
REQUIRED_AXES = {
    LINE: ("time", "measure"),
    SCATTER: ("measure", "second_measure"),
    HISTOGRAM: ("measure",),
    PIE: ("category", "measure"),
    BAR: ("category", "measure"),
    NO_CHART: (),
}
FALLBACK_CHART_TYPES = (LINE, BAR, SCATTER, NO_CHART)

# Keywords used to infer a measure's aggregate from the SQL function that produced it or from its column name.
AGGREGATE_KEYWORDS = {
    "avg": ("avg", "average", "mean", "median", "rate", "ratio"),
    "max": ("max", "maximum", "peak"),
    "min": ("min", "minimum"),
    "sum": ("count", "sum", "total"),
}

_AXIS_CANDIDATES_SCHEMA = "statement_id string, time string, category string, measure string, second_measure string"


@dataclass(frozen=True)
class ResultColumns:
    """A result's column names grouped by role, in schema order. ID columns are categories, not measures."""

    times: list[str]
    categories: list[str]
    measures: list[str]

    @classmethod
    def of(cls, schema: StructType) -> ResultColumns:
        times = [
            f.name
            for f in schema
            if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))
        ]
        numeric_columns = [
            f.name for f in schema if isinstance(f.dataType, NumericType)
        ]
        measures = [
            name for name in numeric_columns if not name.lower().endswith("_id")
        ]
        return cls(
            times,
            [name for name in schema.names if name not in times + measures],
            measures,
        )

    def leftmost(self) -> dict[str, str | None]:
        roles = {
            "time": self.times,
            "category": self.categories,
            "measure": self.measures,
        }
        return {
            role: next(iter(names), None)
            for role, names in {**roles, "second_measure": self.measures[1:]}.items()
        }


def choose_charts(
    answers: DataFrame, messages: DataFrame, cache: ResultCache
) -> DataFrame:
    """Select the ``chart_type``, ``x_column`` and ``y_column`` for each answer with a non-empty result.

    Uses the first chart type that matches the question's keywords and has its required columns in the result.
    Otherwise, uses the first fallback type that the result supports.
    """
    answered = answers.filter(F.col("outcome") == ROWS)
    axis_table = (
        scratch_layer(answers.sparkSession, "charts")
        .table("result_columns")
        .create(_AXIS_CANDIDATES_SCHEMA)
    )
    for page in paginate_statements(answered.select("statement_id").distinct()):
        rows = [
            (key, *ResultColumns.of(cache.result(key).schema).leftmost().values())
            for (key,) in page
        ]
        axis_table.append(
            create_local_dataframe(
                answers.sparkSession, rows, _AXIS_CANDIDATES_SCHEMA
            ).coalesce(1)
        )

    question = F.array_join(terms(original_question()), " ")
    matches = (
        F.when(question.rlike(whole_phrase_pattern(phrases)), name)
        for name, phrases in CHART_KEYWORDS.items()
    )
    matched_types = F.array_compact(F.array(*matches))
    chart_hints = messages.select(*MESSAGE_KEY, matched_types.alias("cued")).distinct()
    enriched = join_lookup(
        join_lookup(answered, axis_table.read(), ["statement_id"]),
        chart_hints,
        MESSAGE_KEY,
    )

    def chart_if_supported(chart_type: str):
        axes = [
            *map(F.col, REQUIRED_AXES[chart_type]),
            F.lit(None).cast("string"),
            F.lit(None).cast("string"),
        ]
        chart = F.struct(
            *(
                value.alias(name)
                for name, value in zip(CHOICE_COLUMNS, [F.lit(chart_type), *axes])
            )
        )
        return F.when(all_not_null(REQUIRED_AXES[chart_type]), chart)

    requested = (
        F.when(F.array_contains("cued", name), chart_if_supported(name))
        for name in CHART_KEYWORDS
    )
    choices = enriched.withColumn(
        "chart", F.coalesce(*requested, *map(chart_if_supported, FALLBACK_CHART_TYPES))
    )
    return choices.select(
        "response_id",
        "item_index",
        *MESSAGE_KEY,
        "statement_id",
        "statement",
        "chart.*",
    )


class Plot:
    """A query result mapped to a chart type, with measures plotted against x and remaining categories as series."""

    def __init__(
        self,
        rows: DataFrame,
        chart_type: str,
        statement: str = "",
        model: SemanticModel = FACTORY_MODEL,
    ):
        self.chart_type = chart_type
        self._rows = rows
        self._statement = statement
        self._model = model
        columns = ResultColumns.of(rows.schema)
        self.x = (
            columns.leftmost()[REQUIRED_AXES[chart_type][0]]
            if len(REQUIRED_AXES[chart_type]) > 1
            else None
        )
        self.measures = [name for name in columns.measures if name != self.x]
        self.series = [name for name in columns.categories if name != self.x]

    def aggregate(self, name: str) -> str:
        """Infer a measure's aggregate function. Non-additive measures (temperatures, averages) are never summed."""
        function_match = re.search(
            rf"(?i)(\w+)\s*\([^()]*\)\s+(?:as\s+)?`?{re.escape(name)}(?!\w)",
            self._statement,
        )
        words = re.findall(
            "[a-z]+", f"{function_match[1] if function_match else ''} {name}".lower()
        )
        explicit = next(
            (
                agg
                for word in words
                for agg, aliases in AGGREGATE_KEYWORDS.items()
                if word in aliases
            ),
            None,
        )
        default = next(
            (
                measure.aggregate
                for measure in self._model.measures
                if measure.word in words
            ),
            None,
        )
        if explicit == "sum" and "count" not in words:
            return default or explicit
        return (
            explicit
            or default
            or (
                "sum"
                if isinstance(self._rows.schema[name].dataType, IntegralType)
                else "avg"
            )
        )

    def values(self) -> DataFrame:
        """Unpivot the result into ``measure``, ``series`` (empty if none), ``x`` and ``y`` (null if not finite)."""
        series = F.concat_ws(
            " / ",
            *(
                F.coalesce(column(name).cast("string"), F.lit("(none)"))
                for name in self.series
            ),
        )
        structs = [
            F.struct(F.lit(name), finite_or_null(column(name).cast("double")))
            for name in self.measures
        ]
        x = column(self.x) if self.x else F.lit(None).cast("string")
        unpivoted = F.inline(F.array(structs)).alias("measure", "y")
        return self._rows.select(unpivoted, series.alias("series"), x.alias("x"))

    def per_category(self) -> DataFrame:
        """Group ``values`` by category and series, applying each measure's aggregate and counting ``rows``."""
        agg_exprs = (
            F.when(F.col("measure") == name, F.call_function(self.aggregate(name), "y"))
            for name in self.measures
        )
        groups = self.values().groupBy(
            "measure", "series", F.col("x").cast("string").alias("x")
        )
        return groups.agg(F.coalesce(*agg_exprs).alias("y"), F.count("*").alias("rows"))
