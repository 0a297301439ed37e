"""Generate axis labels and insights for answers, computed over the full query result."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierforge.assistant.answers import ResultCache, paginate_statements
from tierforge.assistant.chart_choice import Plot
from tierforge.assistant.messages import MESSAGE_KEY
from tierforge.assistant.rules import BAR, HISTOGRAM, LINE, PIE, SCATTER
from tierforge.assistant.semantics import AGGREGATE_WORDS, FACTORY_MODEL, SemanticModel
from tierforge.functions.numbers import correlation, finite_or_null
from tierforge.operators.skew import join_lookup
from tierforge.session import run_concurrently
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.table import Table

INSIGHT_SCHEMA = """
    statement_id string, chart_type string, measure string, x_label string, y_label string, insights string"""

# Minimum absolute correlation for each strength label.
CORRELATION_STRENGTHS = ((0.7, "strongly"), (0.4, "moderately"), (0.2, "slightly"))

_CHART_KEY = ["statement_id", "chart_type"]


def describe_answers(
    chart_choices: DataFrame,
    cache: ResultCache,
    insights_table: Table,
    model: SemanticModel = FACTORY_MODEL,
) -> DataFrame:
    """Return axis labels and three or four newline-separated ``insights`` for each answer and measure.

    Insights are computed once per distinct result and chart type, and persisted in ``insights_table``.
    """

    def build_insight_rows(chart: Row) -> list[tuple]:
        result_df = cache.result(chart.statement_id).read()
        return [
            (*chart[:2], *description)
            for description in describe_result(
                result_df, chart.chart_type, chart.statement, model
            )
        ]

    spark = chart_choices.sparkSession
    existing = insights_table.create(INSIGHT_SCHEMA).read()
    for page in paginate_statements(
        chart_choices.select(*_CHART_KEY, "statement")
        .distinct()
        .join(existing, _CHART_KEY, "left_anti")
    ):
        insight_rows = chain.from_iterable(
            run_concurrently(spark, build_insight_rows, page)
        )
        insights_table.append(
            create_local_dataframe(spark, insight_rows, INSIGHT_SCHEMA).coalesce(1)
        )
    answers = chart_choices.select(
        "response_id", "item_index", *MESSAGE_KEY, *_CHART_KEY
    )
    return join_lookup(answers, insights_table.read(), _CHART_KEY).drop("statement_id")


def describe_result(
    result_df: DataFrame,
    chart_type: str,
    statement: str = "",
    model: SemanticModel = FACTORY_MODEL,
) -> list[tuple]:
    """Return a ``(measure, x_label, y_label, insights)`` tuple for each measure in a query result."""
    plot = Plot(result_df, chart_type, statement, model)
    if not plot.measures:
        observations = (
            f"The result has {result_df.count():,} rows.",
            f"{result_df.distinct().count():,} of them are distinct.",
        )
        return [
            (
                None,
                format_axis_label(result_df.columns[0], model),
                "Rows",
                "\n".join([*observations, "It holds no figure to draw."]),
            )
        ]

    descriptions = []
    for stats in sorted(
        _collect_measure_stats(_points(plot)),
        key=lambda row: plot.measures.index(row.measure),
    ):
        measure_label = format_axis_label(stats.measure, model)
        aggregate = plot.aggregate(stats.measure)
        if stats.is_combined:
            measure_label = f"{AGGREGATE_WORDS[aggregate].capitalize()} of {measure_label[0].lower()}{measure_label[1:]}"
        x_label = format_axis_label(plot.x, model) if plot.x else "Row"
        observations = _build_observations(
            chart_type, stats, x_label, measure_label, is_additive=aggregate == "sum"
        )
        axis_labels = (
            (measure_label, "Rows")
            if chart_type == HISTOGRAM
            else (x_label, measure_label)
        )
        descriptions.append((stats.measure, *axis_labels, "\n".join(observations)))
    return descriptions


def format_axis_label(column_name: str, model: SemanticModel) -> str:
    """Format a column name as a readable label, appending the unit of the measure it refers to."""
    parts = ["time"] if column_name == model.time else column_name.lower().split("_")
    unit = next(
        (
            m.unit
            for m in model.measures
            if m.word in parts and m.unit not in ("", *parts)
        ),
        None,
    )
    return " ".join(parts).capitalize() + (f" ({unit})" if unit else "")


def _points(plot: Plot) -> DataFrame:
    """Return the plotted points: ``x``, ``y``, the source row count ``rows``, and a numeric ``position`` for ordered axes."""
    if plot.chart_type in (BAR, PIE):
        return (
            plot.per_category()
            .fillna({"x": "(none)"})
            .withColumn("position", F.lit(0.0))
        )
    position = {LINE: F.col("x").cast("timestamp"), SCATTER: F.col("x")}.get(
        plot.chart_type, F.lit(0)
    )
    position = finite_or_null(position.cast("double"))
    y = F.col("y")
    coordinates = {
        "position": F.when(y.isNotNull(), position),
        "y": F.when(position.isNotNull(), y),
    }
    return plot.values().withColumns(
        {**coordinates, "x": F.col("x").cast("string"), "rows": F.lit(1)}
    )


def _collect_measure_stats(points: DataFrame) -> list[Row]:
    y = F.col("y")
    point = F.when(y.isNotNull(), F.struct("y", "x", "series"))
    return (
        points.groupBy("measure")
        .agg(
            F.count(y).alias("drawn"),
            F.count_if(y.isNull()).alias("left_out"),
            (F.max("rows") > 1).alias("is_combined"),
            (F.min("series") < F.max("series")).alias("has_series"),
            F.min(point).alias("lowest"),
            F.max(point).alias("highest"),
            F.avg(y).alias("mean"),
            F.sum(y).alias("total"),
            F.stddev_pop(y).alias("deviation"),
            correlation(F.col("position"), y).alias("correlation"),
        )
        .collect()
    )


def _build_observations(
    chart_type: str, stats: Row, x_label: str, measure_label: str, is_additive: bool
) -> list[str]:
    point_noun = "categories" if chart_type in (BAR, PIE) else "points"
    missing_note = (
        f"{stats.left_out:,} {point_noun} have no usable value."
        if stats.left_out
        else "No value is missing."
    )
    if not stats.drawn:
        return [
            f"{measure_label} is missing throughout.",
            missing_note,
            "There is nothing to draw.",
        ]
    if stats.drawn == 1:
        return [
            f"{measure_label}: {_format_number(stats.mean)}.",
            "It is a single figure, with nothing to compare it to.",
            missing_note,
        ]

    def describe_extreme(superlative: str, point: Row) -> str:
        location = ", ".join(
            filter(None, [point.x and f"{x_label}: {point.x}", point.series])
        )
        return f"{measure_label}: the {superlative} value is {_format_number(point.y)}{location and f' ({location})'}."

    omitted_suffix = (
        f", leaving out {stats.left_out:,} without a usable value"
        if stats.left_out
        else ""
    )
    return [
        describe_extreme("highest", stats.highest),
        describe_extreme("lowest", stats.lowest),
        f"The average over {stats.drawn:,} {point_noun} is {_format_number(stats.mean)}{omitted_suffix}.",
        _describe_pattern(chart_type, stats, x_label, is_additive),
    ]


def _describe_pattern(
    chart_type: str, stats: Row, x_label: str, is_additive: bool
) -> str:
    if chart_type in (LINE, SCATTER):
        r = stats.correlation or 0.0
        axis_phrase = "over time" if chart_type == LINE else f"with {x_label}"
        strength = next(
            (
                label
                for threshold, label in CORRELATION_STRENGTHS
                if abs(r) >= threshold
            ),
            None,
        )
        trend = (
            f"{'rise' if r > 0 else 'fall'} {strength}"
            if strength
            else "show no steady change"
        )
        return f"The values{' of all series together' * stats.has_series} {trend} {axis_phrase} (r = {r:.2f})."
    if (
        chart_type in (BAR, PIE)
        and is_additive
        and stats.lowest.y >= 0
        and stats.total > 0
    ):
        return f"The largest category accounts for {stats.highest.y / stats.total:.0%} of the total."
    return f"The standard deviation is {_format_number(stats.deviation)}."


def _format_number(number: float) -> str:
    return f"{number:,.2f}".removesuffix(".00")
