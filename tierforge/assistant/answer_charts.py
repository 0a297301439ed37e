"""Compute chart points from query results of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierforge.assistant.answers import ResultCache, paginate_statements
from tierforge.assistant.chart_choice import NO_CHART, Plot
from tierforge.assistant.rules import HISTOGRAM, LINE, SCATTER
from tierforge.functions.numbers import bin_index, finite_or_null
from tierforge.operators.charts import downsample_line
from tierforge.operators.skew import join_lookup
from tierforge.session import run_concurrently
from tierforge.sources.frames import union_all
from tierforge.sources.table import Table

POINT_SCHEMA = """
    statement string, chart_type string, x_column string, measure string, series string, x string, y double,
    rows bigint, share double"""

WIDTH, BINS = 1_000, 20


def compute_chart_points(plot: Plot, width: int = WIDTH, bins: int = BINS) -> DataFrame:
    """Reduce a query result to chart points: a string ``x`` and numeric ``y`` per ``measure`` and ``series``.

    Line charts are downsampled to the original points needed to render the full range exactly at ``width`` pixels.
    Scatter plots and histograms use ``bins`` bins per axis. ``rows`` is the number of source rows per point.
    A category's ``share`` is set only if the measure is additive and never negative.
    """
    values = plot.values().dropna(subset="y")
    if plot.chart_type == LINE:
        values = values.dropna(subset="x")
        elapsed = (
            F.col("x").cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
        ).cast("decimal(20,6)")
        points = downsample_line(
            values,
            "x",
            "y",
            _assign_bin(values, elapsed.cast("double"), width)[0],
            ["measure", "series"],
        )
    elif plot.chart_type == SCATTER:
        values = values.withColumn(
            "x", finite_or_null(F.col("x").cast("double"))
        ).dropna(subset="x")
        cells = values.groupBy(
            "measure",
            "series",
            *(_assign_bin(values, F.col(axis), bins)[0] for axis in "xy"),
        )
        points = cells.agg(
            F.round(F.avg("x"), 6).alias("x"),
            F.avg("y").alias("y"),
            F.count("*").alias("rows"),
        )
    elif plot.chart_type == HISTOGRAM:
        bars = values.groupBy(
            "measure",
            "series",
            F.round(_assign_bin(values, F.col("y"), bins)[1], 6).alias("x"),
        )
        points = bars.agg(F.count("*").alias("y"), F.count("*").alias("rows"))
    else:
        points = _with_shares(plot)
    optional_columns = (
        name if name in points.columns else "NULL" for name in ("rows", "share")
    )
    cast_exprs = map(
        str.format, ["bigint({}) AS rows", "double({}) AS share"], optional_columns
    )
    return points.selectExpr(
        "measure", "series", "string(x) AS x", "double(y) AS y", *cast_exprs
    )


def write_answer_charts(
    choices: DataFrame, cache: ResultCache, points_table: Table, width: int = WIDTH
) -> None:
    """Append chart points for each distinct (statement, chart type) pair not already in the table."""

    def build_points(chart: Row) -> DataFrame:
        plot = Plot(
            cache.result(chart.statement_id).read(), chart.chart_type, chart.statement
        )
        labels = {
            "statement": chart.statement,
            "chart_type": plot.chart_type,
            "x_column": plot.x or F.col("measure"),
        }
        return compute_chart_points(plot, width).withColumns(
            {name: F.lit(value) for name, value in labels.items()}
        )

    requested = choices.filter(F.col("chart_type") != NO_CHART).select(
        "statement_id", "statement", "chart_type"
    )
    existing = (
        points_table.create(POINT_SCHEMA)
        .read()
        .select("statement", "chart_type")
        .distinct()
    )
    for page in paginate_statements(
        requested.distinct().join(existing, existing.columns, "left_anti")
    ):
        points_table.append(
            union_all(run_concurrently(choices.sparkSession, build_points, page))
        )


def _assign_bin(df: DataFrame, value: Column, bins: int) -> tuple[Column, Column]:
    """Return a value's bin index and lower edge, using equal-width bins over each measure's range."""
    bin_id, lower_edge = F.lit(0), F.lit(0.0)
    for measure, low, high in (
        df.groupBy("measure").agg(F.min(value), F.max(value)).collect()
    ):
        matches_measure = F.col("measure") == measure
        index = bin_index(value, low, high, bins)
        bin_id = F.when(matches_measure, index).otherwise(bin_id)
        lower_edge = F.when(
            matches_measure, low + index * (high - low) / bins
        ).otherwise(lower_edge)
    return bin_id.alias("bin"), lower_edge


def _with_shares(plot: Plot) -> DataFrame:
    categories = plot.per_category()
    additive_measures = [
        name for name in plot.measures if plot.aggregate(name) == "sum"
    ]
    additive_rows = categories.filter(F.col("measure").isin(additive_measures))
    totals = additive_rows.groupBy("measure").agg(
        F.when(F.min("y") >= 0, F.sum("y")).alias("total")
    )
    return join_lookup(categories, totals, ["measure"]).withColumn(
        "share", F.try_divide("y", "total")
    )
