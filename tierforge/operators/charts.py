"""Chart aggregations. Each function reduces a table of any size to a result small enough to plot.

Null, NaN and infinite values cannot be plotted and are ignored. Null categories form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.dates import period_start
from tierforge.functions.names import column
from tierforge.functions.numbers import (
    bin_index,
    correlation,
    finite_or_null,
    is_finite,
    sum_or_zero,
    deterministic_uniform,
)
from tierforge.functions.rows import all_finite, all_not_null
from tierforge.operators.ordering import (
    SlicedOrder,
    with_global_row_number,
    top_n_per_group,
)
from tierforge.operators.skew import join_lookup

BOX_PLOT_QUANTILES = {
    "minimum": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "maximum": 1.0,
}
QUARTILES = ("q1", "median", "q3")


def line(
    df: DataFrame, time_col: str, y: str, grain: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of ``y`` per series and time period."""
    points_df = df.filter(column(time_col).isNotNull() & is_finite(column(y)))
    return points_df.groupBy(
        *map(column, series_cols),
        period_start(column(time_col), grain).alias(f"{grain}_start"),
    ).agg(
        F.count("*").alias("point_count"),
        F.avg(column(y)).alias(f"mean_{y}"),
        F.min(column(y)).alias(f"min_{y}"),
        F.max(column(y)).alias(f"max_{y}"),
    )


def downsample_line(
    df: DataFrame,
    time_col: str,
    y: str,
    grain: str | Column,
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep the first, last, minimum and maximum points per series and period (a calendar grain or a column).

    With one period per pixel column, the result renders the same line as the full data (Jugel et al., "M4", 2014).
    """
    timestamp, value = column(time_col), column(y)
    point = F.struct(timestamp, value)
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(value, timestamp)),
        F.min_by(point, F.struct(-value, timestamp)),
    )
    points_df = df.filter(all_not_null([*series_cols, time_col]) & is_finite(value))
    period = period_start(timestamp, grain) if isinstance(grain, str) else grain
    periods_df = points_df.groupBy(*map(column, series_cols), period).agg(
        m4_points.alias("_points")
    )
    return periods_df.select(
        *map(column, series_cols), F.inline(F.array_distinct("_points"))
    )


def compute_bar_totals(
    df: DataFrame, category_col: str, y: str, total_as: str = "total"
) -> DataFrame:
    """Sum ``y`` per category and add ``bar_position``, the rank by descending total."""
    totals_df = df.groupBy(column(category_col)).agg(
        F.count("*").alias("row_count"),
        sum_or_zero(finite_or_null(column(y))).alias(total_as),
    )
    ranked_df = with_global_row_number(
        totals_df,
        [column(total_as).desc(), column(category_col).asc_nulls_last()],
        "bar_position",
    )
    return ranked_df.withColumn("bar_position", F.col("bar_position").cast("int"))


def compute_category_shares(df: DataFrame, category_col: str, y: str) -> DataFrame:
    """Sum positive values per category and add its ``share`` of the grand total, or null if that total is zero."""
    positive_value = F.when(column(y) > 0, finite_or_null(column(y)))
    totals_df = df.groupBy(column(category_col)).agg(
        sum_or_zero(positive_value).alias(y)
    )
    return totals_df.withColumn(
        "share", F.try_divide(column(y), totals_df.agg(F.sum(column(y))).scalar())
    )


def histogram(df: DataFrame, x: str, bins: int = 20) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, including empty bins."""
    values_df = df.select(column(x).cast("double").alias("x")).filter(is_finite("x"))
    x_min, x_max = values_df.agg(F.min("x"), F.max("x")).first()
    if x_min is None:
        x_min, x_max, num_output_bins = 0.0, 0.0, 0
    else:
        num_output_bins = bins if x_min < x_max else 1
    binned_df = values_df.select(
        bin_index(F.col("x"), x_min, x_max, bins).alias("bin"), F.lit(1).alias("weight")
    )
    empty_bins_df = df.sparkSession.range(num_output_bins, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    counts_df = (
        binned_df.union(empty_bins_df)
        .groupBy("bin")
        .agg(F.sum("weight").alias("value_count"))
    )

    def get_bin_edge(index: Column) -> Column:
        return x_min + index * (x_max - x_min) / bins

    index = F.col("bin")
    return counts_df.select(
        "bin",
        get_bin_edge(index).alias("lower_edge"),
        get_bin_edge(index + 1).alias("upper_edge"),
        "value_count",
    )


def compute_density_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Bin scatter plot points into a 2D grid and return the non-empty cells with the overall correlation."""
    x_col, y_col = F.col("x"), F.col("y")
    points_df = df.select(
        column(x).cast("double").alias("x"), column(y).cast("double").alias("y")
    )
    points_df = points_df.filter(all_finite(["x", "y"]))
    stats_df = points_df.agg(
        F.min(x_col),
        F.max(x_col),
        F.min(y_col),
        F.max(y_col),
        correlation(x_col, y_col),
    )
    x_min, x_max, y_min, y_max, pearson_r = stats_df.first()
    bin_cols = bin_index(x_col, x_min, x_max, bins).alias("x_bin"), bin_index(
        y_col, y_min, y_max, bins
    ).alias("y_bin")
    return (
        points_df.select(*bin_cols, x_col, y_col)
        .groupBy("x_bin", "y_bin")
        .agg(
            F.count("*").alias("point_count"),
            F.avg(x_col).alias("mean_x"),
            F.avg(y_col).alias("mean_y"),
        )
        .withColumn("correlation", F.lit(pearson_r).cast("double"))
    )


def sample_points(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per group. The result depends only on row values and the seed.

    Each row gets an exponentially distributed sort key, and the rows with the smallest keys are kept. Duplicate
    rows need independent keys, so they are counted first and only their smallest ``sample_size`` keys are
    generated, from the spacings of exponential order statistics (Rényi, 1953).
    """
    all_cols = [column(name) for name in df.columns]
    distinct_df = df.groupBy(*all_cols).agg(F.count("*").alias("_copies"))

    def append_sort_key(sort_keys: Column, draw_index: Column) -> Column:
        spacing = -F.log(deterministic_uniform(F.lit(seed), draw_index, *all_cols)) / (
            F.col("_copies") - draw_index
        )
        return F.array_append(
            sort_keys,
            F.coalesce(F.try_element_at(sort_keys, F.lit(-1)), F.lit(0.0)) + spacing,
        )

    draw_indices = F.sequence(F.lit(0), F.least("_copies", F.lit(sample_size)) - 1)
    keyed_df = distinct_df.withColumn(
        "_time",
        F.explode(
            F.aggregate(draw_indices, F.array().cast("array<double>"), append_sort_key)
        ),
    )
    sample_df = top_n_per_group(
        keyed_df, group_cols, ["_time", *all_cols], sample_size, rank_as="sample_no"
    )
    group_sizes_df = df.groupBy(*map(column, group_cols)).agg(
        F.count("*").alias("group_points")
    )
    other_cols = [column(name) for name in df.columns if name not in group_cols]
    joined_df = join_lookup(sample_df, group_sizes_df, group_cols, nulls_match=True)
    return joined_df.select(
        *map(column, group_cols), "sample_no", "group_points", *other_cols
    )


def compute_box_stats(df: DataFrame, group_col: str, y: str) -> DataFrame:
    """Compute the exact five-number summary per group, interpolating linearly between adjacent values.

    Spark's exact ``percentile`` holds all of a group's values in one task's memory. To avoid that, this computes
    cumulative counts of distinct values per range slice and looks up each quantile by its rank.
    """
    values_df = df.select(
        column(group_col), column(y).cast("double").alias("_value")
    ).filter(is_finite("_value"))
    counts_df = values_df.groupBy(column(group_col), "_value").agg(
        F.count("*").alias("_count")
    )
    cumulative_df = SlicedOrder(values_df, [group_col], "_value").annotate(
        counts_df, running_sum={"_through": F.col("_count")}
    )
    group_sizes_df = values_df.groupBy(column(group_col)).agg(
        F.count("*").alias("value_count")
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col("_value")))

    def compute_quantile(q: float) -> Column:
        rank = (F.col("value_count") - 1) * q
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return lower + (rank - F.floor(rank)) * (upper - lower)

    grouped = join_lookup(
        cumulative_df, group_sizes_df, [group_col], nulls_match=True
    ).groupBy(column(group_col), "value_count")
    return grouped.agg(
        *(compute_quantile(q).alias(name) for name, q in BOX_PLOT_QUANTILES.items())
    )


def compute_approx_box_stats(
    df: DataFrame,
    group_col: str,
    measure_cols: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the five-number summary per ``measure`` and group using mergeable quantile sketches.

    The count, minimum and maximum are exact.
    """
    values_df = df.unpivot(
        [column(group_col)],
        [column(name) for name in measure_cols],
        "measure",
        "_value",
    )
    estimates = F.percentile_approx(
        "_value",
        [BOX_PLOT_QUANTILES[name] for name in QUARTILES],
        round(1 / rank_error),
    )
    return (
        values_df.filter(is_finite("_value"))
        .groupBy("measure", column(group_col))
        .agg(
            F.count("*").alias("value_count"),
            F.min("_value").alias("minimum"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("_value").alias("maximum"),
        )
    )


def compute_correlations(
    df: DataFrame, group_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation per group for each pair of measures, using rows where both are finite."""

    def build_pair_struct(col_a: str, col_b: str) -> Column:
        both_finite = all_finite([col_a, col_b])
        x, y = (
            F.when(both_finite, column(name).cast("double")) for name in (col_a, col_b)
        )
        return F.struct(
            F.lit(col_a).alias("measure_a"),
            F.lit(col_b).alias("measure_b"),
            x.alias("_x"),
            y.alias("_y"),
        )

    pairs_df = df.select(
        column(group_col),
        F.inline(
            F.array(
                *(
                    build_pair_struct(*pair)
                    for pair in combinations(sorted(measure_cols), 2)
                )
            )
        ),
    )
    return pairs_df.groupBy(column(group_col), "measure_a", "measure_b").agg(
        F.count("_x").alias("pair_count"),
        correlation(F.col("_x"), F.col("_y")).alias("correlation"),
    )
