import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, connect_duckdb
from tierforge.operators import charts
from tierforge.operators.profiling import find_frequent_values
from tierforge.queries.charts import chart_box_approx, chart_scatter_sample
from tierforge.queries.quality import key_profile_approx
from tierforge.session import overridden

SCHEMA = "kind string, x double, y double"
NON_FINITE_ROWS = [
    ("a", None, 1.0),
    ("a", math.nan, 1.0),
    ("a", math.inf, 1.0),
    (None, -math.inf, None),
]


def test_charts_are_empty_or_zero_without_finite_values(frame):
    df = frame(SCHEMA, NON_FINITE_ROWS)
    for chart_df in (
        charts.histogram(df, "x"),
        charts.compute_density_grid(df, "x", "y"),
        charts.compute_box_stats(df, "kind", "x"),
    ):
        assert chart_df.isEmpty()
    assert_rows_equal(
        charts.compute_category_shares(df, "kind", "x"),
        [("a", 0.0, None), (None, 0.0, None)],
    )


def test_constant_column_has_one_bin_and_null_correlation(frame):
    df = frame(SCHEMA, [("a", 0.1, float(i)) for i in range(30)] + NON_FINITE_ROWS)
    assert_rows_equal(charts.histogram(df, "x"), [(0, 0.1, 0.1, 30)])
    assert_rows_equal(
        charts.compute_density_grid(df, "x", "y", bins=2),
        [(0, 0, 15, 0.1, 7.0, None), (0, 1, 15, 0.1, 22.0, None)],
    )
    assert_rows_equal(
        charts.compute_correlations(df, "kind", ["y", "x"]),
        [("a", "x", "y", 30, None), (None, "x", "y", 0, None)],
    )


def test_histogram_puts_maximum_in_last_bin_and_includes_empty_bins(frame):
    df = frame(SCHEMA, [("a", 0.0, None), ("a", 9.0, None)])
    assert_rows_equal(
        charts.histogram(df, "x", bins=3),
        [(0, 0.0, 3.0, 1), (1, 3.0, 6.0, 0), (2, 6.0, 9.0, 1)],
    )


def test_tied_bars_are_ordered_by_category_with_null_last(frame):
    df = frame(
        "kind string, n int", [(None, 2), ("b", 2), ("B", 1), ("B", 1), ("c", None)]
    )
    assert_rows_equal(
        charts.compute_bar_totals(df, "kind", "n"),
        [("B", 2, 2, 1), ("b", 1, 2, 2), (None, 1, 2, 3), ("c", 1, 0, 4)],
    )


def test_hourly_buckets_ignore_dst_gap_in_session_time_zone(spark, frame):
    df = frame("ts timestamp_ntz, y double", [(datetime(2024, 3, 31, 2, 30), 1.0)])
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert charts.line(df, "ts", "y", "hour").first().hour_start == datetime(
            2024, 3, 31, 2
        )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(9_000).select(
        F.lit("a").alias("kind"), F.greatest(F.col("id") - 3_000, F.lit(0)).alias("x")
    )
    sample = charts.sample_points(df, ["kind"], 600).collect()
    sample_counts = Counter(row.x for row in sample)
    assert 160 < sample_counts.pop(0) < 240 and set(sample_counts.values()) == {1}
    assert_rows_equal(charts.sample_points(df.repartition(3), ["kind"], 600), sample)


def test_scatter_sample_is_representative_subset_of_each_group(spark, data_dir):
    sample = chart_scatter_sample(spark, data_dir).collect()
    points = "machine_type, machine_id, ts, temperature, vibration FROM raw_readings"
    points = (
        connect_duckdb(data_dir)
        .execute(f"SELECT {points} WHERE isfinite(temperature) AND isfinite(vibration)")
        .fetchall()
    )
    for machine_type in {point[0] for point in points}:
        group, group_sample = [p[1:] for p in points if p[0] == machine_type], [
            row for row in sample if row.machine_type == machine_type
        ]
        assert sorted(row.sample_no for row in group_sample) == list(
            range(1, min(200, len(group)) + 1)
        )
        assert {row.group_points for row in group_sample} == {len(group)}
        assert Counter(row[3:] for row in group_sample) <= Counter(group)
        group_values = np.array([p[2:] for p in group])
        sample_values = np.array([row[5:] for row in group_sample])
        assert (
            abs(sample_values.mean(axis=0) - group_values.mean(axis=0))
            <= 0.35 * group_values.std(axis=0)
        ).all()


def test_approx_quartiles_have_at_most_one_percent_rank_error(spark, data_dir):
    boxes = chart_box_approx(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    assert len(boxes) == 5 * len({box.machine_type for box in boxes})
    for box in boxes:
        group_sql = f"raw_readings WHERE machine_type IS NOT DISTINCT FROM ? AND isfinite({box.sensor})"
        values = np.array(
            conn.execute(
                f"SELECT {box.sensor} FROM {group_sql}", [box.machine_type]
            ).fetchall()
        )
        assert (box.value_count, box.minimum, box.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in {0.25: box.q1, 0.5: box.median, 0.75: box.q3}.items():
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_column_profiles_have_exact_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    profiles = key_profile_approx(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    assert len(profiles) == 12 + 11 + 15
    for table, column, row_count, null_count, approx_distinct_count in profiles:
        [(total_count, non_null_count, distinct_count)] = conn.execute(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert approx_distinct_count == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_finds_frequent_value_at_end_of_input(frame):
    df = frame(
        "id string",
        [(str(i),) for i in range(4_000)] + [(None,)] * 950 + [("late",)] * 50,
    )
    assert_rows_equal(
        find_frequent_values(df.coalesce(2), ["id"]), [("id", "late", 50, 5_000)]
    )
    assert find_frequent_values(df.limit(0), ["id"]).isEmpty()
