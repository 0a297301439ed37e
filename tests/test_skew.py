"""Tests for the skew-handling operators that distribute a hot key across multiple tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan
from tierforge import Keys
from tierforge.operators.components import group_by_shared_values
from tierforge.operators.ordering import (
    SlicedOrder,
    with_global_row_number,
    top_n_per_group,
)
from tierforge.operators.skew import join_lookup
from tierforge.operators.versions import get_latest_with_ties
from tierforge.session import overridden

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}

SCHEMA = "key string, position int, value int"


@pytest.fixture(scope="module")
def sequences() -> dict:
    rng = random.Random(1)
    sizes = {"hot": 900, None: 500, "small": 3, "single": 1}
    return {
        key: [rng.choice([None, 1, 2, 5]) for _ in range(size)]
        for key, size in sizes.items()
    }


@pytest.mark.parametrize("keep_every", [1, 150])
def test_sliced_windows_match_python_reference(
    frame, small_slices, sequences, keep_every
):
    df = frame(
        SCHEMA,
        [
            (key, i, value)
            for key, values in sequences.items()
            for i, value in enumerate(values)
        ],
    )
    order = SlicedOrder(df, ["key"], "position")
    value_col = F.col("value")
    assert order.is_sliced
    df = df.filter(F.col("position") % keep_every == 0)
    annotated_df = order.annotate(
        df,
        previous={"before": value_col},
        following={"after": value_col},
        running_sum={"sum": value_col},
    )
    preceding_df = order.preceding(df, "earlier", F.col("position"), 3).select(
        "key", "position", "earlier"
    )

    expected_annotated, expected_preceding = [], []
    for key, values in sequences.items():
        positions, values = (
            list(range(0, len(values), keep_every)),
            values[::keep_every],
        )
        sums = accumulate(values, lambda acc, x: acc if x is None else (acc or 0) + x)
        expected_annotated += [
            (key, *row)
            for row in zip(
                positions, values, [None, *values], [*values[1:], None], sums
            )
        ]
        expected_preceding += [
            (key, position, positions[max(0, i - 3) : i])
            for i, position in enumerate(positions)
        ]
    assert_rows_equal(annotated_df, expected_annotated)
    assert_rows_equal(preceding_df, expected_preceding)


def test_slicing_limits_partition_size_for_hot_key(spark, small_slices):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    with overridden(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        annotated_df = SlicedOrder(df, ["key"], "id").annotate(
            df, running_sum={"n": F.lit(1)}
        )
        stats_df = annotated_df.groupBy(F.spark_partition_id()).agg(
            F.count("n").alias("rows"), F.max("n").alias("n")
        )
        max_partition_rows, max_running_sum = stats_df.agg(
            F.max("rows"), F.max("n")
        ).first()
    assert max_running_sum == 10_000 and max_partition_rows < 3_500


def test_join_lookup_uses_skew_join_for_aggregates_and_stored_tables(spark, layer):
    df = spark.range(60_000, numPartitions=8).select(
        F.greatest(F.col("id") - 55_000, F.lit(0)).alias("key"), "id"
    )
    totals_df = df.groupBy("key").count()
    layer.table("totals").replace(totals_df, Keys(("key",)))
    with overridden(spark, LARGE_TABLE_SETTINGS):
        assert "skew=true" not in get_final_plan(df.join(totals_df, "key", "left"))
        assert "skew=true" in get_final_plan(join_lookup(df, totals_df, ["key"]))
        assert "skew=true" in get_final_plan(
            join_lookup(df, layer.read("totals"), ["key"])
        )


def test_exact_duplicates_are_preserved_and_spread_across_partitions(
    spark, small_slices
):
    df = spark.range(30_000, numPartitions=2).select(
        F.greatest("id", F.lit(9_999)).alias("id"), F.lit(1).alias("at")
    )
    with overridden(
        spark,
        {
            **LARGE_TABLE_SETTINGS,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        partition_sizes = [
            size
            for _, size in get_latest_with_ties(df, ["id"], "at")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_500


def test_null_safe_join_is_opt_in(frame):
    df = frame("key int", [(1,), (None,)])
    lookup_df = frame("key int, name string", [(1, "one"), (None, "none")])
    assert_rows_equal(join_lookup(df, lookup_df, ["key"]), [(1, "one"), (None, None)])
    assert_rows_equal(
        join_lookup(df, lookup_df, ["key"], nulls_match=True),
        [(1, "one"), (None, "none")],
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    assert "Partial" in get_final_plan(top_n_per_group(df, ["key"], ["id"], 3))


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            spark.range(0, 3_000, 3), [F.desc("id")], "number", start=11
        )
    assert_rows_equal(numbered_df, [(2_997 - 3 * i, 11 + i) for i in range(1_000)])
    assert with_global_row_number(spark.range(0), ["id"], "number").isEmpty()


def test_connected_components_span_long_chains(frame):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        (member, i + offset) for i, member in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(member, -1) for member in range(1_000, 1_300)] + [
        (5_000, None),
        (5_001, None),
        (None, 3),
    ]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(220)
    ]

    components = {member: {member} for member, _ in edges if member is not None}
    for value in {value for _, value in edges} - {None}:
        merged = set().union(
            *(
                components[member]
                for member, v in edges
                if v == value and member is not None
            )
        )
        components.update(dict.fromkeys(merged, merged))
    result_df = group_by_shared_values(
        frame("member int, value int", edges), "member", "value"
    )
    assert_rows_equal(
        result_df,
        [
            (member, min(component), len(component))
            for member, component in components.items()
        ],
    )
