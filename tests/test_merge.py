import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan
from tierforge import Keys
from tierforge.operators.merge import merge
from tierforge.operators.skew import find_hot_keys
from tierforge.operators.versions import (
    get_current_records,
    get_latest_with_ties,
    get_latest_records,
)
from tierforge.plans.merging import MergeTarget
from tierforge.session import JOB_ERRORS

SCHEMA = "id bigint, value string, date_inserted int"
BY_ID = Keys(("id",))

BRONZE = [
    (1, "a", 1),
    (3, "d", 1),
    (6, "i", 3),
    (7, "k", 1),
    (8, "x", None),
    (8, "y", 2),
]
RAW = [
    *[(1, "a", 1), (1, "b", 2), (2, "c", 1), (4, "e", 2), (4, "f", 2), (4, "f", 2)],
    *[(5, "g", None), (None, "h", 1), (6, "j", 2), (7, None, 2), (8, "y", 2)],
]


def test_merge_overwrites_matches_even_with_older_rows_and_nulls(frame):
    assert_rows_equal(
        merge(
            frame(SCHEMA, BRONZE),
            get_current_records(frame(SCHEMA, RAW), ["id"]),
            ["id"],
        ),
        [
            (1, "b", 2, "updated", True),
            (2, "c", 1, "inserted", False),
            (3, "d", 1, "kept", False),
            (4, "f", 2, "inserted", False),
            (6, "j", 2, "updated", True),
            (7, None, 2, "updated", True),
            (8, "y", 2, "updated", True),
            (8, "y", 2, "updated", False),
        ],
    )


def test_merge_with_newer_by_applies_only_newer_versions(frame):
    merged_df = merge(
        frame(SCHEMA, BRONZE),
        get_current_records(frame(SCHEMA, RAW), ["id"]),
        ["id"],
        newer_by="date_inserted",
    )
    expected = [
        (6, "i", 3, "stale"),
        (7, None, 2, "updated"),
        (8, "y", 2, "updated"),
        (8, "y", 2, "stale"),
    ]
    assert_rows_equal(merged_df.filter("id >= 6").drop("is_changed"), expected)


def test_get_latest_with_ties_keeps_ties_and_duplicates(frame):
    assert_rows_equal(
        get_latest_with_ties(frame(SCHEMA, RAW), ["id"]).filter(
            "id IN (4, 5) OR id IS NULL"
        ),
        RAW[3:6],
    )


def test_ties_are_broken_by_the_remaining_columns(frame):
    rows = [
        (1, None, 9.0, 1),
        (1, "Z", 9.0, 1),
        (1, "é", 1.0, 1),
        (1, "é", math.nan, 1),
        (1, "é", math.inf, 1),
    ]
    assert_rows_equal(
        get_latest_records(
            frame("id int, a string, b double, date_inserted int", rows), ["id"]
        ),
        [(1, "é", math.nan, 1)],
    )


def test_merge_supports_special_column_names_and_map_types(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, map('a', 1), 1), (1, map('a', 2), 1) t(`my.id`, `odd``name`, date_inserted)"
    )
    merged_df = merge(df, get_current_records(df, ["my.id"]), ["MY.ID"])
    assert sorted(merged_df.collect(), key=lambda row: row[-1]) == [
        (1, {"a": 2}, 1, "updated", c) for c in (False, True)
    ]


def test_merge_error_names_source_column_missing_from_target(frame):
    with pytest.raises(ValueError, match="surprise"):
        merge(frame(SCHEMA, BRONZE), frame("id bigint, surprise int", []), ["id"])


def test_duplicate_source_key_fails_merge_and_leaves_target_unchanged(frame, layer):
    target = MergeTarget(layer.table("t"), BY_ID)
    assert target.merge(frame(SCHEMA, BRONZE[:3])) == {
        "inserted": 3,
        "updated": 0,
        "stale": 0,
        "kept": 0,
    }
    with pytest.raises(JOB_ERRORS, match="repeats the key"):
        target.merge(frame(SCHEMA, RAW[:2]))
    assert target.merge(frame(SCHEMA, [])) == {
        "inserted": 0,
        "updated": 0,
        "stale": 0,
        "kept": 3,
    }
    assert_rows_equal(layer.read("t"), BRONZE[:3])


def test_hot_target_keys_are_salted_without_changing_result(frame, small_slices):
    rows = (
        [(1, str(i), 1) for i in range(300)]
        + [(2, "copy", 1)] * 200
        + [(None, "keyless", 1)] * 200
    )
    target_df = frame(SCHEMA, rows + BRONZE)
    source_df = frame(SCHEMA, [(1, "new", 2), (2, "new", 2), (9, "new", 2)])
    hot_keys_df = find_hot_keys(target_df, ["id"])
    assert {row.id for row in hot_keys_df.collect()} == {1, 2, None}
    salted_df = merge(target_df, source_df, ["id"], hot_keys=hot_keys_df)
    assert_rows_equal(salted_df, merge(target_df, source_df, ["id"]))
    assert "_salt" in next(
        line for line in get_final_plan(salted_df).splitlines() if "FullOuter" in line
    )


def test_deduplicate_and_merge_shuffles_each_side_once(spark):
    df = spark.range(100).select(
        (F.col("id") % 7).alias("id"),
        F.lit("v").alias("value"),
        F.col("id").alias("date_inserted"),
    )
    assert (
        get_final_plan(merge(df, get_current_records(df, ["id"]), ["id"])).count(
            "Exchange"
        )
        == 2
    )


versions = st.tuples(
    st.none() | st.integers(0, 4),
    st.none() | st.sampled_from("abc"),
    st.none() | st.integers(0, 9),
)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(versions, max_size=20, unique_by=lambda row: (row[0], row[2])),
    st.randoms(),
)
def test_merges_with_newer_by_match_single_load_in_any_batch_order(
    frame, rows, rng: random.Random
):
    target_rows = []
    for batch in rng.sample([rows[::2], rows[1::2], rows[::3]], 3):
        merged_df = merge(
            frame(SCHEMA, target_rows),
            get_current_records(frame(SCHEMA, batch), ["id"]),
            ["id"],
            newer_by="date_inserted",
        )
        target_rows = [row[:3] for row in merged_df.collect()]
    valid_rows = sorted(
        (row for row in rows if row[0] is not None and row[2] is not None),
        key=lambda row: row[2],
    )
    assert_rows_equal(target_rows, {row[0]: row for row in valid_rows}.values())


def test_task_retries_do_not_affect_rows_or_merge_counts(spark, layer, small_slices):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this executor is lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    table = layer.table("t")
    table.replace(
        spark.range(900, numPartitions=3).select(
            F.greatest("id", F.lit(599)).alias("id"), F.lit(0).alias("v")
        )
    )
    source_df = inject_task_failure(
        spark.range(500, 1_000, numPartitions=3).withColumn("v", F.lit(1))
    )
    assert MergeTarget(table, BY_ID, inject_task_failure).merge(source_df) == {
        "inserted": 199,
        "updated": 900,
        "stale": 0,
        "kept": 0,
    }
    assert_rows_equal(table.read().groupBy("v").count(), [(1, 1_099)])


def test_merge_rejects_source_column_colliding_with_audit_column(frame, layer):
    with pytest.raises(ValueError, match="is_changed"):
        MergeTarget(layer.table("t"), BY_ID).merge(
            frame("id int, is_changed boolean", [])
        )
