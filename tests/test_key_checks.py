"""Tests that key checks buffer each key only once, since a task receives far more keys than it would full rows."""

from pyspark.sql import DataFrame

from tests.support import assert_rows_equal, get_final_plan
from tierforge.operators.checks import find_key_violations, find_orphan_keys
from tierforge.session import overridden


def count_buffering_operators(df: DataFrame) -> int:
    """Count hash aggregates and sorts in the plan. An aggregation has a hash table on each side of its shuffle."""
    with overridden(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(df)
    return plan.count("HashAggregate") + plan.count("Sort [")


def test_orphan_key_check_uses_single_aggregation(frame):
    child_df = frame("id int", [(1,), (1,), (2,), (2,), (3,), (None,)])
    orphans_df = find_orphan_keys(
        child_df, frame("ID int", [(1,), (1,), (4,), (None,)]), ["id"]
    )
    assert count_buffering_operators(orphans_df) == 2
    assert_rows_equal(orphans_df, [(2, 2), (3, 1)])


def test_keys_of_different_types_are_compared_by_value(frame):
    assert_rows_equal(
        find_orphan_keys(
            frame("id string", [("007",), ("8",)]), frame("id int", [(7,)]), ["id"]
        ),
        [("8", 1)],
    )


def test_key_violation_check_uses_single_aggregation_for_key_only_input(frame):
    violations_df = find_key_violations(
        frame("id int", [(1,), (2,), (2,), (None,)]), ["id"]
    )
    assert count_buffering_operators(violations_df) == 2
    assert_rows_equal(violations_df, [(2, "repeated", 2, 1), (None, "null_key", 1, 1)])
