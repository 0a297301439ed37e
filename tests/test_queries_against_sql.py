"""Check that every query with a SQL equivalent returns the same result as its reference SQL."""

import os
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.rough_data import write_dirty_copy
from tests.support import assert_matches_sql, get_final_plan
from tierforge.queries import all_queries, get_query_sql
from tierforge.session import overridden

QUERIES = all_queries()


@pytest.fixture(scope="module")
def rough_dir(tmp_path_factory, data_root) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(os.path.join(data_root, "sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def comparisons(spark, rough_dir, request) -> dict[str, Future]:
    """Check the selected queries concurrently, since each runs a series of small jobs that leaves most cores idle."""

    def check_query_and_get_plan(name: str) -> str:
        result_df = QUERIES[name](spark, rough_dir)
        assert_matches_sql(result_df, get_query_sql(QUERIES[name]), rough_dir)
        return get_final_plan(result_df)

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_query_and_get_plan, name) for name in names}


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
def test_query_matches_reference_sql_on_dirty_data(comparisons, name):
    plan = comparisons[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


SLICING = [
    "change_feed",
    "chart_box",
    "customer_history",
    "downtime_episodes",
    "fault_downtime",
    "history_window",
]
SALTING = ["audit_flags", "latest_per_key", "merge_narrow_source", "transfer_flags"]


@pytest.mark.parametrize("name", SLICING + SALTING)
def test_skew_handling_preserves_results(spark, rough_dir, small_slices, name):
    with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert_matches_sql(
            QUERIES[name](spark, rough_dir), get_query_sql(QUERIES[name]), rough_dir
        )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_as_of",
        "chart_line",
        "conform_types",
        "late_arrival_report",
        "stream_reply_match",
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(spark, data_dir, name):
    with overridden(
        spark,
        {
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
        )
