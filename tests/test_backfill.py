"""Tests that successive merges avoid shuffling unmatched target rows."""

from datetime import date

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_rows_equal
from tierforge import Keys
from tierforge.operators import skew
from tierforge.operators.merge import merge
from tierforge.plans.backfill import replay_by_month


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_backfill_does_not_shuffle_full_table_every_month(spark, layer):
    def make_records(count: int, month: str):
        date_inserted_expr = (
            f"make_timestamp_ntz(2024, {month}, 1, 0, 0, 0) AS date_inserted"
        )
        return spark.range(count).selectExpr(
            "id", "sha2(string(id), 512) AS payload", date_inserted_expr
        )

    table, keys = layer.table("items"), Keys(("id",))
    table.replace(make_records(30_000, "1"), keys)
    bytes_before = get_shuffle_write_bytes(spark)
    history_df = replay_by_month(
        make_records(300, "int(id % 3 + 2)"), table, layer.table("history"), keys
    )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 30_000 * 128 / 2
    assert_rows_equal(
        history_df,
        [(date(2024, month, 1), 0, 100, 29_900, 30_000) for month in (2, 3, 4)],
    )


@pytest.mark.parametrize(
    "filter_bytes", [skew.HASH_ENTRY_BYTES, skew.MAX_BROADCAST_BYTES]
)
def test_source_key_prefilter_does_not_change_merge_result(
    frame, small_slices, monkeypatch, filter_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", filter_bytes)
    target_df = frame(
        "id bigint, value string",
        [(key, "old") for key in [*range(200), *[3, 4, None] * 300]],
    )
    source_df = frame(
        "ID int, value string", [(key, "new") for key in [*range(0, 300, 3), None]]
    )
    merged_df = merge(
        target_df,
        source_df,
        ["id"],
        hot_keys=skew.find_hot_keys(target_df, ["id"]),
        source_keys=source_df,
    )
    assert_rows_equal(merged_df, merge(target_df, source_df, ["id"]))


def test_source_key_prefilter_respects_collation(spark):
    target_df, source_df = (
        spark.sql(f"SELECT '{key}' COLLATE UTF8_LCASE AS id, '{key}' AS value")
        for key in "aA"
    )
    assert_rows_equal(
        merge(target_df, source_df, ["id"], source_keys=source_df),
        [("a", "A", "updated", True)],
    )
