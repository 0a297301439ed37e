from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan, stop_before_writing
from tierforge import Keys
from tierforge.operators import skew
from tierforge.session import JOB_ERRORS
from tierforge.sources.files import Folder
from tierforge.sources.scratch import scratch_path

SCHEMA = "id bigint, value string"
BY_ID = Keys(("id",))


def test_replace_can_read_from_target_table(layer, frame):
    table = layer.table("t")
    table.replace(frame(SCHEMA, [(1, "a")]), BY_ID)
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.upper("value")))
    assert_rows_equal(layer.read("T "), [(1, "A")])
    assert_rows_equal(original_df, [(1, "a")])
    assert layer.table("t").keys == BY_ID


def test_failed_write_preserves_existing_rows_and_creates_no_table(layer, frame, spark):
    failing_df = spark.range(4).select(
        "id",
        F.when(F.col("id") == 3, F.raise_error("boom")).otherwise("x").alias("value"),
    )
    layer.table("old").replace(frame(SCHEMA, [(1, "a")]))
    for name in ("old", "new"):
        with pytest.raises(JOB_ERRORS):
            layer.table(name).replace(failing_df)
    assert layer.names() == ["old"]
    assert_rows_equal(layer.read("old"), [(1, "a")])


def test_append_matches_columns_by_name_and_rejects_unknown_columns(layer, frame):
    table = layer.table("t").create(SCHEMA)
    table.append(frame("VALUE string, id int", [("a", 1)]))
    table.append(frame("id int", [(1,)]))
    with pytest.raises(ValueError, match="extra"):
        table.append(frame("id int, extra int", [(1, 2)]))
    assert_rows_equal(table.read(), [(1, "a"), (1, None)])


def test_labelled_write_is_idempotent(layer, frame):
    for _ in range(2):
        layer.table("t").append(frame(SCHEMA, [(1, "a")]), "first")
        layer.table("t").append(frame(SCHEMA, [(2, "b")]), "second")
    assert_rows_equal(layer.read("t"), [(1, "a"), (2, "b")])


def test_opening_table_does_not_read_full_history(layer):
    for count in range(1, 40):
        assert (
            layer.table("t").attach("unused", schema=SCHEMA).load_count()
            == layer.table("t").load_count()
            == count
        )
    with patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    ) as read_text:
        assert layer.table("t").schema.names == ["id", "value"]
    assert read_text.call_count == 1


def test_old_label_lookup_does_not_read_full_history(layer, frame):
    table = layer.table("t")
    first_write = table.append(frame(SCHEMA, [(1, "a")]), "first")
    for _ in range(1_100):
        table.attach("unused", schema=table.schema)
    with patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    ) as read_text:
        assert (
            layer.table("t").append(frame(SCHEMA, [(1, "a")]), "first").location
            == first_write.location
        )
    assert read_text.call_count == 2


def test_failed_write_can_be_retried_with_same_label(layer, frame):
    with stop_before_writing("t"):
        layer.table("t").append(frame(SCHEMA, [(1, "a")]), "first")
    layer.table("t").append(frame(SCHEMA, [(2, "b")]), "second")
    layer.table("t").append(frame(SCHEMA, [(1, "a")]), "first")
    assert_rows_equal(layer.read("t"), [(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    ("limit", "hinted"), [(skew.MAX_BROADCAST_BYTES, True), (0, False)]
)
def test_batch_keys_are_pushed_down_and_broadcast_only_if_small(
    layer, spark, monkeypatch, limit, hinted
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    layer.table("t").replace(spark.range(100), BY_ID)
    matched_df = skew.filter_by_batch_keys(spark.range(40, 43), layer.read("t"), ["id"])
    assert_rows_equal(matched_df, [(40,), (41,), (42,)])
    assert "GreaterThanOrEqual(id,40)" in get_final_plan(matched_df)
    assert (
        "broadcast" in matched_df._jdf.queryExecution().optimizedPlan().toString()
    ) == hinted


def test_adopt_leaves_source_data_unchanged(layer, frame):
    source_path = f"{layer.path}/Orders.parquet"
    frame(SCHEMA, [(1, "a")]).write.partitionBy("value").parquet(source_path)
    layer.adopt("orders").append(frame(SCHEMA, [(2, "b")]))
    assert layer.names() == ["orders"]
    assert_rows_equal(layer.read("orders"), [(1, "a"), (2, "b")])
    assert_rows_equal(layer.spark.read.parquet(source_path), [(1, "a")])


def test_adopt_registers_parquet_directory_in_place(layer, frame):
    frame(SCHEMA, [(1, "a")]).write.partitionBy("value").parquet(f"{layer.path}/orders")
    table = layer.adopt("orders")
    table.append(frame(SCHEMA, [(2, "b")]))
    assert_rows_equal(layer.read("orders"), [(1, "a"), (2, "b")])
    assert table.folders()[0] == f"{layer.path}/orders"


@pytest.mark.parametrize("name", ["../other", "a/b", "", "a*"])
def test_table_name_validation_prevents_path_traversal(layer, name):
    with pytest.raises(ValueError):
        layer.table(name)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "x")


def test_concurrent_write_conflict_fails_later_commit(layer, frame, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        layer.table("t").replace(frame(SCHEMA, [(1, "faster")]))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        layer.table("t").replace(frame(SCHEMA, [(1, "slower")]))
    assert_rows_equal(layer.read("t"), [(1, "faster")])


def test_published_layer_can_be_queried_through_catalog(spark, layer, frame):
    layer.table("blank").create(SCHEMA)
    rows = [(1, "a"), (2, "b")]
    for count, row in enumerate(rows, start=1):
        layer.table("t").append(frame(SCHEMA, [row]))
        layer.publish("published")
        assert_rows_equal(spark.table("published.t"), rows[:count])
    assert spark.table("published.blank").columns == ["id", "value"]
