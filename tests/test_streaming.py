"""Streaming tests for late data, duplicate delivery and restarts. All rows and chat turns are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    message,
    stop_before_writing,
)
from tierforge.plans.control import CONTROL_SCHEMA
from tierforge.plans.refresh import refresh_star
from tierforge.plans.star import StarSchema, StarTable
from tierforge.queries import all_queries, get_query_sql
from tierforge.sources.schemas import MESSAGES_SCHEMA, RESPONSES_SCHEMA
from tierforge.sources.streams import (
    csv_stream,
    write_landing_csv,
    parquet_stream,
    replay,
)
from tierforge.sources.table import Table
from tierforge.streaming.chat import (
    MEMORY_TABLE,
    read_conversation_memory,
    track_conversation_memory,
    timely_replies,
)
from tierforge.streaming.layers import sync_new_files
from tierforge.streaming.propagate import propagate
from tierforge.streaming.runner import Schedule, append_stream, start_foreach_batch
from tierforge.streaming.totals import (
    DAILY_REVENUE_TABLE,
    HOURLY_READINGS_TABLE,
    hourly_readings,
    track_daily_revenue,
    track_hourly_readings,
)
from tierforge.streaming.upsert import batch_log, bronze_target, upsert_stream

SALES = "id int, buyer string, name string, date_inserted int"
STAR = StarSchema(
    "raw_sales",
    StarTable("fct_sale", "id", ("buyer",)),
    (StarTable("dim_buyer", "buyer", ("name",)),),
)


class FileStreamSource:
    """A directory-backed streaming source to which tests write one Parquet file per micro-batch."""

    def __init__(self, spark, frame, path, schema: str):
        path.mkdir(parents=True)
        self._frame = frame
        self._path = str(path)
        self._schema = schema
        self.stream = parquet_stream(spark, self._path, schema, batch_bytes=1)

    def deliver(self, *rows: tuple) -> None:
        self._frame(self._schema, rows).coalesce(1).write.mode("append").parquet(
            self._path
        )


@pytest.fixture
def feed(spark, frame, tmp_path):
    return lambda schema, name="feed": FileStreamSource(
        spark, frame, tmp_path / name, schema
    )


def test_bronze_upsert_keeps_latest_rows_and_logs_each_batch_once(feed, layer):
    source = feed("id int, value string, date_inserted int")
    source.deliver((1, "b", 2), (2, "x", 1), (None, "keyless", 1))
    source.deliver(
        (1, "a", 1),
        (1, "b", 2),
        (2, None, 5),
        (3, "p", 1),
        (3, "q", 1),
        (4, "undated", None),
    )
    with stop_before_writing("_items_batches", skip=1):
        upsert_stream(source.stream, layer, "items", ["id"]).awaitTermination()
    source.deliver((3, "r", 1))
    upsert_stream(source.stream, layer, "items", ["id"]).awaitTermination()
    assert_rows_equal(layer.read("items"), [(1, "b", 2), (2, None, 5), (3, "r", 1)])
    assert_rows_equal(
        batch_log(layer, "items").read().drop("batch"),
        [(3, 1, 2, 0), (6, 1, 1, 1), (1, 0, 0, 1)],
    )


@pytest.mark.parametrize(
    ("stopped_at", "skip"),
    [
        ("_dim_buyer_upserts", 1),
        ("_fct_sale_upserts", 1),
        ("dim_buyer", 0),
        ("fct_sale", 0),
    ],
)
def test_star_schema_recovers_from_failure_between_table_writes(
    feed, new_layer, stopped_at, skip
):
    source = feed(SALES)
    bronze = new_layer("bronze")
    silver = new_layer("silver")
    source.deliver((1, "a", "Ann", 5), (2, "b", "Bob", 1))
    source.deliver(
        (1, "b", "Bobby", 3), (3, "a", "Annie", 2), (None, "a", "Dropped", 9)
    )
    with stop_before_writing(stopped_at, skip):
        propagate(source.stream, STAR, bronze, silver).awaitTermination()
    propagate(source.stream, STAR, bronze, silver).awaitTermination()
    assert_rows_equal(
        STAR.read(silver), [(1, "a", "Ann"), (2, "b", "Bobby"), (3, "a", "Ann")]
    )


@pytest.mark.parametrize(
    "jobs", [("batch", "batch", "stream"), ("stream", "batch", "stream")]
)
def test_interleaved_batch_and_streaming_loads_match_full_refresh(
    feed, new_layer, jobs
):
    batch_source = feed(SALES, "raw/raw_sales")
    layers = [new_layer(name) for name in ("raw", "bronze", "silver")]
    stream_source = feed(SALES, "streamed")
    batches = [
        [(1, "a", "v1", 1), (2, "b", "Bob", 1)],
        [(1, "a", "v9", 9), (4, "c", "tie", 4)],
        [
            (1, "b", "v0", 0),
            (3, "a", "v3", 3),
            (2, "b", "Bob", 2),
            (4, "a", "loser", 4),
            (5, "c", "greater id", 4),
        ],
    ]
    for job, rows in zip(jobs, batches, strict=True):
        batch_source.deliver(*rows)
        if job == "batch":
            refresh_star(STAR, *layers)
        else:
            stream_source.deliver(*rows)
            propagate(stream_source.stream, STAR, *layers[1:])
    expected_silver = new_layer("silver at once")
    refresh_star(STAR, layers[0], new_layer("bronze at once"), expected_silver)
    for name in ("dim_buyer", "fct_sale"):
        assert_rows_equal(
            layers[2].read(name).drop("insert_flag"),
            expected_silver.read(name).drop("insert_flag"),
        )
    assert_rows_equal(
        layers[2].read("dim_buyer").select("buyer", "insert_flag"),
        [("a", False), ("b", True), ("c", False)],
    )
    assert_rows_equal(layers[2].read("fct_sale").select("insert_flag"), [(True,)] * 5)


def test_micro_batch_avoids_table_scans_and_updates_only_incoming_keys(feed, layer):
    source = feed("id int, value string, date_inserted int")
    source.deliver(*((key, "old", 1) for key in range(1_000)))
    query = upsert_stream(
        source.stream, layer, "items", ["id"], Schedule("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        with patch.object(
            Table, "_scan", side_effect=AssertionError("a table was read")
        ):
            source.deliver((7, "new", 2), (8, "stale", 0))
            query.processAllAvailable()
        [state_metrics] = [
            progress for progress in query.recentProgress if progress.numInputRows
        ][-1].stateOperators
    finally:
        query.stop()
    # Three state rows are updated: one for each of the two keys and one for the batch's row count.
    assert state_metrics.numRowsUpdated == 3 and state_metrics.numRowsTotal > 1_000
    target = bronze_target(source.stream, layer, "items", ["id"])
    assert_rows_equal(target.upserts.read_since(2), [(7, "new", 2)])
    target.merge()
    assert_rows_equal(
        layer.read("items").filter("id IN (7, 8)"), [(7, "new", 2), (8, "old", 1)]
    )


PARTITION_COLUMNS = {
    "raw_weather": "weather_severity",
    "raw_transactions": "quantity",
    "raw_readings": "status",
    "chat_messages": "role",
    "analyst_responses": "status",
}


@pytest.mark.parametrize("layout", ["many files", "partitions"])
def test_replayed_stream_results_are_independent_of_file_layout(
    spark, data_root, tmp_path, layout
):
    single_file_dir = f"{data_root}/sf0.001"
    for name, partition_col in PARTITION_COLUMNS.items():
        df = spark.read.parquet(f"{single_file_dir}/{name}.parquet")
        writer = (
            df.repartition(4).write
            if layout == "many files"
            else df.write.partitionBy(partition_col)
        )
        writer.parquet(f"{tmp_path}/{name}.parquet")

    def check_query(query) -> None:
        assert_matches_sql(
            query(spark, str(tmp_path)), get_query_sql(query), single_file_dir
        )

    queries = [
        query
        for name, query in all_queries().items()
        if name.startswith("stream_") and "landing" not in name
    ]
    with ThreadPoolExecutor(3) as pool:
        assert len(list(pool.map(check_query, queries))) == 6


def test_revenue_correction_is_applied_exactly_once(feed, layer):
    source = feed(
        "transaction_id bigint, state string, transaction_date date, amount decimal(18,2), date_inserted int"
    )
    day = date(2024, 12, 1)
    first_batch = [
        (1, " north", date(2024, 12, 1), Decimal(10), 1),
        (2, None, None, None, 1),
    ]
    source.deliver(*first_batch)
    source.deliver((1, "South", day, Decimal(7), 2), (3, "SOUTH ", day, Decimal(1), 1))
    with stop_before_writing(DAILY_REVENUE_TABLE, skip=1):
        track_daily_revenue(source.stream, layer).awaitTermination()
    source.deliver(*first_batch)
    track_daily_revenue(source.stream, layer).awaitTermination()
    assert_rows_equal(
        layer.read(DAILY_REVENUE_TABLE),
        [(day, "SOUTH", 2, Decimal("8.00")), (None, None, 1, Decimal("0.00"))],
    )


def test_duplicate_readings_are_counted_once(feed, layer):
    source = feed(
        "machine_id bigint, ts timestamp_ntz, status string, temperature double, vibration double"
    )
    source.deliver(
        (1, at(0.1), "Operational", 5.0, None),
        (1, at(0.2), "Offline", float("nan"), None),
        (1, None, None, 9.0, 9.0),
    )
    source.deliver(
        (1, at(0.1), "Maintenance", 4.0, None), (1, at(0.2), None, 6.0, None)
    )
    with stop_before_writing(f"_{HOURLY_READINGS_TABLE}_upserts", skip=1):
        track_hourly_readings(source.stream, layer).awaitTermination()
    for _ in range(2):
        hourly_readings(layer).merge()
        assert_rows_equal(
            layer.read(HOURLY_READINGS_TABLE), [(1, at(0), 2, 1, 5.0, None)]
        )
    with stop_before_writing(HOURLY_READINGS_TABLE):
        track_hourly_readings(source.stream, layer).awaitTermination()
    source.deliver(
        (1, at(0.2), "Offline", None, float("inf")), (1, at(1), None, None, 2.0)
    )
    track_hourly_readings(source.stream, layer).awaitTermination()
    assert_rows_equal(
        layer.read(HOURLY_READINGS_TABLE),
        [(1, at(0), 2, 2, 6.0, None), (1, at(1), 1, 0, None, 2.0)],
    )


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_reply_join_handles_either_arrival_order_across_restart(feed, layer, lateness):
    def make_response(
        response_id: int, conv_id: int, status: int, **delay: float
    ) -> tuple:
        return response_id, conv_id, 0, status, None, at(0) + timedelta(**delay)

    def run_stream() -> None:
        append_stream(
            timely_replies(messages.stream, responses.stream, lateness=lateness),
            layer,
            "matches",
        ).awaitTermination()

    messages = feed(MESSAGES_SCHEMA, "messages")
    responses = feed(RESPONSES_SCHEMA, "responses")
    messages.deliver(
        message(1, 0, "first"), message(3, 0, "not a question", role="analyst")
    )
    responses.deliver(
        make_response(20, 2, 500, microseconds=1_999),
        make_response(30, 3, 200, seconds=1),
    )
    run_stream()
    messages.deliver(message(1, 0, "first"), message(2, 0, "second"))
    boundary_rows = (
        make_response(10, 1, 200, seconds=50),
        make_response(11, 1, 200, seconds=50.000001),
        make_response(12, 1, 200, seconds=-1),
    )
    responses.deliver(*boundary_rows, make_response(20, 2, 500, microseconds=1_999))
    run_stream()
    assert_rows_equal(
        layer.read("matches"), [(10, 1, 0, 50_000, False), (20, 2, 0, 1, True)]
    )


def test_conversation_memory_keeps_latest_turns_regardless_of_arrival_order(
    feed, layer
):
    chat = feed(MESSAGES_SCHEMA)
    for turns in ([7, 2], [7, 4, 0], [1]):
        chat.deliver(*(message(1, turn, f"t{turn}") for turn in turns))
        track_conversation_memory(chat.stream, layer, length=3).awaitTermination()
    assert_rows_equal(
        read_conversation_memory(layer),
        [(1, 3, 2, 7, "user: t2\nuser: t4\nanalyst: t7")],
    )


def test_conversation_memory_scans_table_updated_by_every_micro_batch(feed, layer):
    chat = feed(MESSAGES_SCHEMA)
    for turn in (0, 2):
        chat.deliver(message(1, turn, f"t{turn}"))
    with stop_before_writing(MEMORY_TABLE, skip=1):
        track_conversation_memory(
            chat.stream, layer, schedule=Schedule(None)
        ).awaitTermination()
    assert_rows_equal(read_conversation_memory(layer), [(1, 1, 0, 0, "user: t0")])
    track_conversation_memory(
        chat.stream, layer, schedule=Schedule(None)
    ).awaitTermination()
    assert_rows_equal(
        read_conversation_memory(layer), [(1, 2, 0, 2, "user: t0\nuser: t2")]
    )
    assert set(read_conversation_memory(layer).inputFiles()) == set(
        layer.read(MEMORY_TABLE).inputFiles()
    )


def test_landing_csv_round_trips_special_characters_and_reads_files_once(
    spark, frame, layer, tmp_path
):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "two\nlines",
        "crlf\r\nend\r",
        "  padded\t",
        "#no comment",
    ]
    texts += ["é🙂", "\0", "lone\rreturn", "return\r", " ", "", None]
    rows = list(enumerate(texts))
    landing_dir = str(tmp_path / "landing")
    schema = "id bigint, text string"
    for batch in (rows[:5], rows[5:]):
        write_landing_csv(frame(schema, batch), landing_dir)
        append_stream(
            csv_stream(spark, landing_dir, schema), layer, "lines"
        ).awaitTermination()
    assert_rows_equal(layer.read("lines"), rows)


def test_batch_labels_are_unique_across_checkpoints(spark, layer, tmp_path):
    spark.range(30).coalesce(1).write.parquet(str(tmp_path / "data"))
    for checkpoint in ("first", "second"):
        stream_df = replay(spark, str(tmp_path / "data"), "id bigint", min_batches=3)
        start_foreach_batch(
            stream_df, layer, checkpoint, layer.table("t").append
        ).awaitTermination()
    labels = {load.label for load in layer.table("t").loads() if load.label}
    assert (len(labels), layer.read("t").count()) == (6, 60)


def test_incremental_sync_reads_only_new_files(frame, new_layer):
    schema = "id int, value string, date_inserted int"
    raw = new_layer("raw")
    bronze = new_layer("bronze")
    control_df = frame(CONTROL_SCHEMA, [("raw_a", "id", "Y"), ("raw_b", "ID", "Y")])
    frame(schema, [(1, "edited", 9), (1, "repeat", 0), (2, "old", 0)]).write.parquet(
        f"{bronze.path}/bronze_a"
    )
    for name in ("raw_a", "raw_b", "raw_c"):
        frame(schema, [(1, "x", 1), (2, "x", 1)]).write.partitionBy(
            "date_inserted"
        ).parquet(f"{raw.path}/{name}")

    def sync() -> list[tuple]:
        return [
            (o.status, o.source_rows, o.inserted, o.updated)
            for o in sync_new_files(raw, bronze, control_df)
        ]

    assert sync() == [
        ("merged", 2, 0, 2),
        ("merged", 2, 2, 0),
        ("skipped", None, None, None),
    ]
    frame(schema, [(3, "y", 2)]).write.partitionBy("date_inserted").parquet(
        f"{raw.path}/raw_a", mode="append"
    )
    assert sync()[:2] == [("merged", 1, 1, 0), ("merged", 0, 0, 0)]
    assert_rows_equal(
        bronze.read("bronze_a"),
        [(1, "edited", 9), (1, "x", 1), (2, "x", 1), (3, "y", 2)],
    )


def test_upsert_stream_rejects_table_with_mismatched_key(feed, frame, layer):
    layer.table("items").replace(frame("id int, date_inserted int", []))
    with pytest.raises(ValueError, match="keyed by"):
        upsert_stream(feed("id int, date_inserted int").stream, layer, "items", ["id"])


def test_running_stream_aggregates_out_of_order_updates(feed, layer):
    source = feed(
        "transaction_id bigint, state string, transaction_date date, amount decimal(18,2), date_inserted int"
    )
    query = track_daily_revenue(source.stream, layer, Schedule("100 milliseconds"))
    try:
        for version in (2, 4, 1, 5, 3):
            source.deliver(
                (0, f"s{version}", None, Decimal(version), version),
                (version, "all", None, Decimal(1), 0),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        layer.read(DAILY_REVENUE_TABLE),
        [(None, "S5", 1, Decimal("5.00")), (None, "ALL", 5, Decimal("5.00"))],
    )
