from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, connect_duckdb, stop_before_writing
from tierforge import Keys
from tierforge.operators.conform import cast_text_to_schema
from tierforge.plans.backfill import replay_by_month
from tierforge.plans.bronze import mirror_tables, sync_tables
from tierforge.plans.catalog import build_catalog, detect_schema_drift
from tierforge.plans.control import CONTROL_SCHEMA
from tierforge.plans.staging import split_into_file_batches, reload_table
from tierforge.queries.inputs import CURRENT_READINGS_SQL, MERGED_TRANSACTIONS_SQL
from tierforge.queries.merges import bronze_mirror, bronze_sync
from tierforge.sources.frames import as_struct

SCHEMA = "id bigint, part int, price decimal(5,2), date_inserted int"
VERSIONS = [
    (1, 1, Decimal("1.25"), 1),
    (1, 1, Decimal("2.50"), 2),
    (1, 2, None, 1),
    (None, 1, None, 1),
    (2, 1, None, None),
]

CONTROL = [
    (" RAW_Parts ", "ID, PART", "Y"),
    ("raw_parts", "price", "Y"),
    ("raw_parts", "A", "N"),
    ("raw_items", "id", "Y"),
    ("raw_off", "id", "y"),
    ("raw_keyless", None, "Y"),
    ("raw_wrong_key", "serial", "Y"),
    ("raw_absent", "id", "Y"),
    (None, "id", "Y"),
]


@pytest.fixture
def layers(new_layer, frame):
    raw = new_layer("raw")
    data_path = new_layer("data").path
    frame(SCHEMA, VERSIONS).write.parquet(data_path)
    for name in (
        "raw_parts",
        "raw_items",
        "raw_off",
        "raw_keyless",
        "raw_wrong_key",
        "raw_unlisted",
    ):
        raw.table(name).attach(data_path, schema=SCHEMA)
    return raw, new_layer("bronze"), frame(CONTROL_SCHEMA, CONTROL)


def test_mirror_creates_keyed_tables_once(layers):
    _, bronze, _ = layers
    first_run = {
        row.table_name: (row.status, row.row_count)
        for row in mirror_tables(*layers).collect()
    }
    assert first_run == {
        "raw_parts": ("created", 2),
        "raw_items": ("created", 1),
        "raw_keyless": ("created_empty", 0),
        "raw_wrong_key": ("created_empty", 0),
        "raw_off": ("skipped", None),
        "raw_unlisted": ("skipped", None),
    }
    assert bronze.table("bronze_parts").keys == Keys(("id", "part"))
    assert bronze.read("bronze_keyless").schema == as_struct(SCHEMA)
    assert {row.status for row in mirror_tables(*layers).collect()} == {
        "exists",
        "skipped",
    }
    assert bronze.table("bronze_parts").load_count() == 1


def test_sync_reports_each_table_and_is_idempotent(layers):
    _, bronze, _ = layers
    first_run = {
        o.table_name: (o.status, o.source_rows, o.dropped, o.inserted, o.updated)
        for o in sync_tables(*layers)
    }
    assert first_run["raw_parts"] == ("merged", 5, 2, 2, 0)
    assert [
        first_run[f"raw_{name}"][0]
        for name in ("off", "unlisted", "keyless", "wrong_key")
    ] == [
        "skipped",
        "skipped",
        "no_key",
        "error",
    ]
    second_run = {
        o.table_name: (o.inserted, o.updated, o.kept) for o in sync_tables(*layers)
    }
    assert second_run["raw_parts"] == (0, 2, 0)
    assert_rows_equal(bronze.read("bronze_parts"), VERSIONS[1:3])


@pytest.mark.parametrize("rows", [[], VERSIONS[3:]])
def test_sync_reports_counts_for_raw_table_without_valid_rows(layers, frame, rows):
    raw, bronze, _ = layers
    raw.table("raw_items").replace(frame(SCHEMA, rows))
    bronze.table("bronze_items").replace(frame(SCHEMA, VERSIONS[:1]))
    outcome = next(
        outcome for outcome in sync_tables(*layers) if outcome.table_name == "raw_items"
    )
    assert (outcome.source_rows, outcome.dropped, outcome.inserted, outcome.kept) == (
        len(rows),
        len(rows),
        0,
        1,
    )


def test_sync_raises_on_missing_raw_layer(layers, new_layer):
    with pytest.raises(ValueError, match="no raw layer"):
        sync_tables(new_layer("rwa"), *layers[1:])


def test_new_raw_column_fails_only_affected_table(layers, frame):
    _, bronze, _ = layers
    bronze.table("bronze_items").replace(
        frame("id bigint, part int, date_inserted int", [(9, 9, 9)])
    )
    outcomes = {outcome.table_name: outcome for outcome in sync_tables(*layers)}
    assert (
        outcomes["raw_items"].status == "error"
        and "price" in outcomes["raw_items"].message
    )
    assert outcomes["raw_parts"].status == "merged"
    assert_rows_equal(bronze.read("bronze_items"), [(9, 9, 9)])


def test_interrupted_sync_resumes_with_unfinished_tables(layers):
    _, bronze, _ = layers
    with stop_before_writing("bronze_parts"):
        sync_tables(*layers, run_id="night")
    outcomes = {
        outcome.table_name: outcome for outcome in sync_tables(*layers, run_id="night")
    }
    assert (outcomes["raw_items"].inserted, outcomes["raw_parts"].inserted) == (1, 2)
    assert bronze.table("bronze_items").load_count() == 1


def test_bronze_sync_and_mirror_counts_match_duckdb(spark, data_dir):
    conn = connect_duckdb(data_dir)
    action_counts = dict(
        conn.execute(
            f"SELECT merge_action, count(*) FROM {MERGED_TRANSACTIONS_SQL} GROUP BY 1"
        ).fetchall()
    )
    [(reading_count,)] = conn.execute(
        f"SELECT count(*) FROM {CURRENT_READINGS_SQL}"
    ).fetchall()
    synced = {row.table_name: row for row in bronze_sync(spark, data_dir).collect()}
    assert {
        action: synced["raw_transactions"][action] for action in action_counts
    } == action_counts
    assert synced["raw_readings"].inserted == reading_count
    mirrored = {row.table_name: row for row in bronze_mirror(spark, data_dir).collect()}
    assert (
        mirrored["raw_readings"].row_count,
        mirrored["raw_transactions"].status,
    ) == (reading_count, "exists")


@pytest.mark.parametrize("stopped_at", ["items", "history"])
def test_interrupted_backfill_resumes_from_first_unfinished_month(
    layer, frame, stopped_at
):
    rows = [
        (1, 10, datetime(2024, 1, 5)),
        (2, 20, datetime(2024, 1, 9)),
        (1, 11, datetime(2024, 3, 1)),
    ]
    raw_df = frame(
        "id int, amount int, date_inserted timestamp_ntz",
        [*rows, (3, 30, datetime(2024, 4, 1)), (4, 1, None)],
    )

    def run_backfill():
        return replay_by_month(
            raw_df,
            layer.table("items"),
            layer.table("history"),
            Keys(("id",)),
            [F.sum("amount")],
        )

    with stop_before_writing(stopped_at, skip=1):
        run_backfill()
    expected = [
        (date(2024, 1, 1), 2, 0, 0, 2, 30),
        (date(2024, 3, 1), 0, 1, 1, 2, 31),
        (date(2024, 4, 1), 1, 0, 2, 3, 61),
    ]
    assert_rows_equal(run_backfill(), expected)


# The malformed values below are synthetic.
@pytest.mark.parametrize(
    ("type_name", "valid", "invalid"),
    [
        (
            "bigint",
            {" +7 ": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "2.0", "1e3", "٣", "7\n", "\t7"],
        ),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "1" * 60: Decimal("0.11"),
                "007": Decimal("7.00"),
            },
            ["1,5", ".5", "5.", "1e2", "NaN", "9999999999999999.995"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-09 junk", "09.02.2024"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)},
            [
                "2024-03-31",
                "2024-03-31T02:30:00",
                "2024-03-31 24:00:00",
                "2024-03-31 23:59:60",
                "2024-03-31 02:30:00.5",
            ],
        ),
    ],
)
def test_cast_accepts_only_strict_formats(frame, type_name, valid, invalid):
    expected = [
        (text, value, "")
        for text, value in {**valid, "": None, "  ": None, None: None}.items()
    ]
    expected += [(text, None, "value") for text in invalid]
    text_df = frame(
        "text string, value string", [(text, text) for text, _, _ in expected]
    )
    assert_rows_equal(
        cast_text_to_schema(text_df, as_struct(f"text string, value {type_name}")),
        expected,
    )


def test_reload_quarantines_invalid_rows_and_is_idempotent(layer, frame):
    text_df = frame(
        "file string, qty string, day string",
        [("a", "1", None), ("b", "1", ""), ("b", "two", "never")],
    )
    batches = split_into_file_batches(text_df, "file", 2)
    assert sorted(batch.count() for batch in batches) == [1, 2]
    assert len(split_into_file_batches(text_df.filter("file = 'b'"), "file", 2)) == 1
    for _ in range(2):
        assert_rows_equal(
            reload_table(layer, "t", "day date, qty bigint", batches),
            [(None, 1), (None, 1)],
        )
        assert_rows_equal(
            layer.read("t_quarantine"), [("b", "two", "never", "day,qty")]
        )


def test_detects_schema_drift_between_raw_and_bronze(new_layer):
    raw = new_layer("raw")
    bronze = new_layer("bronze")
    raw.table("raw_a").create("id bigint, price decimal(5,2), note string")
    raw.table("raw_b").create("id bigint")
    bronze.table("bronze_a").create("price decimal(5,0), id bigint")
    assert_rows_equal(
        detect_schema_drift(build_catalog("lake", {"raw": raw, "bronze": bronze})).drop(
            "table_catalog"
        ),
        [
            ("RAW_A", "PRICE", "type_changed", "DECIMAL(5,2)", "DECIMAL(5,0)"),
            ("RAW_A", "NOTE", "only_in_raw", "STRING", None),
            ("RAW_B", None, "no_bronze_table", None, None),
        ],
    )
