"""Tests for the built-in queries, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, at
from tierforge.queries import all_queries

CATALOG_COLUMNS = "table_catalog table_schema table_name column_name data_type"
MAPPING_COLUMNS = "source_table target_table column_name is_primary_key transformation"


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Run a query on tables given as (column names, rows) pairs. Unspecified columns are null."""

    def run_query(query_name: str, **tables: tuple[str, list[tuple]]):
        for name, (columns, rows) in tables.items():
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            schema = pq.read_schema(f"{data_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_customer_history_starts_new_period_when_state_recurs(run):
    rows = [
        ("c", "north", at(0)),
        ("c", " NORTH ", at(1)),
        ("c", "east", at(2)),
        ("c", "south", at(2)),
    ]
    rows += [
        ("c", None, at(3)),
        ("c", "north", at(4)),
        ("c", "north", at(4)),
        (None, "west", at(0)),
    ]
    assert_rows_equal(
        run(
            "customer_history",
            raw_transactions=("customer_id state date_inserted", rows),
        ),
        [
            ("c", 1, "NORTH", at(0), at(2), False),
            ("c", 2, "SOUTH", at(2), at(4), False),
            ("c", 3, "NORTH", at(4), None, True),
        ],
    )


def test_point_in_time_join_uses_only_rows_loaded_before_transaction_date(run):
    day1, day2 = date(2024, 12, 1), date(2024, 12, 2)
    rows = [
        (1, "c", "a", day1, at(5)),
        (None, "c", "b", None, at(5)),
        (2, "c", "late", day2, at(24)),
    ]
    rows += [(3, "c", None, None, at(6)), (4, None, "z", day2, at(1))]
    assert_rows_equal(
        run(
            "fact_point_in_time",
            raw_transactions=(
                "transaction_id customer_id state transaction_date date_inserted",
                rows,
            ),
        ),
        [
            (1, "c", day1, None, None),
            (2, "c", day2, "b", at(5)),
            (3, "c", None, None, None),
            (4, None, day2, None, None),
        ],
    )


def test_downtime_episode_ends_at_next_operational_reading(run):
    readings = [
        (0, "Offline", 5.0, 0),
        (1, None, 9.0, 0),
        (2, "Maintenance", math.nan, 0),
        (3, "Offline", 9.0, 0),
    ]
    readings += [(3, "Operational", 0.0, 1), (99, "Maintenance", None, 0)]
    rows = [
        (1, at(hour), status, minutes, at(version))
        for hour, status, minutes, version in readings
    ]
    assert_rows_equal(
        run(
            "downtime_episodes",
            raw_readings=("machine_id ts status downtime_minutes date_inserted", rows),
        ),
        [(1, at(0), at(3), 2, 1, 5.0), (1, at(99), None, 1, 1, 0.0)],
    )


def test_downtime_is_attributed_to_latest_fault_still_open(run):
    readings = [(1, at(hour), "Offline", 2.0**hour, at(0)) for hour in range(6)]
    readings += [(2, at(3), "Maintenance", None, at(0))]
    faults = [
        (1, 1, "long", at(1), None),
        (2, 1, "tie", at(2), at(4)),
        (3, 1, "winner", at(2), at(3)),
    ]
    faults += [
        (4, 1, "backwards", at(5), at(0)),
        (5, 1, "never", None, at(9)),
        (6, 2, None, at(0), at(9)),
    ]
    assert_rows_equal(
        run(
            "fault_downtime",
            raw_readings=(
                "machine_id ts status downtime_minutes date_inserted",
                readings * 2,
            ),
            machine_faults=(
                "fault_id machine_id fault_code raised_at cleared_at",
                faults,
            ),
            machine_lines=("machine_id line_no", [(1, 7)]),
        ),
        [
            (7, None, 0, 1, 1.0),
            (7, "long", 1, 3, 50.0),
            (7, "winner", 1, 1, 4.0),
            (7, "tie", 1, 1, 8.0),
            (None, None, 1, 1, 0.0),
        ],
    )


def test_change_feed_lists_changed_columns_per_version(run):
    rows = [
        (1, "a", Decimal("1.5"), at(0)),
        (1, "a", Decimal("1.5"), at(1)),
        (1, None, None, at(2)),
    ]
    rows += [
        (1, None, Decimal(2), at(2)),
        (2, "only", None, at(0)),
        (1, "undated", None, None),
    ]
    assert_rows_equal(
        run(
            "change_feed",
            raw_transactions=("transaction_id state amount date_inserted", rows),
        ),
        [(1, at(2), "state", "a", None), (1, at(2), "amount", "1.50", "2.00")],
    )


def test_as_of_snapshot_excludes_rows_loaded_at_cutoff(run):
    before = datetime(2024, 9, 30)
    cutoff = datetime(2024, 10, 1)
    rows = [
        (1, "a", before),
        (1, "b", before),
        (1, "c", cutoff),
        (1, "d", at(0)),
        (2, "e", cutoff),
        (3, "f", before),
    ]
    result = run(
        "bronze_as_of", raw_transactions=("transaction_id state date_inserted", rows)
    )
    assert_rows_equal(
        result.select("transaction_id", "state", "replaced_at"),
        [(1, "b", cutoff), (3, "f", None)],
    )


def test_each_raw_row_is_transferred_superseded_pending_or_unusable(run):
    columns = "transaction_id date_inserted"
    statuses = {
        (1, at(1)): "transferred",
        (1, at(2)): "superseded",
        (1, at(4)): "pending",
        (2, at(0)): "pending",
    }
    statuses |= {(None, at(0)): "unusable", (1, None): "unusable"}
    bronze = [(1, at(1)), (1, at(1)), (1, at(3))]
    assert_rows_equal(
        run(
            "transfer_flags",
            raw_transactions=(columns, [*statuses] * 2),
            bronze_transactions=(columns, bronze),
        ),
        [(*row, status, status == "transferred") for row, status in statuses.items()]
        * 2,
    )


def test_layer_reconciliation_reports_only_mismatches(run):
    columns = "transaction_id state quantity date_inserted"
    raw = [
        (1, "old", 1, at(0)),
        (1, None, 1, at(1)),
        (2, "a", 1, at(1)),
        (3, "a", 1, at(1)),
        (4, "a", 1, None),
    ]
    bronze = [(1, None, 1, at(1)), (2, "A", 1, at(0)), (4, "a", 1, at(0))]
    assert_rows_equal(
        run(
            "layer_reconciliation",
            raw_transactions=(columns, raw),
            bronze_transactions=(columns, bronze),
        ),
        [
            (2, "different", "state,date_inserted"),
            (3, "only_in_raw", None),
            (4, "only_in_bronze", None),
        ],
    )


def test_key_roles_require_exact_flag_values(run):
    catalog = [("db", "BRONZE", "SALES", name, "TEXT") for name in "ABC"] + [
        ("other", "RAW", "SALES", "A", "TEXT")
    ]
    mapping = [
        ("Bronze.Sales ", "T", "a", "TRUE", None),
        ("sales", "t", " A", None, "foreign key"),
    ]
    mapping += [
        ("sales", "t", "b", "true", "Foreign Key"),
        ("sales", "t", "c", None, "foreign key"),
    ]
    mapping += [("sales", "t", "gone", "TRUE", "UPPER()")]
    mapping += [("sales", None, "a", None, None), ("none", "t", "a", None, None)]
    roles = [
        ("a", "both", "TEXT"),
        ("b", "plain", "TEXT"),
        ("c", "foreign", "TEXT"),
        ("gone", "primary", None),
    ]
    assert_rows_equal(
        run(
            "key_roles",
            column_catalog=(CATALOG_COLUMNS, catalog),
            column_mapping=(MAPPING_COLUMNS, mapping),
        ),
        [("db", "sales", "t", *role) for role in roles],
    )


def test_control_gate_deduplicates_enabled_tables_and_validates_keys(run):
    columns = [("RAW_DRAW", name) for name in ("ID", "N", "DATE_INSERTED")] + [
        (table, "ID") for table in "BCD"
    ]
    control = [
        (" raw_draw", "id, N", "Y"),
        ("RAW_DRAW", "x", "Y"),
        ("raw_draw", "a", "N"),
        ("b", "id,n", "Y"),
    ]
    control += [("c", None, "Y"), ("d", "id", "y")]
    assert_rows_equal(
        run(
            "control_gate",
            column_catalog=(
                CATALOG_COLUMNS,
                [("db", "RAW", *column, "TEXT") for column in columns],
            ),
            load_control=("table_name primary_key table_creation", control),
        ).drop("table_catalog"),
        [
            ("RAW_DRAW", "BRONZE_DBRONZE", "id, N", True, True),
            ("B", "B", "id,n", False, False),
            ("C", "C", None, False, False),
        ],
    )


def test_lookup_join_selects_min_target_or_defaults_to_unmapped(run):
    catalog = [("db", "BRONZE", "SALES", name, "TEXT") for name in "ABC"]
    mapping = [
        ("sales", "fct", "a", "TRUE", None),
        (" Sales", " DIM", "a ", "FALSE", None),
    ]
    mapping += [("sales", None, "b", "TRUE", None)]
    mapping += [("sales", "dim", "c", "TRUE", None)] * 2
    assert_rows_equal(
        run(
            "lookup_join",
            column_catalog=(CATALOG_COLUMNS, catalog),
            column_mapping=(MAPPING_COLUMNS, mapping),
        ),
        [
            ("db", "SALES", "A", "dim", False, 2),
            ("db", "SALES", "B", "unmapped", False, 0),
            ("db", "SALES", "C", "dim", True, 2),
        ],
    )


def test_revenue_uses_current_customer_state_and_rolls_up_at_every_grain(run):
    may = date(2024, 5, 1)
    one = Decimal("1.00")
    two = Decimal("2.00")
    three = Decimal("3.00")
    rows = [
        (1, "c", "west", date(2024, 5, 9), one, at(0)),
        (2, "c", "west", None, three, at(0)),
    ]
    rows += [(2, "c", " east", None, two, at(1)), (3, None, "west", may, None, at(0))]
    expected = [
        ("state_month", "EAST", may, 1, 1, one),
        ("state_month", "EAST", None, 1, 1, two),
    ]
    expected += [
        ("state_month", None, may, 1, 0, None),
        ("state", "EAST", None, 2, 1, three),
    ]
    expected += [("state", None, None, 1, 0, None), ("total", None, None, 3, 1, three)]
    columns = "transaction_id customer_id state transaction_date amount date_inserted"
    assert_rows_equal(
        run("star_revenue_report", bronze_transactions=(columns, rows)), expected
    )


def test_splits_model_path_into_file_name_and_directories(run):
    expected = [
        ("plant.models.store/shop_floor.yaml", "shop_floor.yaml", "plant.models.store"),
        (
            "plant.models.store/v2/shop_floor.yaml",
            "shop_floor.yaml",
            "plant.models.store > v2",
        ),
        ("plant.trial.store/énergie.yaml", "énergie.yaml", "plant.trial.store"),
        ("quality.yaml", "quality.yaml", None),
    ]
    paths = [(1, path) for path, *_ in expected] * 2 + [(1, None)]
    assert_rows_equal(
        run("string_split_join", chat_messages=("conv_id semantic_model", paths)).drop(
            "conv_id"
        ),
        expected,
    )
