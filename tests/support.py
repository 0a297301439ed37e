"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tierforge.sources.table import ATTACH, CREATE, LoadRecord, Table


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 2024-12-01 00:00."""
    return datetime(2024, 12, 1) + timedelta(hours=hours)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values and then by rounded float values."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [name for name, *_ in expected.description]
    rows = expected.fetchall()
    assert rows, "an empty result would prove little"
    assert_rows_equal(actual, rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed. No job catches it."""


@contextmanager
def stop_before_writing(table_name: str, skip: int = 0) -> Iterator[None]:
    """Simulate a crash between writing and publishing rows for ``table_name``, after ``skip`` successful writes."""
    original_publish = Table._publish
    write_counter = count()

    def publish_or_crash(table: Table, load: LoadRecord) -> LoadRecord:
        if (
            table.name == table_name
            and load.kind not in (CREATE, ATTACH)
            and next(write_counter) == skip
        ):
            raise SimulatedCrash
        return original_publish(table, load)

    with patch.object(Table, "_publish", publish_or_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield


def item(item_type: str | None, value: object = None) -> dict:
    """Build a message content item of the given type."""
    field = {"suggestions": "suggestions", "sql": "statement"}.get(item_type, "text")
    return {"type": item_type, field: value}


def message(
    conv_id: int,
    turn: int,
    content: str | list | None,
    role: str | None = None,
    hours: float = 0,
) -> tuple:
    """Build a chat message row. ``role`` defaults to user on even turns and analyst on odd turns."""
    content = [item("text", content)] if isinstance(content, str) else content
    return (
        conv_id,
        turn,
        role or ("analyst" if turn % 2 else "user"),
        content,
        None,
        None,
        at(hours),
        None,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
