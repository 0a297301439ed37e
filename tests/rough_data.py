"""Generate a dirty copy of the test tables with synthetic nulls, duplicates and edge-case values."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (key columns if any, other non-nullable columns). Rows that share a key must be exact duplicates.
TABLES = {
    "raw_transactions": ([], []),
    "bronze_transactions": ([], ["transaction_id"]),
    "staged_transactions": (["line_id"], ["file_name"]),
    "raw_weather": ([], []),
    "raw_readings": ([], []),
    "load_control": ([], []),
    "column_mapping": ([], []),
    "column_catalog": (
        ["table_catalog", "table_schema", "table_name", "column_name"],
        ["ordinal_position", "data_type"],
    ),
    "chat_messages": (["conv_id", "turn"], ["role", "sent_at"]),
    "analyst_responses": (
        ["response_id"],
        ["conv_id", "turn", "status", "received_at"],
    ),
    "manuals": (["doc_id"], ["relative_path", "uploaded_at"]),
    "search_requests": (["search_id"], []),
    "machine_lines": (["machine_id"], []),
    "machine_faults": (["fault_id"], []),
    "semantic_models": (["model_path", "entry_name"], []),
}
TABLES_WITHOUT_DUPLICATES = {
    "staged_transactions",
    "column_catalog",
    "manuals",
    "search_requests",
    "machine_lines",
    "machine_faults",
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name, (key_cols, required_cols) in TABLES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        original = table.to_pylist()
        rows = [
            {
                col: (
                    value
                    if col in key_cols
                    else _maybe_corrupt_value(
                        rng, col, value, original, col in required_cols
                    )
                )
                for col, value in row.items()
            }
            for row in original
        ]
        if key_cols:
            rows = list(
                {tuple(row[col] for col in key_cols): row for row in rows}.values()
            )
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _maybe_corrupt_value(
    rng: random.Random, col: str, value: object, rows: list[dict], is_required: bool
) -> object:
    """Return the value, or occasionally a null, another row's value, a hot value (for skew) or an edge-case variant."""
    sample = rng.random()
    if sample < 0.04:
        return value if is_required else None
    if sample < 0.08:
        return rng.choice(rows)[col]
    if sample < 0.16:
        return rng.choice(rows[:3])[col]
    return rng.choice(_edge_case_variants(value)) if sample < 0.19 else value


def _edge_case_variants(value: object) -> list:
    if isinstance(value, str):
        return [
            "",
            f" {value} ",
            value.upper(),
            f"{value}\n",
            f"\t{value}\r",
            f"😀{value}",
        ]
    if isinstance(value, float):
        return [math.nan, math.inf, -math.inf, -value]
    if isinstance(value, datetime):
        return [value + timedelta(microseconds=999_999)]
    if isinstance(value, list):
        return [[], [None, *value[1:]], value * 2]
    return [0, -value] if isinstance(value, int) else [value]
