"""Incremental raw-to-bronze ingestion for every table enabled in the control table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierforge.functions.numbers import sum_or_zero
from tierforge.operators.merge import INSERTED, UPDATED
from tierforge.plans.bronze import MERGED, merge_enabled_tables
from tierforge.plans.control import to_bronze_name
from tierforge.plans.outcomes import TableOutcome
from tierforge.sources.layer import Layer
from tierforge.sources.streams import BATCH_BYTES, parquet_stream
from tierforge.streaming.upsert import batch_log, upsert_stream


def sync_new_files(
    raw: Layer, bronze: Layer, control: DataFrame, batch_bytes: int = BATCH_BYTES
) -> list[TableOutcome]:
    """Upsert the raw files that arrived since the last call, and return one outcome per raw table.

    Unlike ``sync_tables``, this reads only new files, and an older row never overwrites a newer one. Each raw
    table must be an append-only directory of Parquet files.
    """

    def sync_table(name: str, raw_df: DataFrame, keys: tuple[str, ...]) -> TableOutcome:
        if raw.table(name).exists():
            raise ValueError("the raw table is not a plain folder of delivered files")
        table = bronze.table(to_bronze_name(name))
        log_table = batch_log(bronze, to_bronze_name(name))
        loads_before = table.load_count()
        batches_before = log_table.load_count()
        upsert_stream(
            parquet_stream(raw.spark, raw.location(name), raw_df.schema, batch_bytes),
            bronze,
            table.name,
            keys,
        )

        total, dropped = (
            log_table.read_since(batches_before)
            .agg(sum_or_zero("source_rows"), sum_or_zero("dropped"))
            .first()
        )
        counts = next(table.loads()).counts if table.load_count() > loads_before else {}
        message = f"{log_table.load_count() - batches_before} new batches"
        return TableOutcome(
            name,
            MERGED,
            total,
            dropped,
            counts.get(INSERTED, 0),
            counts.get(UPDATED, 0),
            message=message,
        )

    return merge_enabled_tables(raw, bronze, control, sync_table)
