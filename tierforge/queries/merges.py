"""Raw-to-bronze loads: single-table merges and layer-wide jobs. Each runs against an isolated bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.merge import CHANGED_COLUMN, merge
from tierforge.operators.versions import get_current_records, get_latest_records
from tierforge.plans.backfill import replay_by_month
from tierforge.plans.bronze import mirror_tables, sync_tables
from tierforge.plans.merging import MergeTarget, with_audit
from tierforge.plans.outcomes import report
from tierforge.queries.inputs import (
    CURRENT_BRONZE_SQL,
    CURRENT_READINGS_SQL,
    CURRENT_TRANSACTIONS_SQL,
    MERGED_TRANSACTIONS_SQL,
    SALES,
    TRANSACTION_KEY,
    VALID_READINGS_SQL,
    VALID_TRANSACTIONS_SQL,
    read_current_transactions,
    create_scratch_layer,
    midnight,
    latest_records_sql,
    read,
)
from tierforge.sources.schemas import READING_KEY, VERSION_COLUMN
from tierforge.sources.scratch import scratch_layer
from tierforge.sources.table import Keys, Table

RAW_TABLES = (
    "raw_transactions",
    "raw_weather",
    "raw_readings",
    "staged_transactions",
    "analyst_responses",
    "manuals",
)


def _create_scratch_bronze_table(spark: SparkSession, data_dir: str) -> Table:
    return create_scratch_layer(spark, data_dir, "bronze", "bronze_transactions").table(
        "bronze_transactions"
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest raw transactions into bronze, flagging each row as inserted, updated or kept."""
    table = _create_scratch_bronze_table(spark, data_dir)
    MergeTarget(table, SALES.keys, with_audit).merge_unique(
        read_current_transactions(spark, data_dir)
    )
    return table.read().drop(CHANGED_COLUMN)


MERGE_UPSERT_SQL = f"SELECT * FROM {MERGED_TRANSACTIONS_SQL}"


def merge_upsert_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze by key and upsert only newer versions, so stale or replayed rows cannot overwrite data."""
    table = _create_scratch_bronze_table(spark, data_dir)
    target_df = get_latest_records(table.read(), TRANSACTION_KEY)
    source_df = read_current_transactions(spark, data_dir)
    table.replace(
        merge(target_df, source_df, TRANSACTION_KEY, newer_by=VERSION_COLUMN).drop(
            CHANGED_COLUMN
        ),
        SALES.keys,
    )
    return table.read()


MERGE_UPSERT_GUARDED_SQL = f"""
    SELECT unnest(if(merge_action IN ('inserted', 'updated'), s, t)), merge_action
    FROM (SELECT s, t,
                 CASE WHEN t.transaction_id IS NULL THEN 'inserted' WHEN s.transaction_id IS NULL THEN 'kept'
                      WHEN s.date_inserted <= t.date_inserted THEN 'stale' ELSE 'updated' END AS merge_action
          FROM {CURRENT_TRANSACTIONS_SQL} s FULL JOIN {CURRENT_BRONZE_SQL} t ON s.transaction_id = t.transaction_id)"""


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings by machine and timestamp in two batches: rows ingested before 2024-12-15, then the rest."""
    readings_df = read(spark, data_dir, "raw_readings")
    table = scratch_layer(spark, "bronze").table("bronze_readings")
    is_before_cutoff = F.col(VERSION_COLUMN) < midnight("2024-12-15")
    target = MergeTarget(table, Keys(tuple(READING_KEY)), with_audit)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        target.merge_unique(
            get_current_records(readings_df.filter(batch_filter), READING_KEY)
        )
    return table.read().drop(CHANGED_COLUMN)


MERGE_COMPOSITE_KEY_SQL = f"""
    SELECT * FROM {CURRENT_READINGS_SQL} JOIN (
        SELECT machine_id, ts,
               CASE WHEN max(date_inserted) < '2024-12-15' THEN 'kept'
                    WHEN min(date_inserted) < '2024-12-15' THEN 'updated' ELSE 'inserted' END AS merge_action
        FROM {VALID_READINGS_SQL} GROUP BY ALL) USING (machine_id, ts)"""


def merge_narrow_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the quantity, amount and version columns into bronze, leaving other columns unchanged."""
    table = _create_scratch_bronze_table(spark, data_dir)
    source_df = read_current_transactions(
        spark, data_dir, "transaction_id", "quantity", "amount", VERSION_COLUMN
    )
    MergeTarget(table, SALES.keys).merge_unique(source_df)
    return table.read()


MERGE_NARROW_SOURCE_SQL = f"""
    WITH s AS (SELECT transaction_id, quantity, amount, date_inserted FROM {CURRENT_TRANSACTIONS_SQL})
    SELECT * FROM bronze_transactions ANTI JOIN s USING (transaction_id)
    UNION ALL BY NAME
    SELECT s.*, b.* EXCLUDE (transaction_id, quantity, amount, date_inserted)
    FROM s LEFT JOIN bronze_transactions b ON s.transaction_id = b.transaction_id"""


def bronze_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate missing bronze tables for the enabled raw tables, and report the outcome."""
    raw_layer = create_scratch_layer(spark, data_dir, "raw", *RAW_TABLES)
    bronze_layer = create_scratch_layer(
        spark, data_dir, "bronze", "bronze_transactions"
    )
    return mirror_tables(raw_layer, bronze_layer, read(spark, data_dir, "load_control"))


def bronze_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every enabled raw table into bronze, and report the outcome and row counts per table."""
    raw_layer = create_scratch_layer(
        spark, data_dir, "raw", *RAW_TABLES, "chat_messages"
    )
    bronze_layer = create_scratch_layer(
        spark, data_dir, "bronze", "bronze_transactions"
    )
    outcomes = sync_tables(
        raw_layer, bronze_layer, read(spark, data_dir, "load_control")
    )
    return report(spark, outcomes).withColumnRenamed("source_rows", "raw_rows")


def bronze_backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze transactions in monthly batches, reporting the table's row count and total amount after each."""
    bronze_layer = create_scratch_layer(
        spark, data_dir, "bronze", "bronze_transactions"
    )
    target_table = bronze_layer.table("bronze_transactions")
    history_table = bronze_layer.table("_backfill_history")
    aggregations = [F.sum("amount").alias("table_amount")]
    return replay_by_month(
        read(spark, data_dir, "raw_transactions"),
        target_table,
        history_table,
        SALES.keys,
        aggregations,
    )


BRONZE_BACKFILL_REPLAY_SQL = f"""
    WITH versions AS (SELECT *, CAST(date_trunc('month', date_inserted) AS DATE) AS month FROM {VALID_TRANSACTIONS_SQL}),
    months AS (SELECT DISTINCT month AS batch_month FROM versions),
    so_far AS (
        SELECT *, min(month) OVER (PARTITION BY transaction_id) AS first_month
        FROM versions JOIN months ON month <= batch_month),
    states AS (
        SELECT batch_month, if(s.month IS NULL, b.amount, s.amount) AS amount,
               CASE WHEN s.month IS DISTINCT FROM batch_month THEN 'kept'
                    WHEN b.was_stored IS NULL AND first_month = batch_month THEN 'inserted' ELSE 'updated' END AS action
        FROM {latest_records_sql("so_far", "batch_month, transaction_id")} s
        FULL JOIN (SELECT transaction_id, amount, true AS was_stored,
                          unnest((SELECT list(batch_month) FROM months)) AS batch_month
                   FROM bronze_transactions) b USING (batch_month, transaction_id))
    SELECT batch_month, count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (action = 'kept') AS kept,
           count(*) AS table_rows, CAST(sum(amount) AS DECIMAL(28, 2)) AS table_amount
    FROM states GROUP BY 1"""
