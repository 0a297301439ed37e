"""Data quality queries: key constraint checks, cross-layer audits and data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.checks import (
    find_attribute_conflicts,
    find_key_violations,
    find_orphan_keys,
    reconcile,
    with_transfer_status,
)
from tierforge.operators.merge import ACTION_COLUMN
from tierforge.operators.profiling import (
    profile_arrival_delays,
    profile_columns,
    find_frequent_values,
)
from tierforge.operators.versions import get_latest_records
from tierforge.queries.inputs import (
    CURRENT_BRONZE_SQL,
    CURRENT_TRANSACTIONS_SQL,
    MERGED_TRANSACTIONS_SQL,
    RETAIL_STAR,
    TRANSACTION_KEY,
    WEATHER_KEY,
    read_current_transactions,
    read,
)
from tierforge.queries.merges import merge_upsert
from tierforge.sources.frames import union_all
from tierforge.sources.schemas import READING_KEY, VERSION_COLUMN

# Maps each change log table to its event time column.
_EVENT_TIME_COLUMNS = {
    "raw_transactions": "transaction_date",
    "raw_weather": "transaction_date",
    "raw_readings": "ts",
}


def _union_with_table_name(results_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in results_by_table.items()
    )


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in raw readings, raw weather and bronze transactions."""

    def find_violations(table_name: str, keys: list[str]) -> DataFrame:
        violations_df = find_key_violations(read(spark, data_dir, table_name), keys)
        return violations_df.withColumnsRenamed(dict(zip(keys, ["key_id", "key_ts"])))

    primary_keys = {
        "raw_readings": READING_KEY,
        "raw_weather": WEATHER_KEY,
        "bronze_transactions": TRANSACTION_KEY,
    }
    return _union_with_table_name(
        {name: find_violations(name, keys) for name, keys in primary_keys.items()}
    )


PK_VIOLATIONS_SQL = """
    SELECT table_name, key_id, key_ts, if(has_null, 'null_key', 'repeated') AS problem, row_count, distinct_rows
    FROM (SELECT 'raw_readings' AS table_name, machine_id AS key_id, ts AS key_ts,
                 machine_id IS NULL OR ts IS NULL AS has_null, count(*) AS row_count, count(DISTINCT r) AS distinct_rows
          FROM raw_readings r GROUP BY machine_id, ts
          UNION ALL SELECT 'raw_weather', weather_id, NULL, weather_id IS NULL, count(*), count(DISTINCT r)
          FROM raw_weather r GROUP BY weather_id
          UNION ALL SELECT 'bronze_transactions', transaction_id, NULL, transaction_id IS NULL, count(*),
                           count(DISTINCT r)
          FROM bronze_transactions r GROUP BY transaction_id)
    WHERE has_null OR row_count > 1"""


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys: customer and product IDs in the raw tables that are missing from bronze."""
    parent_df = read(spark, data_dir, "bronze_transactions")
    foreign_keys = {
        "raw_transactions": ("customer_id", "product_id"),
        "raw_readings": ("product_id",),
    }
    orphan_dfs = []
    for table_name, keys in foreign_keys.items():
        child_df = read(spark, data_dir, table_name)
        orphan_dfs += [
            find_orphan_keys(child_df, parent_df, [key]).select(
                F.lit(table_name), F.lit(key), key, "row_count"
            )
            for key in keys
        ]
    return union_all(
        df.toDF("child_table", "column_name", "orphan_value", "row_count")
        for df in orphan_dfs
    )


FK_ORPHANS_SQL = """
    SELECT child_table, column_name, orphan_value, count(*) AS row_count
    FROM (SELECT 'raw_transactions' AS child_table, 'customer_id' AS column_name, customer_id AS orphan_value
          FROM raw_transactions ANTI JOIN bronze_transactions USING (customer_id)
          UNION ALL SELECT 'raw_transactions', 'product_id', product_id
          FROM raw_transactions ANTI JOIN bronze_transactions USING (product_id)
          UNION ALL SELECT 'raw_readings', 'product_id', product_id
          FROM raw_readings ANTI JOIN bronze_transactions USING (product_id))
    WHERE orphan_value IS NOT NULL GROUP BY ALL"""


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with conflicting attribute values in bronze."""
    dimensions = {
        dimension.subject: (dimension.key, dimension.attributes)
        for dimension in RETAIL_STAR.dimensions
    }
    return find_attribute_conflicts(
        read(spark, data_dir, "bronze_transactions"), dimensions
    )


DIMENSION_CONFLICTS_SQL = """
    WITH counted AS (
        SELECT if(attribute_name LIKE 'product%', 'product', 'customer') AS dimension_name,
               if(attribute_name LIKE 'product%', product_id, customer_id) AS key_value, attribute_name, value,
               count(*) AS n
        FROM bronze_transactions
        UNPIVOT (value FOR attribute_name IN (customer_name, phone_number, state, product_name, product_description))
        GROUP BY ALL)
    SELECT dimension_name, key_value, attribute_name, count(*) AS value_count, CAST(sum(n) AS BIGINT) AS row_count,
           first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_rows
    FROM counted WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def transfer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw transaction version as transferred to bronze, superseded, pending or unusable."""
    versions_df = read(spark, data_dir, "raw_transactions").select(
        *TRANSACTION_KEY, VERSION_COLUMN
    )
    return with_transfer_status(
        versions_df, read(spark, data_dir, "bronze_transactions"), TRANSACTION_KEY
    )


def _build_transfer_status_sql(target_table: str) -> str:
    key_match_sql = f"FROM {target_table} b WHERE b.transaction_id = r.transaction_id"
    return f"""
        CASE WHEN transaction_id IS NULL OR date_inserted IS NULL THEN 'unusable'
             WHEN EXISTS ({key_match_sql} AND b.date_inserted = r.date_inserted) THEN 'transferred'
             WHEN EXISTS ({key_match_sql} AND b.date_inserted > r.date_inserted) THEN 'superseded' ELSE 'pending' END"""


TRANSFER_FLAGS_SQL = f"""
    SELECT *, transfer_status = 'transferred' AS is_transferred
    FROM (SELECT transaction_id, date_inserted, {_build_transfer_status_sql("bronze_transactions")} AS transfer_status
          FROM raw_transactions r)"""


def audit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert and return the merge action of each bronze row and the transfer status of each raw row."""
    merged_df = merge_upsert(spark, data_dir)
    versions_df = read(spark, data_dir, "raw_transactions").select(
        *TRANSACTION_KEY, VERSION_COLUMN
    )
    raw_status_df = with_transfer_status(versions_df, merged_df, TRANSACTION_KEY)
    flags_by_layer = {
        "bronze": merged_df.withColumnRenamed(ACTION_COLUMN, "flag"),
        "raw": raw_status_df.withColumnRenamed("transfer_status", "flag"),
    }
    return union_all(
        df.select(F.lit(name).alias("layer"), *TRANSACTION_KEY, VERSION_COLUMN, "flag")
        for name, df in flags_by_layer.items()
    )


AUDIT_FLAGS_SQL = f"""
    WITH merged AS {MERGED_TRANSACTIONS_SQL}
    SELECT 'bronze' AS layer, transaction_id, date_inserted, merge_action AS flag FROM merged
    UNION ALL SELECT 'raw', transaction_id, date_inserted, {_build_transfer_status_sql("merged")} FROM raw_transactions r"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and bronze, returning transactions that exist in only one layer or whose values differ."""
    bronze_df = get_latest_records(
        read(spark, data_dir, "bronze_transactions"), TRANSACTION_KEY
    )
    return reconcile(
        read_current_transactions(spark, data_dir),
        bronze_df,
        TRANSACTION_KEY,
        ("raw", "bronze"),
    )


_COLUMN_DIFFS_SQL = ", ".join(
    f"CASE WHEN r.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in """product_id customer_id customer_name phone_number state product_name product_description
                   transaction_date quantity amount date_inserted""".split()
)

LAYER_RECONCILIATION_SQL = f"""
    SELECT coalesce(r.transaction_id, b.transaction_id) AS transaction_id,
           CASE WHEN b.transaction_id IS NULL THEN 'only_in_raw' WHEN r.transaction_id IS NULL THEN 'only_in_bronze'
                ELSE 'different' END AS finding,
           CASE WHEN finding = 'different' THEN concat_ws(',', {_COLUMN_DIFFS_SQL}) END AS differing_columns
    FROM {CURRENT_TRANSACTIONS_SQL} r FULL JOIN {CURRENT_BRONZE_SQL} b ON r.transaction_id = b.transaction_id
    WHERE differing_columns IS DISTINCT FROM ''"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays in each change log to help size the lookback window for incremental loads."""
    return _union_with_table_name(
        {
            name: profile_arrival_delays(
                read(spark, data_dir, name), time_column, VERSION_COLUMN
            )
            for name, time_column in _EVENT_TIME_COLUMNS.items()
        }
    )


LATE_ARRIVAL_REPORT_SQL = """
    SELECT table_name, load_day, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
           count(*) FILTER (delay < 0) AS early_rows, count(*) - count(delay) AS undated_rows,
           CAST(max(delay) AS INTEGER) AS max_delay_days
    FROM (SELECT table_name, CAST(date_inserted AS DATE) AS load_day, load_day - transaction_date AS delay
          FROM (SELECT 'raw_transactions' AS table_name, transaction_date, date_inserted FROM raw_transactions
                UNION ALL SELECT 'raw_weather', transaction_date, date_inserted FROM raw_weather
                UNION ALL SELECT 'raw_readings', CAST(ts AS DATE), date_inserted FROM raw_readings))
    GROUP BY ALL"""


def key_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and approximate cardinality of each change log column to help choose keys and dimensions."""
    return _union_with_table_name(
        {
            name: profile_columns(read(spark, data_dir, name))
            for name in _EVENT_TIME_COLUMNS
        }
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customer and product IDs in at least 1% of raw transaction rows, such as catch-all accounts."""
    return find_frequent_values(
        read(spark, data_dir, "raw_transactions"), ["customer_id", "product_id"]
    )


HOT_KEYS_APPROX_SQL = """
    SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM raw_transactions) AS total_rows
    FROM raw_transactions UNPIVOT (key_value FOR column_name IN (customer_id, product_id))
    GROUP BY 1, 2 HAVING count(*) * 100 >= (SELECT count(*) FROM raw_transactions)"""
