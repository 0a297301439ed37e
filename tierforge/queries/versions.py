"""Record version queries over the raw change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.versions import (
    get_records_as_of,
    get_column_changes,
    join_latest_version,
    get_latest_with_ties,
    summarize_versions,
)
from tierforge.queries.inputs import (
    TRANSACTION_KEY,
    VALID_TRANSACTIONS_SQL,
    WEATHER_KEY,
    midnight,
    latest_records_sql,
    read,
)
from tierforge.sources.schemas import READING_KEY, VERSION_COLUMN


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows for each weather observation, including ties and duplicates."""
    return get_latest_with_ties(read(spark, data_dir, "raw_weather"), WEATHER_KEY)


LATEST_PER_KEY_SQL = """
    SELECT * FROM raw_weather WHERE weather_id IS NOT NULL
    QUALIFY date_inserted = max(date_inserted) OVER (PARTITION BY weather_id)"""


def join_max_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine readings at the latest version of each composite key, including ties."""
    return join_latest_version(read(spark, data_dir, "raw_readings"), READING_KEY)


JOIN_MAX_VERSION_SQL = """
    SELECT * FROM raw_readings WHERE machine_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY date_inserted = max(date_inserted) OVER (PARTITION BY machine_id, ts)"""


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingestion time per machine, to detect machines that have stopped reporting."""
    return (
        read(spark, data_dir, "raw_readings")
        .groupBy("machine_id")
        .agg(F.max(VERSION_COLUMN).alias("last_arrival"))
    )


GROUP_MAX_SQL = "SELECT machine_id, max(date_inserted) AS last_arrival FROM raw_readings GROUP BY ALL"


def key_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction's versions, showing where ties would make a merge ambiguous."""
    return summarize_versions(
        read(spark, data_dir, "raw_transactions"), TRANSACTION_KEY
    )


KEY_VERSION_SUMMARY_SQL = """
    SELECT transaction_id, count(*) AS row_count, count(DISTINCT date_inserted) AS version_count,
           min(date_inserted) AS first_version, max(date_inserted) AS last_version,
           count(DISTINCT r) FILTER (date_inserted = greatest_version) AS tied_rows
    FROM (SELECT *, max(date_inserted) OVER (PARTITION BY transaction_id) AS greatest_version FROM raw_transactions) r
    GROUP BY 1"""


def bronze_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the bronze transactions snapshot as of the start of October 2024."""
    return get_records_as_of(
        read(spark, data_dir, "raw_transactions"),
        TRANSACTION_KEY,
        midnight("2024-10-01"),
    )


BRONZE_AS_OF_SQL = f"""
    SELECT t.*, (SELECT min(date_inserted) FROM raw_transactions r
                 WHERE r.transaction_id = t.transaction_id AND r.date_inserted >= '2024-10-01') AS replaced_at
    FROM {latest_records_sql(VALID_TRANSACTIONS_SQL, "transaction_id", "date_inserted < '2024-10-01'")} t"""


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of column changes between consecutive versions of each transaction."""
    return get_column_changes(
        read(spark, data_dir, "raw_transactions"), TRANSACTION_KEY
    )


CHANGE_FEED_SQL = f"""
    WITH texts AS (
        SELECT transaction_id, date_inserted, CAST(COLUMNS(* EXCLUDE (transaction_id, date_inserted)) AS VARCHAR)
        FROM {latest_records_sql(VALID_TRANSACTIONS_SQL, "transaction_id, date_inserted")})
    SELECT transaction_id, date_inserted, column_name, lag(new_value) OVER w AS old_value, new_value
    FROM texts UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (transaction_id, date_inserted))))
    WINDOW w AS (PARTITION BY transaction_id, column_name ORDER BY date_inserted)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""
