"""Reading, writing and querying tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.conform import (
    FAILED_COLUMNS,
    align_to_schema,
    cast_text_to_schema,
)
from tierforge.plans.sql import SqlRunner
from tierforge.plans.staging import append_text, split_into_file_batches, reload_table
from tierforge.queries.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    read_current_transactions,
    create_scratch_layer,
    read,
)
from tierforge.sources.frames import as_struct
from tierforge.sources.layer import Layer
from tierforge.sources.schemas import TRANSACTION_LINES_SCHEMA, TRANSACTIONS_SCHEMA
from tierforge.sources.scratch import scratch_layer


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a full table by its case-insensitive name."""
    return Layer(spark, data_dir).read("BRONZE_TRANSACTIONS")


SCAN_TABLE_SQL = "SELECT * FROM bronze_transactions"


def table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raised-severity wet weather in the Uplands, with Parquet predicate pushdown and column pruning."""
    weather = read(spark, data_dir, "raw_weather")
    filtered = weather.filter(
        (F.col("region") == "Uplands") & (F.col("weather_severity") == "Raised")
    )
    return filtered.filter(
        F.col("weather_condition").isin("Showers", "Storm", "Sleet")
    ).select(
        "weather_id",
        "state",
        F.col("transaction_date").alias("observed_on"),
        F.col("weather_condition").alias("sky"),
        F.col("precipitation").alias("rain_mm"),
    )


TABLE_EXTRACT_SQL = """
    SELECT weather_id, state, transaction_date AS observed_on, weather_condition AS sky, precipitation AS rain_mm
    FROM raw_weather
    WHERE region = 'Uplands' AND weather_severity = 'Raised' AND weather_condition IN ('Showers', 'Storm', 'Sleet')"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct name and description pairs for each product."""
    transactions = read(spark, data_dir, "raw_transactions")
    return transactions.select(
        "product_id", "product_name", "product_description"
    ).distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT product_id, product_name, product_description FROM raw_transactions"


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze table with the current records from the raw change log, using its declared schema."""
    table = create_scratch_layer(
        spark, data_dir, "bronze", "bronze_transactions"
    ).table("bronze_transactions")
    table.replace(
        align_to_schema(
            read_current_transactions(spark, data_dir), as_struct(TRANSACTIONS_SCHEMA)
        )
    )
    return table.read()


REPLACE_TABLE_SQL = f"SELECT * FROM {CURRENT_TRANSACTIONS_SQL}"

_CAST_RULES = {
    "transaction_id": ("BIGINT", r"[+-]?\d+"),
    "transaction_date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "quantity": ("BIGINT", r"[+-]?\d+"),
    "amount": ("DECIMAL(18, 2)", r"[+-]?\d+(\.\d+)?"),
    "date_inserted": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}
_CAST_COLUMNS_SQL = ", ".join(
    f"if(regexp_full_match(trim({name}, ' '), '{pattern}'), try_cast({name} AS {sql_type}), NULL) AS {name}"
    for name, (sql_type, pattern) in _CAST_RULES.items()
)
_FAILED_COLUMNS_SQL = ", ".join(
    f"if({name} IS NULL AND trim(line.{name}, ' ') <> '', '{name}', NULL)"
    for name in _CAST_RULES
)
_TYPED_LINES_SQL = f"""(
    SELECT * EXCLUDE (line, file_name), concat_ws(',', {_FAILED_COLUMNS_SQL}) AS failed_columns
    FROM (SELECT s AS line, s.* REPLACE ({_CAST_COLUMNS_SQL}) FROM staged_transactions s))"""


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged line's numbers and dates, and list the columns that fail to cast."""
    typed = cast_text_to_schema(
        read(spark, data_dir, "staged_transactions"),
        as_struct(TRANSACTION_LINES_SCHEMA),
    )
    return typed.select(
        *(name for name, type_name in typed.dtypes if type_name != "string"),
        FAILED_COLUMNS,
    )


CONFORM_TYPES_SQL = f"""
    SELECT line_id, transaction_id, transaction_date, quantity, amount, date_inserted, failed_columns
    FROM {_TYPED_LINES_SQL}"""


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid staged lines to bronze by column name, without deduplicating transactions."""
    bronze = create_scratch_layer(spark, data_dir, "bronze", "bronze_transactions")
    append_text(
        bronze, "bronze_transactions", read(spark, data_dir, "staged_transactions")
    )
    return bronze.read("bronze_transactions")


APPEND_ROWS_SQL = f"""
    SELECT * FROM bronze_transactions
    UNION ALL SELECT * EXCLUDE (line_id, failed_columns) FROM {_TYPED_LINES_SQL} WHERE failed_columns = ''"""


def bronze_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a typed table and load the staged files in two batches, quarantining invalid lines."""
    batches = split_into_file_batches(
        read(spark, data_dir, "staged_transactions"), "file_name", 2
    )
    return reload_table(
        scratch_layer(spark, "bronze"),
        "bronze_lines",
        TRANSACTION_LINES_SCHEMA,
        batches,
    )


BRONZE_REPLACE_LOAD_SQL = f"SELECT * EXCLUDE (failed_columns) FROM {_TYPED_LINES_SQL} WHERE failed_columns = ''"

MONTHLY_AMOUNTS_SQL = """
    SELECT layer, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS row_count,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
           CAST(sum(amount) FILTER (WHERE state = :state) AS DECIMAL(28, 2)) AS state_amount
    FROM (SELECT 'raw' AS layer, transaction_date, state, amount FROM raw_transactions
          UNION ALL SELECT 'bronze', transaction_date, state, amount FROM bronze_transactions)
    GROUP BY ALL"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and bronze by month using parameterized SQL, binding a state name that contains an apostrophe."""
    runner = SqlRunner(spark).expose(
        Layer(spark, data_dir), ["raw_transactions", "bronze_transactions"]
    )
    return runner.run(MONTHLY_AMOUNTS_SQL, {"state": "O'Dreval"}).rows_or_raise()


SQL_QUERY_SQL = MONTHLY_AMOUNTS_SQL.replace(":state", "'O''Dreval'")
