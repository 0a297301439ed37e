"""Shared input readers and star schemas for the queries, with their equivalent DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.versions import get_current_records
from tierforge.plans.star import StarSchema, StarTable
from tierforge.sources.layer import Layer
from tierforge.sources.schemas import READING_KEY
from tierforge.sources.scratch import scratch_layer

TRANSACTION_KEY = ["transaction_id"]
WEATHER_KEY = ["weather_id"]

CUSTOMERS = StarTable(
    "dim_customer", "customer_id", ("customer_name", "phone_number", "state")
)
PRODUCTS = StarTable(
    "dim_product", "product_id", ("product_name", "product_description")
)
SALES = StarTable(
    "fct_sales",
    "transaction_id",
    ("product_id", "customer_id", "transaction_date", "quantity", "amount"),
)
RETAIL_STAR = StarSchema("raw_transactions", SALES, (CUSTOMERS, PRODUCTS))

WEATHER_STAR = StarSchema(
    "raw_weather",
    StarTable("fct_weather", "weather_id", ("transaction_date",)),
    (
        StarTable(
            "dim_details",
            "weather_id",
            ("state", "temperature", "humidity", "weather_condition"),
        ),
        StarTable(
            "dim_severity",
            "weather_id",
            ("wind_speed", "precipitation", "weather_severity", "region"),
        ),
    ),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Layer(spark, data_dir).read(table_name)


def create_scratch_layer(
    spark: SparkSession, data_dir: str, purpose: str, *table_names: str, **aliases: str
) -> Layer:
    """Create a scratch layer with the named tables attached. The source data is never copied or modified."""
    source_layer = Layer(spark, data_dir)
    layer = scratch_layer(spark, purpose)
    for table_name, source_name in (
        dict(zip(table_names, table_names)) | aliases
    ).items():
        layer.table(table_name).attach(source_layer.location(source_name))
    return layer


def midnight(day: str) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def read_current_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_current_records(
        read(spark, data_dir, "raw_transactions"),
        TRANSACTION_KEY,
        columns=columns or None,
    )


def read_current_weather(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_current_records(
        read(spark, data_dir, "raw_weather"), WEATHER_KEY, columns=columns or None
    )


def read_current_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_current_records(
        read(spark, data_dir, "raw_readings"),
        READING_KEY,
        columns=[*READING_KEY, *columns],
    )


def read_sales_with_names(silver_layer: Layer) -> DataFrame:
    fact_columns = "transaction_id", "transaction_date", "quantity", "amount"
    return RETAIL_STAR.read(silver_layer).select(
        *fact_columns,
        "customer_id",
        "customer_name",
        "state",
        "product_id",
        "product_name",
    )


def latest_records_sql(table: str, key: str, where: str = "true") -> str:
    """Build a subquery that selects the latest record per key. DuckDB sorts nulls last in either direction."""
    return f"""(SELECT DISTINCT ON ({key}) * FROM {table} WHERE {where} ORDER BY date_inserted DESC, COLUMNS(*) DESC)"""


VALID_TRANSACTIONS_SQL = "(FROM raw_transactions WHERE transaction_id IS NOT NULL AND date_inserted IS NOT NULL)"
VALID_READINGS_SQL = "(FROM raw_readings WHERE machine_id IS NOT NULL AND ts IS NOT NULL AND date_inserted IS NOT NULL)"
CURRENT_TRANSACTIONS_SQL = latest_records_sql(VALID_TRANSACTIONS_SQL, "transaction_id")
CURRENT_READINGS_SQL = latest_records_sql(VALID_READINGS_SQL, "machine_id, ts")
CURRENT_WEATHER_SQL = latest_records_sql(
    "raw_weather", "weather_id", "weather_id IS NOT NULL AND date_inserted IS NOT NULL"
)
CURRENT_BRONZE_SQL = latest_records_sql("bronze_transactions", "transaction_id")

MERGED_TRANSACTIONS_SQL = f"""(
    WITH incoming AS {CURRENT_TRANSACTIONS_SQL}
    SELECT i.*, 'updated' AS merge_action FROM bronze_transactions b JOIN incoming i USING (transaction_id)
    UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN bronze_transactions USING (transaction_id)
    UNION ALL SELECT *, 'kept' FROM bronze_transactions ANTI JOIN incoming USING (transaction_id))"""

INFERRED_QUESTION_MARKER_SQL = "(chr(10) || ' Inferred question: ')"
MESSAGES_SQL = f"""(
    SELECT DISTINCT ON (conv_id, turn) *,
           coalesce(list_aggregate([i.text FOR i IN content IF i.type = 'text'], 'string_agg', chr(10)), '') AS text,
           coalesce(split_part(content[1].text, {INFERRED_QUESTION_MARKER_SQL}, 1), '') AS question
    FROM chat_messages)"""


def terms_sql(text_expr: str) -> str:
    return rf"[lower(term) FOR term IN regexp_extract_all({text_expr}, '[\p{{L}}\p{{N}}]+')]"


def sales_with_names_sql(fact_source: str, dimension_source: str) -> str:
    return f"""
    SELECT f.transaction_id, f.transaction_date, f.quantity, f.amount, f.customer_id, c.customer_name, c.state,
           f.product_id, p.product_name
    FROM {fact_source} f
    LEFT JOIN {latest_records_sql(dimension_source, "customer_id")} c ON f.customer_id = c.customer_id
    LEFT JOIN {latest_records_sql(dimension_source, "product_id")} p ON f.product_id = p.product_id"""
