"""Dimension and fact queries for the retail star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.text import canonicalize, extract_digits
from tierforge.operators.components import group_by_shared_values
from tierforge.operators.timeline import join_as_of_day_start, build_scd2_periods
from tierforge.operators.versions import filter_valid_records
from tierforge.plans.star import (
    load_dimension,
    load_fact,
    load_dimension_with_surrogate_keys,
)
from tierforge.queries.inputs import (
    CURRENT_TRANSACTIONS_SQL,
    CUSTOMERS,
    PRODUCTS,
    RETAIL_STAR,
    SALES,
    TRANSACTION_KEY,
    read_current_transactions,
    latest_records_sql,
    read,
)
from tierforge.session import run_concurrently
from tierforge.sources.frames import union_all
from tierforge.sources.schemas import VERSION_COLUMN
from tierforge.sources.scratch import scratch_layer, stage
from tierforge.sources.table import Keys

PHONE_DIGITS = 10

_SOURCE_TABLES = ("bronze_transactions", "raw_transactions")


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from bronze, then upsert the raw log. Audit columns reflect the second load."""
    silver = scratch_layer(spark, "silver")
    for table_name in _SOURCE_TABLES:
        load_dimension(silver, CUSTOMERS, read(spark, data_dir, table_name))
    return silver.read(CUSTOMERS.name)


DIMENSION_LOAD_SQL = f"""
    WITH old AS {latest_records_sql("bronze_transactions", "customer_id", "customer_id IS NOT NULL")},
         new AS {latest_records_sql("raw_transactions", "customer_id", "customer_id IS NOT NULL")}
    SELECT n.customer_id, n.customer_name, n.phone_number, n.state,
           if(o.customer_id IS NULL, 'inserted', 'updated') AS merge_action,
           o.customer_id IS NOT NULL AND [n.customer_name, n.phone_number, n.state]
               IS DISTINCT FROM [o.customer_name, o.phone_number, o.state] AS is_changed
    FROM new n LEFT JOIN old o ON n.customer_id = o.customer_id
    UNION ALL
    SELECT customer_id, customer_name, phone_number, state, 'kept', false FROM old ANTI JOIN new USING (customer_id)"""


def dimension_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products from bronze and then the raw log, assigning surrogate keys that are stable across loads."""
    silver = scratch_layer(spark, "silver")
    for load_number, table_name in enumerate(_SOURCE_TABLES, start=1):
        load_dimension_with_surrogate_keys(
            silver, PRODUCTS, read(spark, data_dir, table_name), load_number
        )
    return silver.read(PRODUCTS.name)


DIMENSION_SURROGATE_KEYS_SQL = f"""
    SELECT product_id, row_number() OVER (ORDER BY min(load), product_id) AS product_key,
           last(product_name ORDER BY load) AS product_name,
           last(product_description ORDER BY load) AS product_description, min(load) AS first_load
    FROM (SELECT *, 1 AS load FROM {latest_records_sql("bronze_transactions", "product_id")}
          UNION ALL SELECT *, 2 FROM {latest_records_sql("raw_transactions", "product_id")})
    WHERE product_id IS NOT NULL GROUP BY product_id"""


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current transactions as facts, flagging foreign keys not found in the dimensions built from bronze."""
    silver = scratch_layer(spark, "silver")
    bronze_df = read(spark, data_dir, "bronze_transactions")
    run_concurrently(
        spark,
        lambda dimension: load_dimension(silver, dimension, bronze_df),
        RETAIL_STAR.dimensions,
    )
    load_fact(
        silver,
        RETAIL_STAR,
        filter_valid_records(
            read(spark, data_dir, "raw_transactions"), TRANSACTION_KEY
        ),
    )
    return silver.read(SALES.name)


FACT_LOAD_SQL = f"""
    SELECT *, customer_status = 'resolved' AND product_status = 'resolved' AS is_resolved
    FROM (SELECT transaction_id, product_id, customer_id, transaction_date, quantity, amount,
                 CASE WHEN customer_id IS NULL THEN 'missing'
                      WHEN customer_id IN (SELECT customer_id FROM bronze_transactions) THEN 'resolved'
                      ELSE 'unresolved' END AS customer_status,
                 CASE WHEN product_id IS NULL THEN 'missing'
                      WHEN product_id IN (SELECT product_id FROM bronze_transactions) THEN 'resolved'
                      ELSE 'unresolved' END AS product_status
          FROM {CURRENT_TRANSACTIONS_SQL})"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's state history as an SCD Type 2 dimension with validity periods."""
    observations_df = read(spark, data_dir, "raw_transactions").withColumn(
        "state", canonicalize("state")
    )
    table = scratch_layer(spark, "silver").table("dim_customer_history")
    table.replace(
        build_scd2_periods(observations_df, ["customer_id"], "state", VERSION_COLUMN),
        Keys(("customer_id", "period_no")),
    )
    return table.read()


CUSTOMER_HISTORY_SQL = """
    WITH instants AS (
        SELECT customer_id, date_inserted AS valid_from, max(upper(trim(state, ' '))) AS state FROM raw_transactions
        WHERE customer_id IS NOT NULL AND state IS NOT NULL AND date_inserted IS NOT NULL GROUP BY 1, 2),
    starts AS (
        FROM instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from))
    SELECT customer_id, row_number() OVER w AS period_no, state, valid_from, lead(valid_from) OVER w AS valid_to,
           valid_to IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)"""


def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer's last known state as of the start of the transaction date."""
    fact_df = stage(
        read_current_transactions(
            spark, data_dir, "transaction_id", "customer_id", "transaction_date"
        )
    )
    observations_df = read(spark, data_dir, "raw_transactions")
    joined_df = join_as_of_day_start(
        fact_df,
        observations_df,
        "customer_id",
        "transaction_date",
        "state",
        VERSION_COLUMN,
    )
    return joined_df.select(*fact_df.columns, "known_state", "known_at")


FACT_POINT_IN_TIME_SQL = f"""
    SELECT transaction_id, t.customer_id, transaction_date, known_state, known_at
    FROM {CURRENT_TRANSACTIONS_SQL} t ASOF LEFT JOIN (
        SELECT customer_id, date_inserted AS known_at, max(state) AS known_state FROM raw_transactions
        WHERE state IS NOT NULL AND date_inserted IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2) o
      ON t.customer_id = o.customer_id AND CAST(transaction_date AS TIMESTAMP) > known_at"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers by grouping their ids into connected components linked by shared phone numbers."""
    phones_df = union_all(
        read(spark, data_dir, table_name).select("customer_id", "phone_number")
        for table_name in _SOURCE_TABLES
    )
    digits = extract_digits("phone_number")
    return group_by_shared_values(
        phones_df.withColumn("phone", F.when(F.length(digits) == PHONE_DIGITS, digits)),
        "customer_id",
        "phone",
    )


CUSTOMER_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
        FROM (FROM raw_transactions UNION ALL FROM bronze_transactions) WHERE customer_id IS NOT NULL),
    stars AS (
        SELECT customer_id AS member, min(customer_id) OVER (PARTITION BY phone) AS hub
        FROM holdings WHERE length(phone) = 10 QUALIFY member <> hub),
    links AS (SELECT member AS one, hub AS other FROM stars UNION SELECT hub, member FROM stars),
    reach(origin, customer_id) AS (
        SELECT customer_id, customer_id FROM holdings ANTI JOIN stars ON customer_id = member
        UNION SELECT origin, other FROM reach JOIN links ON customer_id = one WHERE other > origin)
    SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach GROUP BY 1"""
