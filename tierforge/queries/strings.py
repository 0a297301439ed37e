"""String cleaning and formatting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.text import WHITE_SPACE, without, words
from tierforge.plans.catalog import RAW_SCHEMA, bronze_table_name, filter_by_schema
from tierforge.queries.inputs import read


def string_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each bronze row's customer name, state and phone number for the silver layer."""
    name_words = words("customer_name", WHITE_SPACE)
    name = F.array_join(name_words, " ")
    state = F.upper(F.btrim("state", F.lit(WHITE_SPACE)))
    return read(spark, data_dir, "bronze_transactions").select(
        "transaction_id",
        name.alias("name_clean"),
        F.lower(F.get(name_words, 0)).alias("first_word"),
        F.lower(F.try_element_at(name_words, F.lit(-1))).alias("last_word"),
        state.alias("state_clean"),
        without("phone_number", "()- ").alias("phone_clean"),
        F.concat(name, F.lit(" / "), state).alias("label"),
    )


STRING_NORMALIZE_SQL = r"""
    SELECT transaction_id, trim(regexp_replace(customer_name, '[ \t\r\n]+', ' ', 'g'), ' ') AS name_clean,
           lower(nullif(split_part(name_clean, ' ', 1), '')) AS first_word,
           lower(nullif(split_part(name_clean, ' ', -1), '')) AS last_word,
           upper(regexp_replace(state, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS state_clean,
           regexp_replace(phone_number, '[() -]', '', 'g') AS phone_clean, name_clean || ' / ' || state_clean AS label
    FROM bronze_transactions"""


def string_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer display name for each transaction, or null if the name or ID is null."""
    display_name = F.concat("customer_name", F.lit(" ("), "customer_id", F.lit(")"))
    return read(spark, data_dir, "bronze_transactions").select(
        "transaction_id", display_name.alias("display_name")
    )


STRING_CONCAT_SQL = """
    SELECT transaction_id, customer_name || ' (' || customer_id || ')' AS display_name FROM bronze_transactions"""


def string_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze table name for every raw table in the catalog."""
    tables = filter_by_schema(
        read(spark, data_dir, "column_catalog"), RAW_SCHEMA
    ).select("table_catalog", "table_name")
    return tables.distinct().withColumn("bronze_table", bronze_table_name())


STRING_REPLACE_SQL = """
    SELECT DISTINCT table_catalog, table_name, replace(table_name, 'RAW', 'BRONZE') AS bronze_table
    FROM column_catalog WHERE table_schema = 'RAW'"""


def string_split_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each conversation's semantic model paths into a file name and a directory breadcrumb, if any."""
    models = (
        read(spark, data_dir, "chat_messages")
        .select("conv_id", "semantic_model")
        .dropna()
        .distinct()
    )
    parts = F.split("semantic_model", "/")
    breadcrumb = F.when(
        F.size(parts) > 1, F.array_join(F.slice(parts, 1, F.size(parts) - 1), " > ")
    )
    return models.select(
        "*", F.element_at(parts, -1).alias("model_file"), breadcrumb.alias("location")
    )


STRING_SPLIT_JOIN_SQL = """
    SELECT DISTINCT conv_id, semantic_model, split_part(semantic_model, '/', -1) AS model_file,
           if('/' IN semantic_model, array_to_string(string_split(semantic_model, '/')[:-2], ' > '), NULL) AS location
    FROM chat_messages WHERE semantic_model IS NOT NULL"""
