"""Queries over the column catalog of all site databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.names import normalized
from tierforge.plans import catalog
from tierforge.plans.catalog import BRONZE_SCHEMA, RAW_SCHEMA, filter_by_schema
from tierforge.queries.inputs import CUSTOMERS, read
from tierforge.sources.schemas import VERSION_COLUMN

_COLUMN_KEYS = ["table_catalog", "table_schema", "table_name", "column_name"]

_ENABLED_TABLES_SQL = """(
    SELECT lower(trim(table_name, ' ')) AS name, min(primary_key) AS primary_key,
           [lower(trim(k, ' ')) FOR k IN string_split(min(primary_key), ',')] AS key_columns
    FROM load_control WHERE table_creation = 'Y' GROUP BY 1)"""

MAPPING_SQL = """(
    SELECT * REPLACE (lower(trim(source_table, ' ')) AS source_table, lower(trim(target_table, ' ')) AS target_table,
                      lower(trim(column_name, ' ')) AS column_name, lower(trim(target_column, ' ')) AS target_column),
           is_primary_key IS NOT DISTINCT FROM 'TRUE' AS is_key,
           transformation IS NOT DISTINCT FROM 'foreign key' AS is_foreign
    FROM column_mapping WHERE source_table || target_table || column_name IS NOT NULL)"""


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "column_catalog")


def catalog_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's column names and types as a single definition string."""
    return catalog.build_column_lists(_read_catalog(spark, data_dir))


CATALOG_COLUMN_LISTS_SQL = """
    SELECT table_catalog, table_name, count(*) AS column_count,
           string_agg(short, ', ' ORDER BY ordinal_position, column_name) AS columns_with_types,
           string_agg(concat(short, '(' || numeric_precision || ',' || numeric_scale || ')'), ', '
                      ORDER BY ordinal_position, column_name) AS columns_with_full_types
    FROM (SELECT *, column_name || ' ' || if(data_type = 'TEXT', 'VARCHAR', data_type) AS short FROM column_catalog)
    WHERE table_schema = 'RAW' GROUP BY ALL"""


def control_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check merge eligibility in each database for the raw tables enabled in the control table."""
    return catalog.check_merge_eligibility(
        _read_catalog(spark, data_dir), read(spark, data_dir, "load_control")
    )


CONTROL_GATE_SQL = f"""
    SELECT table_catalog, table_name, replace(table_name, 'RAW', 'BRONZE') AS bronze_table, primary_key,
           coalesce(list_has_all(names, key_columns), false) AS key_found, 'date_inserted' IN names AS has_version
    FROM (SELECT table_catalog, table_name, list(lower(trim(column_name, ' '))) AS names
          FROM column_catalog WHERE table_schema = 'RAW' GROUP BY ALL)
    JOIN {_ENABLED_TABLES_SQL} ON name = lower(trim(table_name, ' '))"""


def key_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each database's mapped columns as primary key, foreign key, both or plain."""
    return catalog.get_mapped_key_roles(
        _read_catalog(spark, data_dir), read(spark, data_dir, "column_mapping")
    )


KEY_ROLES_SQL = rf"""
    SELECT table_catalog, m.source AS source_table, target_table, m.column_name,
           CASE WHEN bool_or(is_key) AND bool_or(is_foreign) THEN 'both' WHEN bool_or(is_key) THEN 'primary'
                WHEN bool_or(is_foreign) THEN 'foreign' ELSE 'plain' END AS key_role,
           min(data_type) FILTER (lower(trim(c.column_name, ' ')) = m.column_name) AS data_type
    FROM column_catalog c
    JOIN (SELECT *, regexp_replace(source_table, '^bronze\.', '') AS source FROM {MAPPING_SQL}) m
      ON lower(trim(table_name, ' ')) = m.source
    WHERE table_schema = 'BRONZE' GROUP BY 1, 2, 3, 4"""


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bronze column to its first mapping entry to show which columns are not mapped to silver."""
    return catalog.get_mapping_coverage(
        _read_catalog(spark, data_dir), read(spark, data_dir, "column_mapping")
    )


LOOKUP_JOIN_SQL = f"""
    SELECT table_catalog, table_name, c.column_name, coalesce(min(m.target_table), 'unmapped') AS target_table,
           coalesce(first(is_key ORDER BY m.target_table, is_key DESC), false) AS is_primary_key,
           count(m.target_table) AS match_count
    FROM column_catalog c
    LEFT JOIN {MAPPING_SQL} m
      ON source_table = lower(trim(table_name, ' ')) AND m.column_name = lower(trim(c.column_name, ' '))
    WHERE table_schema = 'BRONZE' GROUP BY 1, 2, 3"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between raw and bronze that would fail a merge or lose precision."""
    return catalog.detect_schema_drift(_read_catalog(spark, data_dir))


SCHEMA_DRIFT_SQL = """
    WITH typed AS (
        SELECT *, concat(data_type, '(' || numeric_precision || ',' || numeric_scale || ')') AS type
        FROM column_catalog),
    raw AS (SELECT table_catalog, table_name, column_name, type AS raw_type FROM typed WHERE table_schema = 'RAW'),
    tables AS (SELECT DISTINCT table_catalog, table_name FROM raw),
    bronze AS (
        SELECT t.*, column_name, type AS bronze_type FROM tables t
        JOIN typed b ON b.table_catalog = t.table_catalog AND b.table_name = replace(t.table_name, 'RAW', 'BRONZE')
        WHERE table_schema = 'BRONZE')
    SELECT table_catalog, table_name, column_name,
           CASE WHEN bronze_type IS NULL THEN 'only_in_raw' WHEN raw_type IS NULL THEN 'only_in_bronze'
                ELSE 'type_changed' END AS drift, raw_type, bronze_type
    FROM (FROM raw SEMI JOIN bronze USING (table_catalog, table_name))
    FULL JOIN bronze USING (table_catalog, table_name, column_name)
    WHERE raw_type IS DISTINCT FROM bronze_type
    UNION ALL
    SELECT *, NULL, 'no_bronze_table', NULL, NULL FROM tables ANTI JOIN bronze USING (table_catalog, table_name)"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog's identifier columns with short aliases. Only these columns are scanned."""
    return (
        _read_catalog(spark, data_dir)
        .select(_COLUMN_KEYS)
        .toDF("site", "layer", "table_name", "column_name")
    )


PROJECT_COLUMNS_SQL = "SELECT table_catalog AS site, table_schema AS layer, table_name, column_name FROM column_catalog"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalog to the version columns of raw tables."""
    return filter_by_schema(_read_catalog(spark, data_dir), RAW_SCHEMA).filter(
        F.col("column_name") == VERSION_COLUMN.upper()
    )


FILTER_EQUALS_SQL = "SELECT * FROM column_catalog WHERE table_schema = 'RAW' AND column_name = 'DATE_INSERTED'"


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalog to the customer dimension's columns, across all layers and databases."""
    return _read_catalog(spark, data_dir).filter(
        F.col("column_name").isin([name.upper() for name in CUSTOMERS.columns])
    )


FILTER_IN_SQL = """
    SELECT * FROM column_catalog WHERE column_name IN ('CUSTOMER_ID', 'CUSTOMER_NAME', 'PHONE_NUMBER', 'STATE')"""


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type each column would be declared with in the next layer."""
    return _read_catalog(spark, data_dir).select(
        *_COLUMN_KEYS, catalog.declared_type().alias("declared_type")
    )


CASE_WHEN_SQL = """
    SELECT table_catalog, table_schema, table_name, column_name,
           if(data_type = 'TEXT', 'VARCHAR', data_type) AS declared_type
    FROM column_catalog"""


def group_listagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bronze table's select list, with column names ordered by ordinal position."""
    columns_df = filter_by_schema(
        _read_catalog(spark, data_dir), BRONZE_SCHEMA
    ).withColumn("name", normalized("column_name"))
    select_list = F.expr(
        "listagg(name, ', ') WITHIN GROUP (ORDER BY ordinal_position, name)"
    )
    return columns_df.groupBy("table_catalog", "table_name").agg(
        select_list.alias("select_list")
    )


GROUP_LISTAGG_SQL = """
    SELECT table_catalog, table_name, string_agg(name, ', ' ORDER BY ordinal_position, name) AS select_list
    FROM (SELECT *, lower(trim(column_name, ' ')) AS name FROM column_catalog)
    WHERE table_schema = 'BRONZE' GROUP BY ALL"""
