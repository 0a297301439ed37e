"""Define star schemas derived from one denormalized table, and load their fact and dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.rows import all_of
from tierforge.operators.merge import AUDIT_COLUMNS, merge
from tierforge.operators.ordering import with_global_row_number
from tierforge.operators.skew import join_lookup
from tierforge.operators.versions import get_latest_records
from tierforge.plans.control import CONTROL_SCHEMA, ENABLED, to_bronze_name
from tierforge.plans.mapping import (
    FOREIGN_KEY_MARK,
    MAPPING_SCHEMA,
    PRIMARY_KEY_MARK,
    read_targets,
)
from tierforge.plans.merging import MergeTarget, with_audit
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import stage
from tierforge.sources.table import Keys

FIRST_LOAD = "first_load"


@dataclass(frozen=True)
class StarTable:
    """A dimension or fact table, defined by its name, key column and attribute columns."""

    name: str
    key: str
    attributes: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]

    @property
    def keys(self) -> Keys:
        return Keys((self.key,))

    @property
    def subject(self) -> str:
        """The entity name, e.g. 'customer' for ``dim_customer``."""
        return self.name.partition("_")[2] or self.name

    def rows_from(self, source_df: DataFrame) -> DataFrame:
        """Return this table's columns from the latest source record for each non-null key."""
        return get_latest_records(
            source_df.filter(F.col(self.key).isNotNull()),
            [self.key],
            columns=self.columns,
        )


@dataclass(frozen=True)
class StarSchema:
    """A fact table, its dimensions and the raw table they are derived from."""

    raw_table: str
    fact: StarTable
    dimensions: tuple[StarTable, ...]

    @classmethod
    def from_mapping(
        cls, mapping_df: DataFrame, raw_table: str, raw_df: DataFrame
    ) -> StarSchema:
        """Build a raw table's star schema from the column mapping. Each target must have exactly one key column."""
        facts, dimensions = [], []
        for target in read_targets(mapping_df, {to_bronze_name(raw_table): raw_df}):
            if not target.columns:
                continue
            if len(target.keys.primary) != 1:
                raise ValueError(f"{target.name} does not have exactly one key column")
            [key] = target.keys.primary
            attributes = tuple(name for name in target.column_names if name != key)
            (facts if target.is_fact else dimensions).append(
                StarTable(target.stored_as, key, attributes)
            )
        if len(facts) != 1:
            raise ValueError(
                f"the mapping describes {len(facts)} facts for {raw_table}, not one"
            )
        return cls(raw_table, facts[0], tuple(dimensions))

    @property
    def bronze_table(self) -> str:
        return to_bronze_name(self.raw_table)

    def control(self, spark: SparkSession) -> DataFrame:
        """Build the control table for loading this schema's bronze table."""
        return create_local_dataframe(
            spark, [(self.raw_table, self.fact.key, ENABLED)], CONTROL_SCHEMA
        )

    def mapping(self, spark: SparkSession) -> DataFrame:
        """Build the column mapping for this schema. Dimension keys are foreign keys into bronze."""
        rows = [(self.fact.name, self.fact.key, PRIMARY_KEY_MARK, None)]
        rows += [
            (table.name, table.key, PRIMARY_KEY_MARK, FOREIGN_KEY_MARK)
            for table in self.dimensions
        ]
        rows += [
            (table.name, name, None, None)
            for table in (self.fact, *self.dimensions)
            for name in table.attributes
        ]
        return create_local_dataframe(
            spark, [(self.bronze_table, *row) for row in rows], MAPPING_SCHEMA
        )

    def read(self, silver: Layer) -> DataFrame:
        """Read the fact table joined with the attributes of all its dimensions."""
        joined_df = silver.read(self.fact.name).select(self.fact.columns)
        for dimension in self.dimensions:
            dimension_df = silver.read(dimension.name).select(dimension.columns)
            if dimension.key == self.fact.key:
                # The join key is unique on both sides, so there is no skew and these joins can share one fact shuffle.
                joined_df = joined_df.join(dimension_df, dimension.key, "left")
            else:
                joined_df = join_lookup(joined_df, dimension_df, [dimension.key])
        return joined_df


def load_dimension(
    silver: Layer, dimension: StarTable, source_df: DataFrame
) -> dict[str, int]:
    """Upsert a batch's latest record per key into a dimension, storing this load's audit columns on every row."""
    return MergeTarget(
        silver.adopt(dimension.name), dimension.keys, with_audit
    ).merge_unique(dimension.rows_from(source_df))


def load_dimension_with_surrogate_keys(
    silver: Layer, dimension: StarTable, source_df: DataFrame, load_number: int
) -> None:
    """Upsert a batch into a dimension with a stable integer surrogate key, ``<subject>_key``.

    New members get the next consecutive keys in natural key order, and ``first_load`` records the load
    that inserted them.
    """
    table = silver.adopt(dimension.name)
    surrogate_key = f"{dimension.subject}_key"
    updates_df = dimension.rows_from(source_df)
    first_load = F.lit(load_number)
    if not table.exists():
        dimension_df = with_global_row_number(
            updates_df, [dimension.key], surrogate_key
        ).withColumn(FIRST_LOAD, first_load)
    else:
        existing_df = table.read()
        updates_df = stage(updates_df)
        new_keys_df = updates_df.select(dimension.key).join(
            existing_df, dimension.key, "left_anti"
        )
        next_key = (existing_df.agg(F.max(surrogate_key)).first()[0] or 0) + 1
        key_map_df = with_global_row_number(
            new_keys_df, [dimension.key], "_number", next_key
        )
        dimension_df = (
            merge(existing_df, updates_df, [dimension.key])
            .drop(*AUDIT_COLUMNS)
            .join(key_map_df, dimension.key, "left")
        )
        dimension_df = dimension_df.withColumns(
            {
                surrogate_key: F.coalesce(surrogate_key, "_number"),
                FIRST_LOAD: F.coalesce(FIRST_LOAD, first_load),
            }
        )
    table.replace(
        dimension_df.select(
            dimension.key, surrogate_key, *dimension.attributes, FIRST_LOAD
        ),
        dimension.keys,
    )


def resolve_foreign_keys(
    fact_df: DataFrame, dimensions: Mapping[StarTable, DataFrame]
) -> DataFrame:
    """Look up each fact row's foreign keys in the dimensions, keeping unmatched rows.

    ``<subject>_status`` is ``missing`` for a null key, otherwise ``resolved`` or ``unresolved``. If a dimension
    has a surrogate key, that column is added too.
    """
    status_columns = []
    for dimension, dimension_df in dimensions.items():
        key_columns = [
            name
            for name in (dimension.key, f"{dimension.subject}_key")
            if name in dimension_df.columns
        ]
        is_missing = F.col(dimension.key).isNull()
        status = (
            F.when(is_missing, "missing")
            .when(F.col("_found"), "resolved")
            .otherwise("unresolved")
        )
        status_columns.append(f"{dimension.subject}_status")
        fact_df = join_lookup(
            fact_df,
            dimension_df.select(*key_columns, F.lit(True).alias("_found")),
            [dimension.key],
        )
        fact_df = fact_df.withColumn(status_columns[-1], status).drop("_found")
    return fact_df.withColumn(
        "is_resolved", all_of(F.col(status) == "resolved" for status in status_columns)
    )


def load_fact(
    silver: Layer, star_schema: StarSchema, source_df: DataFrame
) -> dict[str, int]:
    """Upsert a batch's latest record per key into the fact table, resolving foreign keys against stored dimensions."""
    dimensions = {
        dimension: silver.read(dimension.name) for dimension in star_schema.dimensions
    }
    fact_df = resolve_foreign_keys(star_schema.fact.rows_from(source_df), dimensions)
    return MergeTarget(
        silver.adopt(star_schema.fact.name), star_schema.fact.keys
    ).merge_unique(fact_df)
