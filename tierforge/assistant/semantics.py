"""Semantic models that map question terms to table columns.

Translation reads models as a *vocabulary*, a table with one row per usable entry. ``model_entries`` loads one from
stored models. The built-in model is the default for chats that specify no model, and for the chart rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.sources.frames import create_local_dataframe

MEASURE = "measure"
DIMENSION = "dimension"
TIME = "time"

# Value types for an entry's column. ROWS marks a row-count measure, which has no column.
TEXT = "text"
EXACT = "exact"
FLOAT = "float"
OTHER = "other"
ROWS = "rows"

VOCABULARY_SCHEMA = """
    model_path string, entry_name string, kind string, table_name string, column_name string, expression string,
    holds string, default_aggregate string, unit string, phrases array<string>, sample_values array<string>"""

AGGREGATE_WORDS = {
    "avg": "average",
    "sum": "total",
    "max": "maximum",
    "min": "minimum",
    "count": "number of",
}

# The join key shared by all tables in a model.
JOIN_KEY = "machine_id"


@dataclass(frozen=True)
class Measure:
    """A numeric column with its keyword, default SQL aggregate and unit."""

    word: str
    column: str
    holds: str
    aggregate: str
    unit: str = ""
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Dimension:
    """A column to group and filter by, with its aliases, sample values and, if derived, its SQL expression."""

    column: str
    names: tuple[str, ...]
    values: tuple[str, ...] = ()
    expression: str | None = None


@dataclass(frozen=True)
class SemanticModel:
    """The measures and dimensions of one table, including the default comparison dimension."""

    path: str
    table: str
    time: str
    rows_are: str
    measures: tuple[Measure, ...]
    dimensions: tuple[Dimension, ...]
    compare_by: str

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        def to_row(
            kind,
            names,
            column,
            value_type,
            aggregate=None,
            unit=None,
            values=(),
            expression=None,
        ) -> tuple:
            metadata = (
                self.table,
                column,
                expression or column,
                value_type,
                aggregate,
                unit,
            )
            return self.path, names[0], kind, *metadata, list(names), list(values)

        entries = [
            to_row(TIME, ["day"], self.time, OTHER),
            to_row(MEASURE, [self.rows_are], None, ROWS, "count"),
        ]
        for m in self.measures:
            names = m.column.replace("_", " "), m.word, *m.synonyms
            entries.append(
                to_row(MEASURE, names, m.column, m.holds, m.aggregate, m.unit)
            )
        for d in self.dimensions:
            value_type = TEXT if d.values else EXACT
            entries.append(
                to_row(
                    DIMENSION,
                    d.names,
                    d.column,
                    value_type,
                    values=d.values,
                    expression=d.expression,
                )
            )
        return create_local_dataframe(spark, entries, VOCABULARY_SCHEMA)

    def values_in(self, df: DataFrame) -> DataFrame:
        """Return the distinct non-null values in ``df`` for each non-derived dimension that has sample values."""
        columns = [
            dimension.column
            for dimension in self.dimensions
            if dimension.values and not dimension.expression
        ]
        values = df.unpivot([], columns, "column_name", "value").dropna().distinct()
        return values.withColumn("table_name", F.lit(self.table))


FACTORY_MODEL = SemanticModel(
    path="(built in)",
    table="raw_readings",
    time="ts",
    rows_are="readings",
    measures=(
        Measure("temperature", "temperature", FLOAT, "avg", "°C", ("temp", "heat")),
        Measure("vibration", "vibration", FLOAT, "avg", "mm/s²"),
        Measure("power", "power_usage", FLOAT, "avg", "kW", ("energy", "electricity")),
        Measure("pressure", "pressure", FLOAT, "avg", "psi"),
        Measure("humidity", "humidity", FLOAT, "avg", "%", ("moisture",)),
        Measure(
            "units",
            "units_produced",
            EXACT,
            "sum",
            synonyms=("output", "made", "produced"),
        ),
        Measure(
            "defects", "defects_detected", EXACT, "sum", synonyms=("scrap", "rejects")
        ),
        Measure(
            "downtime",
            "downtime_minutes",
            FLOAT,
            "sum",
            "minutes",
            ("stop", "stops", "stoppages"),
        ),
    ),
    dimensions=(
        Dimension(
            "machine_type",
            ("machine type", "machine types"),
            ("Coater", "Cutter", "Grinder", "Kiln", "Mill", "Press"),
        ),
        Dimension(
            "product_type",
            ("product type", "product types", "product", "products"),
            ("Bracket", "Flange", "Gasket", "Housing", "Panel", "Rotor", "Spindle"),
        ),
        Dimension(
            "status", ("status", "statuses"), ("Maintenance", "Offline", "Operational")
        ),
        Dimension("machine_id", ("machine", "machines")),
        Dimension(
            "shift",
            ("shift", "shifts"),
            ("day shift", "night shift"),
            "CASE WHEN hour(ts) BETWEEN 6 AND 21 THEN 'day shift' WHEN ts IS NOT NULL THEN 'night shift' END",
        ),
    ),
    compare_by="machine_type",
)
