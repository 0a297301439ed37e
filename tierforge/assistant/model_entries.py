"""Loading semantic models from a table, and checking each entry against the table that it describes."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tierforge.assistant.semantics import (
    EXACT,
    FLOAT,
    MEASURE,
    OTHER,
    ROWS,
    TEXT,
    TIME,
    VOCABULARY_SCHEMA,
)
from tierforge.functions.names import column, normalize, normalized, quote_identifier
from tierforge.operators.skew import join_lookup
from tierforge.sources.frames import as_struct, create_local_dataframe, union_all
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import stage

OK = "ok"
VOCABULARY = "semantic_vocabulary"
BROKEN_ENTRIES = "semantic_broken_entries"

ENTRY_KEY = ["model_path", "entry_name"]
_COLUMN_KEY = ["table_name", "column_name"]
_VALUE_COUNTS_SCHEMA = (
    "table_name string, column_name string, value string, count bigint"
)


def load_semantic_models(
    models: DataFrame, tables: Mapping[str, DataFrame], store: Layer
) -> DataFrame:
    """Publish the usable entries as the vocabulary, set the others aside with their reason, and return all of them."""
    checked = stage(validate_entries(models, tables))
    is_ok = F.col("status") == OK
    store.table(VOCABULARY).replace(filter_valid_entries(checked))
    store.table(BROKEN_ENTRIES).replace(
        checked.filter(~is_ok).select("given.*", F.col("status").alias("reason"))
    )
    return checked


def filter_valid_entries(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("status") == OK).select(
        as_struct(VOCABULARY_SCHEMA).names
    )


def validate_entries(models: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct entry with its ``status``: ``no_table``, ``no_column``, ``wrong_type`` or ``ok``.

    Names and phrases match without case and outer spaces. A phrase that two entries of a model share makes both
    ambiguous, and is left out of their ``phrases``.
    """
    catalog = [(normalize(name), None, None, None, ROWS, False) for name in tables]
    for name, rows in tables.items():
        catalog += [
            (
                normalize(name),
                normalize(field.name),
                field.name,
                *_describe_field(field),
            )
            for field in rows.schema
        ]
    fields = "table_name string, wanted string, column_name string, expression string, holds string, is_time boolean"
    catalog = create_local_dataframe(models.sparkSession, catalog, fields)

    names = F.concat(
        F.array("entry_name"), F.coalesce(F.array_compact("synonyms"), F.array())
    )
    entries = models.distinct().withColumns(
        {
            "given": F.struct("*"),
            "table_name": normalized("table_name"),
            "wanted": normalized("column_name"),
            "phrases": F.array_distinct(
                F.transform(names, lambda name: normalized(name))
            ),
        }
    )
    uses = (
        entries.select("model_path", F.explode("phrases").alias("phrase"))
        .groupBy("model_path", "phrase")
        .count()
    )
    shared = (
        uses.filter("count > 1")
        .groupBy("model_path")
        .agg(F.collect_list("phrase").alias("shared"))
    )
    entries = join_lookup(
        entries.drop("column_name"), catalog, ["table_name", "wanted"], nulls_match=True
    )
    entries = join_lookup(entries, shared, ["model_path"])

    kind = F.col("kind")
    holds = F.col("holds")
    shared = F.coalesce("shared", F.array())
    status = (
        F.when(
            ~F.coalesce(
                F.col("table_name").isin(*map(normalize, tables)), F.lit(False)
            ),
            "no_table",
        )
        .when((holds == ROWS) & (F.col("default_aggregate") == "count"), OK)
        .when(F.col("column_name").isNull(), "no_column")
        .when(
            ((kind == MEASURE) & ~holds.isin(EXACT, FLOAT))
            | ((kind == TIME) & ~F.col("is_time")),
            "wrong_type",
        )
        .otherwise(OK)
    )
    findings = {
        "is_ambiguous": F.arrays_overlap("phrases", shared),
        "phrases": F.array_except("phrases", shared),
    }
    return entries.withColumns({"status": status, **findings}).drop(
        "wanted", "is_time", "shared"
    )


def profile_entries(checked: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add to usable entries their ``filled_rows`` and, for text, how far the sample values are from the real ones.

    ``stale_values`` are listed but in no row, and ``unlisted_values`` the other way round.
    """
    usable = checked.filter(F.col("status") == OK)
    used = usable.select(*_COLUMN_KEY, "holds").distinct().collect()
    tallies = [create_local_dataframe(checked.sparkSession, [], _VALUE_COUNTS_SCHEMA)]
    for name, rows in tables.items():
        if described := [
            (column_name, holds)
            for table, column_name, holds in used
            if table == normalize(name)
        ]:
            tallies.append(
                _count_column_values(rows, described).withColumn(
                    "table_name", F.lit(normalize(name))
                )
            )
    tallies = stage(union_all(tallies))

    sizes = tallies.groupBy(_COLUMN_KEY).agg(
        F.sum("count").alias("filled"), F.count("value").alias("distinct")
    )
    samples = usable.select(
        *ENTRY_KEY,
        *_COLUMN_KEY,
        F.explode(F.array_distinct("sample_values")).alias("value"),
    )
    samples = join_lookup(samples, tallies, [*_COLUMN_KEY, "value"]).groupBy(ENTRY_KEY)
    samples = samples.agg(
        F.count("value").alias("listed"), F.count("count").alias("found")
    )
    filled, distinct, listed, found = map(
        F.zeroifnull, ["filled", "distinct", "listed", "found"]
    )
    is_ok = F.col("status") == OK
    is_text = is_ok & (F.col("holds") == TEXT)
    return join_lookup(
        join_lookup(checked, sizes, _COLUMN_KEY, nulls_match=True), samples, ENTRY_KEY
    ).select(
        *checked.columns,
        F.when(is_ok, filled).alias("filled_rows"),
        F.when(is_text, listed - found).alias("stale_values"),
        F.when(is_text, distinct - found).alias("unlisted_values"),
    )


def _describe_field(field: StructField) -> tuple[str, str, bool]:
    """How SQL names a column, what it holds, and whether that is a timestamp."""
    kinds = {
        StringType: TEXT,
        (FloatType, DoubleType): FLOAT,
        NumericType: EXACT,
        object: OTHER,
    }
    holds = next(
        holds for types, holds in kinds.items() if isinstance(field.dataType, types)
    )
    name = (
        field.name
        if re.fullmatch(r"[a-z_][a-z0-9_]*", field.name)
        else quote_identifier(field.name)
    )
    return name, holds, isinstance(field.dataType, (TimestampType, TimestampNTZType))


def _count_column_values(
    rows: DataFrame, described: list[tuple[str | None, str]]
) -> DataFrame:
    """In one pass, the filled rows of each column; those of a text column per ``value``."""

    def cell(name: str | None, holds: str):
        value = column(name) if name else F.lit(True)
        is_filled = (
            value.isNotNull() & ~F.isnan(value) if holds == FLOAT else value.isNotNull()
        )
        text = value if holds == TEXT else F.lit(None).cast("string")
        named = F.lit(name).cast("string").alias("column_name")
        return F.struct(named, text.alias("value"), is_filled.alias("is_filled"))

    cells = rows.select(F.inline(F.array(*(cell(*entry) for entry in described))))
    return cells.filter("is_filled").groupBy("column_name", "value").count()
