"""Generate SQL statements from parsed questions.

Only the model's identifiers and values, and regex-matched numbers, dates and codes, are interpolated into the SQL.
Rows are excluded if any column used by the question is null, NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.semantics import EXACT, FLOAT, JOIN_KEY
from tierforge.assistant.wordings import (
    FREQUENCY,
    LISTING,
    RELATION,
    SHARE,
    SPREAD,
    SUMMARY,
)
from tierforge.functions.text import fill_chosen_template, listed

# Query shape variants: RANKING is a top-N summary, and PORTION is the filtered rows' share of the total.
RANKING, PORTION = "ranking", "portion"

_FROM = "FROM {table}{joins}{where}"
STATEMENT_TEMPLATES = {
    SUMMARY: f"SELECT {{groups}}{{figures}} {_FROM} GROUP BY ALL",
    RANKING: f"SELECT {{groups}}{{figures}} {_FROM} GROUP BY ALL ORDER BY 2 {{order}}, 1 LIMIT {{top}}",
    RELATION: f"SELECT {{groups}}corr({{first}}, {{second}}) AS correlation, COUNT(*) AS readings {_FROM} GROUP BY ALL",
    SPREAD: "SELECT {groups}STDDEV_SAMP({first}) AS deviation, MIN({first}) AS minimum, AVG({first}) AS mean, "
    f"MAX({{first}}) AS maximum {_FROM} GROUP BY ALL",
    SHARE: f"WITH parts AS (SELECT {{groups}}SUM({{first}}) AS total {_FROM} GROUP BY ALL) "
    "SELECT {group_names}total / NULLIF((SELECT SUM(total) FROM parts), 0) AS share FROM parts",
    PORTION: "SELECT COALESCE(SUM({first}), 0) / NULLIF((SELECT SUM({first}) FROM {table}{whole}), 0) AS share "
    + _FROM,
    FREQUENCY: f"SELECT {{groups}}COUNT(*) AS readings {_FROM} AND {{first}} > 0 GROUP BY ALL",
    LISTING: f"SELECT {{clock}}, {{groups}}{{names}} {_FROM}",
}


def group_count() -> Column:
    """Return the number of dimension and time columns that precede the first measure in the SELECT list."""
    time_column_flags = F.col("grain").isNotNull(), F.col("shape") == LISTING
    return F.size("dimensions") + sum(flag.cast("int") for flag in time_column_flags)


def form() -> Column:
    """Return a question's template key: its query shape, or the RANKING or PORTION variant."""
    is_portion = (F.col("shape") == SHARE) & (group_count() == 0)
    return (
        F.when(F.col("ranking").isNotNull(), RANKING)
        .when(is_portion, PORTION)
        .otherwise(F.col("shape"))
    )


def with_statement(questions: DataFrame) -> DataFrame:
    """Add a SQL ``statement`` to each row returned by ``interpret``, even if it has ``obstacles``."""
    measures = F.col("figures.entry")
    time_column = F.col("clock")
    date_sql = F.format_string("CAST(%s AS DATE)", time_column)
    time_filters = F.array(
        F.when(
            F.col("grain").isNotNull(), F.concat(time_column, F.lit(" IS NOT NULL"))
        ),
        F.concat(
            date_sql,
            F.lit(" >= DATE '"),
            F.col("period.first").cast("string"),
            F.lit("'"),
        ),
        F.concat(
            date_sql,
            F.lit(" <= DATE '"),
            F.col("period.last").cast("string"),
            F.lit("'"),
        ),
    )
    clauses = F.concat(
        F.transform(
            "dimensions",
            lambda entry: _build_clause(entry, _valid_value_predicate(entry)),
        ),
        F.transform(
            "conditions",
            lambda condition: _build_clause(
                condition["entry"], _render_condition(condition)
            ),
        ),
    )
    base_filters = F.array_distinct(
        F.array_compact(
            F.concat(F.transform(measures, _valid_value_predicate), time_filters)
        )
    )
    questions = questions.withColumns({"_whole": base_filters, "_clauses": clauses})

    def render_metric(metric: Column) -> Column:
        entry = metric["entry"]
        function = metric["function"]
        alias = F.concat_ws(
            "_",
            function,
            F.regexp_replace(F.coalesce(entry["column"], F.lit("rows")), r"\W", "_"),
        )
        return F.format_string(
            "%s(%s) AS %s",
            F.upper(function),
            F.coalesce(entry["expression"], F.lit("*")),
            alias,
        )

    def render_dimension(entry: Column) -> Column:
        qualified_name = F.concat_ws(".", entry["table"], _name(entry))
        return F.when(
            _resolve_table(entry) == _table(), _select_expression(entry)
        ).otherwise(qualified_name)

    grain = F.col("grain")
    period = F.when(grain == "day", date_sql).otherwise(
        F.format_string("date_trunc('%s', %s)", grain, time_column)
    )
    period_alias = F.concat(grain, F.lit("_start"))
    aliased_period = F.concat(period, F.lit(" AS "), period_alias)
    fields = {
        "table": _table(),
        "joins": listed(
            F.array_remove(F.array_distinct("_clauses.table"), _table()),
            _join_clause,
            "",
        ),
        "where": _where_clause(F.concat("_whole", _clauses_for_table(_table()))),
        "whole": _where_clause(F.col("_whole")),
        "clock": time_column,
        "first": F.coalesce(F.get(measures, 0)["expression"], F.lit("1")),
        "second": F.get(measures, 1)["expression"],
        "names": F.array_join(measures["expression"], ", "),
        "figures": listed("figures", render_metric, ", "),
        "groups": F.concat_ws(
            ", ", aliased_period, F.transform("dimensions", render_dimension), F.lit("")
        ),
        "group_names": F.concat_ws(
            ", ", period_alias, F.transform("dimensions", _name), F.lit("")
        ),
        "order": F.when(F.col("ranking.direction") == "lowest", "ASC").otherwise(
            "DESC"
        ),
        "top": F.col("ranking.top"),
    }
    statement = fill_chosen_template(form(), STATEMENT_TEMPLATES, fields)
    return questions.withColumn("statement", statement).drop("_whole", "_clauses")


def _table() -> Column:
    return F.get("figures.entry.table", 0)


def _resolve_table(entry: Column) -> Column:
    """Return the table to read an entry from. The join key exists in every table, so it needs no join."""
    return F.when(entry["column"] == JOIN_KEY, _table()).otherwise(entry["table"])


def _name(entry: Column) -> Column:
    return F.when(entry["expression"].startswith("`"), entry["expression"]).otherwise(
        entry["column"]
    )


def _select_expression(entry: Column) -> Column:
    return F.array_join(
        F.array_distinct(F.array(entry["expression"], _name(entry))), " AS "
    )


def _build_clause(entry: Column, sql: Column) -> Column:
    return F.struct(_resolve_table(entry).alias("table"), sql.alias("sql"))


def _clauses_for_table(table: Column) -> Column:
    return F.filter("_clauses", lambda clause: clause["table"] == table)["sql"]


def _where_clause(clauses: Column) -> Column:
    return F.when(
        F.size(clauses) > 0, F.concat(F.lit(" WHERE "), F.array_join(clauses, " AND "))
    )


def _join_clause(table: Column) -> Column:
    """Build a JOIN clause, deduplicating ``table`` on the join key and grouping columns to avoid fan-out."""
    group_columns = F.transform(
        F.filter("dimensions", lambda entry: _resolve_table(entry) == table),
        _select_expression,
    )
    template = f" JOIN (SELECT DISTINCT %s FROM %s%s) AS %s USING ({JOIN_KEY})"
    select_list = F.concat_ws(", ", F.lit(JOIN_KEY), group_columns)
    return F.format_string(
        template, select_list, table, _where_clause(_clauses_for_table(table)), table
    )


def _valid_value_predicate(entry: Column) -> Column:
    finite_sql = F.format_string(
        "NOT isnan(%1$s) AND abs(%1$s) < CAST('Infinity' AS DOUBLE)",
        entry["expression"],
    )
    return F.when(entry["holds"] == FLOAT, finite_sql).otherwise(
        F.concat(entry["expression"], F.lit(" IS NOT NULL"))
    )


def _render_condition(condition: Column) -> Column:
    entry = condition["entry"]
    operator = condition["operator"]

    def render_literal(operand: Column) -> Column:
        quoted = F.format_string("'%s'", F.regexp_replace(operand, r"(['\\])", "$1$1"))
        return F.when(entry["holds"].isin(EXACT, FLOAT), operand).otherwise(quoted)

    value = entry["expression"]
    value = F.when(
        condition["ignores_case"], F.format_string("upper(%s)", value)
    ).otherwise(value)
    in_predicate = F.format_string(
        "%s %s (%s)",
        value,
        operator,
        listed(condition["operands"], render_literal, ", "),
    )
    bounds = F.array_join(condition["operands"], " AND ")
    comparison = F.format_string(
        "%s AND %s %s %s", _valid_value_predicate(entry), value, operator, bounds
    )
    return F.when(operator.endswith("IN"), in_predicate).otherwise(comparison)
