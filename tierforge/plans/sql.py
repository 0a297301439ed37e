"""Run untrusted SQL read-only against an allowlist of tables, returning failures as results instead of raising."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.session import JOB_ERRORS, summarize_error, time_limit
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import scratch_path
from tierforge.sources.table import Table

ROWS = "rows"
EMPTY = "empty"
ERROR = "error"
REFUSED = "refused"

_QUERY_START_PATTERN = re.compile(r"\W*(select|with)\b", re.IGNORECASE)
_QUOTED_OR_COMMENT_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", re.DOTALL
)
_WRITE_STATEMENT_PATTERN = re.compile(
    r"\binsert\s+(into|overwrite)\b|[;)]\s*(update|delete|merge|drop|create|alter|truncate)\b",
    re.IGNORECASE,
)

# Match shell scripts, JVM calls and catalog table reads in the JSON form of an analyzed plan.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]*\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)
_CATALOG_READ_PATTERN = re.compile(r'AliasIdentifier","name":"([^"]*)","qualifier":"\[')

_UNSUPPORTED_TYPE_PATTERN = re.compile(r"\bvoid\b|\binterval\b(?! )|struct<>")


@dataclass(frozen=True)
class SqlResult:
    """A query result. ``outcome`` is ``rows``, ``empty``, ``error`` or ``refused``; only the first two set ``rows``."""

    outcome: str
    message: str = ""
    rows: DataFrame | None = None
    row_count: int | None = None

    def rows_or_raise(self) -> DataFrame:
        if self.rows is None:
            raise ValueError(f"{self.outcome}: {self.message}")
        return self.rows


class _QueryRefusedError(Exception):
    pass


class SqlRunner:
    """Runs queries in an isolated session that can access only the exposed tables.

    If ``timeout`` is set, a query that exceeds that many seconds is cancelled with the outcome ``error``.
    """

    def __init__(self, spark: SparkSession, timeout: float | None = None):
        self._spark, self._timeout = spark, timeout
        self._session = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(key):
                self._session.conf.set(key, value)
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        self._session.conf.set("spark.sql.variable.substitute", "false")

    def expose(
        self, layer: Layer, table_names: Iterable[str] | None = None
    ) -> SqlRunner:
        """Register a layer's tables (all by default) as views with the same names."""
        Layer(self._session, layer.path).register_views(table_names)
        return self

    def run(
        self,
        query: str,
        params: Mapping[str, Any] | Sequence | None = None,
        into: Table | None = None,
    ) -> SqlResult:
        """Run a query with ``params`` bound to its ``:name`` or ``?`` markers, and materialize the result.

        Writing the full result, to ``into`` or a scratch table, surfaces errors that only occur in later rows.
        """
        into = into or Table(self._spark, scratch_path(self._spark, "sql"))
        try:
            result_df = self._plan(query, params)
            observation = Observation()
            with time_limit(self._spark, self._timeout):
                load = into.replace(
                    _make_parquet_compatible(result_df).observe(
                        observation, F.count("*").alias("rows")
                    ),
                    observed=[observation],
                )
        except _QueryRefusedError as error:
            return SqlResult(REFUSED, str(error))
        except JOB_ERRORS as error:
            return SqlResult(ERROR, summarize_error(error))
        row_count = load.counts["rows"]
        return (
            SqlResult(ROWS, "", into.read(), row_count)
            if row_count
            else SqlResult(EMPTY, "no data", into.read(), 0)
        )

    def _plan(
        self, query: str, params: Mapping[str, Any] | Sequence | None
    ) -> DataFrame:
        if not _QUERY_START_PATTERN.match(query):
            raise _QueryRefusedError("only SELECT and WITH queries are run")
        try:
            # spark.sql executes commands eagerly, so validate first: Spark's grammar allows only a query here.
            self._session.sql(f"DESCRIBE QUERY {query}", params)
        except ParseException:
            if _WRITE_STATEMENT_PATTERN.search(
                _QUOTED_OR_COMMENT_PATTERN.sub(" ", query)
            ):
                raise _QueryRefusedError("the statement would change data") from None
            raise
        result_df = self._session.sql(query, params)
        plan_json = result_df._jdf.queryExecution().analyzed().toJSON()
        if _CODE_EXECUTION_PATTERN.search(plan_json):
            raise _QueryRefusedError("the statement would run code outside SQL")
        if catalog_match := _CATALOG_READ_PATTERN.search(plan_json):
            raise ValueError(f"the table {catalog_match[1]} is not available")
        return result_df


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position and cast types that Parquet does not support to string."""
    unique_names, seen_names = [], set()
    for position, name in enumerate(df.columns, start=1):
        while name.lower() in seen_names:
            name = f"{name}_{position}"
        unique_names.append(name)
        seen_names.add(name.lower())
    df = df.toDF(*unique_names)
    string_casts = {
        name: column(name).cast("string")
        for name, type_name in df.dtypes
        if _UNSUPPORTED_TYPE_PATTERN.search(type_name)
    }
    return df.withColumns(string_casts)
