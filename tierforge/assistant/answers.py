"""Execute the SQL in service responses, running each distinct statement once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierforge.assistant.responses import extract_sql_items
from tierforge.operators.skew import join_lookup
from tierforge.operators.versions import get_latest_records
from tierforge.plans.sql import ERROR, ROWS, SqlRunner
from tierforge.session import run_concurrently
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import stage
from tierforge.sources.table import Table

OUTCOME_SCHEMA = "statement_id string, outcome string, row_count bigint, column_count int, message string, attempt int"
STATEMENTS_PER_PAGE = 256


def statement_id(statement: Column | str = "statement") -> Column:
    return F.sha2(statement, 256)


class ResultCache:
    """A persistent cache of SQL results, keyed by exact statement text.

    Entries never expire, so use a new layer when the source data changes. Failed statements are retried.
    """

    def __init__(self, store: Layer, runner: SqlRunner):
        self._store = store.create()
        self._runner = runner
        self._outcomes = store.table("_outcomes").create(OUTCOME_SCHEMA)

    def run(self, statements: DataFrame) -> DataFrame:
        """Execute each uncached ``statement`` and join the latest outcome to every input row."""
        statements = stage(statements.withColumn("statement_id", statement_id()))
        distinct_statements = (
            statements.select("statement_id", "statement").dropna().distinct()
        )
        cached = self._outcomes.read().filter(F.col("outcome") != ERROR)
        for page in paginate_statements(
            distinct_statements.join(cached, "statement_id", "left_anti")
        ):
            outcomes = run_concurrently(self._store.spark, self._run_one, page)
            self._outcomes.append(
                create_local_dataframe(
                    self._store.spark, outcomes, OUTCOME_SCHEMA
                ).coalesce(1)
            )
        latest_outcomes = get_latest_records(
            self._outcomes.read(), ["statement_id"], "attempt"
        ).drop("attempt")
        return join_lookup(statements, latest_outcomes, ["statement_id"])

    def result(self, key: str) -> Table:
        """Return the cached result table for the given ``statement_id``."""
        return self._store.table(f"result_{key}")

    def _run_one(self, row: Row) -> tuple:
        result = self._runner.run(row.statement, into=self.result(row.statement_id))
        attempt = self._outcomes.load_count()
        column_count = None if result.rows is None else len(result.rows.columns)
        return (
            row.statement_id,
            result.outcome,
            result.row_count,
            column_count,
            result.message,
            attempt,
        )


def answer_responses(responses: DataFrame, cache: ResultCache) -> DataFrame:
    """Return the outcome of every SQL item. A result is chartable if it has rows and at least two columns."""
    answers = cache.run(extract_sql_items(responses))
    return answers.withColumn(
        "chartable", (F.col("outcome") == ROWS) & (F.col("column_count") >= 2)
    )


def paginate_statements(statements: DataFrame) -> Iterator[list[Row]]:
    """Stream already deduplicated statements to the driver in pages, as each must be submitted to Spark separately.

    Pagination bounds memory use for any number of statements and lets an interrupted run keep its progress.
    """
    row_iterator = statements.toLocalIterator()
    while page := list(islice(row_iterator, STATEMENTS_PER_PAGE)):
        yield page
