"""Per-table outcomes of a run. A table failure is recorded as an outcome and does not abort the run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tierforge.session import JOB_ERRORS, summarize_error, run_concurrently
from tierforge.sources.frames import create_local_dataframe

log = logging.getLogger(__name__)

ERROR = "error"
SKIPPED = "skipped"
BROKEN_KEYS = "broken_keys"
FAILURE_STATUSES = (ERROR, BROKEN_KEYS)

REPORT_SCHEMA = """
    table_name string, status string, source_rows bigint, dropped bigint, inserted bigint, updated bigint,
    kept bigint, message string"""


@dataclass(frozen=True)
class TableOutcome:
    table_name: str
    status: str
    source_rows: int | None = None
    dropped: int | None = None
    inserted: int | None = None
    updated: int | None = None
    kept: int | None = None
    message: str = ""


def run_per_table(
    spark: SparkSession, jobs: Mapping[str, Callable[[], TableOutcome]]
) -> list[TableOutcome]:
    """Run the per-table jobs concurrently. A failed job produces an ``error`` outcome."""

    def run_job(name: str) -> TableOutcome:
        try:
            outcome = jobs[name]()
        except JOB_ERRORS as error:
            log.debug("loading %s failed", name, exc_info=True)
            outcome = TableOutcome(name, ERROR, message=summarize_error(error))
        log.log(
            logging.WARNING if outcome.status == ERROR else logging.INFO, "%s", outcome
        )
        return outcome

    return run_concurrently(spark, run_job, jobs)


def report(spark: SparkSession, outcomes: Iterable[TableOutcome]) -> DataFrame:
    return create_local_dataframe(spark, map(astuple, outcomes), REPORT_SCHEMA)


def raise_on_failure(outcomes: Iterable[TableOutcome]) -> None:
    failures = [
        f"{o.table_name}: {o.message}" for o in outcomes if o.status in FAILURE_STATUSES
    ]
    if failures:
        raise RuntimeError("; ".join(failures))
