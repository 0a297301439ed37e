"""Backfill a bronze table by replaying its raw change log month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.dates import month_start
from tierforge.functions.names import quote_identifier
from tierforge.operators.merge import INSERTED, KEPT, UPDATED
from tierforge.operators.versions import get_current_records, filter_valid_records
from tierforge.plans.merging import MergeTarget
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.schemas import VERSION_COLUMN
from tierforge.sources.scratch import stage
from tierforge.sources.table import Keys, Table

MONTH = "batch_month"


def replay_by_month(
    raw_df: DataFrame,
    table: Table,
    history: Table,
    keys: Keys,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Merge monthly batches in chronological order and return the history table, with one row per month.

    Each history row holds the merge counts and the ``totals`` aggregates of the merged table, observed during the
    write. The log is scanned and shuffled once regardless of how many months it spans, and each batch shuffles little
    more of the table than the rows it updates. Rerunning after an interruption resumes from the first unfinished
    month.
    """
    totals = [F.count("*").alias("table_rows"), *totals]
    total_dtypes = table.create(raw_df.schema).read().agg(*totals).dtypes
    metric_dtypes = [
        (INSERTED, "bigint"),
        (UPDATED, "bigint"),
        (KEPT, "bigint"),
        *total_dtypes,
    ]
    history.create(
        ", ".join(
            f"{quote_identifier(name)} {type_name}"
            for name, type_name in [(MONTH, "date"), *metric_dtypes]
        )
    )

    # Commit metadata is JSON, so metrics are serialized as strings and cast back by the history table.
    string_schema = ", ".join(
        f"{quote_identifier(name)} string" for name in history.schema.names
    )
    string_totals = [
        total.cast("string").alias(name)
        for total, (name, _) in zip(totals, total_dtypes, strict=True)
    ]
    target = MergeTarget(table, keys, totals=string_totals)
    staged_df = stage(
        filter_valid_records(raw_df, keys.primary).withColumn(
            MONTH, month_start(F.col(VERSION_COLUMN))
        ),
        MONTH,
    )
    for (month,) in sorted(staged_df.select(MONTH).distinct().collect()):
        label = f"{history.name}-{month}"
        if history.find(label):
            continue
        batch_df = staged_df.filter(F.col(MONTH) == month).drop(MONTH)
        metrics = target.merge_unique(
            get_current_records(batch_df, keys.primary), label, source_keys=batch_df
        )
        history_row = [month, *(metrics[name] for name, _ in metric_dtypes)]
        string_values = [None if value is None else str(value) for value in history_row]
        history.append(
            create_local_dataframe(raw_df.sparkSession, [string_values], string_schema),
            label,
        )
    return history.read()
