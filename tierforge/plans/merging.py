"""Upserts into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierforge.operators.merge import (
    ACTION_COLUMN,
    AUDIT_COLUMNS,
    CHANGED_COLUMN,
    INSERTED,
    Rank,
    action_counts,
    merge,
    require_unique_keys,
)
from tierforge.operators.skew import find_hot_keys
from tierforge.sources.table import Keys, Table


def without_audit(merged: DataFrame) -> DataFrame:
    return merged.drop(*AUDIT_COLUMNS)


def with_audit(merged: DataFrame) -> DataFrame:
    return merged


@dataclass
class MergeTarget:
    """The target table of an upsert. It is created if it does not exist, and each merge is atomic.

    ``stored_form`` handles the audit columns before the write. ``newer_by`` and ``bookkeeping`` are passed to the
    ``merge`` operator. ``totals`` are named aggregates of the merged table, observed during the write.
    """

    table: Table
    keys: Keys
    stored_form: Callable[[DataFrame], DataFrame] = without_audit
    newer_by: str | Rank | None = None
    bookkeeping: Sequence[str] = ()
    totals: Sequence[Column] = ()

    def merge(self, source_df: DataFrame, label: str | None = None) -> dict[str, int]:
        """Upsert a source and return the row counts per action. Fails if the source has duplicate keys."""
        return self.merge_unique(
            require_unique_keys(source_df, self.keys.primary), label
        )

    def merge_unique(
        self,
        source_df: DataFrame,
        label: str | None = None,
        observations: Sequence[Observation] = (),
        source_keys: DataFrame | None = None,
    ) -> dict[str, int]:
        """Upsert a source that is already deduplicated by key, skipping the uniqueness check.

        Also returns the metrics from the source's ``observations``. ``source_keys`` is passed to the ``merge`` operator.
        """
        merge_observation = Observation()
        output_df = self.stored_form(
            self._merged(source_df, source_keys).observe(
                merge_observation, *action_counts(), *self.totals
            )
        )
        return self.table.replace(
            output_df, self.keys, label, [merge_observation, *observations]
        ).counts

    def _merged(self, source_df: DataFrame, source_keys: DataFrame | None) -> DataFrame:
        reserved = [name for name in source_df.columns if name.lower() in AUDIT_COLUMNS]
        if reserved:
            raise ValueError(
                f"the column name {', '.join(reserved)} is reserved for the merge's audit"
            )
        if not self.table.exists():
            return source_df.withColumns(
                {ACTION_COLUMN: F.lit(INSERTED), CHANGED_COLUMN: F.lit(False)}
            )
        return merge(
            self.table.read(),
            source_df,
            self.keys.primary,
            self.newer_by,
            self._hot_keys,
            self.bookkeeping,
            source_keys,
        )

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The target's hot keys. Safe to cache because merges neither add nor remove duplicates of a key."""
        return (
            find_hot_keys(self.table.read(), self.keys.primary)
            if self.table.folders()
            else None
        )
