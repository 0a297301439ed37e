"""Keyed target tables for streaming upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierforge.plans.merging import MergeTarget
from tierforge.sources.layer import Layer

_MERGE_LABEL_PREFIX = "upserts before "


class StreamTarget:
    """A target table and its staging table ``_<name>_upserts``, to which each micro-batch appends changed rows.

    Parquet cannot be updated in place, so staged rows are applied with a regular batch merge, run as often as
    the cost justifies. ``source`` reduces pending upserts to one row per key, as the merge requires.
    Readers query ``table`` directly.
    """

    def __init__(
        self,
        layer: Layer,
        target: MergeTarget,
        schema: StructType,
        source: Callable[[DataFrame], DataFrame],
    ):
        self.upserts = layer.table(f"_{target.table.name}_upserts").create(schema)
        self.table = target.table
        self._target = target
        self._source = source

    def merge(self) -> None:
        """Merge pending upserts exactly once, tracking progress in the target table's load labels."""
        merged_loads = self._merged_loads()
        staged_loads = self.upserts.load_count()
        if merged_loads < staged_loads:
            self._target.merge_unique(
                self._source(self.upserts.read_since(merged_loads)),
                f"{_MERGE_LABEL_PREFIX}{staged_loads}",
            )

    def _merged_loads(self) -> int:
        labels = (load.label or "" for load in self._target.table.loads())
        return next(
            (
                int(label.removeprefix(_MERGE_LABEL_PREFIX))
                for label in labels
                if label.startswith(_MERGE_LABEL_PREFIX)
            ),
            0,
        )
