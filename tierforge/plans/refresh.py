"""Raw to bronze to silver in one restartable run."""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.plans.bronze import sync_tables
from tierforge.plans.control import to_bronze_name
from tierforge.plans.merging import MergeTarget
from tierforge.plans.outcomes import (
    ERROR,
    REPORT_SCHEMA,
    TableOutcome,
    raise_on_failure,
)
from tierforge.plans.silver import SilverBuild
from tierforge.plans.star import StarSchema
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer
from tierforge.sources.table import Keys

RUN_LOG = "_run_log"


@dataclass(frozen=True)
class RefreshRun:
    run_id: str
    bronze: list[TableOutcome]
    silver: list[TableOutcome]

    @property
    def outcomes(self) -> list[TableOutcome]:
        return self.bronze + self.silver

    def as_frame(self, spark: SparkSession) -> DataFrame:
        layers = {"bronze": self.bronze, "silver": self.silver}
        rows = [
            (self.run_id, layer, *astuple(outcome))
            for layer, outcomes in layers.items()
            for outcome in outcomes
        ]
        return create_local_dataframe(
            spark, rows, f"run_id string, layer string, {REPORT_SCHEMA}"
        )


def refresh_layers(
    raw: Layer,
    bronze: Layer,
    silver: Layer,
    control: DataFrame,
    mapping: DataFrame,
    run_id: str | None = None,
    transform: bool = False,
) -> RefreshRun:
    """Merge raw into bronze, load silver, validate its keys and write one outcome per table to the run log.

    Missing layers and tables are created. After an interruption, rerun with the same ``run_id`` to resume
    the unfinished tables, or with a new one to reprocess them all; the result is the same. Silver is not
    loaded from a bronze table whose merge failed.
    """
    run_id = run_id or uuid.uuid4().hex
    bronze_outcomes = [
        replace(o, table_name=to_bronze_name(o.table_name))
        for o in sync_tables(raw, bronze, control, run_id)
    ]
    failed_tables = {
        outcome.table_name for outcome in bronze_outcomes if outcome.status == ERROR
    }
    sources = [name for name in bronze.names() if name not in failed_tables]
    run = RefreshRun(
        run_id,
        bronze_outcomes,
        SilverBuild(mapping, sources, bronze, silver, transform=transform).load(run_id),
    )
    log_df = run.as_frame(raw.spark).withColumn("logged_at", F.current_timestamp())
    MergeTarget(
        silver.table(RUN_LOG), Keys(("run_id", "layer", "table_name"))
    ).merge_unique(log_df.coalesce(1))
    return run


def refresh_star(
    star: StarSchema,
    raw: Layer,
    bronze: Layer,
    silver: Layer,
    run_id: str | None = None,
) -> RefreshRun:
    """Refresh a star schema's tables. Unlike ``refresh_layers``, this raises on any table failure or key violation."""
    run = refresh_layers(
        raw, bronze, silver, star.control(raw.spark), star.mapping(raw.spark), run_id
    )
    raise_on_failure(run.outcomes)
    return run
