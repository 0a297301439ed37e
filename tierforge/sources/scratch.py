"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tierforge.session import is_local, run_concurrently
from tierforge.sources.files import Folder
from tierforge.sources.layer import Layer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder that is deleted when the application exits, and return its path."""
    path = scratch_path(spark, prefix)
    Folder(spark, path).create_temporary()
    return path


def scratch_layer(spark: SparkSession, prefix: str) -> Layer:
    return Layer(spark, scratch_path(spark, prefix))


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics. The staged files are deleted when the application exits.
    """
    path = temporary_folder(rows.sparkSession, "stage")
    rows.write.parquet(path, mode="append", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, stage, dfs)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tierforge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
