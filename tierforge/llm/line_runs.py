"""Incremental per-line document counts, stored as LSM-style levels of sorted runs keyed by line hash.

A run is an immutable Parquet table, bucketed and sorted by hash. Spark can therefore sort-merge join a run
with a batch, or with another run, without shuffling it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.session import task_slots
from tierforge.sources.files import Folder
from tierforge.sources.frames import create_local_dataframe

ENTRY_SCHEMA = "line_hash binary, documents bigint, keeper bigint"


class LineRuns:
    """The sorted runs stored in one directory. Supports only one writer at a time.

    Each entry holds a line's document count (``documents``) and the highest id among those documents (``keeper``).
    When a level reaches ``runs_per_level`` runs, they are compacted into one run at the next level, which keeps
    write amplification logarithmic. A manifest, published last, lists the active runs. Unreferenced runs are
    left for a retention job to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 5,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must have room for at least two runs")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._min_documents = min_documents
        self._runs_per_level = runs_per_level
        manifests = [name for name in self._folder.entries() if name.endswith(".json")]
        state = json.loads(self._folder.read_text(max(manifests))) if manifests else {}
        if state.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"the runs at {path} stop counting at {state['min_documents']} documents"
            )
        self._buckets: int = state.get("buckets", task_slots(spark))
        self._batches: list[str] = state.get("batches", [])
        self.levels: list[list[str]] = state.get("levels", [[]])

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Ingest a batch of ``(line_hash, doc_id)`` rows. Does nothing if ``batch_id`` is already committed.

        Batches may arrive in any order, but each document must appear in only one batch.
        """
        if batch_id in self._batches:
            return
        levels = [list(level) for level in self.levels]
        levels[0].append(self._write(self.news(lines)))
        depth = 0
        while len(levels[depth]) >= self._runs_per_level:
            if depth + 1 == len(levels):
                levels.append([])
            levels[depth + 1].append(self._write(self._merged(levels[depth])))
            levels[depth], depth = [], depth + 1
        batches = [*self._batches, batch_id]
        state = {
            "min_documents": self._min_documents,
            "buckets": self._buckets,
            "batches": batches,
            "levels": levels,
        }
        self._folder.publish_text(
            f"manifest-{len(batches):010d}.json", json.dumps(state)
        )
        self._batches, self.levels = batches, levels

    def news(self, lines: DataFrame) -> DataFrame:
        """Aggregate a batch by line, excluding lines already frequent in a run with an equal or higher ``keeper``."""
        entries = lines.groupBy("line_hash").agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").cast("bigint").alias("keeper"),
        )
        entries = entries.repartition(self._buckets, "line_hash")
        for run in self._runs():
            frequent = self._read(run).filter(F.col("documents") >= self._min_documents)
            frequent = frequent.select(
                F.col("line_hash").alias("known_hash"),
                F.col("keeper").alias("known_keeper"),
            )
            is_redundant = (F.col("line_hash") == F.col("known_hash")) & (
                F.col("keeper") <= F.col("known_keeper")
            )
            entries = entries.join(frequent.hint("merge"), is_redundant, "left_anti")
        return entries

    def frequent(self) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` for every line seen in at least ``min_documents`` documents so far."""
        return (
            self._merged(self._runs())
            .filter(F.col("documents") >= self._min_documents)
            .drop("documents")
        )

    def _runs(self) -> list[str]:
        return [run for level in reversed(self.levels) for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        """Merge the newest (smallest) runs first, so that the largest run is read only by the final merge."""
        return (
            reduce(_merge_runs, map(self._read, reversed(runs)))
            if runs
            else create_local_dataframe(self._spark, [], ENTRY_SCHEMA)
        )

    def _write(self, entries: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with self._passing_table() as table:
            writer = entries.write.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=self._folder.path_of(run))
        return run

    def _read(self, run: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
        with self._passing_table() as table:
            statement = f"CREATE TABLE {table} ({ENTRY_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}"
            self._spark.sql(statement, path=self._folder.path_of(run))
            return self._spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only through its catalog. Dropping an external table leaves its files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two runs with a full outer sort-merge join.

    A union followed by groupBy would give wrong results: Spark 4.1 treats a union of bucketed scans as bucketed.
    """
    joined = newer.join(
        older.toDF("line_hash", "older_documents", "older_keeper").hint("merge"),
        "line_hash",
        "full",
    )
    doc_count = F.zeroifnull("documents") + F.zeroifnull("older_documents")
    return joined.select(
        "line_hash",
        doc_count.alias("documents"),
        F.greatest("keeper", "older_keeper").alias("keeper"),
    )
