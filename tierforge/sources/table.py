"""Parquet tables that a job can safely overwrite while reading from them.

Overwriting a folder in place loses the old rows if the job fails. Instead, each load is written to its own folder
and then committed by writing a small load record. A failed load has no record and leaves the table unchanged.
Reads are plain Parquet scans. Data is never deleted, and each table supports a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tierforge.operators.conform import align_to_schema
from tierforge.sources.files import Folder
from tierforge.sources.frames import as_struct, create_local_dataframe

LOAD_LOG_DIR = "_loads"

# Load types. All except APPEND define the table's entire contents.
CREATE = "create"
ATTACH = "attach"
REPLACE = "replace"
APPEND = "append"


@dataclass(frozen=True)
class Keys:
    """A table's declared keys: the primary key columns, and the parent table of each foreign key column."""

    primary: tuple[str, ...] = ()
    foreign: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LoadRecord:
    """Commit metadata for one completed write."""

    number: int
    kind: str
    location: str
    schema: dict
    keys: dict
    label: str | None = None
    counts: dict[str, int] = field(default_factory=dict)


class Table:
    """A Parquet table stored in a folder and tracked by a load log.

    Every write takes an optional ``label`` as an idempotency key. A write whose label is already committed is
    skipped and returns the existing load record, which makes job restarts and micro-batch replays safe.
    Metrics ``observed`` during a write are stored in its load record as ``counts``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._receipts: dict[int, LoadRecord] = {}
        self._known_loads = 0

    @property
    def name(self) -> str:
        return self._folder.path.rpartition("/")[2]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._last().schema)

    @property
    def keys(self) -> Keys:
        keys = self._last().keys
        return Keys(tuple(keys["primary"]), keys["foreign"])

    def exists(self) -> bool:
        return self.load_count() > 0

    def load_count(self) -> int:
        """Count committed loads. Load numbers are contiguous, so an exponential search avoids listing the log."""
        count, step = self._known_loads, 1
        while step:
            if self._folder.exists(_load_record_path(count + step - 1)):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._known_loads = count
        return count

    def loads(self) -> Iterator[LoadRecord]:
        """Iterate over the load records, newest first, reading them lazily."""
        return map(self._receipt, reversed(range(self.load_count())))

    def find(self, label: str | None) -> LoadRecord | None:
        """Return the load with this label, however old, or None. Each label indexes its attempted load numbers."""
        attempted_numbers = (
            Folder(self.spark, self._folder.path_of(_label_folder(label))).entries()
            if label
            else []
        )
        loads = (
            self._receipt(int(number))
            for number in attempted_numbers
            if int(number) < self.load_count()
        )
        return next((load for load in loads if load.label == label), None)

    def read(self) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.folders())

    def read_since(self, load_number: int) -> DataFrame:
        """Read the rows in the current snapshot that were written by load ``load_number`` or later."""
        return self._scan(self.folders(since=load_number))

    def folders(self, since: int = 0) -> list[str]:
        """Return the active data paths. Other folders under ``_loads`` can be deleted while no job is running."""
        paths = []
        for load in self.loads():
            if load.number < since or load.kind == CREATE:
                break
            paths.append(self._path(load))
            if load.kind != APPEND:
                break
        return paths[::-1]

    def create(self, schema: str | StructType, keys: Keys | None = None) -> Table:
        """Create an empty table if it does not exist. An existing table must have the given primary key."""
        if not self.exists():
            self._publish(self._next_load(CREATE, as_struct(schema), keys or Keys()))
        if keys and keys.primary != self.keys.primary:
            raise ValueError(
                f"{self.name} is keyed by {self.keys.primary}, not by {keys.primary}"
            )
        return self

    def attach(
        self,
        location: str,
        keys: Keys | None = None,
        schema: str | StructType | None = None,
    ) -> Table:
        """Register existing Parquet data as the table's contents. The data is never copied or modified."""
        schema = (
            as_struct(schema) if schema else self.spark.read.parquet(location).schema
        )
        self._publish(
            replace(self._next_load(ATTACH, schema, keys or Keys()), location=location)
        )
        return self

    def replace(
        self,
        df: DataFrame,
        keys: Keys | None = None,
        label: str | None = None,
        observed: Sequence[Observation] = (),
    ) -> LoadRecord:
        """Overwrite the table's data and schema with ``df``. Declared keys are kept unless new ones are given."""
        keys = keys or (self.keys if self.exists() else Keys())
        return self.find(label) or self._write(REPLACE, df, keys, label, observed)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        observed: Sequence[Observation] = (),
    ) -> LoadRecord:
        """Append rows, matching columns by name. The table is created if it does not exist."""
        df = align_to_schema(df, self.create(df.schema).schema)
        return self.find(label) or self._write(APPEND, df, self.keys, label, observed)

    def _last(self) -> LoadRecord:
        if not self.exists():
            raise ValueError(f"there is no table at {self._folder.path}")
        return self._receipt(self._known_loads - 1)

    def _receipt(self, load_number: int) -> LoadRecord:
        if load_number not in self._receipts:
            self._receipts[load_number] = LoadRecord(
                **json.loads(self._folder.read_text(_load_record_path(load_number)))
            )
        return self._receipts[load_number]

    def _path(self, load: LoadRecord) -> str:
        return (
            load.location
            if load.kind == ATTACH
            else self._folder.path_of(load.location)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader, (first, *rest) = self.spark.read.schema(self.schema), paths
        # The first path may be attached, partitioned data, and partition discovery requires a single root path.
        return (
            reader.parquet(*rest).unionByName(reader.parquet(first))
            if rest
            else reader.parquet(first)
        )

    def _write(
        self,
        kind: str,
        df: DataFrame,
        keys: Keys,
        label: str | None,
        observed: Sequence[Observation],
    ) -> LoadRecord:
        load = self._next_load(kind, df.schema, keys)
        df.write.parquet(self._path(load))
        if label:
            Folder(
                self.spark,
                self._folder.path_of(f"{_label_folder(label)}/{load.number}"),
            ).create()
        counts = {
            name: value
            for observation in observed
            for name, value in observation.get.items()
        }
        return self._publish(replace(load, label=label, counts=counts))

    def _next_load(self, kind: str, schema: StructType, keys: Keys) -> LoadRecord:
        load_number = self.load_count()
        location = f"{LOAD_LOG_DIR}/{load_number}-{uuid.uuid4().hex[:12]}"
        return LoadRecord(
            load_number, kind, location, schema.toNullable().jsonValue(), asdict(keys)
        )

    def _publish(self, load: LoadRecord) -> LoadRecord:
        """Commit the load. Fails if a concurrent writer has committed the same load number since the write began."""
        self._folder.publish_text(
            _load_record_path(load.number), json.dumps(asdict(load))
        )
        self._receipts[load.number] = load
        return load


def _load_record_path(load_number: int) -> str:
    return f"{LOAD_LOG_DIR}/{load_number}.json"


def _label_folder(label: str) -> str:
    return f"_labels/{hashlib.sha256(label.encode()).hexdigest()}"
