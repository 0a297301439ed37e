"""A warehouse layer: a folder of named tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tierforge.functions.names import normalize, quote_identifier
from tierforge.sources.files import Folder
from tierforge.sources.table import LOAD_LOG_DIR, Keys, Table

PARQUET_SUFFIX = ".parquet"


class Layer:
    """The tables under one folder. Table names are case-insensitive and ignore surrounding whitespace.

    Besides the tables managed by this library, a layer can read external data: a file or folder
    ``NAME.parquet``, or a plain folder ``NAME`` of Parquet files. Names starting with an underscore are used for
    logs and other internal metadata and are not listed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    @property
    def path(self) -> str:
        return self._folder.path

    def create(self) -> Layer:
        """Create the layer if it does not exist."""
        self._folder.create()
        return self

    def exists(self) -> bool:
        return self._folder.exists()

    def names(self) -> list[str]:
        return sorted(self._entries())

    def has(self, name: str) -> bool:
        return normalize(name) in self._entries()

    def table(self, name: str) -> Table:
        """Return a writable handle to the named table, which may not exist yet."""
        name = normalize(name)
        # Names come from manually maintained metadata, so reject path traversal and glob patterns.
        if (
            not name
            or name.startswith(".")
            or any(character in name for character in "/\\:*?[]{}")
        ):
            raise ValueError(f"{name!r} cannot be used as a table name")
        return Table(self.spark, self._folder.path_of(name))

    def adopt(self, name: str, keys: Keys | None = None) -> Table:
        """Like ``table``, but attach any external data with this name as a new table's initial contents."""
        table = self.table(name)
        if not table.exists() and self.has(name):
            table.attach(self.location(name), keys)
        return table

    def location(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        default_entry = normalize(name) + PARQUET_SUFFIX
        entry = (
            default_entry
            if self._folder.exists(default_entry)
            else self._entries().get(normalize(name))
        )
        if entry is None:
            raise ValueError(f"{self.path} has no table {name!r}")
        return self._folder.path_of(entry)

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        return (
            table.read()
            if table.exists()
            else self.spark.read.parquet(self.location(name))
        )

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register the given tables (all by default) as temporary views of the same name."""
        for name in self.names() if names is None else names:
            self.read(name).createOrReplaceTempView(quote_identifier(normalize(name)))

    def publish(self, database: str) -> None:
        """Publish each table's current snapshot to the Spark catalog as a view in ``database``.

        A view points to a single folder, so a table that spans several loads is compacted first.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
        for name in self.names():
            table = self.table(name)
            if table.exists() and len(table.folders()) != 1:
                table.replace(table.read())
            [folder] = table.folders() if table.exists() else [self.location(name)]
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{quote_identifier(name)} AS FROM parquet.{quote_identifier(folder)}"
            )

    def _entries(self) -> dict[str, str]:
        return {
            normalize(entry.removesuffix(PARQUET_SUFFIX)): entry
            for entry in self._folder.entries()
            if entry.endswith(PARQUET_SUFFIX)
            or (self._folder.is_folder(entry) and not self._is_unfinished(entry))
        }

    def _is_unfinished(self, entry: str) -> bool:
        return self._folder.exists(
            f"{entry}/{LOAD_LOG_DIR}"
        ) and not self._folder.exists(f"{entry}/{LOAD_LOG_DIR}/0.json")
