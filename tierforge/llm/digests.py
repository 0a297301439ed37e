"""Incremental SHA-256 hashing of multi-part texts that may be too large to concatenate."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tierforge.llm.batches import iter_bytes


def streamed_digests(
    parts: DataFrame, key: str, order_by: str, digest_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row of hex digests per ``key``. ``digest_cols`` maps output column names to source columns.

    SHA-256 is sequential, so one task hashes all parts of a key, sorted by ``order_by``. Spark's sort can spill to
    disk, and the task holds one batch at a time. Null parts are treated as empty, and null keys form one group.
    """
    schema = parts.select(key, *(F.lit("").alias(name) for name in digest_cols)).schema
    arrow_schema = to_arrow_schema(schema)
    source_cols = list(digest_cols.values())

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch[key].to_pylist(), *(iter_bytes(batch[name]) for name in source_cols))
            for batch in batches
        )
        for key_value, rows in groupby(
            (row for batch in columns for row in zip(*batch)), itemgetter(0)
        ):
            hashers = [hashlib.sha256() for _ in source_cols]
            for _, *values in rows:
                for hasher, value in zip(hashers, values):
                    hasher.update(value)
            yield pa.record_batch(
                [[key_value], *([hasher.hexdigest()] for hasher in hashers)],
                schema=arrow_schema,
            )

    sorted_parts = (
        parts.select(key, order_by, *source_cols)
        .repartition(key)
        .sortWithinPartitions(key, order_by)
    )
    return sorted_parts.mapInArrow(hash_partition, schema)
