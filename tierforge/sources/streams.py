"""File stream sources: landing folders for incoming files, and stored tables replayed in micro-batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierforge.functions.names import column
from tierforge.sources.files import Folder
from tierforge.sources.frames import as_struct
from tierforge.sources.scratch import temporary_folder

BATCH_BYTES = 64 * 2**30

# RFC 4180 quoting with whitespace preserved, so any string round-trips through a file unchanged.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its partitions, with columns in schema order.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )
    return stream.select(*map(column, as_struct(schema).names))


def csv_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the CSV files that arrive in a folder. The query fails if a header does not match the schema."""
    # Spark also reads a quoted empty string as null, unless nullValue is a sentinel that never occurs in the data.
    options = {
        **CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.readStream.schema(schema).options(**options).csv(folder)


def write_landing_csv(df: DataFrame, folder: str) -> None:
    """Append rows to a landing folder as CSV files that ``csv_stream`` reads back unchanged."""
    df.write.mode("append").options(**CSV_OPTIONS).csv(folder)


def replay(
    spark: SparkSession,
    location: str,
    schema: str,
    min_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read stored Parquet data as a stream, to backfill through a streaming job.

    Micro-batches read up to ``batch_bytes``, or less if needed to produce ``min_batches``. Data with too few files
    for that is first repartitioned into scratch space.
    """
    source_df = spark.read.schema(schema).parquet(location)
    if len(source_df.inputFiles()) < max(min_batches, 2):
        location = temporary_folder(spark, "replay")
        source_df.repartition(min_batches).write.parquet(location, mode="append")
    target_batch_bytes = max(1, Folder(spark, location).size() // min_batches)
    return parquet_stream(spark, location, schema, min(target_batch_bytes, batch_bytes))
