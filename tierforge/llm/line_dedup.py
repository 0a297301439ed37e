"""Deduplicate lines shared by many documents, such as notices and signatures.

Text is split on line feeds. A line's deduplication key is the line with surrounding ASCII whitespace stripped and
ASCII letters lowercased. Only keys of at least ``min_chars`` code points are counted, using a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.arrays import let
from tierforge.functions.names import column
from tierforge.llm.batches import iter_bytes
from tierforge.llm.line_runs import LineRuns
from tierforge.llm.rows import with_lookup_columns
from tierforge.sources.scratch import stage, temporary_folder

_LINE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "line_hash": pa.binary(),
        "numbers": pa.list_(pa.int32()),
    }
)
_MAX_BYTES_PER_CHARACTER = 4


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_chars: int = 40,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents from all but the one with the highest id.

    The corpus is added to a new ``LineRuns`` in ``batches`` batches; the batch count does not affect the result.
    Every row is returned with its deduplicated text and with ``n_lines`` (the original count) and ``n_dropped`` added
    or replaced. Null or empty text counts as one empty line and is left unchanged. Rows sharing an id count as one
    document. Rows with a null id do not count towards document frequency and have all frequent lines removed.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    lines = stage(
        hash_lines(docs, min_chars, doc_id, text).withColumn("batch", batch),
        partition_by="batch",
    )
    runs = LineRuns(
        docs.sparkSession,
        temporary_folder(docs.sparkSession, "line-runs"),
        min_documents,
    )
    for batch_id in range(batches):
        runs.add(lines.filter(F.col("batch") == batch_id), str(batch_id))
    return _remove_frequent_lines(docs, lines, runs, doc_id, text)


def dedup_new_batch(
    docs: DataFrame,
    runs: LineRuns,
    batch_id: str,
    min_chars: int = 40,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a batch to persistent runs and deduplicate it against all documents seen so far, as ``dedup_lines`` would.

    Earlier documents are not reread. Replaying a batch with the same ``batch_id`` adds nothing to the runs.
    """
    lines = stage(hash_lines(docs, min_chars, doc_id, text))
    runs.add(lines, batch_id)
    return _remove_frequent_lines(docs, lines, runs, doc_id, text)


def hash_lines(
    docs: DataFrame, min_chars: int = 40, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per document and line hash, with the matching line numbers in ``numbers``."""
    texts = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        F.xxhash64(column(text)).alias("text_hash"),
        column(text).alias("text"),
    )
    schema = "doc_id bigint, text_hash bigint, line_hash binary, numbers array<int>"
    return texts.mapInArrow(partial(_hash_batches, min_chars=min_chars), schema)


def _hash_batches(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, hashes, line_numbers = [], [], []
        for row_idx, text in enumerate(iter_bytes(batch["text"])):
            lines_by_hash = _group_lines_by_hash(text, min_chars)
            row_indices += [row_idx] * len(lines_by_hash)
            hashes += lines_by_hash
            line_numbers += lines_by_hash.values()
        doc_keys = batch.select(["doc_id", "text_hash"]).take(
            pa.array(row_indices, pa.int32())
        )
        yield pa.record_batch(
            [*doc_keys.columns, hashes, line_numbers], schema=_LINE_SCHEMA
        )


def _group_lines_by_hash(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    lines_by_hash: dict[bytes, list[int]] = {}
    for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if (
            len(key) >= _MAX_BYTES_PER_CHARACTER * min_chars
            or len(key.decode(errors="replace")) >= min_chars
        ):
            lines_by_hash.setdefault(xxhash.xxh3_128_digest(key), []).append(
                line_number
            )
    return lines_by_hash


def _remove_frequent_lines(
    docs: DataFrame, lines: DataFrame, runs: LineRuns, doc_id: str, text: str
) -> DataFrame:
    joined = with_lookup_columns(
        lines,
        runs.frequent(),
        {"line_hash": F.col("line_hash")},
        lambda line: {"keeper": line.keeper},
    )
    duplicates = joined.filter(
        F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("doc_id"))
    )
    removals = duplicates.groupBy("doc_id", "text_hash").agg(
        F.flatten(F.collect_set("numbers")).alias("numbers")
    )
    all_lines = F.split(F.coalesce(column(text), F.lit("")), "\n")

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(doc_lines: Column) -> Column:
            remaining_indices = F.array_except(
                F.sequence(F.lit(0), F.size(doc_lines) - 1), removal["numbers"]
            )
            return F.array_join(
                F.transform(remaining_indices, lambda i: doc_lines[i]), "\n"
            )

        return {
            text: F.when(removal.isNull(), column(text)).otherwise(
                let(all_lines, join_remaining_lines)
            ),
            "n_lines": F.size(all_lines).cast("bigint"),
            "n_dropped": F.zeroifnull(F.array_size(removal["numbers"])).cast("bigint"),
        }

    # The removals grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    join_keys = {"doc_id": column(doc_id), "text_hash": F.xxhash64(column(text))}
    return with_lookup_columns(
        docs, removals.hint("shuffle_hash"), join_keys, build_output_columns
    )
