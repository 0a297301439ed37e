"""Document chunking with overlapping word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.arrays import let
from tierforge.functions.text import words
from tierforge.operators.skew import spread

CHUNK_KEY = ["doc_id", "chunk_index"]

# Default number of chunks a search returns as context.
DEFAULT_TOP_K = 3


def chunk(documents: DataFrame, size: int = 100, overlap: int = 20) -> DataFrame:
    """Split each ``body`` into one row per chunk. The last chunk may be shorter, but has at least one new word."""
    if not 0 <= overlap < size:
        raise ValueError("the overlap must be at least 0 and less than the size")
    step = size - overlap

    def build_windows(all_words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(all_words) - overlap, F.lit(1)), F.lit(step)
        )
        return F.when(
            F.size(all_words) > 0,
            F.transform(starts, lambda start: F.slice(all_words, start, size)),
        )

    documents = spread(documents.select("doc_id", "relative_path", "category", "body"))
    return documents.select(
        "*",
        F.posexplode(let(words("body"), build_windows)).alias("chunk_index", "_words"),
    ).select(
        *CHUNK_KEY,
        "relative_path",
        "category",
        F.array_join("_words", " ").alias("chunk"),
        F.size("_words").alias("word_count"),
    )
