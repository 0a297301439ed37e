"""BM25 weights (Robertson and Zaragoza, 2009) of the terms that a set of queries asks for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.text import term_counts, terms
from tierforge.operators.skew import filter_by_batch_keys, join_lookup
from tierforge.search.chunks import CHUNK_KEY
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.scratch import stage

K1, B = 1.2, 0.75

# Every chunk is given this term, so that the corpus can be measured from the occurrences of asked terms alone.
_ALL_CHUNKS_SENTINEL = ""

_CHUNK_COLUMNS = [*CHUNK_KEY, "category", "text_hash"]


@dataclass(frozen=True)
class TermWeights:
    """Queries and chunks, reduced to the terms that both use. A pair's score is the sum of its shared weights.

    A term weighs ``idf * frequency * (K1 + 1) / (frequency + damping)`` in a chunk. Chunks are shuffled far more
    often than they are scanned, so they hold only small numbers: terms are numbered, in alphabetical order.

    ``profiles`` has each chunk with its ``text_hash``, ``damping``, sorted ``terms`` and their ``frequencies``.
    ``queries`` has each ``query`` with its ``scope``, sorted ``terms`` and their ``idfs``. ``vocabulary`` has each
    ``term`` with its ``idf`` and the ``share`` of all chunks that hold it.
    """

    profiles: DataFrame
    queries: DataFrame
    vocabulary: DataFrame


def compute_term_weights(chunks: DataFrame, queries: DataFrame) -> TermWeights:
    """Tokenize the chunks once for queries with ``query``, ``scope`` and ``query_text``.

    Terms that nobody asks for are dropped before the first shuffle, but the statistics cover all of the text.
    """
    asked = stage(
        queries.select(
            "query",
            "scope",
            F.explode(F.array_distinct(terms("query_text"))).alias("term"),
        )
    )
    occurrences = _count_term_frequencies(chunks, asked)
    total, mean_length = (
        occurrences.filter(F.col("term") == _ALL_CHUNKS_SENTINEL)
        .agg(F.count("*"), F.avg("length"))
        .first()
    )
    counted = (
        occurrences.filter(F.col("term") != _ALL_CHUNKS_SENTINEL)
        .groupBy("term")
        .agg(F.count("*").alias("holders"))
    )
    holders = F.col("holders")
    figures = {
        "idf": F.log(1 + (total - holders + 0.5) / (holders + 0.5)),
        "share": holders / max(total, 1),
    }
    vocabulary = stage(
        counted.orderBy("term").withColumn("number", F.monotonically_increasing_id())
    )
    vocabulary = vocabulary.withColumns(figures)

    by_chunk = _collect_term_arrays(
        join_lookup(occurrences, vocabulary, ["term"], "inner"),
        [*_CHUNK_COLUMNS, "length"],
        "frequency",
    )
    by_query = _collect_term_arrays(
        join_lookup(asked, vocabulary, ["term"], "inner"), ["query", "scope"], "idf"
    )
    damping = K1 * (1 - B + B * F.col("length") / (mean_length or 1.0))
    return TermWeights(
        by_chunk.select(
            *_CHUNK_COLUMNS,
            damping.alias("damping"),
            "terms",
            F.col("frequency").alias("frequencies"),
        ),
        by_query.withColumnRenamed("idf", "idfs"),
        vocabulary.select(F.col("number").alias("term"), "idf", "share"),
    )


def _collect_term_arrays(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, the sorted numbers of its ``terms``, and their values in the same order."""
    lists = rows.groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct("number", value))).alias("entries")
    )
    return lists.select(
        *keys, F.col("entries.number").alias("terms"), f"entries.{value}"
    )


def _count_term_frequencies(chunks: DataFrame, asked: DataFrame) -> DataFrame:
    """How often each asked term occurs in each chunk, with the chunk's ``length``. Counting needs no shuffle."""
    chunks = chunks.withColumn("text_hash", F.xxhash64("chunk"))
    # As a generator the text is split once, not again for each use of the result.
    split = chunks.select(
        *_CHUNK_COLUMNS, F.explode(F.array(term_counts("chunk"))).alias("counts")
    )
    length = F.aggregate(
        "counts.occurrences", F.lit(0), lambda total, more: total + more
    )
    split = split.withColumn("length", F.explode(F.array(length)))
    every_chunk = F.struct(
        F.lit(_ALL_CHUNKS_SENTINEL).alias("term"), F.lit(1).alias("occurrences")
    )
    entries = F.inline(F.array_append("counts", every_chunk)).alias("term", "frequency")
    counted = split.select(*_CHUNK_COLUMNS, "length", entries)
    wanted = (
        asked.select("term")
        .union(
            create_local_dataframe(
                chunks.sparkSession, [(_ALL_CHUNKS_SENTINEL,)], "term string"
            )
        )
        .distinct()
    )
    kept = stage(filter_by_batch_keys(wanted, counted, ["term"]))
    if (
        kept.filter(F.col("term") == _ALL_CHUNKS_SENTINEL)
        .groupBy(_CHUNK_COLUMNS)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return kept
    # A chunk that is given several times counts as one, with the occurrences of all.
    return stage(
        kept.groupBy(*_CHUNK_COLUMNS, "length", "term").agg(
            F.sum("frequency").alias("frequency")
        )
    )
