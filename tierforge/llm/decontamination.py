"""Detect benchmark contamination in training documents.

Item-length windows slide over each document with a stride of one word. A window is a candidate if its SimHash is
within a Hamming radius of an item's. Candidates are verified by exact weighted containment of the item's shingles.

Window lengths are rounded down to a geometric sequence so that a few passes cover all item lengths, and each item
is indexed by all its windows of that length. It is also indexed at the rounded length of the shortest excerpt that
can reach the threshold. A verbatim item, or a long enough contiguous excerpt, is therefore always detected; an
edited item is detected if any window stays within the radius. Fingerprints are computed over unigrams, because
an edit changes one word but five shingles.

The index is sent to the tasks that scan the documents. Large benchmarks need additional passes, each of which
materializes only its matches. A single join then attaches those matches to the document rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierforge.functions.names import column, unused_name
from tierforge.llm.batches import as_vectors, iter_chunks
from tierforge.llm.hamming_index import HammingIndex, window_fingerprints
from tierforge.llm.rows import with_lookup_columns
from tierforge.llm.words import Words, shingle_hashes
from tierforge.operators.skew import join_lookup
from tierforge.sources.frames import union_all
from tierforge.sources.scratch import stage

WINDOWS_PER_BATCH = 8192
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and search settings for leak detection.

    ``ladder_step`` is the ratio between consecutive window lengths; 1 uses every item's exact length. Benchmarks with
    more than ``words_per_pass`` words are searched in multiple passes to limit the data sent to each task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    ladder_step: float = 1.25
    words_per_pass: int = 500_000

    def window_lengths(self, item_words: int) -> set[int]:
        overlap = self.shingle_words - 1
        min_excerpt_words = (
            math.ceil(self.threshold * (item_words - overlap) - FLOAT_TOLERANCE)
            + overlap
        )
        return {self._rung_below(item_words), self._rung_below(min_excerpt_words)}

    def _rung_below(self, num_words: int) -> int:
        length = self.shingle_words
        while (
            next_length := max(length + 1, int(length * self.ladder_step))
        ) <= num_words:
            length = next_length
        return length


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "leaks",
) -> DataFrame:
    """Add or replace ``output`` with each row's benchmark matches, as ``(item_id, similarity, start, length)``.

    ``similarity`` is the maximum weighted fraction of the item's distinct shingles contained in one item-length
    window. A shingle shared by n items has weight ``1 / (1 + ln n)``, which down-weights common phrases. ``start``
    (zero-based) and ``length`` locate the match in code points. Case, punctuation and whitespace are ignored.

    Null and empty texts have no matches, and items shorter than one shingle never match. Items with identical word
    sequences are deduplicated and reported under their smallest id.
    """
    items = _build_weighted_items(benchmark, config.shingle_words, item_id, item_text)
    num_passes = math.ceil(
        (items.agg(F.sum(F.size("words"))).first()[0] or 1) / config.words_per_pass
    )

    def search_pass(pass_index: int) -> Column:
        pass_items = items.where(
            F.pmod(F.xxhash64("words"), F.lit(num_passes)) == pass_index
        )
        return _search(column(text), pass_items.toArrow(), config)

    tmp_col = unused_name(docs.columns, "_leaks")
    digest = F.sha2(column(text), 256)
    result = docs.withColumn(tmp_col, search_pass(0))
    if num_passes > 1:
        extra_leaks = (
            F.explode(search_pass(pass_index)).alias("leak")
            for pass_index in range(1, num_passes)
        )
        hits = union_all(
            stage(docs.select(digest.alias("digest"), leak).distinct())
            for leak in extra_leaks
        )
        hits = stage(hits.groupBy("digest").agg(F.collect_list("leak").alias("leaks")))
        result = with_lookup_columns(
            result,
            hits,
            {"digest": digest},
            lambda hit: {tmp_col: F.coalesce(F.concat(tmp_col, hit["leaks"]), tmp_col)},
        )
    return result.withColumn(output, F.sort_array(tmp_col)).drop(tmp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    **column_names: str,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a benchmark item, leaving the other rows unchanged."""
    tmp_col = unused_name(docs.columns, "_found")
    return (
        find_leaks(docs, benchmark, config, output=tmp_col, **column_names)
        .where(F.size(tmp_col) == 0)
        .drop(tmp_col)
    )


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, item_id: str, item_text: str
) -> DataFrame:
    """Return deduplicated items with their hashed ``words``, sorted distinct ``shingles`` and shingle ``weights``."""

    @F.arrow_udf("words array<long>, shingles array<long>")
    def hash_items(texts: pa.Array) -> pa.Array:
        chunks = ((Words(chunk), len(chunk)) for chunk in iter_chunks(texts))
        items = [words.of_text(i) for words, count in chunks for i in range(count)]
        fields = items, [
            np.unique(shingle_hashes(item, shingle_words)) for item in items
        ]
        arrays = [
            pa.array([hashes.view(np.int64) for hashes in field], pa.list_(pa.int64()))
            for field in fields
        ]
        return pa.StructArray.from_arrays(arrays, ["words", "shingles"])

    items = benchmark.select(
        column(item_id).alias("item_id"), hash_items(column(item_text)).alias("item")
    )
    items = items.groupBy("item.words", "item.shingles").agg(
        F.min("item_id").alias("item_id")
    )
    items = stage(items.withColumn("number", F.monotonically_increasing_id()))
    shingles = items.select("number", F.explode("shingles").alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count("*")))).alias("weight")
    )
    weighted = join_lookup(shingles, weights, ["shingle"]).groupBy("number")
    weighted = weighted.agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("weighted")
    )
    columns = (
        "item_id",
        "words",
        "weighted.shingle AS shingles",
        "weighted.weight AS weights",
    )
    return stage(items.join(weighted, "number").selectExpr(*columns))


def _search(text: Column, items: pa.Table, config: MatchConfig) -> Column:
    match_fields = {
        "similarity": pa.float64(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
    result_type = pa.list_(
        pa.struct({"item_id": items["item_id"].type, **match_fields})
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def find_leaked_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ItemIndex(items, config)
        for texts in batches:
            yield pa.array(
                (
                    matches
                    for chunk in iter_chunks(texts)
                    for matches in index.leaks(chunk)
                ),
                result_type,
            )

    return find_leaked_items(text)


class _ItemIndex:
    """Index of the window fingerprints of benchmark items, with one Hamming index per window length."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._words, self._shingles, self._weights = (
            as_vectors(items[name].combine_chunks())
            for name in ("words", "shingles", "weights")
        )
        entries_by_length = defaultdict(list)
        for item, words in enumerate(self._words):
            for length, fingerprints in window_fingerprints(
                words, config.window_lengths(len(words))
            ):
                distinct = np.unique(fingerprints)
                entries_by_length[length].append(
                    (distinct, np.full(len(distinct), item))
                )
        self._indexes, self._owners = {}, {}
        for length, entries in entries_by_length.items():
            fingerprints, self._owners[length] = map(np.concatenate, zip(*entries))
            self._indexes[length] = HammingIndex(fingerprints, config.radius)

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        words, matches = Words(texts), [[] for _ in texts]
        for (doc, item), (first, last) in self._candidates(words).items():
            size = len(self._words[item])
            start = max(first - size, words.firsts[doc])
            end = min(last + 2 * size, words.firsts[doc + 1])
            shingles = shingle_hashes(
                words.hashes[start:end], self._matching.shingle_words
            ).view(np.int64)
            overlap = self._matching.shingle_words - 1
            similarity, offsets = _find_best_window(
                shingles, self._shingles[item], self._weights[item], size - overlap
            )
            if similarity >= self._matching.threshold - FLOAT_TOLERANCE:
                span = words.span(start + offsets[0], start + offsets[-1] + overlap)
                matches[doc].append((self._ids[item], round(similarity, 9), *span))
        return matches

    def _candidates(self, words: Words) -> dict[tuple[int, int], tuple[int, int]]:
        """Return the start offsets of the first and last candidate windows for each (document, item) pair."""
        bounds = {}
        for offset in range(0, len(words.hashes), WINDOWS_PER_BATCH):
            hashes = words.hashes[
                offset : offset + WINDOWS_PER_BATCH + max(self._indexes, default=0)
            ]
            for length, fingerprints in window_fingerprints(hashes, self._indexes):
                windows, entries = self._indexes[length].search(
                    fingerprints[:WINDOWS_PER_BATCH]
                )
                pairs = zip(
                    words.text_of(windows + offset).tolist(),
                    self._owners[length][entries].tolist(),
                )
                for pair, start in zip(pairs, (windows + offset).tolist()):
                    first, last = bounds.get(pair, (start, start))
                    bounds[pair] = min(first, start), max(last, start)
        return bounds


def _find_best_window(
    doc: np.ndarray, item: np.ndarray, weights: np.ndarray, width: int
) -> tuple[float, np.ndarray]:
    """Return the item's best weighted containment in ``width`` consecutive shingles, and the matching positions.

    To avoid double counting, an occurrence adds its weight only to windows that contain it but not the previous
    occurrence of the same shingle.
    """
    shingle_ids = np.minimum(np.searchsorted(item, doc), len(item) - 1)
    positions = np.flatnonzero(item[shingle_ids] == doc)
    grouped = positions[np.argsort(shingle_ids[positions], kind="stable")]
    previous = np.where(
        np.diff(shingle_ids[grouped], prepend=-1) == 0, np.roll(grouped, 1), -1
    )
    increments = np.bincount(
        np.maximum(previous, grouped - width) + 1,
        weights[shingle_ids[grouped]],
        len(doc) + 1,
    )
    scores = np.cumsum(
        increments
        - np.bincount(grouped + 1, weights[shingle_ids[grouped]], len(doc) + 1)
    )
    best_start = scores.argmax()
    return (
        float(scores[best_start] / weights.sum()),
        positions[(positions >= best_start) & (positions < best_start + width)],
    )
