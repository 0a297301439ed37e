"""Near-duplicate detection using SimHash (Charikar, 2002), with an exact, tiled comparison of fingerprints.

Fingerprints with the same popcount are grouped into tiles. The popcount difference is a lower bound on Hamming
distance, so tile pairs whose popcounts differ by more than the radius are never generated. The remaining pairs
are compared exhaustively using XOR and popcount.

That pruning alone leaves about a third of all pairs, so tiles are built within hash buckets (zones) of a fixed
target size. The bits are split into ``radius + 1`` blocks, and each block's value is hashed to a zone. Two
fingerprints within the radius must agree on at least one block, so no match is missed, and the cost is linear
rather than quadratic in the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column, unused_name
from tierforge.functions.rows import sort_keys
from tierforge.llm.batches import iter_bytes, as_vectors
from tierforge.llm.clusters import spanning_links, with_component
from tierforge.llm.rows import document_key
from tierforge.operators.ordering import top_n_per_group
from tierforge.operators.skew import join_lookup
from tierforge.sources.scratch import stage

SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Text shorter than a shingle counts as one shingle; null or blank text gives 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text.lower().split(), shingle_words)
                for text in iter_bytes(texts)
            ],
            pa.int64(),
        )

    return simhash(text)


def group_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row, including duplicates: ``doc_id``, ``fingerprint``, ``component_id``, ``kept``
    and ``document_key``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the lowest id
    in the component, and ``kept`` flags that document. Null and empty texts form a group like any other. Documents
    with a null id are grouped as usual, but are kept only if every id in their group is null.
    """
    key = document_key(column(doc_id), column(text))
    fingerprints = stage(
        docs.select(
            key.alias("member"), fingerprint(column(text), shingle_words).alias("node")
        )
    )
    nodes = stage(fingerprints.groupBy("node").agg(F.min("member").alias("member")))
    components = with_component(
        nodes, find_hamming_edges(nodes.select("node"), radius)
    ).drop("member")
    return join_lookup(fingerprints, components, ["node"]).select(
        F.col("member.id").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.col("component.id").alias("component_id"),
        (F.col("member") == F.col("component")).alias("kept"),
        F.col("member").alias("document_key"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the lowest id, columns unchanged."""
    key = unused_name(docs.columns, "_key")
    groups = group_near_duplicates(docs, radius, shingle_words, doc_id, text)
    canonical_keys = (
        groups.filter("kept").select(F.col("document_key").alias(key)).distinct()
    )
    # Cast to the exact same key type on both sides so that the join reuses the deduplication shuffle.
    keyed = docs.withColumn(
        key,
        document_key(column(doc_id), column(text)).cast(
            canonical_keys.schema[key].dataType
        ),
    )
    return (
        top_n_per_group(keyed, [key], sort_keys(docs, docs.columns), 1)
        .join(canonical_keys, key)
        .drop(key)
    )


def find_hamming_edges(
    nodes: DataFrame, radius: int, tile_rows: int = 1024, zone_rows: int = 8192
) -> DataFrame:
    """Return ``(node, parent)`` edges between distinct fingerprints.

    The edges give the same connected components as the full set of pairs within Hamming distance ``radius``.
    ``tile_rows`` and ``zone_rows`` only control how the work is partitioned.
    """
    pairs = _tile_pairs(_build_tiles(nodes, radius, tile_rows, zone_rows), radius)
    return pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "node long, parent long"
    )


def _build_tiles(
    nodes: DataFrame, radius: int, tile_rows: int, zone_rows: int
) -> DataFrame:
    """Group fingerprints by zone and popcount. Skewed zones are split into more ``slices`` to keep tiles small."""
    num_zones = math.ceil(nodes.count() / zone_rows)
    zone_per_block = [F.lit(0)]
    if num_zones > radius + 1:
        masks = (
            sum(1 << bit for bit in range(block, 63, radius + 1))
            for block in range(radius + 1)
        )
        block_hashes = (
            F.pmod(F.xxhash64(F.col("node").bitwiseAND(mask)), F.lit(num_zones))
            for mask in masks
        )
        zone_per_block = [
            zone + block * num_zones for block, zone in enumerate(block_hashes)
        ]
    bucketed = nodes.select(
        "node",
        F.bit_count("node").alias("ones"),
        F.explode(F.array(zone_per_block)).alias("zone"),
    )
    num_slices = F.ceil(F.max("count") / tile_rows).alias("slices")
    bucketed = join_lookup(
        bucketed,
        bucketed.groupBy("zone", "ones").count().groupBy("zone").agg(num_slices),
        ["zone"],
    )
    slice_id = F.pmod(F.xxhash64("node", "zone"), "slices").alias("slice")
    return bucketed.groupBy("zone", "ones", "slices", slice_id).agg(
        F.collect_list("node").alias("tile")
    )


def _tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair same-zone tiles whose popcounts are within the radius. Each pair appears once, with a unique join key."""
    tiles = tiles.withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(radius))))
    tiles = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    lower = tiles.selectExpr(
        "zone", "ones", "gap", "slice AS low", "other AS high", "tile AS lower"
    )
    upper = tiles.selectExpr(
        "zone",
        "ones - gap AS ones",
        "gap",
        "other AS low",
        "slice AS high",
        "tile AS upper",
    )
    pairs = lower.hint("merge").join(upper, ["zone", "ones", "gap", "low", "high"])
    return pairs.filter("gap > 0 OR low <= high").select("lower", "upper")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for lower, upper in zip(as_vectors(batch["lower"]), as_vectors(batch["upper"])):
            matches = np.flatnonzero(
                np.bitwise_count((lower[:, None] ^ upper).view(np.uint64)) <= radius
            )
            if len(matches):
                edges.append(
                    spanning_links(
                        lower[matches // len(upper)], upper[matches % len(upper)]
                    )
                )
        if edges:
            yield pa.record_batch(
                [np.concatenate(endpoints) for endpoints in zip(*edges)],
                ["node", "parent"],
            )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
