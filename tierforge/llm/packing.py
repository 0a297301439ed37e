"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024) with conflict constraints.

Open bins are sorted by remaining capacity. Each bin has one bitmask for the sources that have reached their
limit and another for the duplicate clusters it contains. For each chunk, the search starts at the tightest bin
that fits and scans forward until neither bitmask conflicts.

Chunks are hash-partitioned into shards of a fixed target size, which are packed independently. Each shard is thus
a uniform sample of the corpus, and skewed sources, large clusters and duplicate rows are spread across all shards.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.llm.rows import bundle_duplicates, explode_bundles
from tierforge.llm.tokens import Tokenizer
from tierforge.sources.scratch import stage

BINS_PER_SHARD = 2**32


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int | None = 1,
    doc_id: str = "doc_id",
    tokens: str = "n_tokens",
    source: str = "source",
    cluster: str = "cluster_id",
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack all documents into bins of ``capacity`` tokens, splitting only those that exceed the capacity.

    A bin holds at most one chunk per duplicate cluster and ``max_per_source`` chunks per source. Returns one
    row per chunk: ``doc_id``, ``source``, ``cluster_id``, ``token_start`` (0-based, in the document), ``n_tokens``,
    ``bin_id`` and ``bin_offset``. Bin ids are unique but not consecutive, and do not depend on partitioning.

    A null source or cluster never conflicts. A document with a null or non-positive token count gets one row
    with zero tokens and a null bin. Duplicate rows are each packed. Ties between bins go to the one opened first.
    """
    token_counts = stage(
        docs.select(
            column(doc_id).alias("doc_id"),
            column(source).alias("source"),
            column(cluster).alias("cluster_id"),
            F.greatest(column(tokens).cast("bigint"), F.lit(0)).alias("total"),
        )
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(capacity)
    )
    chunks = explode_bundles(bundle_duplicates(token_counts, ["doc_id"])).withColumn(
        "token_start", F.explode(starts)
    )
    remaining_tokens = F.col("total") - F.col("token_start")
    chunks = chunks.withColumn(
        "n_tokens", F.least(remaining_tokens, F.lit(capacity))
    ).drop("total")
    num_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    output_template = chunks.drop("copy").withColumns(
        {"bin_id": F.col("n_tokens"), "bin_offset": F.col("n_tokens")}
    )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "token_start", "source", "cluster_id")
        ]
        shard = shard.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tie_breakers]
        )
        sizes, sources, clusters = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
        )
        bin_indices, offsets = zip(
            *pack_best_fit(sizes, sources, clusters, capacity, max_per_source)
        )
        first_bin_id = key[0].as_py() * BINS_PER_SHARD
        bin_ids = pa.array(
            [None if index is None else first_bin_id + index for index in bin_indices],
            pa.int64(),
        )
        return shard.append_column("bin_id", bin_ids).append_column(
            "bin_offset", pa.array(offsets, pa.int64())
        )

    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64(*chunks.columns), F.lit(num_shards))
    ).drop("copy")
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, output_template.schema.toNullable()
    )


def assemble_sequences(
    docs: DataFrame,
    placements: DataFrame,
    tokenizer: Tokenizer,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build one training sequence per bin: ``bin_id``, ``token_ids``, and its chunks' ``doc_ids`` and ``offsets``.

    Texts are joined by id, so documents with a null id are dropped. If several texts share an id, the
    lexicographically greatest is used.
    """
    texts = docs.groupBy(column(doc_id).alias("doc_id")).agg(
        F.max(column(text)).alias("text")
    )
    chunks = texts.select("doc_id", tokenizer.ids(F.col("text")).alias("ids")).join(
        placements, "doc_id"
    )
    chunk = F.struct(
        "bin_offset",
        "doc_id",
        F.slice("ids", F.col("token_start") + 1, F.col("n_tokens")).alias("ids"),
    )
    bins = (
        chunks.dropna(subset="bin_id")
        .groupBy("bin_id")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(pieces.ids) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.bin_offset AS offsets",
    )


@dataclass
class _Bin:
    full_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int | None,
) -> Iterator[tuple[int | None, int | None]]:
    """Assign each chunk, in order, to the tightest compatible bin and yield its bin index and offset."""
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(
        sizes, _to_conflict_bitmasks(sources), _to_conflict_bitmasks(clusters)
    ):
        if not size:
            yield None, None
            continue
        for position in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            target_bin = bins[open_bins[position][1]]
            if not (
                target_bin.full_sources & source_mask
                or target_bin.clusters & cluster_mask
            ):
                free_space, bin_index = open_bins.pop(position)
                break
        else:
            free_space = capacity
            bin_index = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.clusters |= cluster_mask
        target_bin.pieces_by_source[source_mask] += 1
        if target_bin.pieces_by_source[source_mask] == max_per_source:
            target_bin.full_sources |= source_mask
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
        yield bin_index, capacity - free_space


def _to_conflict_bitmasks(values: Sequence[Hashable]) -> list[int]:
    """Map each repeated non-null value to a unique bit. Other values cannot conflict and map to 0."""
    repeated = (
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    )
    masks = {value: 1 << position for position, value in enumerate(repeated)}
    return [masks.get(value, 0) for value in values]
