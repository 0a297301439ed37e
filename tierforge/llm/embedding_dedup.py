"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002), verified by exact cosine similarity.

Each table hashes a vector to the signs of its projections. Vectors that share a bucket are compared in matrix
tiles. A pair is counted only in the first table in which it collides, so each edge is counted once without
shuffling pairs to deduplicate them.

A large cluster of near-duplicates would still need a quadratic number of comparisons. However, by the triangle
inequality, vectors within half the threshold angle of a centroid all match each other. Edges within such a *clique*
are counted without pairwise comparison, and its members are compared only with vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.functions.numbers import is_finite
from tierforge.llm.batches import as_vectors
from tierforge.llm.clusters import spanning_links, with_component
from tierforge.llm.rows import with_lookup_columns
from tierforge.operators.skew import join_lookup
from tierforge.sources.scratch import stage

MIN_BITS = 8
BUCKET_ROWS = 256
PROJECTED_AT_ONCE = 1024

# Number of largest buckets whose centroids seed cliques. All other vectors are compared pairwise.
CLIQUE_CENTRES = 1024
NO_CLIQUE = -1

_BUCKET = ["label", "dimensions", "table", "signature"]


@dataclass(frozen=True)
class Hyperplanes:
    """Random-hyperplane LSH with ``tables`` independent hashes of ``bits`` sign bits each."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(cls, vectors: int, threshold: float, miss_rate: float) -> Hyperplanes:
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate`` at the threshold."""
        bits = max(MIN_BITS, (vectors // BUCKET_ROWS).bit_length())
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            (
                math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            ),
            bits,
        )

    def signatures(self, vector: Column) -> Column:
        @F.arrow_udf("array<long>")
        def compute_signatures(vectors: pa.Array) -> pa.Array:
            return pa.array(list(self._hash(as_vectors(vectors))), pa.list_(pa.int64()))

        return compute_signatures(vector)

    def _hash(self, vectors: list[np.ndarray]) -> np.ndarray:
        signatures = np.empty((len(vectors), self.tables), np.int64)
        for rows, matrix in _iter_matrices(vectors):
            planes = np.random.default_rng(self.seed).standard_normal(
                (matrix.shape[1], self.tables * self.bits)
            )
            signatures[rows] = (matrix @ planes > 0).reshape(
                -1, self.tables, self.bits
            ) @ (1 << np.arange(self.bits))
        return signatures


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    tile_rows: int = 512,
) -> DataFrame:
    """Return one row per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest connected id) and ``kept``.

    Vectors with the same dimension and label match if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives. A pair exactly at the threshold is missed with probability
    ``miss_rate``, more similar pairs far less often, and exact duplicates never. A vector has no matches if it is
    null, empty or all zeros, contains a null or non-finite value, or has a null label. Repeated rows count as exact
    duplicates. A row with a null id is matched as usual, but never supplies the component id and is not kept.
    """
    vector = column(embedding)
    group = column(label) if label else F.lit(0)
    is_valid = (
        group.isNotNull()
        & F.forall(vector, is_finite)
        & F.exists(vector, lambda value: value != 0)
    )
    content_hash = F.struct(
        F.xxhash64(group, vector).alias("forward"),
        F.xxhash64(vector, group).alias("backward"),
    )
    df = vectors.select(
        column(vec_id).alias("vec_id"),
        group.alias("label"),
        vector.alias("vector"),
        F.when(is_valid, content_hash).alias("content"),
    )
    distinct_vectors = df.filter(F.col("content").isNotNull()).groupBy(
        "content", "label", "vector"
    )
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("member"), F.count("*").alias("copies")
    )
    nodes = stage(distinct_vectors.withColumn("node", F.monotonically_increasing_id()))

    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signatures = Hyperplanes.sized_for(
        max_label_count, threshold, miss_rate
    ).signatures(F.col("vector"))
    hashed = nodes.drop("content", "member").withColumns(
        {"signatures": signatures, "dimensions": F.size("vector")}
    )
    hashed = _with_cliques(stage(hashed), threshold, tile_rows)
    verify = partial(_verify_tiles, threshold=threshold)
    edges = _tile_pairs(hashed, tile_rows).mapInArrow(
        verify, "node long, parent long, links long"
    )
    edges = stage(
        edges.union(_clique_links(hashed))
        .groupBy("node", "parent")
        .agg(F.sum("links").alias("links"))
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = with_component(
        nodes.drop("label", "vector"), edges.filter("parent < node")
    ).join(degrees, "node", "left")

    def build_output(match: Column) -> dict[str, Column]:
        component = F.coalesce(match["component"], "vec_id")
        return {
            "n_links": F.zeroifnull(match["links"]) + F.zeroifnull(match["copies"] - 1),
            "component_id": component,
            "kept": F.coalesce(component == F.col("vec_id"), F.lit(False)),
        }

    return with_lookup_columns(
        df.select("vec_id", "content"),
        clusters,
        {"content": F.col("content")},
        build_output,
    ).drop("content")


def _with_cliques(signed: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Add ``clique``: the index of the first oversized-bucket centroid within half the threshold angle."""
    keys = "label", "dimensions", "signature"
    first_table = signed.withColumn("signature", F.col("signatures")[0])
    oversized = first_table.groupBy(*keys).count().filter(F.col("count") > tile_rows)
    largest_buckets = F.broadcast(
        oversized.orderBy(F.desc("count"), *keys).limit(CLIQUE_CENTRES)
    )
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("scale")
    values = first_table.join(largest_buckets, list(keys)).select(
        *keys, "count", "vector", scale
    )
    values = values.select(
        *keys, "count", "scale", F.posexplode("vector").alias("axis", "value")
    )
    mean = F.round(F.avg(F.col("value") / F.col("scale")), 6).alias("mean")
    means = values.groupBy(*keys, "count", "axis").agg(mean)
    means = means.groupBy(*keys, "count").agg(
        F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    )
    centroids = [
        np.array(row[-1])
        for row in sorted(means.collect(), key=lambda row: (-row["count"], row[-1]))
    ]
    if not centroids:
        return signed.withColumn("clique", F.lit(NO_CLIQUE))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("int")
    def assign_clique(vectors: pa.Array) -> pa.Array:
        cliques = np.full(len(vectors), NO_CLIQUE, np.int32)
        for rows, matrix in _iter_matrices(as_vectors(vectors)):
            centroid_matrix = np.array(
                [c if len(c) == matrix.shape[1] else 0 * matrix[0] for c in centroids]
            )
            norm_products = np.outer(
                np.linalg.norm(matrix, axis=1), np.linalg.norm(centroid_matrix, axis=1)
            )
            is_near = matrix @ centroid_matrix.T > half_angle_cosine * norm_products
            cliques[rows] = np.where(
                is_near.any(axis=1), is_near.argmax(axis=1), NO_CLIQUE
            )
        return pa.array(cliques)

    return stage(signed.withColumn("clique", assign_clique("vector")))


def _clique_links(signed: DataFrame) -> DataFrame:
    """Connect each member to the smallest node with its clique and label, counting all other members as matches."""
    members = signed.filter(F.col("clique") != NO_CLIQUE).select(
        "label", "clique", "node", "copies"
    )
    cliques = members.groupBy("label", "clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("total")
    )
    return join_lookup(members, cliques, ["label", "clique"]).selectExpr(
        "node", "parent", "total - copies AS links"
    )


def _tile_pairs(signed: DataFrame, tile_rows: int) -> DataFrame:
    """Collect the members of each bucket. Oversized buckets are split into slices, with one row per slice pair.

    A bucket's largest clique, the ``core``, gets its own slices, which are paired only with the ``outer`` slices.
    """
    bucketed = signed.select(
        "*", F.posexplode("signatures").alias("table", "signature")
    )
    core = F.max(F.when(F.col("clique") != NO_CLIQUE, F.struct("count", "clique")))
    total_rows = F.sum("count")
    core_rows = F.zeroifnull(core["count"])
    bucket_stats = (
        bucketed.groupBy(*_BUCKET, "clique")
        .count()
        .groupBy(_BUCKET)
        .agg(
            (total_rows > tile_rows).alias("is_overfull"),
            core["clique"].alias("core"),
            F.ceil(core_rows / tile_rows).alias("inner"),
            F.ceil((total_rows - core_rows) / tile_rows).alias("outer"),
        )
    )
    bucketed = join_lookup(
        bucketed, stage(bucket_stats.filter("is_overfull")), _BUCKET
    ).fillna({"inner": 0, "outer": 1})

    in_core = F.col("clique").eqNullSafe(F.col("core"))
    num_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    salt = F.when(in_core, num_outer + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, num_outer)
    )
    num_pairs = F.when(in_core, num_outer).otherwise(num_outer + F.col("inner"))
    bucketed = bucketed.withColumn(
        "other", F.explode(F.when(num_pairs > 0, F.sequence(F.lit(0), num_pairs - 1)))
    )
    member = F.struct(
        (salt > F.col("other")).alias("upper"),
        "node",
        "copies",
        "clique",
        "vector",
        "signatures",
    )
    pairs = bucketed.groupBy(
        *_BUCKET,
        F.least(salt, "other").alias("low"),
        F.greatest(salt, "other").alias("high"),
    )
    pairs = pairs.agg(F.collect_list(member).alias("members")).filter(
        F.size("members") > 1
    )
    return pairs.select(
        "table", (F.col("low") == F.col("high")).alias("one_slice"), "members"
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, yielding edges to smaller parent nodes and self-edges that hold match counts."""
    for batch in batches:
        members = batch["members"].flatten()
        vectors = as_vectors(members.field("vector"))
        signatures = as_vectors(members.field("signatures"))
        upper, nodes, copies = (
            np.asarray(members.field(name)) for name in ("upper", "node", "copies")
        )
        # Treat pairs in the same clique as already seen. Vectors without a clique get a unique placeholder id.
        cliques = np.where(
            np.asarray(members.field("clique")) == NO_CLIQUE,
            ~nodes,
            members.field("clique"),
        )
        ends = np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()
        edges = []
        for table, one_slice, start, end in zip(
            batch["table"].tolist(), batch["one_slice"].tolist(), [0, *ends], ends
        ):
            tile = slice(start, end)
            left, right = _find_similar_pairs(
                _to_scaled_matrix(vectors[tile]),
                None if one_slice else upper[tile],
                threshold,
            )
            if len(left):
                left, right = _drop_seen_pairs(
                    left, right, [cliques[tile], *np.array(signatures[tile]).T[:table]]
                )
            if len(left):
                edges += _summarise_links(left, right, nodes[tile], copies[tile])
        if edges:
            yield pa.record_batch(
                [np.concatenate(values) for values in zip(*edges)],
                ["node", "parent", "links"],
            )


def _find_similar_pairs(
    matrix: np.ndarray, upper: np.ndarray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs at or above the cosine threshold, across two slices or within one if ``upper`` is None."""
    rows = np.arange(len(matrix))
    low, high = (rows, rows) if upper is None else (rows[~upper], rows[upper])
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    is_similar = (
        matrix[low]
        @ matrix[high].T
        / np.sqrt(squared_norms[low, None] * squared_norms[high])
        >= threshold
    )
    left, right = np.nonzero(np.triu(is_similar, 1) if upper is None else is_similar)
    return low[left], high[right]


def _drop_seen_pairs(
    left: np.ndarray, right: np.ndarray, seen_keys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    for keys in seen_keys:
        is_unseen = keys[left] != keys[right]
        left, right = left[is_unseen], right[is_unseen]
    return left, right


def _summarise_links(
    left: np.ndarray, right: np.ndarray, nodes: np.ndarray, copies: np.ndarray
) -> list[tuple]:
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    matched = np.flatnonzero(degrees)
    children, parents = spanning_links(nodes[left], nodes[right])
    return [
        (nodes[matched], nodes[matched], degrees[matched]),
        (children, parents, np.zeros_like(children)),
    ]


def _iter_matrices(
    vectors: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield (row indices, scaled matrix) batches of bounded size."""
    dimensions = np.array([len(vector) for vector in vectors])
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for rows in np.array_split(
            indices, math.ceil(len(indices) / PROJECTED_AT_ONCE)
        ):
            yield rows, _to_scaled_matrix([vectors[row] for row in rows])


def _to_scaled_matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """Stack vectors as float64 rows, each scaled losslessly by a power of two to avoid overflow when squared."""
    matrix = np.array(vectors, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
