"""A persisted inverted file (IVF) index for nearest-neighbour search without comparing every pair of embeddings.

Documents are clustered into cells around k-means centroids. A search first probes its nearest cells until it has
enough hits. It then probes only the remaining cells that could contain a better hit, according to the triangle
inequality on angular distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.operators.ordering import top_n_per_group
from tierforge.operators.skew import join_lookup
from tierforge.search.chunks import DEFAULT_TOP_K
from tierforge.search.tiles import TILE_SIDE, TileSearch
from tierforge.search.vectors import (
    DIMENSIONS,
    cosine_scorer,
    dot,
    normalize_embeddings,
)
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.layer import Layer
from tierforge.sources.scratch import stage

VECTORS, CELLS = "vectors", "cells"

# Centroids need not converge: a poorly fitted cell has a larger radius, which adds probes but loses no hits.
KMEANS_ITERATIONS = 4

# Unit vectors are summed in fixed point with this many bits, so the centroids do not depend on summation order.
_SUM_BITS = 20
_MAX_SIMILARITIES_PER_BATCH = 2**22

# Fraction of a cell's radius assumed to extend towards the search vector when pruning. In high dimensions most
# of it extends in other directions. 1.0 makes the search exact.
DEFAULT_REACH = 0.5


def build_index(
    documents: DataFrame, index: Layer, dimensions: int = DIMENSIONS
) -> None:
    """Write the normalized embeddings sorted by cell, and each cell's centroid, size and radius per category."""
    spark = documents.sparkSession
    vectors = stage(
        normalize_embeddings(
            documents.select("doc_id", "category", "embedding"), dimensions
        )
    )
    centroids = _fit_centroids(vectors, dimensions)

    # Range partitioning by (cell, doc_id) splits oversized cells across files and lets searches skip files by cell.
    assigned_vectors = stage(_assign_cells(vectors, centroids))
    index.create().table(VECTORS).replace(assigned_vectors.orderBy("cell", "doc_id"))

    centroids_df = F.broadcast(
        create_local_dataframe(
            spark, enumerate(centroids.tolist()), "cell int, centre array<double>"
        )
    )
    members = (
        index.read(VECTORS)
        .join(centroids_df, "cell")
        .withColumn("angle", _cosine_to_angle(dot("direction", "centre")))
    )
    scoped_members = members.withColumn(
        "category", F.explode(F.array_distinct(F.array(F.lit(None), "category")))
    )
    cell_stats = scoped_members.groupBy("cell", "category").agg(
        F.count("*").alias("size"), F.max("angle").alias("radius")
    )
    index.table(CELLS).replace(cell_stats.join(centroids_df, "cell"))


def search_index(
    index: Layer,
    searches: DataFrame,
    k: int = DEFAULT_TOP_K,
    reach: float = DEFAULT_REACH,
    dimensions: int = DIMENSIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``k`` approximate nearest documents per search, with exact similarity, within its ``category`` if set."""
    searches = normalize_embeddings(
        searches.select("search_id", "category", "embedding"), dimensions
    )
    cells = join_lookup(
        searches, index.read(CELLS), ["category"], "inner", nulls_match=True
    )
    nearer_cells_window = (
        Window.partitionBy("search_id")
        .orderBy("angle", "cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cells = cells.withColumn(
        "angle", _cosine_to_angle(dot("direction", "centre"))
    ).select(
        "search_id",
        "cell",
        (F.col("angle") - reach * F.col("radius")).alias("closest"),
        (F.coalesce(F.sum("size").over(nearer_cells_window), F.lit(0)) < k).alias(
            "is_first"
        ),
    )
    cells = stage(cells)
    tile_search = TileSearch(cosine_scorer(dimensions), ["doc_id"], k, tile_side)

    initial_hits = stage(
        _top_k_hits(
            _probe_cells(index, searches, cells.filter("is_first"), tile_search), k
        )
    )
    angle_thresholds = initial_hits.groupBy("search_id").agg(
        _cosine_to_angle(F.min("similarity")).alias("bar")
    )
    extra_probes = (
        cells.filter(~F.col("is_first"))
        .join(angle_thresholds, "search_id")
        .filter(F.col("closest") <= F.col("bar"))
    )
    hits = _top_k_hits(
        initial_hits.drop("hit_rank").unionByName(
            _probe_cells(index, searches, extra_probes, tile_search)
        ),
        k,
    )
    return hits.select("search_id", "hit_rank", "doc_id", "similarity")


def _fit_centroids(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Fit spherical k-means on all n vectors, using sqrt(n) cells.

    This keeps the centroids small enough to broadcast: 256 MB for a trillion 32-dimensional vectors.
    """
    seeds = (
        vectors.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(math.isqrt(vectors.count()))
        .select("direction")
    )
    centroids = (
        seeds.toArrow()["direction"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    sum_exprs = [
        F.sum((F.col("direction")[axis] * 2**_SUM_BITS).cast("bigint"))
        for axis in range(dimensions)
    ]
    for _ in range(KMEANS_ITERATIONS):
        cells = (
            _assign_cells(vectors, centroids)
            .groupBy("cell")
            .agg(F.array(sum_exprs).alias("sum"))
            .toArrow()
        )
        vector_sums = (
            cells["sum"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
            .astype(float)
        )
        cell_ids = cells["cell"].to_numpy()
        norms = np.linalg.norm(vector_sums, axis=1, keepdims=True)
        centroids = centroids.copy()
        centroids[cell_ids] = np.divide(
            vector_sums, norms, out=centroids[cell_ids], where=norms > 0
        )
    return centroids


def _assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    batch_size = max(1, _MAX_SIMILARITIES_PER_BATCH // max(1, len(centroids)))

    @F.arrow_udf("int")
    def find_nearest_cell(unit_vectors: pa.Array) -> pa.Array:
        matrix = unit_vectors.flatten().to_numpy().reshape(len(unit_vectors), -1)
        batches = np.split(matrix, range(batch_size, len(matrix), batch_size))
        return pa.array(
            np.concatenate(
                [(batch @ centroids.T).round(12).argmax(axis=1) for batch in batches]
            ),
            pa.int32(),
        )

    return vectors.withColumn("cell", find_nearest_cell("direction"))


def _probe_cells(
    index: Layer, searches: DataFrame, probes: DataFrame, tile_search: TileSearch
) -> DataFrame:
    """Score each search against the documents in its probed cells, tile by tile. No other cells are read."""
    cell_ids = [cell for (cell,) in probes.select("cell").distinct().collect()]
    cell_searches = probes.select("search_id", "cell").join(
        searches.withColumnRenamed("category", "scope"), "search_id"
    )
    candidate_counts = (
        index.read(CELLS)
        .filter("category IS NULL")
        .select("cell", F.col("size").alias("candidate_count"))
    )
    group_sizes = (
        probes.groupBy("cell")
        .agg(F.count("*").alias("search_count"))
        .join(candidate_counts, "cell")
    )
    hits = tile_search.within_groups(
        cell_searches,
        index.read(VECTORS).filter(F.col("cell").isin(cell_ids)),
        "cell",
        group_sizes,
    )
    # Round away floating-point differences between tiles so they cannot break ties between identical vectors.
    return hits.select("search_id", "doc_id", F.round("score", 13).alias("similarity"))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        hits, ["search_id"], [F.desc("similarity"), "doc_id"], k, rank_as="hit_rank"
    )


def _cosine_to_angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(cosine, F.lit(1.0))))
