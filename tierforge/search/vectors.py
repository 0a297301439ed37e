"""Exact nearest-neighbour search over document embeddings by cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.numbers import is_finite
from tierforge.search.chunks import DEFAULT_TOP_K
from tierforge.search.tiles import TILE_SIDE, Scorer, TileSearch

DIMENSIONS = 32


def dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def normalize_embeddings(df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Replace ``embedding`` with its unit vector ``direction``, dropping rows with an invalid embedding.

    A valid embedding has the expected dimensions, only finite values and a non-zero norm.
    """
    df = df.filter(F.size("embedding") == dimensions)
    df = df.withColumn("embedding", F.col("embedding").cast("array<double>"))
    # Wrapping the norm in explode evaluates it once per row instead of again in the filter and for each element.
    df = df.withColumn(
        "_length", F.explode(F.array(F.sqrt(dot("embedding", "embedding"))))
    )
    valid_df = df.filter(is_finite("_length") & (F.col("_length") > 0))
    unit_vector = F.transform("embedding", lambda value: value / F.col("_length"))
    return valid_df.withColumn("direction", unit_vector).drop("embedding", "_length")


def cosine_scorer(dimensions: int) -> Scorer:
    def compute_similarities(*tables: pa.Table) -> np.ndarray:
        search_vectors, candidate_vectors = (
            table["direction"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
            for table in tables
        )
        return search_vectors @ candidate_vectors.T

    return compute_similarities


def find_nearest_documents(
    documents: DataFrame,
    searches: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimensions: int = DIMENSIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the ``k`` most similar documents per search, within its ``category`` if set."""
    documents = normalize_embeddings(
        documents.select("doc_id", "relative_path", "category", "embedding"), dimensions
    )
    searches = normalize_embeddings(
        searches.select("search_id", F.col("category").alias("scope"), "embedding"),
        dimensions,
    )
    tile_search = TileSearch(
        cosine_scorer(dimensions), ["doc_id", "relative_path"], k, tile_side
    )
    hits = tile_search.best(tile_search.among_all(searches, documents))
    return hits.select(
        "search_id",
        "hit_rank",
        "doc_id",
        "relative_path",
        F.col("score").alias("similarity"),
    )
