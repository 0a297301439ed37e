"""Top-k BM25 chunk retrieval for a table of queries.

Joining many searches to chunks on every shared term would approach a cross join because of stop words like "the".
Instead, each term's posting list is read in bands of descending weight, as in MaxScore (Turtle and Flood, 1995).
After each band, a search raises its threshold to its k-th best score and prunes the terms that can no longer bring
an unseen chunk above it. Candidates always get their full BM25 score.

Postings are ranked once and the band size doubles on each pass, so the number of passes is logarithmic in the length
of the longest posting list. A search with too many terms for effective pruning falls back to a single full scan.

Bands depend only on the chunks, so a search's hits are independent of the other searches in the batch.
"""

from __future__ import annotations

import logging
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierforge.operators.ordering import SlicedOrder, top_n_per_group
from tierforge.operators.skew import join_lookup
from tierforge.search.chunks import CHUNK_KEY, DEFAULT_TOP_K
from tierforge.search.term_weights import K1, compute_term_weights
from tierforge.search.tiles import SCORE_MARGIN, TILE_SIDE, Scorer, TileSearch
from tierforge.sources.frames import union_all
from tierforge.sources.scratch import stage, stage_all

log = logging.getLogger(__name__)

# Number of chunks per term in the first band.
SEED_DEPTH = 32

# A search is broad if more than this many terms remain after pruning and their relative document frequencies sum to
# more than 1 / _BROAD_TERMS. Probing them all would shuffle each chunk once per term, costing more than a full scan.
_BROAD_TERMS = 16

# Number of tiles along each side of a shuffled block.
_SPAN = 8

# Terms shared by less than this fraction of a tile's pairs are scored by scatter-add instead of matrix multiplication.
_DENSE_SHARE = 1 / 256

# Weights are quantized to multiples of this so that sums are exact and a pair gets the same score in every tile.
_WEIGHT_STEP = 2.0**-42

# Queries are deduplicated on these columns so that each distinct search runs once.
_SEARCH_DEDUP_KEY = ["scope", "terms"]

_PROFILE_COLUMNS = ["category", "damping", "terms", "frequencies"]


def search_chunks(
    chunks: DataFrame,
    queries: DataFrame,
    key: str,
    k: int = DEFAULT_TOP_K,
    tolerance: float = 1.0,
    seed_depth: int = SEED_DEPTH,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the top ``k`` chunks per query as ``key``, ``hit_rank``, ``doc_id``, ``chunk_index`` and ``score``.

    ``queries`` must have a unique ``key`` and a ``query_text``. An optional ``category`` filters the hits.
    Results are exact by default. With a ``tolerance`` below 1, a search terminates early once no unseen chunk could
    outscore its hits by more than a factor of ``1 / tolerance``.
    """
    if not 0 < tolerance <= 1:
        raise ValueError("the tolerance must be above 0 and at most 1")
    scope = (
        F.col("category")
        if "category" in queries.columns
        else F.lit(None).cast("string")
    )
    weights = compute_term_weights(
        chunks,
        queries.select(F.col(key).alias("query"), scope.alias("scope"), "query_text"),
    )
    tile_search = TileSearch(_shared_weight_scorer(), CHUNK_KEY, k, tile_side, _SPAN)
    if tolerance == 1 and queries.count() <= tile_side:
        # Exact searches that fit in one tile are broadcast, which gives the same hits in a single pass.
        hits = tile_search.best(
            tile_search.beside(
                weights.queries.withColumnRenamed("query", "search_id"),
                weights.profiles,
            )
        )
        return hits.select(
            F.col("search_id").alias(key), "hit_rank", *CHUNK_KEY, "score"
        )

    weighted_queries, profiles = stage_all(
        weights.queries, _deduplicate_profiles(weights.profiles, k)
    )
    searches = stage(
        weighted_queries.groupBy(*_SEARCH_DEDUP_KEY, "idfs").agg(
            F.min("query").alias("search_id")
        )
    )
    hits = _search_bands(
        searches,
        profiles.drop("copies"),
        weights.vocabulary,
        tile_search,
        tolerance,
        seed_depth,
    )
    hits = join_lookup(hits, profiles.select(*CHUNK_KEY, "copies"), CHUNK_KEY)
    hits = tile_search.best(hits.select("search_id", "score", F.inline("copies")))
    query_to_search = join_lookup(
        weighted_queries.drop("idfs"),
        searches,
        _SEARCH_DEDUP_KEY,
        "inner",
        nulls_match=True,
    )
    query_hits = join_lookup(
        query_to_search.select("query", "search_id"), hits, ["search_id"], "inner"
    )
    return query_hits.select(F.col("query").alias(key), "hit_rank", *CHUNK_KEY, "score")


def _deduplicate_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Deduplicate chunks so duplicates cannot fill the bands. Keep the first, with the first k keys in ``copies``."""
    dedup_key = ["text_hash", *_PROFILE_COLUMNS]
    copies = F.sort_array(F.collect_list(F.struct(*CHUNK_KEY))).alias("copies")
    deduplicated = (
        top_n_per_group(profiles, dedup_key, CHUNK_KEY, k)
        .groupBy(dedup_key)
        .agg(copies)
    )
    return deduplicated.select(
        F.inline(F.slice("copies", 1, 1)), *_PROFILE_COLUMNS, "copies"
    )


def _assign_bands(profiles: DataFrame, seed_depth: int) -> DataFrame:
    """Return each term's postings with a zero-based ``band`` and a ``strength`` (the BM25 weight divided by IDF)."""
    postings = profiles.select(
        "*", F.inline(F.arrays_zip("terms", "frequencies")).alias("term", "frequency")
    )
    tf_weight = F.col("frequency") * (K1 + 1) / (F.col("frequency") + F.col("damping"))
    postings = postings.select(
        "term", F.struct((-tf_weight).alias("lightness"), *CHUNK_KEY).alias("place")
    )
    ranked = SlicedOrder(postings, ["term"], "place").annotate(
        postings, running_sum={"depth": F.lit(1)}
    )
    band = F.length(F.bin(F.ceil(F.col("depth") / seed_depth))) - 1
    banded = ranked.select("term", "place.*", band.alias("band"))
    return stage(
        banded.withColumn("strength", -F.col("lightness")).drop("lightness"), "band"
    )


def _search_bands(
    searches: DataFrame,
    profiles: DataFrame,
    vocabulary: DataFrame,
    tile_search: TileSearch,
    tolerance: float,
    seed_depth: int,
) -> DataFrame:
    """Find the top-k hits by scoring one band per pass for the active searches. A probe is a (search, term) pair."""
    postings = _assign_bands(profiles, seed_depth)
    probes = searches.select("search_id", F.explode("terms").alias("term"))
    probes = probes.withColumns(
        {"closed": F.lit(0.0), "floor": F.lit(None).cast("double")}
    )
    band_hits, full_scan_hits = [], []
    for band_index in count():
        band = postings.filter(F.col("band") == band_index)
        search_counts = probes.groupBy("term").agg(F.count("*").alias("search_count"))
        band_stats = band.groupBy("term").agg(
            F.count("*").alias("candidate_count"), F.min("strength").alias("strength")
        )
        active_terms = stage(search_counts.join(band_stats, "term"))
        if log.isEnabledFor(logging.DEBUG):
            log.debug(
                "scoring %d pairs",
                active_terms.selectExpr("sum(search_count * candidate_count)").first()[
                    0
                ]
                or 0,
            )
        group_sizes = active_terms.drop("strength")
        candidates = join_lookup(
            band.select("term", *CHUNK_KEY), group_sizes, ["term"], "inner"
        ).join(profiles, CHUNK_KEY)
        band_probes = join_lookup(
            probes.select("search_id", "term", "floor"), group_sizes, ["term"], "inner"
        )
        hits = tile_search.within_sized_groups(
            band_probes.join(searches, "search_id"), candidates, "term"
        )
        if band_hits:
            hits = hits.unionByName(
                band_hits[-1].drop("hit_rank").join(probes, "search_id", "left_semi")
            )
        band_hits.append(stage(_top_distinct_hits(hits, tile_search)))

        full_bands = active_terms.filter(
            F.col("candidate_count") == seed_depth * 2**band_index
        ).join(vocabulary, "term")
        upper_bounds = full_bands.select(
            "term", "share", (F.col("idf") * F.col("strength")).alias("ceiling")
        )
        probes = stage(
            _prune_probes(probes, upper_bounds, band_hits[-1], tile_search.k, tolerance)
        )
        broad_flags = {
            is_broad for (is_broad,) in probes.select("is_broad").distinct().collect()
        }
        if True in broad_flags:
            broad_searches = stage(
                probes.filter("is_broad")
                .select("search_id", "floor")
                .distinct()
                .join(searches, "search_id")
            )
            if log.isEnabledFor(logging.DEBUG):
                log.debug(
                    "scanning %d pairs", broad_searches.count() * profiles.count()
                )
            full_scan_hits.append(
                tile_search.best(tile_search.among_all(broad_searches, profiles))
            )
        if False not in broad_flags:
            return _top_distinct_hits(
                union_all([*band_hits, *full_scan_hits]).drop("hit_rank"), tile_search
            )
        probes = probes.filter("NOT is_broad")


def _top_distinct_hits(hits: DataFrame, tile_search: TileSearch) -> DataFrame:
    """Deduplicate and rank hits in a single shuffle. A search can match the same chunk once per shared term."""
    return tile_search.best(hits.repartition("search_id").distinct())


def _prune_probes(
    probes: DataFrame,
    upper_bounds: DataFrame,
    hits: DataFrame,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Keep the probes that could still find a chunk that reaches their search's score threshold.

    The last posting in a term's band gives an upper bound on that term's weight in any unseen chunk. Terms are
    pruned in ascending order of bound while the cumulative bound, including previously pruned terms (``closed``),
    stays below the threshold.
    """
    thresholds = hits.filter(F.col("hit_rank") == k).select(
        "search_id", (F.col("score") - SCORE_MARGIN).alias("floor")
    )
    probes = join_lookup(probes.drop("floor"), upper_bounds, ["term"], "inner").join(
        thresholds, "search_id", "left"
    )

    window = Window.partitionBy("search_id")
    probes = probes.withColumn(
        "reach",
        F.col("closed") + F.sum("ceiling").over(window.orderBy("ceiling", "term")),
    )
    is_active = F.col("floor").isNull() | (F.col("reach") >= F.col("floor") / tolerance)
    pruned_bound = F.coalesce(
        F.max(F.when(~is_active, F.col("reach"))).over(window), "closed"
    )
    active_share = F.when(is_active, F.col("share"))
    is_broad = (F.count(active_share).over(window) > _BROAD_TERMS) & (
        F.sum(active_share).over(window) > 1 / _BROAD_TERMS
    )
    probes = probes.withColumns({"closed": pruned_bound, "is_broad": is_broad}).filter(
        is_active
    )
    return probes.select("search_id", "term", "floor", "closed", "is_broad")


def _shared_weight_scorer() -> Scorer:
    def flatten_column(table: pa.Table, name: str) -> pa.Array:
        return table[name].combine_chunks().flatten()

    def get_row_indices(table: pa.Table) -> np.ndarray:
        return np.repeat(
            np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
        )

    def score(searches: pa.Table, chunks: pa.Table) -> np.ndarray:
        encoded = flatten_column(searches, "terms").dictionary_encode()
        search_terms = encoded.indices.to_numpy()
        search_rows = get_row_indices(searches)
        idfs = np.zeros(len(encoded.dictionary))
        idfs[search_terms] = flatten_column(searches, "idfs").to_numpy()
        chunk_terms = (
            pc.index_in(flatten_column(chunks, "terms"), encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(chunk_terms >= 0)
        chunk_terms = chunk_terms[matched]
        chunk_rows = get_row_indices(chunks)[matched]
        frequencies = flatten_column(chunks, "frequencies").to_numpy()[matched]
        weights = (
            idfs[chunk_terms]
            * frequencies
            * (K1 + 1)
            / (frequencies + chunks["damping"].to_numpy()[chunk_rows])
        )
        weights = np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP

        search_counts = np.bincount(search_terms)
        is_dense = search_counts * np.bincount(
            chunk_terms, minlength=len(search_counts)
        ) >= _DENSE_SHARE * len(searches) * len(chunks)
        # Map all sparse terms to column 0, which is excluded from the matrix product.
        term_columns = np.cumsum(is_dense) * is_dense
        search_matrix, chunk_matrix = (
            np.zeros((len(table), term_columns.max() + 1))
            for table in (searches, chunks)
        )
        (
            search_matrix[search_rows, term_columns[search_terms]],
            chunk_matrix[chunk_rows, term_columns[chunk_terms]],
        ) = (1, weights)
        scores = search_matrix[:, 1:] @ chunk_matrix[:, 1:].T

        pair_counts = np.where(is_dense, 0, search_counts)[chunk_terms]
        posting_indices = np.repeat(np.arange(len(chunk_terms)), pair_counts)
        search_offsets = (
            np.arange(len(posting_indices))
            + (np.cumsum(search_counts)[chunk_terms] - np.cumsum(pair_counts))[
                posting_indices
            ]
        )
        np.add.at(
            scores.reshape(-1),
            search_rows[np.argsort(search_terms)][search_offsets] * len(chunks)
            + chunk_rows[posting_indices],
            weights[posting_indices],
        )
        scores[scores == 0] = -np.inf
        return scores

    return score
