"""Score searches against candidates with matrix multiplication, one bounded-size tile at a time.

Pairs exist only in a tile's score matrix and are never materialized as rows. Each tile emits its top k per search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tierforge.operators.ordering import top_n_per_group
from tierforge.operators.skew import join_lookup
from tierforge.session import task_slots

# Scores are rounded to this precision for ranking, so floating-point summation order cannot reorder hits.
SCORE_DECIMALS = 6

# A score at least this far below another ranks lower regardless of rounding.
SCORE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

# Approximate number of searches and of candidates per tile. Also the maximum number of searches to broadcast.
TILE_SIDE = 1_500

Scorer = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class TileSearch:
    """Finds the top ``k`` candidates per search in each tile.

    Searches have a ``search_id`` and a ``scope``: the ``category`` to filter candidates by, or null for no filter.
    ``score`` returns a tile's searches-by-candidates score matrix, where negative infinity means no match. Hits
    contain the ``search_id``, the candidate's ``columns`` (also used as tie-breakers) and the ``score``.

    An optional ``floor`` column sets a score threshold per search. Rows are shuffled in groups of ``span`` by
    ``span`` tiles, so each row is sent once per tile group rather than once per tile.
    """

    score: Scorer
    columns: Sequence[str]
    k: int
    side: int = TILE_SIDE
    span: int = 1

    def best(self, hits: DataFrame) -> DataFrame:
        """Return the top ``k`` hits per search across all tiles, with their ``hit_rank``."""
        order_by = [F.round("score", SCORE_DECIMALS).desc(), *self.columns]
        return top_n_per_group(
            hits, ["search_id"], order_by, self.k, rank_as="hit_rank"
        )

    def within_groups(
        self,
        searches: DataFrame,
        candidates: DataFrame,
        key: str,
        group_sizes: DataFrame,
    ) -> DataFrame:
        """Score searches against candidates with the same key, splitting large groups into a grid of tiles.

        ``group_sizes`` holds the ``search_count`` and ``candidate_count`` for each key.
        """
        sized_dfs = (
            join_lookup(df, group_sizes, [key], "inner")
            for df in (searches, candidates)
        )
        return self.within_sized_groups(*sized_dfs, key)

    def within_sized_groups(
        self, searches: DataFrame, candidates: DataFrame, key: str
    ) -> DataFrame:
        """Like ``within_groups``, for inputs that both already have the group size columns."""
        return self._in_grid(
            searches, candidates, [key], F.col("search_count"), F.col("candidate_count")
        )

    def among_all(self, searches: DataFrame, candidates: DataFrame) -> DataFrame:
        """Score every search against every candidate. Small search sets are broadcast to avoid a shuffle."""
        search_count = searches.count()
        if search_count > self.side:
            return self._in_grid(
                searches, candidates, [], F.lit(search_count), F.lit(candidates.count())
            )
        return self.beside(searches, candidates)

    def beside(self, searches: DataFrame, candidates: DataFrame) -> DataFrame:
        """Broadcast the searches and score all candidates. The caller must pass at most ``side`` searches."""
        schema = self._schema(searches, candidates)
        kernel = self._kernel(schema)
        broadcast_searches = searches.sparkSession.sparkContext.broadcast(
            searches.toArrow()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from kernel(
                    broadcast_searches.value, pa.table(batch)
                ).to_batches()

        return candidates.mapInArrow(score_batches, schema)

    def _in_grid(
        self,
        searches: DataFrame,
        candidates: DataFrame,
        keys: list[str],
        search_count: Column,
        candidate_count: Column,
    ) -> DataFrame:
        """Hash searches into blocks and candidates into shards, then score each (block, shard) as one tile group."""
        bucket_size = self.side * self.span
        num_blocks, num_shards = (
            F.greatest(F.ceil(count / bucket_size), F.lit(1))
            for count in (search_count, candidate_count)
        )
        blocked_searches = searches.withColumn(
            "block", F.pmod(F.xxhash64("search_id"), num_blocks)
        )
        sharded_candidates = candidates.withColumn(
            "shard", F.pmod(F.xxhash64(*self.columns), num_shards)
        )
        left = _group_by_tile(
            blocked_searches.withColumn("shard", _explode_range(num_shards)), keys
        )
        right = _group_by_tile(
            sharded_candidates.withColumn("block", _explode_range(num_blocks)), keys
        )
        schema = self._schema(searches, candidates)
        return left.cogroup(right).applyInArrow(self._kernel(schema), schema)

    def _schema(self, searches: DataFrame, candidates: DataFrame) -> StructType:
        fields = searches.schema["search_id"], *(
            candidates.schema[name] for name in self.columns
        )
        return StructType([*fields, StructField("score", DoubleType())]).toNullable()

    def _kernel(self, schema: StructType) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Build the scoring closure. Spark serializes it by value, so executors do not need this package installed."""
        scorer = self.score
        columns = list(self.columns)
        k = self.k
        tile_side = self.side
        hit_schema = to_arrow_schema(schema)

        def score_tile(
            searches: pa.Table, candidates: pa.Table, thresholds: np.ndarray
        ) -> pa.Table:
            """Return the tile's top k hits per search, raising ``thresholds`` in place for searches with k hits."""
            scores = scorer(searches, candidates)
            if searches["scope"].null_count < len(searches):
                categories = pa.concat_arrays(
                    [*searches["scope"].chunks, *candidates["category"].chunks]
                )
                codes = categories.dictionary_encode().indices.fill_null(-1).to_numpy()
                scope_codes = codes[: len(searches), None]
                category_codes = codes[len(searches) :]
                scores = np.where(
                    (scope_codes < 0) | (scope_codes == category_codes), scores, -np.inf
                )
            active_idx = np.flatnonzero(scores.max(axis=1) > thresholds)
            rounded_scores = scores[active_idx].round(SCORE_DECIMALS)

            row_idx = np.arange(len(active_idx))
            hit_indices = []
            for _ in range(k):
                best_idx = rounded_scores.argmax(axis=1)
                best_scores = rounded_scores[row_idx, best_idx]
                hit_indices.append(
                    np.stack([active_idx, best_idx])[
                        :, best_scores > thresholds[active_idx]
                    ]
                )
                rounded_scores[row_idx, best_idx] = -np.inf
            thresholds[active_idx] = np.maximum(
                thresholds[active_idx], best_scores - SCORE_MARGIN
            )
            search_idx, candidate_idx = np.concatenate(hit_indices, axis=1)
            hit_columns = searches["search_id"].take(search_idx), *(
                candidates[name].take(candidate_idx) for name in columns
            )
            return pa.table(
                [*hit_columns, scores[search_idx, candidate_idx]], schema=hit_schema
            )

        def score_tile_group(searches: pa.Table, candidates: pa.Table) -> pa.Table:
            if not (searches.num_rows and candidates.num_rows):
                return hit_schema.empty_table()
            candidates = candidates.sort_by([(name, "ascending") for name in columns])
            thresholds = np.full(len(searches), -np.inf)
            if "floor" in searches.column_names:
                thresholds = np.fmax(thresholds, searches["floor"].to_numpy())
            hits = (
                score_tile(
                    searches.slice(row, tile_side),
                    candidates.slice(col, tile_side),
                    thresholds[row : row + tile_side],
                )
                for row in range(0, len(searches), tile_side)
                for col in range(0, len(candidates), tile_side)
            )
            return pa.concat_tables(hits).combine_chunks()

        return score_tile_group


def _group_by_tile(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by tile with a fixed partition count. Cost depends on pairs, not input size, so AQE must not coalesce."""
    tile_keys = [*keys, "block", "shard"]
    # toDF assigns new attribute IDs, which a cogroup needs when both sides derive from the same table.
    return (
        df.toDF(*df.columns)
        .repartition(task_slots(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
