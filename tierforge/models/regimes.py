"""K-means clustering whose result depends only on the rows' values, not on how they are partitioned.

MLlib seeds its centres from per-partition samples, so the same table can give other clusters on another
cluster size. Here greedy k-means++ (Arthur and Vassilvitskii, 2007) draws by hashing row keys. Both the seeding
and Lloyd's steps are aggregations over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.numbers import deterministic_uniform
from tierforge.sources.scratch import stage

CANDIDATES_PER_SEED = 8

# Clustering stops when no more than this share of rows would still change cluster.
CONVERGENCE_THRESHOLD = 0.005

# Sums over partitions differ in their last bits from run to run. Centres are cut to this many decimals.
DECIMALS = 10


def cluster_regimes(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count: int,
    max_steps: int = 200,
) -> DataFrame:
    """Each row's keys with its ``regime`` and its ``distance`` from that regime's mean.

    The measures must be finite. They are scaled to mean 0 and variance 1 first; a constant one becomes 0.
    Clusters that have not settled after ``max_steps`` are an error.
    """
    points = stage(rows.select(*keys, *measures))
    moments = (
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in measures
    )
    total, *moments = points.agg(F.count("*"), *moments).first()
    if not total:
        return points.select(
            *keys, F.lit(0).alias("regime"), F.lit(0.0).alias("distance")
        )
    points = points.withColumns(
        {
            name: (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
            for name, (mean, deviation) in zip(measures, moments, strict=True)
        }
    )

    centres = _init_centroids(points, keys, measures, count)
    means, _ = _lloyd_step(points, measures, centres, centres)
    for _ in range(max_steps):
        next_means, moved = _lloyd_step(points, measures, means, centres)
        centres, means = means, next_means
        if moved <= CONVERGENCE_THRESHOLD * total:
            break
    else:
        raise RuntimeError(f"the clusters have not settled after {max_steps} steps")
    assigned = points.withColumn("regime", _nearest_centroid(measures, centres))
    distance = F.sqrt(F.get(_squared_distances(measures, means), F.col("regime")))
    return assigned.select(*keys, "regime", distance.alias("distance"))


def _init_centroids(
    points: DataFrame, keys: Sequence[str], measures: Sequence[str], count: int
) -> np.ndarray:
    """Start at the mean. Then draw rows in proportion to their squared distance, and add the one that helps most.

    A row's draw is an exponential waiting time at that rate, and the earliest wins. There are fewer than
    ``count`` centres only if every row lies on one.
    """
    centres, gap = np.zeros((1, len(measures))), F.col("_gap")
    while len(centres) < count:
        apart = points.withColumn(
            "_gap", F.array_min(_squared_distances(measures, centres))
        )
        apart = apart.filter(gap > 10.0**-DECIMALS)
        draws = (
            deterministic_uniform(F.lit(len(centres)), F.lit(number), *keys)
            for number in range(CANDIDATES_PER_SEED)
        )
        waits = [-F.log(draw) / gap for draw in draws]
        drawn = apart.agg(
            *(F.array(*(F.min_by(name, wait) for name in measures)) for wait in waits)
        ).first()
        if drawn[0][0] is None:
            break
        candidates = np.array(drawn).round(DECIMALS)
        left_over = (
            F.sum(F.least(gap, _squared_distances(measures, candidate[None])[0]))
            for candidate in candidates
        )
        best = np.argmin(np.array(apart.agg(*left_over).first(), np.float32))
        centres = np.vstack([centres, candidates[best]])
    return centres


def _lloyd_step(
    points: DataFrame, measures: Sequence[str], centres: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, int]:
    """The mean of the rows nearest to each centre, and how many rows the ``earlier`` centres placed elsewhere."""
    assigned = points.withColumns(
        {
            "regime": _nearest_centroid(measures, centres),
            "_earlier": _nearest_centroid(measures, earlier),
        }
    )
    moves = F.count_if(F.col("regime") != F.col("_earlier"))
    means, moved = centres.copy(), 0
    for regime, arrivals, *mean in (
        assigned.groupBy("regime").agg(moves, *map(F.avg, measures)).collect()
    ):
        means[regime] = mean
        moved += arrivals
    return means.round(DECIMALS), moved


def _nearest_centroid(measures: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(measures, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(measures: Sequence[str], centres: np.ndarray) -> Column:
    def to_centre(centre: list[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(measures, centre, strict=True)
        )

    return F.array(*(F.expr(to_centre(centre)) for centre in centres.tolist()))
