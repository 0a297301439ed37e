"""Join and sampling utilities for data with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tierforge.functions.names import column
from tierforge.functions.rows import sort_keys
from tierforge.session import task_slots
from tierforge.sources.scratch import stage

# A slice is the portion of a table that one task should process. This setting is the minimum slice
# size, which lets small tables skip the extra passes.
MIN_SLICE_ROWS = "spark.tierforge.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_TASK_SLOT = 2
SAMPLES_PER_SLICE = 32

# Salted keys are hash-partitioned, so use several salts per slice to even out collisions.
SALTS_PER_SLICE = 4
SALT_COUNT, SALT = "_salts", "_salt"

# Memory limit for a broadcast key set, and the per-entry overhead on top of the key itself.
MAX_BROADCAST_BYTES = 256 * 2**20
HASH_ENTRY_BYTES = 64

# Each key sets bits in one 64-bit word of the Bloom filter. These values give a false positive rate of about 3%.
KEYS_PER_WORD, BITS_PER_KEY = 8, 4

SPREAD_BELOW_BYTES_PER_CORE = 32 * 2**20


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small and otherwise splits skewed partitions
    of ``rows``, but only if both sides come directly from a shuffle. A table just aggregated on the join keys
    would reuse its partitioning, leaving each hot key in a single task. A null-safe comparison hashes the keys
    differently from any aggregation, which forces a shuffle and re-enables skew join optimization.
    """
    key_aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    table = table.withColumnsRenamed(key_aliases)
    if not nulls_match:
        for alias in key_aliases.values():
            table = table.filter(F.col(alias).isNotNull())
    join_conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table, join_conditions, how).drop(*key_aliases.values())


def join_lookup_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "left",
) -> DataFrame:
    """Run ``join_lookup`` with the hot keys salted.

    Use this when rows may be exact duplicates, which compress too well for AQE to detect the skew.
    """
    if hot_keys is None:
        return join_lookup(rows, table, keys, how)
    joined = join_lookup(
        salt_hot_rows(rows, keys, hot_keys),
        replicate_hot_rows(table, keys, hot_keys),
        [*keys, SALT],
        how,
    )
    return joined.drop(SALT, SALT_COUNT)


def salt_hot_rows(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Distribute each hot key's rows evenly across its salt values. Other rows get salt 0.

    Rows are sorted first so that a task retried after an executor loss assigns the same salts.
    """
    sorted_df = join_lookup(
        rows, hot_keys, keys, nulls_match=True
    ).sortWithinPartitions(sort_keys(rows, rows.columns))
    salt = F.pmod(F.monotonically_increasing_id(), F.coalesce(SALT_COUNT, F.lit(1)))
    return sorted_df.withColumn(SALT, salt.cast("int")).drop(SALT_COUNT)


def replicate_hot_rows(
    table: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate hot-key rows once per salt for the lookup side of a salted join. ``_salts`` is null for other rows."""
    salts = F.sequence(F.lit(0), F.coalesce(SALT_COUNT, F.lit(1)) - 1)
    return join_lookup(table, hot_keys, keys).withColumn(SALT, F.explode(salts))


def filter_by_batch_keys(
    batch: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose key appears in the batch, using a null-safe semi join.

    The batch's key size and range are computed first. The range is pushed down to the scan to skip row groups,
    and if the keys are small enough to broadcast, the table is not shuffled at all.
    """
    key_columns = [column(key) for key in keys]
    entry_bytes = (
        F.octet_length(F.concat_ws("", *(key.cast("string") for key in key_columns)))
        + HASH_ENTRY_BYTES
    )
    key_stats = (
        F.struct(F.min(key), F.max(key), F.bool_or(key.isNull())) for key in key_columns
    )
    size_bytes, *key_stats = batch.agg(F.sum(entry_bytes), *key_stats).first()
    for key, field, (low, high, has_nulls) in zip(
        key_columns, batch.select(key_columns).schema, key_stats, strict=True
    ):
        if isinstance(field.dataType, (IntegralType, StringType)) and not has_nulls:
            rows = rows.filter(key.between(low, high))
    batch_keys = batch.select(key_columns).distinct()
    batch_keys = (
        F.broadcast(batch_keys)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else batch_keys
    )
    return join_lookup(rows, batch_keys, keys, "left_semi", nulls_match=True)


def split_by_batch_keys(
    batch: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches and definite non-matches for the batch's keys.

    Key types must match on both sides. A Bloom filter of the batch's keys is broadcast. Its size is capped, so
    very large batches produce more false positives in the first DataFrame.
    """
    key_columns = [column(key) for key in keys]
    if " collate " in rows.select(key_columns).schema.simpleString():
        # Strings that are equal under a collation may hash differently.
        return rows, rows.limit(0)
    num_words = min(
        batch.count() // KEYS_PER_WORD + 1, MAX_BROADCAST_BYTES // HASH_ENTRY_BYTES
    )
    key_hash = F.xxhash64(*key_columns)
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = stage(
        batch.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark would read in only a few tasks, so CPU-heavy work uses all cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        plan_leaves.apply(i).stats().sizeInBytes() for i in range(plan_leaves.size())
    )
    return (
        rows.repartition(num_cores)
        if size_bytes < num_cores * SPREAD_BELOW_BYTES_PER_CORE
        else rows
    )


def sample_for_slicing(rows: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if the table is too small to need slicing.

    The sample size scales with the cluster's parallelism rather than the table size.
    """
    spark = rows.sparkSession
    total_rows = rows.count()
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS)))
    slice_rows = max(
        min_slice_rows,
        total_rows / (SLICES_PER_TASK_SLOT * task_slots(spark)),
        SAMPLES_PER_SLICE,
    )
    return (
        rows.sample(SAMPLES_PER_SLICE / slice_rows, seed=0)
        if total_rows >= 2 * slice_rows
        else None
    )


def materialize_slice_metadata(rows: DataFrame) -> DataFrame | None:
    """Materialize a result with at most one row per slice and mark it for broadcast. Return None if it is empty.

    A sample can change when it is recomputed, and all tasks must see the same one.
    """
    arrow_table = rows.toArrow()
    return (
        F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))
        if arrow_table.num_rows
        else None
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys large enough to span multiple slices, with their salt counts, or None if there are none."""
    sample = sample_for_slicing(rows.select(*map(column, keys)))
    if sample is None:
        return None
    salt_count = (
        (F.count("*") * SALTS_PER_SLICE / SAMPLES_PER_SLICE)
        .cast("int")
        .alias(SALT_COUNT)
    )
    return materialize_slice_metadata(
        sample.groupBy(*map(column, keys))
        .agg(salt_count)
        .filter(F.col(SALT_COUNT) >= 2 * SALTS_PER_SLICE)
    )
