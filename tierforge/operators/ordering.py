"""Window functions that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierforge.functions.arrays import last_elements
from tierforge.functions.names import column, unused_name
from tierforge.operators.skew import (
    SAMPLES_PER_SLICE,
    join_lookup,
    materialize_slice_metadata,
    sample_for_slicing,
)
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.scratch import stage

_SLICE = "_slice"

# monotonically_increasing_id stores the row position in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


class SlicedOrder:
    """A per-key ordering on one column that range-partitions hot keys into consecutive slices.

    A regular window processes each key in a single task. This class samples ``rows`` to detect hot keys and
    choose their slice boundaries. Windows then run per slice, and a summary with one row per slice propagates
    values across the boundaries. Results are exact for any boundaries, so ``rows`` can be any DataFrame that is
    cheap to read and distributed like those passed later. In those DataFrames, the ``order`` column must be
    unique and non-null within each key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: str):
        self._keys = list(keys)
        self._key_columns = [column(key) for key in keys]
        self._order = column(order)
        self._cuts = self._choose_cuts(
            rows.select(*self._key_columns, self._order).filter(self._order.isNotNull())
        )
        self._most_cuts = 0
        if self._cuts is not None:
            self._most_cuts = max(
                count for (count,) in self._cuts.select(F.size("_cuts")).collect()
            )

    @property
    def is_sliced(self) -> bool:
        """Whether any key is sliced. If so, each calculation evaluates its input twice, so stage expensive inputs."""
        return self._cuts is not None

    def annotate(
        self,
        rows: DataFrame,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        running_sum: Mapping[str, Column] | None = None,
        running_max: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add per-key lag (``previous``), lead (``following``), running sum and running max columns."""
        previous, following = previous or {}, following or {}
        running_sum, running_max = running_sum or {}, running_max or {}
        rows = self._with_slices(rows)
        slice_window = self._within_slice()
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_columns = {
            **{
                name: F.lag(value).over(slice_window)
                for name, value in previous.items()
            },
            **{
                name: F.lead(value).over(slice_window)
                for name, value in following.items()
            },
            **{
                name: F.sum(value).over(running_window)
                for name, value in running_sum.items()
            },
            **{
                name: F.max(value).over(running_window)
                for name, value in running_max.items()
            },
        }
        if self._cuts is None:
            return rows.withColumns(partial_columns)

        key_window = self._across_slices()
        prior_slices_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_columns = {
            **{
                name: F.lag(F.max_by(value, self._order)).over(key_window)
                for name, value in previous.items()
            },
            **{
                name: F.lead(F.min_by(value, self._order)).over(key_window)
                for name, value in following.items()
            },
            **{
                name: F.sum(F.sum(value)).over(prior_slices_window)
                for name, value in running_sum.items()
            },
            **{
                name: F.max(F.max(value)).over(prior_slices_window)
                for name, value in running_max.items()
            },
        }
        boundary_flags = {
            "_opens": F.lag(self._order).over(slice_window).isNull(),
            "_closes": F.lead(self._order).over(slice_window).isNull(),
        }
        carry = F.col("_carry")
        final_columns = {
            **{
                name: F.when(F.col("_opens"), carry[name]).otherwise(F.col(name))
                for name in previous
            },
            **{
                name: F.when(F.col("_closes"), carry[name]).otherwise(F.col(name))
                for name in following
            },
            **{
                name: F.coalesce(F.col(name) + carry[name], F.col(name), carry[name])
                for name in running_sum
            },
            **{name: F.greatest(F.col(name), carry[name]) for name in running_max},
        }
        summary = F.struct(
            *(value.alias(name) for name, value in carry_columns.items())
        )
        annotated = self._join_summary(
            rows.withColumns({**partial_columns, **boundary_flags}), rows, summary
        )
        return annotated.withColumns(final_columns).drop("_carry", *boundary_flags)

    def preceding(
        self, rows: DataFrame, output_col: str, value: Column, n: int
    ) -> DataFrame:
        """Collect the non-null ``value`` of up to ``n`` preceding rows per key into an array column, oldest first."""
        rows = self._with_slices(rows)
        partial_df = rows.withColumn(
            output_col,
            F.collect_list(value).over(self._within_slice().rowsBetween(-n, -1)),
        )
        if self._cuts is None:
            return partial_df
        tail_rows = top_n_per_group(
            rows.filter(F.col(_SLICE).isNotNull()),
            [*self._keys, _SLICE],
            [self._order.desc()],
            n,
        )
        tail_values = F.sort_array(
            F.collect_list(F.struct(self._order, value.alias("_value")))
        )["_value"]
        prior_values = F.flatten(
            F.collect_list(tail_values).over(self._across_slices().rowsBetween(-n, -1))
        )
        final_values = F.coalesce(
            last_elements(F.concat("_carry", output_col), n), F.col(output_col)
        )
        return (
            self._join_summary(partial_df, tail_rows, prior_values)
            .withColumn(output_col, final_values)
            .drop("_carry")
        )

    def _choose_cuts(self, rows: DataFrame) -> DataFrame | None:
        sample = sample_for_slicing(rows)
        if sample is None:
            return None
        row_number = F.row_number().over(
            Window.partitionBy(*self._key_columns).orderBy(self._order)
        )
        boundary_rows = sample.withColumn("_position", row_number).filter(
            F.col("_position") % SAMPLES_PER_SLICE == 0
        )
        boundaries = boundary_rows.groupBy(*self._key_columns).agg(
            F.sort_array(F.collect_set(self._order)).alias("_cuts")
        )
        return materialize_slice_metadata(boundaries.filter(F.size("_cuts") > 1))

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Assign each hot-key row a slice index by binary search over the key's boundaries. Other rows get null."""
        if self._cuts is None:
            return rows
        rows = join_lookup(rows, self._cuts, self._keys, nulls_match=True)
        rows = rows.withColumn(_SLICE, F.when(F.col("_cuts").isNotNull(), 0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = F.col(_SLICE) + 2**bit
            reaches_boundary = F.try_element_at("_cuts", candidate_slice) <= self._order
            rows = rows.withColumn(
                _SLICE,
                F.when(reaches_boundary, candidate_slice).otherwise(F.col(_SLICE)),
            )
        return rows.drop("_cuts")

    def _within_slice(self) -> WindowSpec:
        slice_columns = [] if self._cuts is None else [_SLICE]
        return Window.partitionBy(*self._key_columns, *slice_columns).orderBy(
            self._order
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._key_columns).orderBy(_SLICE)

    def _join_summary(
        self, rows: DataFrame, summary_input: DataFrame, summary: Column
    ) -> DataFrame:
        """Join per-slice aggregates of hot keys to ``rows``. At one row per slice, they are safe to broadcast."""
        hot_rows = summary_input.filter(F.col(_SLICE).isNotNull())
        summaries = hot_rows.groupBy(*self._key_columns, _SLICE).agg(
            summary.alias("_carry")
        )
        return join_lookup(
            rows, F.broadcast(summaries), [*self._keys, _SLICE], nulls_match=True
        ).drop(_SLICE)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group. For ``n`` up to 1,000, Spark pushes the limit below the shuffle."""
    rank_col = rank_as or unused_name(rows.columns, "_rank")
    ranked = rows.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*map(column, keys)).orderBy(*order)),
    )
    top_rows = ranked.filter(F.col(rank_col) <= n)
    return top_rows if rank_as else top_rows.drop(rank_col)


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in global sort order without moving all rows to a single partition.

    After a distributed sort, each row's number is its partition's offset plus its position in that partition.
    Only the partition sizes are collected to the driver.
    """
    sorted_df = stage(
        rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "_partition", F.shiftright("_place", _POSITION_BITS)
    )
    partition_sizes = dict(sorted(sorted_df.groupBy("_partition").count().collect()))
    offsets = create_local_dataframe(
        rows.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=start)),
        "_partition bigint, _first bigint",
    )
    row_number = F.col("_first") + F.col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    return sorted_df.join(F.broadcast(offsets), "_partition").select(
        *map(column, rows.columns), row_number.alias(output_col)
    )
