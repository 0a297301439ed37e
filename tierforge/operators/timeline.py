"""Operators on per-key event sequences: SCD Type 2 validity periods, episodes and point-in-time joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.functions.numbers import sum_or_zero
from tierforge.functions.rows import all_not_null
from tierforge.operators.ordering import SlicedOrder
from tierforge.operators.skew import join_lookup
from tierforge.sources.scratch import stage


def build_scd2_periods(
    observations: DataFrame, keys: Sequence[str], attribute_col: str, time_col: str
) -> DataFrame:
    """Build an attribute's slowly changing dimension (SCD) Type 2 history as contiguous validity periods.

    Consecutive observations of the same value form one period, which ends when the next begins. If several
    values share a timestamp, the greatest is used.
    """
    key_columns = [column(key) for key in keys]
    value = column(attribute_col)
    timestamp = column(time_col)
    observations = observations.filter(all_not_null([*keys, attribute_col, time_col]))
    order = SlicedOrder(observations, keys, time_col)
    deduplicated = observations.groupBy(*key_columns, timestamp).agg(
        F.max(value).alias(attribute_col)
    )
    changes = order.annotate(deduplicated, previous={"_before": value}).filter(
        ~F.col("_before").eqNullSafe(value)
    )
    changes = stage(changes) if order.is_sliced else changes
    periods = order.annotate(
        changes, following={"valid_to": timestamp}, running_sum={"period_no": F.lit(1)}
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return periods.select(
        *key_columns,
        "period_no",
        value,
        timestamp.alias("valid_from"),
        "valid_to",
        is_current,
    )


def find_active_episodes(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    active_condition: Column,
    measures: Mapping[str, Column],
    order: SlicedOrder,
) -> DataFrame:
    """Group each key's consecutive active events into episodes (gaps and islands) and sum ``measures`` over each.

    ``started_at`` is the time of the episode's first event. ``resumed_at`` is the time of the inactive event that
    ends it, or null if the episode is still open.
    """
    is_active = F.col("_active")
    timestamp = column(time_col)
    inactive_flag = (~is_active).cast("int")
    events = order.annotate(
        events.withColumn("_active", active_condition),
        previous={"_was_active": is_active},
        running_sum={"_calm": inactive_flag},
    )
    # An episode's events and the event that ends it are all preceded by the same number of inactive events.
    episode_id = (F.col("_calm") - inactive_flag).alias("_run")
    episodes = events.filter(is_active | F.col("_was_active")).groupBy(
        *map(column, keys), episode_id
    )
    return episodes.agg(
        F.min(timestamp).alias("started_at"),
        F.max(F.when(~is_active, timestamp)).alias("resumed_at"),
        *(
            sum_or_zero(F.when(is_active, value)).alias(name)
            for name, value in measures.items()
        ),
    ).drop("_run")


def with_open_interval(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add a struct column with the key's most recently started interval that contains the event, or null if none.

    Intervals are half-open: ``[start, end)``. Those with a null start are ignored, and a null end is unbounded.
    Ties are broken by the greatest ``id_col``, which must be unique. Events must be unique by key and time.

    A range join would pair every event with every interval that contains it. Instead, each key's events are
    numbered, each interval's index range is split into aligned power-of-two (dyadic) blocks, and only the
    top-ranked interval is kept per block. Each event then looks up one block per block size.
    """
    intervals = intervals.filter(
        all_not_null([key, start_col])
        & (column(end_col).isNull() | (column(start_col) < column(end_col)))
    )

    def build_sort_key(timestamp: Column, is_event: bool, tiebreaker: Column) -> Column:
        fields = {
            "never": timestamp.isNull(),
            "at": timestamp,
            "is_event": F.lit(is_event),
            "tie": tiebreaker,
        }
        return F.struct(*(value.alias(field) for field, value in fields.items())).alias(
            "_mark"
        )

    interval = F.struct(
        column(start_col).alias("start"),
        column(id_col).alias("tie"),
        F.struct("*").alias("row"),
    )
    endpoints = F.explode(
        F.array(
            *(
                build_sort_key(column(name), False, column(id_col))
                for name in (start_col, end_col)
            )
        )
    )
    null_tiebreaker = F.lit(None).cast(intervals.schema[id_col].dataType)
    timeline = stage(
        events.select(
            column(key),
            build_sort_key(column(time_col), True, null_tiebreaker),
            F.struct("*").alias("_event"),
        ).unionByName(
            intervals.select(
                column(key), endpoints.alias("_mark"), interval.alias("_interval")
            ),
            allowMissingColumns=True,
        )
    )
    event_counter = {"_events": F.col("_mark.is_event").cast("bigint")}
    timeline = stage(
        SlicedOrder(timeline, [key], "_mark").annotate(
            timeline, running_sum=event_counter
        )
    )

    ranges = timeline.filter(~F.col("_mark.is_event")).groupBy(column(key), "_interval")
    ranges = ranges.agg(
        F.min("_events").alias("_from"), F.max("_events").alias("_to")
    ).filter("_from < _to")
    blocks = ranges.select(
        column(key), "_interval", F.inline(_dyadic_blocks(F.col("_from"), F.col("_to")))
    )
    blocks = blocks.groupBy(column(key), "_level", "_block").agg(
        F.max("_interval").alias("_interval")
    )
    levels = blocks.groupBy(column(key)).agg(F.collect_set("_level").alias("_levels"))

    probes = join_lookup(
        timeline.filter("_mark.is_event").drop("_interval"), levels, [key]
    )
    probes = probes.withColumn("_level", F.explode_outer("_levels"))
    probes = probes.withColumn("_block", F.expr("shiftright(_events - 1, _level)"))
    matches = join_lookup(probes, blocks, [key, "_level", "_block"]).groupBy("_event")
    return matches.agg(F.max("_interval")["row"].alias(output_col)).select(
        "_event.*", output_col
    )


def _dyadic_blocks(start: Column, end: Column) -> Column:
    """Decompose ``[start, end)`` into the fewest dyadic blocks. Block ``b`` at level ``l`` starts at ``b * 2**l``."""

    def get_blocks_at_level(level: Column) -> Column:
        low = -F.call_function("shiftright", -start, level)
        high = F.call_function("shiftright", end, level)
        boundary_blocks = ((low, low), (high, high - 1))
        blocks = (
            F.when(
                (low < high) & (boundary % 2 == 1),
                F.struct(level.alias("_level"), block.alias("_block")),
            )
            for boundary, block in boundary_blocks
        )
        return F.array(*blocks)

    return F.array_compact(
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.length(F.bin(end - start))), get_blocks_at_level
            )
        )
    )


def join_as_of_day_start(
    facts: DataFrame,
    observations: DataFrame,
    key: str,
    date_col: str,
    attribute_col: str,
    time_col: str,
) -> DataFrame:
    """Add ``known_<attribute_col>`` and ``known_at`` from the latest observation before the start of each fact's day.

    Only the last observation of a day can match, so the as-of join runs on one row per key and day. Each key's
    window is therefore bounded by the number of days, regardless of how many rows the key has.
    """
    observation = F.struct(
        column(time_col).alias("known_at"),
        column(attribute_col).alias(f"known_{attribute_col}"),
    )
    effective_date = F.date_add(column(time_col).cast("date"), 1)
    dated_observations = observations.filter(
        all_not_null([key, attribute_col, time_col])
    ).select(column(key), effective_date.alias(date_col), observation.alias("_known"))
    fact_dates = facts.filter(all_not_null([key, date_col])).select(
        column(key), column(date_col)
    )
    daily_groups = dated_observations.unionByName(
        fact_dates, allowMissingColumns=True
    ).groupBy(column(key), column(date_col))
    running_window = (
        Window.partitionBy(column(key))
        .orderBy(column(date_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_observations = daily_groups.agg(
        F.max(F.max("_known")).over(running_window).alias("_known")
    )
    return join_lookup(facts, latest_observations, [key, date_col]).select(
        *map(column, facts.columns), "_known.*"
    )
