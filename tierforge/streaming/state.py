"""Streaming operators that look up keys in Spark's state store, so cost scales with micro-batch size.

They use no watermark, so late rows are never dropped. Final results are independent of arrival order, batch
boundaries and duplicates.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierforge.functions.names import column
from tierforge.sources.frames import union_all

IS_NEW, SEEN, SIGN = "_is_new", "_seen", "_sign"

# Each state entry costs one Python call, so up to 2 ** _SHARED_KEY_BITS consecutive IDs are bucketed into one entry.
_SHARED_KEY_BITS = 10


def arrival() -> Column:
    """Return the micro-batch timestamp in microseconds, which identifies the batch and is stable across retries.

    Spark does not allow this expression inside an aggregate, so select it first.
    """
    return F.unix_micros(F.current_timestamp())


@dataclass(frozen=True)
class Versions:
    """A stream of versioned rows, its key columns, and the ordering columns that determine the latest row per key."""

    rows: DataFrame
    keys: Sequence[str]
    precedence: Sequence[str]


class LatestRowTracker:
    """Tracks the latest row per key for one or more ``Versions`` inputs in a single streaming aggregation.

    Run ``stream`` in update mode. Partial aggregation emits one row per key per task, so hot keys cause no skew.
    """

    def __init__(self, *inputs: Versions):
        self._parts, indexes = inputs, range(len(inputs))
        tagged = union_all(
            versions.rows.select(
                F.struct(*map(column, versions.keys)).alias(f"key_{index}"),
                # Break ties by earliest arrival so that a duplicate is not reported as a change.
                F.struct(
                    *map(column, versions.precedence), (-arrival()).alias("_earliness")
                ).alias(f"row_{index}"),
            )
            for index, versions in enumerate(inputs)
        )
        latest_row_aggs = (
            F.max(f"row_{index}").alias(f"row_{index}") for index in indexes
        )
        grouped = tagged.withColumn("arrival", arrival()).groupBy(
            *(f"key_{index}" for index in indexes)
        )
        aggregated = grouped.agg(
            *latest_row_aggs,
            F.min("arrival").alias("first_arrival"),
            F.count("*").alias(SEEN),
        )
        self.stream = aggregated.withColumn("arrival", arrival())

    def changes(self, batch_df: DataFrame, index: int = 0) -> DataFrame:
        """Return the rows of input ``index`` that became the latest for their key in a micro-batch of ``stream``.

        ``_is_new`` flags keys first seen in this batch, and ``_seen`` is the key's cumulative row count.
        """
        changed = batch_df.where(F.col(f"row_{index}._earliness") == -F.col("arrival"))
        is_new = (F.col("first_arrival") == F.col("arrival")).alias(IS_NEW)
        flattened = changed.select(f"key_{index}.*", f"row_{index}.*", is_new, SEEN)
        return flattened.select(
            *map(column, self._parts[index].rows.columns), IS_NEW, SEEN
        )


def track_top_n_per_key(
    stream: DataFrame, key: str, order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Track the top ``n`` distinct rows per integer key, ranking nulls lowest.

    When a key's top rows change, retract the previous rows with ``_sign`` -1 and emit the current ones with +1.
    Custom state is needed because Spark's aggregates can neither retain multiple rows nor emit retractions.
    Each task reduces its rows before the shuffle, which limits skew from hot keys.
    """
    schema = stream.select(*map(column, [key, *order_by])).schema.toNullable()
    # Cast to decimal to preserve precision: pandas converts integer columns containing nulls to floats.
    decimal_casts = {
        name: column(name).cast("decimal(20,0)")
        for name in order_by
        if dict(stream.dtypes)[name] == "bigint"
    }
    input_df = stream.withColumns(decimal_casts).select(*map(column, schema.names))

    def select_top_n(candidates: pd.DataFrame) -> pd.DataFrame:
        has_duplicate_key = candidates.duplicated(key, keep=False)
        sorted_rows = (
            candidates[has_duplicate_key]
            .drop_duplicates()
            .sort_values(list(order_by), na_position="first")
        )
        return pd.concat(
            [candidates[~has_duplicate_key], sorted_rows.groupby(key).tail(n)]
        )

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = current = (
            pd.read_parquet(io.BytesIO(state.get[0])) if state.exists else None
        )
        for chunk in chunks:
            if previous is None:
                previous = current = chunk[:0]
            current = select_top_n(
                pd.concat([current, chunk.set_axis([-1] * len(chunk))])
            )
        changed_keys = current[key][current.index < 0]
        if len(changed_keys):
            state.update((current.to_parquet(index=False),))
            signed_rows = pd.concat(
                [previous.assign(**{SIGN: -1}), current.assign(**{SIGN: 1})]
            )
            yield signed_rows[signed_rows[key].isin(changed_keys)]

    reduced = input_df.mapInPandas(
        lambda chunks: map(select_top_n, chunks), input_df.schema
    )
    bucketed = reduced.withColumn("_entry", F.shiftright(column(key), _SHARED_KEY_BITS))
    output_schema = bucketed.withColumn(SIGN, F.lit(1)).schema.toNullable()
    changes = bucketed.groupBy("_entry").applyInPandasWithState(
        update_state,
        output_schema,
        "rows binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.select(
        *(
            column(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ),
        SIGN,
    )
