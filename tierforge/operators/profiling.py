"""Profile raw tables to choose keys, detect placeholder IDs and size the lookback window of incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column

# 2**14 HyperLogLog registers estimate distinct counts with a 0.8% standard error, using at most 16 KB per column.
SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan."""

    def build_profile(name: str) -> Column:
        value = column(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return df.agg(F.array(*map(build_profile, df.columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's non-null values that occur in at least a ``min_support`` fraction of all rows.

    A fixed-size Misra-Gries summary finds the candidates, and a second scan counts only those. The long
    tail of rare values is never shuffled.
    """
    string_df = df.select(
        *(column(name).cast("string").alias(f"c{i}") for i, name in enumerate(columns))
    )
    candidates = string_df.freqItems(string_df.columns, min_support / 2).first()
    candidate_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(alias).isin(values), F.col(alias)).alias("key_value"),
        )
        for name, alias, values in zip(
            columns, string_df.columns, candidates, strict=True
        )
    ]
    total_rows = df.count()
    counts = (
        string_df.select(F.inline(F.array(*candidate_structs)))
        .dropna()
        .groupBy("column_name", "key_value")
    )
    counts = counts.agg(
        F.count("*").alias("estimated_rows"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
    )
    return counts.filter(F.try_divide("estimated_rows", "total_rows") >= min_support)


def profile_arrival_delays(
    df: DataFrame, event_time_col: str, load_time_col: str, grace_days: int = 1
) -> DataFrame:
    """Count late-arriving, early and undated rows per load day.

    A row is late if it was loaded more than ``grace_days`` after its event date, and early if loaded before that date.
    """
    load_day = column(load_time_col).cast("date")
    delay_days = F.datediff(load_day, column(event_time_col).cast("date"))
    return df.groupBy(load_day.alias("load_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days > grace_days).alias("late_rows"),
        F.count_if(delay_days < 0).alias("early_rows"),
        F.count_if(delay_days.isNull()).alias("undated_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
