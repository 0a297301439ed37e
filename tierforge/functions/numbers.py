"""Numeric expressions and aggregates that handle null, NaN and infinite sensor values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate to the Pearson correlation, or null if either input is constant. Both must be null in the same rows."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def weighted_mode(value: str, count_column: str) -> Column:
    """Aggregate pre-counted values to the most frequent non-null value. Ties go to the smallest value."""
    return F.min(
        F.when(F.col(value).isNotNull(), F.struct(-F.col(count_column), F.col(value)))
    )[value]


def bin_index(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the equal-width bin index of a value between ``low`` and ``high``. The last bin includes ``high``."""
    if low == high:
        return F.lit(0)
    return F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    ).cast("int")


def deterministic_uniform(*seed_columns: Column | str) -> Column:
    """Hash ``seed_columns`` to a pseudo-random number in (0, 1) that is stable across retries and reruns."""
    return (F.shiftrightunsigned(F.xxhash64(*seed_columns), 12) + 0.5) / float(2**52)
