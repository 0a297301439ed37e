"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Spark otherwise recomputes it per element in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def last_elements(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - (count - 1), F.lit(1)), count)
