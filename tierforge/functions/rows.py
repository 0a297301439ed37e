"""Row-level expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.names import column
from tierforge.functions.numbers import is_finite


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(column(name).isNotNull() for name in columns)


def all_finite(columns: Iterable[str]) -> Column:
    return all_of(is_finite(column(name)) for name in columns)


def is_comparable(type_name: str) -> bool:
    """Return false for types containing maps or variants, which Spark cannot sort or compare."""
    return "map<" not in type_name and "variant" not in type_name


def sort_keys(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Return sort keys for ``columns``, casting non-orderable types to string."""
    dtypes = dict(df.dtypes)
    return [
        column(name) if is_comparable(dtypes[name]) else column(name).cast("string")
        for name in columns
    ]
