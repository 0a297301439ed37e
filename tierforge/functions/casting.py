"""Strict casts from strings.

Spark's built-in casts are lenient: they parse '2025-1-2 junk' as a date and '1e3' as a decimal. A load should
reject ambiguous values instead of coercing them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The regex a string must match before it is cast to each type.
_TYPE_PATTERNS = (
    (IntegralType, "[+-]?[0-9]+"),
    (DecimalType, r"[+-]?[0-9]+(\.[0-9]+)?"),
    (DateType, _DATE),
    ((TimestampNTZType, TimestampType), _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"),
)


def parse_text(text: Column, data_type: DataType) -> Column:
    """Trim ``text`` and cast it to ``data_type``, returning null if it is blank, malformed or out of range."""
    trimmed = F.trim(text)
    value = trimmed.try_cast(data_type)
    pattern = next(
        (
            pattern
            for type_class, pattern in _TYPE_PATTERNS
            if isinstance(data_type, type_class)
        ),
        None,
    )
    return F.when(trimmed.rlike(rf"\A{pattern}\z"), value) if pattern else value


def has_text(text: Column) -> Column:
    """Return true unless the value is null, empty or only spaces."""
    return F.coalesce(F.trim(text) != "", F.lit(False))
