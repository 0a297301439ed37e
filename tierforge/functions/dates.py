"""Truncate timezone-naive timestamps to calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CALENDAR_GRAINS = ("week", "month", "quarter", "year")


def period_start(timestamp: Column, grain: str) -> Column:
    """Truncate ``timestamp`` to the start of its minute, hour, day, week, month, quarter or year.

    Unlike ``date_trunc``, this never converts to the session time zone, which may have daylight saving gaps.
    """
    day = timestamp.cast("date")
    if grain in _CALENDAR_GRAINS:
        return F.trunc(day, grain).cast("timestamp_ntz")
    midnight = day.cast("timestamp_ntz")
    if grain == "day":
        return midnight
    if grain == "hour":
        return midnight + F.make_dt_interval(hours=F.hour(timestamp))
    if grain == "minute":
        return midnight + F.make_dt_interval(
            hours=F.hour(timestamp), mins=F.minute(timestamp)
        )
    raise ValueError(f"unknown time grain {grain!r}")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(timestamp.cast("date"), "month")
