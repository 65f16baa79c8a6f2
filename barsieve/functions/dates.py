"""Date and timestamp expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def date_literal(day: date | None) -> Column:
    """Return a date literal. None (an empty table's max date) becomes null and matches no rows."""
    return F.lit(day and day.isoformat()).cast("date")


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= _SATURDAY


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def request_keys(day: Column) -> dict[str, Column]:
    """Return the exchange request keys for a date's bars and for that year's holidays."""
    return {
        "day_key": F.date_format(day, "yyyyMMdd"),
        "year_key": F.date_format(day, "yyyy"),
    }


def half_hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the half hour, regardless of the session time zone."""
    minute = F.minute(timestamp)
    since_midnight = F.make_dt_interval(
        F.lit(0), F.hour(timestamp), minute - minute % 30
    )
    return timestamp.cast("date").cast("timestamp_ntz") + since_midnight
