"""Numeric expressions that return null when the result is undefined."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def not_nan(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """Return ``(current - previous) / previous``, or null if either is null or ``previous`` is 0."""
    return F.try_divide(current - previous, previous)


def bar_return(close: Column, prev_close: Column) -> Column:
    """Compute the one-bar return: 0 if either close is null, else null if ``prev_close`` is 0."""
    is_missing = close.isNull() | prev_close.isNull()
    return F.when(is_missing, 0.0).otherwise(pct_change(close, prev_close))


def varies(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value.

    Compares min and max because merging partial variances of a constant can give a result
    slightly above 0.
    """
    return F.min(value) < F.max(value)
