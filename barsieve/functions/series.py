"""Window expressions over each symbol's bars, ordered by date.

A symbol has at most one bar per day, so the date range bounds the window size regardless of table
size. All windows share the same partitioning and ordering, so together they need only one shuffle
and one sort.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barsieve.functions.numeric import finite, pct_change


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("code").orderBy("dt")


def cumulative_window() -> WindowSpec:
    """Return a window from each symbol's first bar through the current bar."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def bar_number() -> Column:
    """Return the bar's 1-based row number within its symbol's history."""
    return F.row_number().over(symbol_window())


def shift(value: Column | str, periods: int = 1) -> Column:
    """Lag the value by ``periods`` bars, or lead it if negative. Calendar gaps are ignored."""
    return F.lag(value, periods).over(symbol_window())


def diff(field: str, periods: int = 1) -> Column:
    """Compute the change in the field over the last ``periods`` bars."""
    return F.col(field) - shift(field, periods)


def forward_return(periods: int) -> Column:
    """Compute the close-to-close return over the next ``periods`` bars, or null if unavailable."""
    return pct_change(shift("close", -periods), F.col("close"))


def _block_length(periods: int) -> int:
    """Return roughly ``sqrt(periods)``, in steps of ten so similar windows share a block length."""
    return min(10 * math.ceil(math.sqrt(periods) / 20), periods)


def block_sums(field: str, periods: int) -> dict[str, Column]:
    """Return the helper column required by ``moving_average``: a rolling sum over one block."""
    value = finite(F.col(field))
    block_len = _block_length(periods)
    block_window = symbol_window().rowsBetween(1 - block_len, Window.currentRow)
    is_complete = F.count(value).over(block_window) == block_len
    return {
        f"_sum{block_len}_{field}": F.when(is_complete, F.sum(value).over(block_window))
    }


def moving_average(field: str, periods: int) -> Column:
    """Average the field over the last ``periods`` bars; null unless all have a finite value.

    Spark re-aggregates a sliding frame for every row, so the total is built from a few
    ``block_sums`` instead. Only bars inside the window are summed, always in the same order. An
    outlier therefore leaves no floating-point error after it exits the window, and a constant
    price has a constant average.
    """
    block_len = _block_length(periods)
    window = symbol_window()
    block_sum = F.col(f"_sum{block_len}_{field}")
    block_span = periods - periods % block_len
    terms = [
        F.lag(block_sum, offset).over(window)
        for offset in range(0, block_span, block_len)
    ]
    terms += [
        finite(F.lag(field, offset).over(window))
        for offset in range(block_span, periods)
    ]
    return reduce(add, terms) / periods
