"""Highest high and lowest low over a trailing number of calendar days, for every bar."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsieve.functions.numeric import not_nan
from barsieve.functions.series import symbol_window


def with_rolling_extremes(
    bars: DataFrame,
    days: int,
    high_name: str,
    low_name: str,
    *,
    include_own: bool = True,
) -> DataFrame:
    """Add the rolling high and low over the ``days`` days ending at each bar, ignoring nulls.

    A sliding frame would rescan the whole window for each bar. Instead, dates are split into
    window-sized blocks (van Herk, 1992). Every window is then a prefix of the current block plus
    a suffix of the previous block. Both are running extremes, so the cost per bar does not depend
    on ``days``. Set ``include_own=False`` to exclude the current bar.

    Partition the bars by code with ``repartition_by_keys`` first, so that the three sorts share
    one shuffle and stay small.
    """
    by_block = Window.partitionBy("code", "_block")
    prefix = by_block.orderBy("dt").rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    suffix = by_block.orderBy(F.desc("dt")).rowsBetween(Window.unboundedPreceding, -1)
    preceding = symbol_window().rowsBetween(Window.unboundedPreceding, -1)

    def get_last_expired_value(name: str) -> Column:
        # Use SQL because the DataFrame API does not support day offsets on a date column.
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING"
        return F.expr(f"last({name}) OVER (PARTITION BY code ORDER BY dt {frame})")

    def get_block_end_value(value: Column) -> Column:
        return F.last(F.when(F.col("_ends_block"), value), ignorenulls=True).over(
            preceding
        )

    def get_previous_block_extreme(side: str) -> Column:
        """Return the extreme over the previous block's bars that are still in the window."""
        previous = F.col("_block") - 1
        partial_block = F.when(
            F.col("_expired_block") == previous, F.col(f"_rest_{side}")
        )
        return partial_block.when(
            F.col("_ended_block") == previous, not_nan(F.col(f"_all_{side}"))
        )

    prefix_cols = {
        "_head_high": F.max("high").over(prefix),
        "_head_low": F.min("low").over(prefix),
    }
    suffix_cols = {
        "_tail_high": F.max("high").over(suffix),
        "_tail_low": F.min("low").over(suffix),
        "_ends_block": F.count("*").over(suffix) == 0,
    }
    # Mark all-null blocks with NaN, since a null would carry an older block's extreme forward.
    sentinel = F.lit(math.nan)
    lookback_cols = {
        "_expired_block": get_last_expired_value("_block"),
        "_rest_high": get_last_expired_value("_tail_high"),
        "_rest_low": get_last_expired_value("_tail_low"),
        "_ended_block": get_block_end_value(F.col("_block")),
        "_all_high": get_block_end_value(
            F.coalesce(F.greatest("_head_high", "high"), sentinel)
        ),
        "_all_low": get_block_end_value(
            F.coalesce(F.least("_head_low", "low"), sentinel)
        ),
    }
    return (
        bars.withColumn("_block", F.floor(F.unix_date("dt") / days))
        .withColumns(prefix_cols)
        .withColumns(suffix_cols)
        .withColumns(lookback_cols)
        .select(
            *bars.columns,
            F.greatest("_head_high", get_previous_block_extreme("high")).alias(
                high_name
            ),
            F.least("_head_low", get_previous_block_extreme("low")).alias(low_name),
        )
    )
