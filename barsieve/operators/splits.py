"""Stock splits, inferred from unadjusted prices or read from corporate action announcements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsieve.functions.numeric import pct_change
from barsieve.functions.series import shift, cumulative_window
from barsieve.operators.versions import keep_last
from barsieve.schemas import PRICE_COLUMNS

COMMON_RATIOS = (2.0, 3.0, 4.0, 5.0, 10.0)


def adjust_for_splits(
    bars: DataFrame,
    ratios: Sequence[float] = COMMON_RATIOS,
    tolerance: float = 0.1,
    max_gap_days: int = 10,
) -> DataFrame:
    """Back-adjust bars to each symbol's latest share basis and add the price ``adjustment`` factor.

    A split or reverse split is detected when open and close both change from the previous bar by
    one of ``ratios``, within a relative ``tolerance``. This excludes an erroneous close, which
    affects only one of the two. Moves across more than ``max_gap_days`` may be real and are ignored.
    """

    def matches_ratio(field: str, split_factor: float) -> Column:
        return F.abs(F.col(f"_{field}_move") / split_factor - 1) <= tolerance

    split_factors = [*ratios, *(1 / ratio for ratio in ratios)]
    match_exprs = (
        F.when(matches_ratio("open", factor) & matches_ratio("close", factor), factor)
        for factor in split_factors
    )
    split_factor = F.when(F.col("_gap") <= max_gap_days, F.coalesce(*match_exprs))
    reverse_window = Window.partitionBy("code").orderBy(F.desc("dt"))
    cumulative_factor = F.product(split_factor).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = F.col("adjustment")
    return (
        bars.select(
            "*",
            F.try_divide("open", shift("open")).alias("_open_move"),
            F.try_divide("close", shift("close")).alias("_close_move"),
            F.datediff("dt", shift("dt")).alias("_gap"),
        )
        .withColumn("adjustment", F.coalesce(cumulative_factor, F.lit(1.0)))
        .withColumns({name: F.col(name) * adjustment for name in PRICE_COLUMNS})
        .withColumn("volume", F.col("volume") / adjustment)
        .select(*bars.columns, adjustment)
    )


def with_holding_value(bars: DataFrame) -> DataFrame:
    """Add ``holding_value``, the split-adjusted close with invalid prices forward-filled.

    A close is invalid if it is missing, not positive, or outside its bar's range by more than a
    factor of 2. The original OHLCV columns are unchanged.
    """
    close = F.col("close")
    is_outlier = (F.col("low") > 0) & (
        (close > 2 * F.col("high")) | (2 * close < F.col("low"))
    )
    is_valid_close = (close > 0) & ~is_outlier.eqNullSafe(True)
    prices = {
        "open": F.when(F.col("open") > 0, F.col("open")).otherwise(close),
        "close": close,
    }
    forward_filled = {
        name: F.last(F.when(is_valid_close, price), ignorenulls=True).over(
            cumulative_window()
        )
        for name, price in prices.items()
    }
    ohlcv_cols = (*PRICE_COLUMNS, "volume")
    with_backup_df = bars.withColumn("_stored", F.struct(*ohlcv_cols))
    original_values = {name: F.col("_stored")[name] for name in ohlcv_cols}
    adjusted_df = adjust_for_splits(with_backup_df.withColumns(forward_filled))
    return adjusted_df.withColumns({"holding_value": close, **original_values}).drop(
        "_stored", "adjustment"
    )


def holding_return(horizon: int) -> Column:
    """Compute the forward return of ``holding_value`` over ``horizon`` bars, or null if unknown."""
    return pct_change(shift("holding_value", -horizon), F.col("holding_value"))


def get_active_splits(actions: DataFrame) -> DataFrame:
    """Return ``(code, effective_dt, old_shares, new_shares)`` for active split announcements.

    The latest announcement per symbol and date supersedes the rest, even if withdrawn or invalid.
    """
    key_cols = ["code", "effective_dt"]
    announcements = actions.filter(F.col("action") == "split").dropna(subset=key_cols)
    latest_df = keep_last(
        announcements.drop("action", "announced_at"), key_cols, ["seq"]
    )
    is_active = "withdrawn IS NOT TRUE AND old_shares > 0 AND new_shares > 0"
    return latest_df.filter(is_active).drop("seq", "withdrawn")
