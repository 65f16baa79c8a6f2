"""Views of intermediate load and factor steps, for debugging an unexpected bar or pick."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.functions import series
from barsieve.functions.dates import request_keys
from barsieve.operators.calendar import filter_latest_date, filter_trading_days
from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import (
    BarReturn,
    Extreme,
    Factor,
    Momentum,
    MovingAverage,
)
from barsieve.operators.uptrend import UptrendScreen
from barsieve.plans.ingest import read_holidays
from barsieve.schemas import BAR_COLUMNS, BAR_KEY
from barsieve.sources.responses import (
    parse_lenient,
    parse_deduplicated,
    union_by_kind,
    extract_raw_records,
)
from barsieve.sources.tables import (
    read_bar_updates,
    read_index_bars,
    read_stock_bars,
    read_table,
)


def responses_on_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed stock responses dated on trading days; a load skips the rest."""
    responses = read_table(spark, data_dir, "stock_responses")
    trading_day_responses = filter_trading_days(
        responses, read_holidays(spark, data_dir)
    )
    return trading_day_responses.select("seq", "dt", "status").distinct()


def response_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request keys needed to refetch each landed stock response."""
    responses = (
        read_table(spark, data_dir, "stock_responses").select("seq", "dt").distinct()
    )
    return responses.withColumns(request_keys(F.col("dt")))


def stock_records_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed stock records with bar column names and raw string values."""
    responses = read_table(spark, data_dir, "stock_responses")
    return parse_deduplicated(responses, lambda df: extract_raw_records(df, "stock"))


def stock_records_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed stock record's parsed numbers and its count of malformed values."""
    responses = read_table(spark, data_dir, "stock_responses")
    return parse_deduplicated(responses, lambda df: parse_lenient(df, "stock"))


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and fetched bars to show every version that a merge chooses from."""
    updates = read_bar_updates(spark, data_dir).select(*BAR_COLUMNS, "seq")
    return read_stock_bars(spark, data_dir).unionByName(
        updates, allowMissingColumns=True
    )


def bars_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored stock and index bars, adding a ``kind`` column."""
    return union_by_kind(
        {
            "stock": read_stock_bars(spark, data_dir),
            "index": read_index_bars(spark, data_dir),
        }
    )


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars on the table's latest date, which are the candidates for a screen."""
    return filter_latest_date(read_stock_bars(spark, data_dir))


def bars_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars per date; a low count indicates a partially loaded session."""
    return (
        read_stock_bars(spark, data_dir).groupBy("dt").agg(F.count("*").alias("bars"))
    )


def bars_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars per weekday (Monday is 0); weekends (5 and 6) should have none."""
    by_weekday = read_stock_bars(spark, data_dir).groupBy(
        F.weekday("dt").alias("weekday")
    )
    return by_weekday.agg(F.count("*").alias("bars"))


def factor_by_name(
    spark: SparkSession, data_dir: str, *, name: str = "sma150"
) -> DataFrame:
    """Return the latest values of the screen factor registered as ``name``."""
    factors = UptrendScreen().factors(read_index_bars(spark, data_dir))
    return factors.only(name).snapshot(read_stock_bars(spark, data_dir))


def bar_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's bars by date, matching the order used by window functions."""
    return _compute_factor_history(spark, data_dir, {"bar_no": series.bar_number()})


def close_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in close between consecutive bars."""
    return _compute_factor_history(
        spark, data_dir, {"close_diff": series.diff("close")}
    )


def earlier_closes(spark: SparkSession, data_dir: str, *, bars: int = 20) -> DataFrame:
    """Return each symbol's close and date lagged by ``bars`` rows."""
    lagged_columns = {
        f"earlier_{name}": series.shift(name, bars) for name in ("dt", "close")
    }
    return _compute_factor_history(spark, data_dir, lagged_columns)


def filled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-bar returns, flagging those filled with 0 because a close is missing."""
    columns = {"daily_return": BarReturn(), "is_filled": series.diff("close").isNull()}
    return _compute_factor_history(spark, data_dir, columns)


def average_history(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = (50, 150, 200)
) -> DataFrame:
    """Compute the moving averages of the close for every bar."""
    return _compute_factor_history(
        spark, data_dir, {f"sma{window}": MovingAverage(window) for window in windows}
    )


def high_history(spark: SparkSession, data_dir: str, *, weeks: int = 52) -> DataFrame:
    """Compute the highest high over the trailing ``weeks`` for every bar."""
    return _compute_factor_history(
        spark, data_dir, {f"high{weeks}": Extreme("high", weeks)}
    )


def low_history(spark: SparkSession, data_dir: str, *, weeks: int = 52) -> DataFrame:
    """Compute the lowest low over the trailing ``weeks`` for every bar."""
    return _compute_factor_history(
        spark, data_dir, {f"low{weeks}": Extreme("low", weeks)}
    )


def momentum_history(
    spark: SparkSession, data_dir: str, *, period: int = 20
) -> DataFrame:
    """Compute the screen's momentum factor for every bar."""
    return _compute_factor_history(spark, data_dir, {"sma_momentum": Momentum(period)})


def _compute_factor_history(
    spark: SparkSession, data_dir: str, factors: Mapping[str, Factor | Column]
) -> DataFrame:
    return (
        FactorSet(factors)
        .history(read_stock_bars(spark, data_dir))
        .select(*BAR_KEY, *factors)
    )
