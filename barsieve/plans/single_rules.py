"""Single-rule watchlists, evaluated on the latest stored date.

The first eight apply the uptrend screen's rules individually; their docstrings assume the default
``settings``. The others are common simple screens, and show that a rule is an ordinary Spark column
expression over a factor snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.operators.calendar import filter_latest_date
from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import MovingAverage, Price
from barsieve.operators.uptrend import UptrendScreen, all_of
from barsieve.schemas import BAR_KEY
from barsieve.sources.tables import read_index_bars, read_stock_bars


def above_long_averages(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 1: the close is above the 150- and 200-bar moving averages."""
    return _filter_by_rule(spark, data_dir, settings, "r1")


def long_averages_in_order(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 2: the 150-bar moving average is above the 200-bar moving average."""
    return _filter_by_rule(spark, data_dir, settings, "r2")


def positive_momentum(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 3: the one-bar change in close, lagged by 20 bars, is positive."""
    return _filter_by_rule(spark, data_dir, settings, "r3")


def short_average_leads(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 4: the 50-bar moving average is above both long moving averages."""
    return _filter_by_rule(spark, data_dir, settings, "r4")


def above_short_average(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 5: the close is above the 50-bar moving average."""
    return _filter_by_rule(spark, data_dir, settings, "r5")


def off_the_low(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 6: the close is more than 30% above the 52-week low."""
    return _filter_by_rule(spark, data_dir, settings, "r6")


def near_the_high(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 7: the close is less than 25% away from the 52-week high."""
    return _filter_by_rule(spark, data_dir, settings, "r7")


def strength_leaders(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Rule 8: relative strength ranks in the top 99 of all current symbols."""
    bars = read_stock_bars(spark, data_dir)
    index_bars = read_index_bars(spark, data_dir)
    return settings.latest_leaders(bars, index_bars)


def above_price_floor(
    spark: SparkSession, data_dir: str, *, floor: float = 10_000.0
) -> DataFrame:
    """Return the symbols that closed above a fixed price."""
    latest_bars = filter_latest_date(read_stock_bars(spark, data_dir))
    return latest_bars.filter(F.col("close") > floor).select(*BAR_KEY, "close")


def golden_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols whose 50-bar SMA is above their 200-bar SMA."""
    return _get_close_and_averages(spark, data_dir).filter(
        F.col("sma50") > F.col("sma200")
    )


def breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that closed below their 200-bar SMA."""
    return _get_close_and_averages(spark, data_dir).filter(
        F.col("close") < F.col("sma200")
    )


def pullbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that closed below their 50-bar SMA but above their 200-bar SMA."""
    rules = [F.col("close") < F.col("sma50"), F.col("close") > F.col("sma200")]
    return _get_close_and_averages(spark, data_dir).filter(all_of(rules))


def overextended(
    spark: SparkSession, data_dir: str, *, multiple: float = 1.1
) -> DataFrame:
    """Return the symbols that closed above a multiple of their 50-bar SMA."""
    return _get_close_and_averages(spark, data_dir).filter(
        F.col("close") > F.col("sma50") * multiple
    )


def _filter_by_rule(
    spark: SparkSession, data_dir: str, screen: UptrendScreen, rule: str
) -> DataFrame:
    snapshot = screen.price_factors().snapshot(read_stock_bars(spark, data_dir))
    return snapshot.filter(screen.price_rules()[rule])


def _get_close_and_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    factors = {
        "close": Price("close"),
        "sma50": MovingAverage(50),
        "sma200": MovingAverage(200),
    }
    return FactorSet(factors).snapshot(read_stock_bars(spark, data_dir))
