"""Per-symbol factors on the table's latest date. Symbols with no bar on that date are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.arguments import require_choice
from barsieve.operators.calendar import Sessions, filter_latest_date
from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import (
    BarReturn,
    Extreme,
    Momentum,
    MovingAverage,
    Price,
    RelativeStrength,
)
from barsieve.operators.ranking import top_per_group
from barsieve.operators.uptrend import UptrendScreen
from barsieve.operators.versions import keep_last
from barsieve.schemas import BAR_KEY, BENCHMARK, FIGURES
from barsieve.sources.responses import RECORD_ORDER, extract_market_listings
from barsieve.sources.tables import read_index_bars, read_stock_bars, read_table

UNKNOWN_MARKET = "UNKNOWN"


def price_factor(
    spark: SparkSession, data_dir: str, *, fields: Sequence[str] = FIGURES
) -> DataFrame:
    """Unpivot bar fields into factors, one row per symbol and field. Null values are retained."""
    for field in fields:
        require_choice("field", field, FIGURES)
    latest_bars = filter_latest_date(read_stock_bars(spark, data_dir))
    return latest_bars.unpivot(list(BAR_KEY), list(fields), "field", "factor_value")


def sma_factor(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = (50, 150, 200)
) -> DataFrame:
    """Return each symbol's simple moving average of the close, one ``smaN`` column per window."""
    averages = FactorSet({f"sma{window}": MovingAverage(window) for window in windows})
    return averages.snapshot(read_stock_bars(spark, data_dir))


def extreme_factor(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("high", "low"),
    weeks: int = 52,
) -> DataFrame:
    """Return each symbol's highest high and lowest low over the trailing ``weeks`` weeks."""
    extremes = FactorSet({f"{field}{weeks}": Extreme(field, weeks) for field in fields})
    return extremes.snapshot(read_stock_bars(spark, data_dir))


def momentum_factor(
    spark: SparkSession, data_dir: str, *, period: int = 20
) -> DataFrame:
    """Return each symbol's one-bar change in close, lagged by ``period`` bars."""
    return FactorSet({"sma_momentum": Momentum(period)}).snapshot(
        read_stock_bars(spark, data_dir)
    )


def rs_factor(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Divide each symbol's return by the benchmark's, on the latest date common to both tables."""
    bars = read_stock_bars(spark, data_dir)
    strength = RelativeStrength(read_index_bars(spark, data_dir), benchmark)
    latest_common, index_return = strength.last_shared(Sessions.of(bars))
    factors = {
        "stock_return": BarReturn(),
        "index_return": index_return,
        "rs": F.try_divide("stock_return", "index_return"),
    }
    return FactorSet(factors).snapshot(bars, latest_common)


def align_factors(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Return the screen's eight factors per symbol. Factors that cannot be computed are null."""
    factors = settings.factors(read_index_bars(spark, data_dir))
    return factors.snapshot(read_stock_bars(spark, data_dir))


def market_leaders(
    spark: SparkSession, data_dir: str, *, k: int = 10, weeks: int = 52
) -> DataFrame:
    """Return each market's top ``k`` symbols by the ratio of close to ``weeks``-week high.

    Bars have no market column, so it is looked up from the symbol's latest raw response record.
    """
    factors = {
        "close": Price("close"),
        "peak": Extreme("high", weeks),
        "nearness": F.when(F.col("peak") > 0, F.col("close") / F.col("peak")),
    }
    listings = extract_market_listings(read_table(spark, data_dir, "stock_responses"))
    markets = keep_last(listings, ["code"], ["dt", *RECORD_ORDER]).select(
        "code", "market"
    )
    symbols = (
        FactorSet(factors)
        .snapshot(read_stock_bars(spark, data_dir))
        .join(markets, "code", "left")
        .fillna({"market": UNKNOWN_MARKET})
    )
    leaders = top_per_group(symbols, "nearness", k, ["market"])
    return leaders.select("dt", "market", "place", "code", "nearness")
