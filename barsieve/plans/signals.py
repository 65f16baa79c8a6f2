"""Per-symbol time series signals: breakouts, crossovers, streaks and uptrend periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.functions.series import bar_number, shift, cumulative_window
from barsieve.operators.extremes import with_rolling_extremes
from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import MovingAverage
from barsieve.operators.spreading import repartition_by_keys
from barsieve.operators.uptrend import UptrendScreen
from barsieve.schemas import BAR_KEY
from barsieve.sources.tables import read_stock_bars


def new_highs_lows(spark: SparkSession, data_dir: str, *, weeks: int = 52) -> DataFrame:
    """List bars that set a new high or low over the trailing ``weeks`` weeks, excluding ties."""
    require_count("weeks", weeks)
    bars = read_stock_bars(spark, data_dir)
    bars = repartition_by_keys(bars, bars.count(), "code")
    bars = with_rolling_extremes(
        bars, 7 * weeks, "prior_high", "prior_low", include_own=False
    )

    def build_breakout_event(side: str, is_breakout: Column) -> Column:
        event = F.struct(
            F.lit(side).alias("side"),
            F.col(side).alias("price"),
            F.col(f"prior_{side}").alias("previous_extreme"),
        )
        return F.when(is_breakout, event)

    return _explode_events(
        bars,
        build_breakout_event("high", F.col("high") > F.col("prior_high")),
        build_breakout_event("low", F.col("low") < F.col("prior_low")),
    )


def sma_crossovers(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """List the bars on which the close or a faster moving average crossed a slower one."""
    averages = {f"sma{window}": MovingAverage(window) for window in settings.windows}
    short, medium, long = (f"sma{window}" for window in settings.windows)

    def build_crossover_event(fast: str, slow: str) -> Column:
        is_above = F.col(fast) > F.col(slow)
        event = F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            F.when(is_above, "up").otherwise("down").alias("direction"),
        )
        return F.when(is_above != shift(is_above), event)

    history = FactorSet(averages).history(read_stock_bars(spark, data_dir))
    return _explode_events(
        history,
        build_crossover_event("close", short),
        build_crossover_event(short, long),
        build_crossover_event(medium, long),
    )


def rising_average_streak(
    spark: SparkSession, data_dir: str, *, window: int = 200
) -> DataFrame:
    """Count the consecutive bars for which each current symbol's moving average has been rising."""
    sma_col = f"sma{window}"
    bars = read_stock_bars(spark, data_dir)
    history = FactorSet({sma_col: MovingAverage(window)}).history(bars)
    is_rising = F.coalesce(F.col(sma_col) > shift(sma_col), F.lit(False))

    # A symbol's first bar is never rising, so every symbol has at least one non-rising bar.
    non_rising_bar_no = F.when(~F.col("rising"), F.col("bar_no"))
    return (
        history.withColumns(
            {"rising": is_rising, "bar_no": bar_number(), "next_dt": shift("dt", -1)}
        )
        .groupBy("code")
        .agg(
            F.max("dt").alias("dt"),
            F.max_by(sma_col, "dt").alias(sma_col),
            (F.count("*") - F.max(non_rising_bar_no)).alias("rising_bars"),
            F.max_by("next_dt", non_rising_bar_no).alias("rising_since"),
        )
        .filter(F.col("dt") == _latest_date(bars))
        .select(*BAR_KEY, sma_col, "rising_bars", "rising_since")
    )


def uptrend_spells(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Find the periods of consecutive bars in which a symbol passed all seven price rules."""
    bars = read_stock_bars(spark, data_dir)
    passes_rules = F.coalesce(settings.passes_price_rules(), F.lit(False))
    return (
        settings.price_factors()
        .history(bars)
        .select(*BAR_KEY, "close", passes_rules.alias("qualifies"))
        .withColumn(
            "failures", F.count_if(~F.col("qualifies")).over(cumulative_window())
        )
        .filter("qualifies")
        .groupBy("code", "failures")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("bars"),
            F.min_by("close", "dt").alias("first_close"),
            F.max_by("close", "dt").alias("last_close"),
        )
        .withColumn("ongoing", F.col("last_dt") == _latest_date(bars))
        .drop("failures")
    )


def _explode_events(bars: DataFrame, *events: Column) -> DataFrame:
    """Return one row per bar and non-null event, with the event struct flattened into columns."""
    return (
        bars.withColumn("events", F.array(*events))
        .select(*BAR_KEY, F.explode("events").alias("event"))
        .filter(F.col("event").isNotNull())
        .select(*BAR_KEY, "event.*")
    )


def _latest_date(bars: DataFrame) -> Column:
    return bars.agg(F.max("dt")).scalar()
