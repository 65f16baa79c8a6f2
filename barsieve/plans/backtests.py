"""Backtests of the screen over all stored dates: picks, turnover and performance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsieve.functions import series
from barsieve.functions.dates import date_literal
from barsieve.operators.calendar import Sessions
from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import Momentum, RelativeStrength
from barsieve.operators.ranking import (
    quantile_number,
    rating,
    top_per_group,
    with_rank_counts,
)
from barsieve.operators.splits import holding_return, with_holding_value
from barsieve.operators.spreading import repartition_skewed_groups
from barsieve.operators.uptrend import (
    UptrendScreen,
    all_of,
    select_picks_by_variant,
    settings_array,
)
from barsieve.schemas import BAR_KEY
from barsieve.sources.scratch import materialize
from barsieve.sources.tables import read_index_bars, read_stock_bars


def trend_screen_history(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Run the eight-rule screen for every stored date at once."""
    bars = read_stock_bars(spark, data_dir)
    index_bars = read_index_bars(spark, data_dir)
    return settings.picks_by_date(bars, index_bars)


def rated_trend_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    min_rating: int = 70,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Screen every date using the conventional trading definitions of rules 3 and 8.

    The slow moving average must have risen over ``momentum_period`` bars, and the 1-to-99 relative
    strength rating must be at least ``min_rating``. The other six rules are unchanged.
    """
    bars = read_stock_bars(spark, data_dir)
    slow_sma_col = f"sma{settings.slow_window}"
    change_col = f"{slow_sma_col}_change"
    factors = settings.factors(read_index_bars(spark, data_dir))
    history = factors.register(
        change_col, series.diff(slow_sma_col, settings.momentum_period)
    ).history(bars)
    passes_rules = all_of(
        {**settings.price_rules(), "r3": F.col(change_col) > 0}.values()
    )

    # Every bar counts towards the ratings, but only passing bars need their output values shuffled.
    output_values = F.when(passes_rules, F.struct("close", change_col)).alias("shown")
    candidates = history.select(*BAR_KEY, "rs", output_values)
    return (
        with_rank_counts(candidates, "rs", sizes=bars.groupBy("dt").count())
        .filter(F.col("shown").isNotNull() & (rating() >= min_rating))
        .select(*BAR_KEY, "shown.*", rating().alias("rating"))
    )


def rule_breadth(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Count the symbols per date that pass each individual rule and that pass all rules."""
    factors = settings.factors(read_index_bars(spark, data_dir))
    rules = settings.price_rules()
    bars = read_stock_bars(spark, data_dir)
    counts_by_date = dict(bars.groupBy("dt").count().collect())
    history = factors.history(bars, sum(counts_by_date.values()))
    rule_results = materialize(
        history.withColumns(rules).select(*BAR_KEY, "rs", *rules)
    )
    price_rule_counts = rule_results.groupBy("dt").agg(
        F.count("*").alias("bars"), *(F.count_if(name).alias(name) for name in rules)
    )
    # Rule results compress so well that, without repartitioning, a task would sort millions of rows.
    candidates = rule_results.select(
        *BAR_KEY, "rs", all_of(map(F.col, rules)).alias("rest")
    )
    top_k_counts = (
        top_per_group(
            repartition_skewed_groups(candidates, "dt", counts_by_date, "code"),
            "rs",
            settings.top_k,
        )
        .groupBy("dt")
        .agg(F.count("*").alias("r8"), F.count_if("rest").alias("picks"))
    )
    return price_rule_counts.join(top_k_counts, "dt", "left").fillna(0, ["r8", "picks"])


def screen_entries_exits(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """List the symbols that entered or exited the picks between consecutive stored dates.

    Each pick generates an entry on its date and an exit on the next. An entry and an exit on the
    same date cancel out, since the symbol remained in the picks.
    """
    sessions = Sessions.of(read_stock_bars(spark, data_dir))
    picks = trend_screen_history(spark, data_dir, settings=settings)
    return (
        picks.join(F.broadcast(sessions.to_frame(spark)), "dt")
        .select("code", F.col("dt").alias("entry"), F.col("next_dt").alias("exit"))
        .unpivot("code", ["entry", "exit"], "move", "dt")
        .filter(F.col("dt") > date_literal(sessions.earliest))
        .groupBy(*BAR_KEY)
        .agg(F.min("move").alias("move"), F.count("*").alias("moves"))
        .filter(F.col("moves") == 1)
        .drop("moves")
    )


def screen_forward_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 20,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Compare the forward returns of each date's picks with those of all other symbols."""
    picks = trend_screen_history(spark, data_dir, settings=settings)
    picks = materialize(picks.select(*BAR_KEY, F.lit(True).alias("picked")))
    return (
        read_stock_bars(spark, data_dir)
        .select(*BAR_KEY, series.forward_return(horizon).alias("gain"))
        .dropna()
        .join(picks, list(BAR_KEY), "left")
        .groupBy("dt", F.col("picked").isNotNull().alias("passed"))
        .agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("gain") > 0).alias("winners"),
            F.avg("gain").alias("mean_return"),
        )
    )


def pick_portfolio(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Backtest an equal-weighted portfolio of each date's picks against the benchmark.

    Picks are bought at the close and sold at their next close with no transaction costs; dates
    without picks are held in cash. From the first pick on, each series reports cumulative
    ``growth`` from 1 and ``drawdown`` from its running peak, both including the ``gain`` on
    positions opened that date.

    The screen uses unadjusted prices, but the picks' returns are split-adjusted. Missing or zero
    closes are forward-filled when computing returns.
    """
    bars = read_stock_bars(spark, data_dir)
    index_bars = read_index_bars(spark, data_dir)
    next_return = holding_return(1)
    picks = select_picks_by_variant(
        [settings], with_holding_value(bars), index_bars, {"gain": next_return}
    )
    last_valid_close = F.last(
        F.when(F.col("close") > 0, F.col("close")), ignorenulls=True
    )
    portfolio_returns = materialize(
        picks.groupBy("dt").agg(F.avg("gain").alias("picks"))
    )
    running_window = Window.partitionBy("series").orderBy("dt")
    peak = F.greatest(F.max("growth").over(running_window), F.lit(1.0))
    return (
        index_bars.filter(F.col("code") == settings.benchmark)
        .withColumn("holding_value", last_valid_close.over(series.cumulative_window()))
        .select("dt", next_return.alias("benchmark"))
        .filter(F.col("dt") >= portfolio_returns.agg(F.min("dt")).scalar())
        .join(portfolio_returns, "dt", "left")
        .unpivot("dt", ["picks", "benchmark"], "series", "gain")
        .fillna({"gain": 0.0})
        .withColumn("growth", F.product(1 + F.col("gain")).over(running_window))
        .withColumn("drawdown", F.col("growth") / peak - 1)
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    low_multiples: Sequence[float] = (1.1, 1.3, 1.5),
    high_floors: Sequence[float] = (0.65, 0.75, 0.85),
    top_ks: Sequence[int] = (25, 99, 250),
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Count the picks over the whole history for every combination of the given thresholds."""
    variants = [
        replace(settings, low_multiple=low_multiple, high_floor=high_floor, top_k=top_k)
        for low_multiple, high_floor, top_k in product(
            low_multiples, high_floors, top_ks
        )
    ]
    bars = read_stock_bars(spark, data_dir)
    index_bars = read_index_bars(spark, data_dir)
    counts = (
        select_picks_by_variant(variants, bars, index_bars)
        .groupBy("variant")
        .agg(
            F.count("*").alias("picks"),
            F.count_distinct("code").alias("codes"),
            F.count_distinct("dt").alias("dates"),
        )
    )
    return (
        spark.range(1)
        .select(F.inline(settings_array(variants)))
        .join(counts, "variant", "left")
        .select(
            "low_multiple",
            "high_floor",
            F.col("top_k").alias("k"),
            "picks",
            "codes",
            "dates",
        )
        .fillna(0, ["picks", "codes", "dates"])
    )


def factor_decile_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 20,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Compute the mean forward return per date for each relative strength and momentum decile."""
    bars = read_stock_bars(spark, data_dir)
    factors = FactorSet(
        {
            "rs": RelativeStrength(
                read_index_bars(spark, data_dir), settings.benchmark
            ),
            "sma_momentum": Momentum(settings.momentum_period),
        }
    )
    history = factors.register("gain", series.forward_return(horizon)).history(bars)
    factor_values = history.unpivot(
        [*BAR_KEY, "gain"], factors.names, "factor", "value"
    )
    return (
        with_rank_counts(
            factor_values, "value", ["factor", "dt"], sizes=bars.groupBy("dt").count()
        )
        .filter(F.col("gain").isNotNull())
        .groupBy("factor", "dt", quantile_number(10).alias("decile"))
        .agg(F.count("*").alias("bars"), F.avg("gain").alias("mean_return"))
    )
