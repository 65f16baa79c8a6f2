"""Walk-forward tuning of the screen's windows and thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsieve.functions.series import shift
from barsieve.operators.splits import holding_return, with_holding_value
from barsieve.operators.uptrend import (
    UptrendScreen,
    select_picks_by_variant,
    settings_array,
)
from barsieve.sources.tables import read_index_bars, read_stock_bars

_TUNED_PARAMS = (
    "fast_window",
    "medium_window",
    "slow_window",
    "low_multiple",
    "high_floor",
    "top_k",
)


def walk_forward_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[tuple[int, int, int]] = (
        (20, 60, 100),
        (30, 100, 150),
        (50, 150, 200),
    ),
    low_multiples: Sequence[float] = (1.1, 1.3),
    high_floors: Sequence[float] = (0.75, 0.9),
    top_ks: Sequence[int] = (25, 99),
    train_months: int = 4,
    horizon: int = 20,
    prior_picks: int = 30,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Grid search settings on the months before each test month and report out-of-sample results.

    Settings are scored by their picks' mean return over ``horizon`` bars, shrunk toward zero by
    ``prior_picks`` zero-return pseudo-observations to avoid overfitting small samples. Training
    uses only returns realized before the test month began. Each row holds the selected settings,
    their train and test performance, and the test performance of the untuned ``settings`` as a
    baseline. Returns are holding-period returns, so splits and invalid closes have no effect.
    """
    grid = (
        replace(settings, **dict(zip(_TUNED_PARAMS, (*window_sizes, *thresholds))))
        for window_sizes, *thresholds in product(
            windows, low_multiples, high_floors, top_ks
        )
    )
    # The untuned screen comes first, so it is the baseline and wins ties.
    variants = list(dict.fromkeys([settings, *grid]))
    bars = read_stock_bars(spark, data_dir)
    index_bars = read_index_bars(spark, data_dir)
    outcome_cols = {"gain": holding_return(horizon), "sold_on": shift("dt", -horizon)}
    picks = select_picks_by_variant(
        variants, with_holding_value(bars), index_bars, outcome_cols
    )

    score = F.round(F.try_divide("train_gain", F.col("train_picks") + prior_picks), 10)
    month_window = Window.partitionBy("test_start")

    def get_baseline_value(name: str) -> Column:
        return F.max(F.when(F.col("variant") == 0, F.col(name))).over(month_window)

    return (
        _aggregate_monthly_performance(picks, train_months)
        .withColumns(
            {
                "place": F.row_number().over(
                    month_window.orderBy(score.desc(), "variant")
                ),
                "baseline_picks": F.coalesce(
                    get_baseline_value("test_picks"), F.lit(0)
                ),
                "baseline_gain": get_baseline_value("test_gain"),
            }
        )
        .filter((F.col("place") == 1) & (F.col("train_picks") > 0))
        .filter(F.col("test_start") <= bars.agg(F.max("dt")).scalar())
        .withColumn("settings", F.get(settings_array(variants), "variant"))
        .select(
            F.add_months("test_start", -train_months).alias("train_start"),
            "test_start",
            *(f"settings.{name}" for name in _TUNED_PARAMS),
            *_performance_columns("train"),
            *_performance_columns("test"),
            *_performance_columns("baseline"),
        )
    )


def _aggregate_monthly_performance(picks: DataFrame, train_months: int) -> DataFrame:
    """Aggregate the count and total return of train and test picks per variant and test month."""
    gain = F.col("gain")
    split_conds = {
        "train": (F.col("months_later") > 0) & (F.col("sold_on") < F.col("test_start")),
        "test": F.col("months_later") == 0,
    }
    return (
        picks.filter(gain.isNotNull())
        .withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(train_months)))
        )
        .withColumn("test_start", F.add_months(F.trunc("dt", "month"), "months_later"))
        .groupBy("test_start", "variant")
        .agg(
            *(
                F.count_if(cond).alias(f"{name}_picks")
                for name, cond in split_conds.items()
            ),
            *(
                F.sum(F.when(cond, gain)).alias(f"{name}_gain")
                for name, cond in split_conds.items()
            ),
        )
    )


def _performance_columns(name: str) -> list[Column]:
    mean_return = F.try_divide(f"{name}_gain", f"{name}_picks")
    return [F.col(f"{name}_picks"), mean_return.alias(f"{name}_mean_return")]
