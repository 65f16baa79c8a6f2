"""Jobs that use mergeable sketches and partial aggregates to avoid a full sort or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import Extreme
from barsieve.operators.ranking import rating
from barsieve.operators.slicing import with_bucket_index
from barsieve.plans.strength import read_strength
from barsieve.schemas import BAR_KEY, BENCHMARK
from barsieve.sources.scratch import materialize
from barsieve.sources.tables import read_stock_bars, read_table

# Approximate quantiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 500

# Number of equal-frequency buckets per date; each spans less than one rating point.
_RATING_BANDS = 128

# 2**14 registers count distinct codes with a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_rs_rating(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Rate every bar from 1 to 99 by relative strength, within two points of the exact rating.

    Bars are bucketed against a fixed number of daily quantiles, which avoids shuffling them by
    date. The quantiles are materialized first so that all tasks and retries use the same values.
    """
    strength = materialize(read_strength(spark, data_dir, benchmark).dropna())
    probabilities = [band / _RATING_BANDS for band in range(1, _RATING_BANDS)]
    boundaries = _approx_quantiles("rs", probabilities).alias("cuts")
    daily_quantiles = materialize(
        strength.groupBy("dt").agg(boundaries, F.count("*").alias("peers"))
    )
    with_quantiles = strength.join(F.broadcast(daily_quantiles), "dt")
    bucketed = with_bucket_index(
        with_quantiles, "rs", "cuts", len(probabilities), "band"
    )
    lower_peer_count = F.ceil(F.col("band") * F.col("peers") / _RATING_BANDS)
    return bucketed.withColumn("lower", lower_peer_count).select(
        *BAR_KEY, "rs", rating().alias("rating")
    )


def approx_factor_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    weeks: int = 52,
) -> DataFrame:
    """Estimate daily quantiles of the close's ratio to its high and low over trailing ``weeks``."""
    ratios = {
        "near_high": F.try_divide("close", "peak"),
        "off_low": F.try_divide("close", "trough"),
    }
    factors = FactorSet(
        {"peak": Extreme("high", weeks), "trough": Extreme("low", weeks), **ratios}
    )
    quantiles = _approx_quantiles("value", [percent / 100 for percent in percents])
    quantiles_by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return (
        factors.history(read_stock_bars(spark, data_dir))
        .unpivot("dt", list(ratios), "factor", "value")
        .dropna()
        .groupBy("dt", "factor")
        .agg(F.count("*").alias("n"), quantiles.alias("estimates"))
        .select("*", F.explode(quantiles_by_percent).alias("percent", "estimate"))
        .select("dt", "factor", "percent", "n", "estimate")
    )


def approx_active_symbols(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = (1, 4, 52)
) -> DataFrame:
    """Estimate each date's distinct count of traded symbols over trailing ``spans``, in weeks.

    A single pass builds a HyperLogLog sketch per day. Daily sketches are merged into trailing
    7-day sketches, and consecutive non-overlapping weeks are then merged into the longer spans.
    """
    traded_code_hash = F.when(F.col("volume") > 0, F.xxhash64("code"))
    by_day = read_stock_bars(spark, data_dir).groupBy("dt")
    daily_sketches = materialize(
        by_day.agg(F.hll_sketch_agg(traded_code_hash, _HLL_PRECISION).alias("sketch"))
    )
    merged_sketch = F.hll_union_agg("sketch")

    def replicate_forward(
        sketches: DataFrame, step_days: int, num_copies: Column
    ) -> DataFrame:
        replicated = sketches.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), num_copies - 1))
        )
        return replicated.withColumn("dt", F.date_add("dt", step_days * F.col("copy")))

    weekly_sketches = (
        replicate_forward(daily_sketches, 1, F.lit(7))
        .groupBy("dt")
        .agg(merged_sketch.alias("sketch"))
    )
    return (
        replicate_forward(
            weekly_sketches.withColumn("weeks", F.explode(F.lit(list(spans)))),
            7,
            F.col("weeks"),
        )
        .join(F.broadcast(daily_sketches.select("dt")), "dt", "left_semi")
        .groupBy("dt", "weeks")
        .agg(F.hll_sketch_estimate(merged_sketch).alias("symbols"))
    )


def busiest_symbols(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find the symbols that account for at least ``min_percent`` of a session's fetched rows.

    The counts are exact. Map-side aggregation reduces a hot key to one shuffled row per task.
    """
    updates = read_table(spark, data_dir, "bar_updates")
    daily_totals = updates.groupBy("dt").agg(F.count("*").alias("total"))
    return (
        updates.groupBy(*BAR_KEY)
        .agg(F.count("*").alias("updates"))
        .join(F.broadcast(daily_totals), "dt")
        .filter(F.col("updates") * 100 >= F.col("total") * min_percent)
    )


def _approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    sql_literals = ", ".join(f"{probability!r}D" for probability in probabilities)
    return F.percentile_approx(column, F.expr(f"array({sql_literals})"), _RANK_ACCURACY)
