"""Measure return co-movement across the market and among the screen's leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsieve.limits import broadcast_if_small
from barsieve.operators.comovement import (
    first_principal_component,
    find_correlated_groups,
    build_return_vectors,
    find_similar_pairs,
)
from barsieve.operators.factors import with_returns
from barsieve.operators.ranking import top_symbols
from barsieve.plans.snapshots import rs_factor
from barsieve.schemas import BENCHMARK
from barsieve.sources.scratch import materialize
from barsieve.sources.tables import read_stock_bars


def approx_comoving_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    returns: int = 120,
    min_correlation: float = 0.9,
) -> DataFrame:
    """Find symbol pairs with highly correlated recent returns, without comparing all pairs.

    Returned pairs and correlations are exact; at worst about 1% of true pairs may be missed.
    """
    vectors = build_return_vectors(read_stock_bars(spark, data_dir), returns)
    return find_similar_pairs(vectors, returns, min_correlation)


def market_component(
    spark: SparkSession, data_dir: str, *, returns: int = 120
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of recent returns."""
    return first_principal_component(
        build_return_vectors(read_stock_bars(spark, data_dir), returns), returns
    )


def leader_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 99,
    min_dates: int = 60,
    min_correlation: float = 0.5,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Cluster the top ``k`` relative-strength leaders by return correlation."""
    top_ranked = top_symbols(rs_factor(spark, data_dir, benchmark=benchmark), "rs", k)
    leaders = broadcast_if_small(materialize(top_ranked.select("code")), k)
    bars = read_stock_bars(spark, data_dir).join(leaders, "code", "left_semi")
    return find_correlated_groups(
        with_returns(bars, "gain"), min_dates, min_correlation
    )
