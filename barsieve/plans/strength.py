"""Relative strength against the benchmark over the full history: ratios, ranks, ratings, beta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.functions.numeric import varies
from barsieve.limits import broadcast_if_small
from barsieve.operators.clipping import clip_outliers
from barsieve.operators.factors import benchmark_returns, with_returns
from barsieve.operators.ranking import rating, top_per_group, with_rank_counts
from barsieve.operators.uptrend import relative_strength_history
from barsieve.schemas import BAR_KEY, BENCHMARK
from barsieve.sources.tables import read_index_bars, read_stock_bars


def read_strength(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return ``(dt, code, rs)`` for every stock bar in ``data_dir``."""
    bars = read_stock_bars(spark, data_dir)
    index_bars = read_index_bars(spark, data_dir)
    return relative_strength_history(bars, index_bars, benchmark)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide every stock bar's return by that of each index with a bar on the same date.

    Returns are computed before the date join, so after a gap a multi-day return is compared with
    a single-day return.
    """
    index_bars = read_index_bars(spark, data_dir)
    index_returns = with_returns(index_bars, "index_return").withColumnRenamed(
        "code", "benchmark"
    )
    return (
        with_returns(read_stock_bars(spark, data_dir), "stock_return")
        .join(broadcast_if_small(index_returns, index_bars.count()), "dt")
        .select(*BAR_KEY, "benchmark", "stock_return", "index_return")
        .withColumn("rs", F.try_divide("stock_return", "index_return"))
    )


def paired_returns(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Inner join stock returns to benchmark returns on date."""
    index_returns = benchmark_returns(read_index_bars(spark, data_dir), benchmark)
    stock_returns = with_returns(read_stock_bars(spark, data_dir), "stock_return")
    return stock_returns.select(*BAR_KEY, "stock_return").join(
        F.broadcast(index_returns), "dt"
    )


def strongest_by_date(
    spark: SparkSession, data_dir: str, *, k: int = 99, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return the top ``k`` symbols by relative strength for each date."""
    return top_per_group(read_strength(spark, data_dir, benchmark), "rs", k)


def rs_rating(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Rate every symbol on every date from 1 to 99 by its exact relative strength rank."""
    date_counts = read_stock_bars(spark, data_dir).groupBy("dt").count()
    ranked = with_rank_counts(
        read_strength(spark, data_dir, benchmark), "rs", sizes=date_counts
    )
    return ranked.select(*BAR_KEY, "rs", rating().alias("rating"))


def rs_outlier_clipping(
    spark: SparkSession,
    data_dir: str,
    *,
    deviations: float = 4.0,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute each date's relative strength range after iterative sigma clipping of outliers."""
    clipped = clip_outliers(read_strength(spark, data_dir, benchmark), "rs", deviations)
    return clipped.toDF("dt", "bars", "kept", "rounds", "mean_rs", "min_rs", "max_rs")


def benchmark_beta(
    spark: SparkSession,
    data_dir: str,
    *,
    min_pairs: int = 20,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute beta and correlation against the benchmark's returns per symbol and quarter."""
    stock_col = "stock_return"
    index_col = "index_return"
    covariance = F.when(varies(stock_col), F.covar_pop(stock_col, index_col)).otherwise(
        0.0
    )
    beta = F.try_divide(covariance, F.var_pop(index_col))
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(stock_col) * F.var_pop(index_col))
    )
    return (
        paired_returns(spark, data_dir, benchmark=benchmark)
        .dropna()
        .groupBy("code", F.trunc("dt", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(varies(index_col), beta).alias("beta"),
            F.when(varies(index_col) & varies(stock_col), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("pairs") >= min_pairs)
    )
