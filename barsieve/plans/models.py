"""Models fitted on prices relative to their moving averages and 52-week high."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.arguments import as_date
from barsieve.functions.dates import date_literal
from barsieve.functions.series import shift
from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import Extreme, MovingAverage
from barsieve.operators.learning import (
    fit_kmeans,
    fit_logistic_regression,
    fit_least_squares,
)
from barsieve.operators.uptrend import all_of
from barsieve.schemas import BAR_KEY
from barsieve.sources.scratch import materialize
from barsieve.sources.tables import read_stock_bars

# Each feature is computed as close / level - 1.
_LEVELS = {
    "x50": MovingAverage(50),
    "x200": MovingAverage(200),
    "xhigh": Extreme("high", 52),
}
_FEATURES = list(_LEVELS)

# Splits and bad prices produce outliers, so features are clipped to +/- this limit.
_FEATURE_LIMIT = 0.5


def trend_stage_clusters(
    spark: SparkSession, data_dir: str, *, stages: int = 4
) -> DataFrame:
    """Cluster valid bars into trend stages with k-means, numbered from 0 (weakest) upward."""
    features = materialize(
        _clip_features(_build_trend_features(read_stock_bars(spark, data_dir), {}))
    )
    return features.withColumn("stage", fit_kmeans(features, _FEATURES, "x200", stages))


def rise_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: date | str = "2024-02-29",
    horizon: int = 20,
    ridge: float = 0.02,
    grid: float = 0.01,
) -> DataFrame:
    """Predict the probability of a higher close in ``horizon`` bars for bars after ``train_until``.

    The model trains only on bars whose label was known by that date. The features are correlated,
    so a small ``ridge`` penalty stabilizes the coefficients when there are few symbols. Training
    uses every eligible bar, with features rounded to ``grid``; scoring uses unrounded features.
    """
    cutoff = date_literal(as_date(train_until))
    labels = {
        "rose": shift("close", -horizon) > F.col("close"),
        "is_known": shift("dt", -horizon) <= cutoff,
    }
    features = materialize(
        _clip_features(_build_trend_features(read_stock_bars(spark, data_dir), labels))
    )
    train_df = features.filter(F.col("is_known") & F.col("rose").isNotNull())
    probability = fit_logistic_regression(
        train_df, _FEATURES, "rose", ridge=ridge, grid=grid
    )
    scoring_df = features.filter(F.col("dt") > cutoff)
    return scoring_df.select(*BAR_KEY, "rose", probability.alias("probability"))


def factor_return_regression(
    spark: SparkSession, data_dir: str, *, horizon: int = 20, min_bars: int = 8
) -> DataFrame:
    """Fit a cross-sectional regression of forward returns on the trend features for each date."""
    labels = {"gain": F.try_divide(shift("close", -horizon), F.col("close")) - 1}
    features = _build_trend_features(read_stock_bars(spark, data_dir), labels).dropna()
    fits = fit_least_squares(features, "dt", _FEATURES, "gain").filter(
        F.col("rows") >= min_bars
    )
    return fits.toDF("dt", "bars", "intercept", "b_sma50", "b_sma200", "b_high52", "r2")


def _build_trend_features(bars: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Compute ``labels`` on all bars, then features for those with a positive close and levels."""
    return (
        FactorSet(_LEVELS)
        .history(bars)
        .withColumns(dict(labels))
        .filter(all_of(F.col(name) > 0 for name in ("close", *_LEVELS)))
        .withColumns({name: F.try_divide("close", name) - 1 for name in _LEVELS})
        .select(*BAR_KEY, *_FEATURES, *labels)
    )


def _clip_features(features: DataFrame) -> DataFrame:
    lower_bound = F.lit(-_FEATURE_LIMIT)
    upper_bound = F.lit(_FEATURE_LIMIT)
    clipped = {
        name: F.least(F.greatest(name, lower_bound), upper_bound) for name in _FEATURES
    }
    return features.withColumns(clipped)
