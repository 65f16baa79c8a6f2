"""Iterative sigma clipping of outliers per date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsieve.functions.numeric import varies
from barsieve.sources.scratch import materialize


def clip_outliers(df: DataFrame, value_col: str, num_stddevs: float) -> DataFrame:
    """Drop values over ``num_stddevs`` standard deviations from the daily mean until none remain.

    Return one row per date with the number of input ``values``, the number ``kept``, the number of
    ``passes`` that dropped any, and the ``mean``, ``min`` and ``max`` of the retained values.

    The retained values always form a range, so the input is materialized once and each pass
    aggregates it into one summary per unconverged date. No date is collected into a single task.
    """
    if num_stddevs <= 1:
        raise ValueError(
            "clipping at one standard deviation or less could drop every value"
        )
    values = materialize(df.select("dt", value_col).dropna())
    is_in_bounds = F.col(value_col).between(F.col("floor"), F.col("ceiling"))
    pass_stats = [materialize(_compute_daily_bounds(values, value_col, num_stddevs))]
    while not (unconverged := pass_stats[-1].filter("has_outliers")).isEmpty():
        with_bounds = values.join(
            F.broadcast(unconverged.select("dt", "floor", "ceiling")), "dt"
        )
        pass_stats.append(
            materialize(
                _compute_daily_bounds(
                    with_bounds.filter(is_in_bounds), value_col, num_stddevs
                )
            )
        )
    return (
        reduce(DataFrame.unionByName, pass_stats)
        .groupBy("dt")
        .agg(
            F.max("kept").alias("values"),
            F.min("kept").alias("kept"),
            F.count_if("has_outliers").cast("int").alias("passes"),
            *(F.min_by(name, "kept").alias(name) for name in ("mean", "min", "max")),
        )
    )


def _compute_daily_bounds(
    values: DataFrame, value_col: str, num_stddevs: float
) -> DataFrame:
    """Compute per-date statistics and the ``floor`` and ``ceiling`` bounds for the next pass."""
    mean = F.avg(value_col)
    max_deviation = num_stddevs * F.stddev_pop(value_col)
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    exceeds_bounds = (min_value < mean - max_deviation) | (
        max_value > mean + max_deviation
    )
    return values.groupBy("dt").agg(
        F.count("*").alias("kept"),
        mean.alias("mean"),
        min_value.alias("min"),
        max_value.alias("max"),
        F.greatest(min_value, mean - max_deviation).alias("floor"),
        F.least(max_value, mean + max_deviation).alias("ceiling"),
        (varies(value_col) & exceeds_bounds).alias("has_outliers"),
    )
