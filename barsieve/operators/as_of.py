"""As-of joins of sparse factor values onto daily bars.

Values are rows of ``(seq, factor, dt, code, factor_value)``. The effective value for a date is the
latest one on or before it, with restatements resolved by the highest ``seq``. If that value is
null, NaN or infinite, the factor is null; there is no fallback to an older value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.functions.numeric import finite
from barsieve.functions.series import symbol_window
from barsieve.operators.spreading import repartition_by_keys


def join_values_as_of(
    bars: DataFrame,
    values: DataFrame,
    factors_by_col: Mapping[str, str],
    num_rows: int | None = None,
) -> DataFrame:
    """As-of join factors onto bars. ``factors_by_col`` maps output columns to factor names.

    Values are unioned with the bars and forward-filled, which avoids join fan-out.
    The bars are counted unless ``num_rows`` is provided.
    """
    timeline = bars.withColumn("_is_bar", F.lit(True)).unionByName(
        _latest_values_per_day(values, factors_by_col), allowMissingColumns=True
    )
    # The default window frame includes all rows of the current date, so values apply the same day.
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(symbol_window())
        for name in factors_by_col
    }
    return (
        repartition_by_keys(
            timeline, bars.count() if num_rows is None else num_rows, "code"
        )
        .withColumns(forward_filled)
        .filter("_is_bar")
        .select(
            *bars.columns, *(finite(F.col(name)).alias(name) for name in factors_by_col)
        )
    )


def get_values_as_of(
    as_of_date: Column, values: DataFrame, factors_by_col: Mapping[str, str]
) -> DataFrame:
    """Return one row per code with the factor values effective on ``as_of_date``."""
    daily_values = _latest_values_per_day(
        values.filter(F.col("dt") <= as_of_date), factors_by_col
    )

    def get_latest_value(name: str) -> Column:
        return finite(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("dt")))
        ).alias(name)

    return daily_values.groupBy("code").agg(*map(get_latest_value, factors_by_col))


def _latest_values_per_day(
    values: DataFrame, factors_by_col: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per code and date, keeping each factor's latest restatement.

    Null means the factor has no row on that date; NaN means it has a row with a missing value.
    """
    value_or_nan = F.coalesce("factor_value", F.lit(math.nan))
    latest_values = [
        F.max_by(value_or_nan, F.when(F.col("factor") == factor, F.col("seq"))).alias(
            name
        )
        for name, factor in factors_by_col.items()
    ]
    is_relevant = (
        F.col("factor").isin(*factors_by_col.values()) & F.col("code").isNotNull()
    )
    return values.filter(is_relevant).groupBy("code", "dt").agg(*latest_values)
