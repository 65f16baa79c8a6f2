"""Range-partition groups that are too large for one task into ordered slices.

Window functions then run per slice, and a small table of slice totals combines the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsieve.functions.planning import prevent_inlining
from barsieve.limits import BROADCAST_ROWS, TASK_ROWS, broadcast_if_small, limit
from barsieve.sources.scratch import materialize


def with_bucket_index(
    df: DataFrame, value_col: str, bounds_col: str, max_bounds: int, output_col: str
) -> DataFrame:
    """Add the count of items below ``value_col`` in sorted array ``bounds_col``, by binary search."""
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(max_bounds.bit_length())):
        step = 1 << power
        is_below = F.get(bounds_col, index + (step - 1)) < F.col(value_col)
        df = df.withColumn(
            output_col,
            prevent_inlining(F.when(is_below, index + step).otherwise(index)),
        )
    return df


def with_slices(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``_slice``, an index that is non-decreasing in ``value_col`` within each group.

    Slice boundaries are sampled by hashing ``id_col``, which identifies rows within a group. They
    therefore adapt to any distribution and are deterministic across task retries.
    Rows equal to a boundary get their own odd-numbered slice, which isolates heavily skewed
    values where they need no sorting. ``df`` is scanned three times.
    """
    spark = df.sparkSession
    # Slices exceed the per-task size only if the boundaries would otherwise be too large to broadcast.
    sample_interval = max(
        limit(spark, TASK_ROWS) // 4, 4 * df.count() // limit(spark, BROADCAST_ROWS), 1
    )
    sample_df = df.filter(
        F.pmod(F.xxhash64(*group_cols, id_col), F.lit(sample_interval)) == 0
    )
    sorted_values = F.sort_array(F.collect_set(value_col))
    bounds_df = materialize(
        sample_df.groupBy(*group_cols).agg(sorted_values.alias("_cuts"))
    )
    max_bounds, total_bounds = bounds_df.agg(
        F.max(F.size("_cuts")), F.sum(F.size("_cuts"))
    ).first()
    max_bounds = max_bounds or 0
    total_bounds = total_bounds or 0

    joined_df = df.join(
        broadcast_if_small(bounds_df, total_bounds), list(group_cols), "left"
    )
    bucketed_df = with_bucket_index(joined_df, value_col, "_cuts", max_bounds, "_below")
    is_boundary = F.coalesce(
        F.get("_cuts", F.col("_below")) == F.col(value_col), F.lit(False)
    )
    sliced_df = bucketed_df.withColumn(
        "_slice", 2 * F.col("_below") + is_boundary.cast("int")
    )
    return sliced_df.drop("_cuts", "_below")
