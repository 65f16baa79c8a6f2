"""Cross-sectional ranking. Each date has one row per symbol, so full per-date sorts are avoided.

Null and NaN values are not ranked, and top-k ties are broken by ascending code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsieve.functions.numeric import not_nan
from barsieve.limits import TASK_ROWS, broadcast_if_small, limit
from barsieve.operators.slicing import with_slices
from barsieve.operators.spreading import repartition_by_keys
from barsieve.sources.scratch import materialize

_TOP_K_BUCKETS = 256


def top_symbols(snapshot: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest value. Each task emits only its local top ``k``."""
    if k > limit(snapshot.sparkSession, TASK_ROWS):
        snapshot = materialize(snapshot)
        return snapshot.filter(among_top(snapshot, F.col(value_col), k))
    valid_df = snapshot.filter(not_nan(F.col(value_col)).isNotNull())
    return valid_df.orderBy(F.desc(value_col), "code").limit(k)


def top_per_group(
    df: DataFrame, value_col: str, k: int, group_cols: Sequence[str] = ("dt",)
) -> DataFrame:
    """Return the top ``k`` rows of each group by value, with their 1-based rank as ``place``.

    Each task's local top ``k`` per group is merged into a fixed number of buckets, and only each
    bucket's top ``k`` reaches the final ranking. The result is independent of bucket assignment.
    """

    def select_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc(value_col), "code")
        return candidates.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= k
        )

    valid_df = df.filter(not_nan(F.col(value_col)).isNotNull())
    bucketed_df = valid_df.withColumn("_heat", F.spark_partition_id() % _TOP_K_BUCKETS)
    return select_top_k(
        select_top_k(bucketed_df, *group_cols, "_heat").drop("_heat"), *group_cols
    )


def with_rank_counts(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = ("dt",),
    *,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Drop null values and add ``peers`` (group size) and ``lower`` (count of smaller values).

    Both counts are exact. Group sizes are computed first, and if any group is too large for one
    task, ranking is done in slices. If ``df`` is expensive to compute, pass ``sizes``: any
    DataFrame whose ``count`` column gives an upper bound for each group.
    """
    sizes = df.groupBy(*group_cols).count() if sizes is None else sizes
    max_group_size, total_rows = (
        size or 0 for size in sizes.agg(F.max("count"), F.sum("count")).first()
    )
    df = df.filter(F.col(value_col).isNotNull())
    if max_group_size > limit(df.sparkSession, TASK_ROWS):
        return _rank_counts_by_slice(materialize(df), total_rows, value_col, group_cols)
    rank_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return repartition_by_keys(df, total_rows, *group_cols).withColumns(
        {
            "lower": F.rank().over(rank_window).cast("long") - 1,
            "peers": F.count("*").over(group_window),
        }
    )


def _rank_counts_by_slice(
    df: DataFrame, total_rows: int, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    sliced_df = with_slices(df, group_cols, value_col, "code")
    slice_key = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    offsets = materialize(
        sliced_df.groupBy(*slice_key)
        .count()
        .select(
            *slice_key,
            (
                F.sum("count").over(group_window.orderBy("_slice")) - F.col("count")
            ).alias("_offset"),
            F.sum("count").over(group_window).alias("peers"),
        )
    )
    # Odd slices contain a single value, so every row has local rank 1 and can be salted by code.
    salt = F.when(F.col("_slice") % 2 == 1, F.col("code"))
    rank_in_slice = F.rank().over(
        Window.partitionBy(*slice_key, "_lane").orderBy(value_col)
    )
    return (
        repartition_by_keys(
            sliced_df.withColumn("_lane", salt), total_rows, *slice_key, "_lane"
        )
        .withColumn("_rank", rank_in_slice)
        .join(broadcast_if_small(offsets, offsets.count()), slice_key)
        .select(
            *df.columns, (F.col("_offset") + F.col("_rank") - 1).alias("lower"), "peers"
        )
    )


def rating() -> Column:
    """Convert rank counts to a rating from 1 (lowest) to 99 (highest); a group of one rates 1."""
    return F.expr("CAST(1 + (98 * lower) DIV greatest(peers - 1, 1) AS INT)")


def quantile_number(num_quantiles: int) -> Column:
    """Convert rank counts to a quantile from 1 to ``num_quantiles``. Ties share a quantile."""
    return F.expr(f"CAST(1 + ({num_quantiles} * lower) DIV peers AS INT)")


def among_top(snapshot: DataFrame, value: Column, k: int) -> Column:
    """Build a predicate for rows whose value is in the top ``k`` of the whole ``snapshot``.

    Each row is compared with the cutoff row, so the predicate composes with any other column and
    other rules never affect top-k membership. Finding the cutoff takes an extra scan of the
    snapshot; materialize it first if it is expensive to compute.
    """
    value = not_nan(value)
    sort_key = F.struct((0.0 - value).alias("negated"), "code")
    candidates = snapshot.filter(value.isNotNull()).select(
        "dt", "code", sort_key.alias("order")
    )
    if k <= limit(snapshot.sparkSession, TASK_ROWS):
        top_df = candidates.orderBy("order").limit(k)
    else:
        ranked_df = with_rank_counts(candidates, "order")
        top_df = ranked_df.filter(F.col("lower") < float(k))
    return value.isNotNull() & (sort_key <= top_df.agg(F.max("order")).scalar())
