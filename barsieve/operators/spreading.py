"""Repartitioning helpers that scale the number of shuffle partitions with the row count.

By default Spark uses a fixed number of partitions and coalesces them by compressed size, down to
one per core. The memory a task needs to sort its rows then grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.limits import BROADCAST_ROWS, SHUFFLE_ROWS, limit


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows, rounded up so that no core is idle."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * limit(spark, SHUFFLE_ROWS))), 1)


def repartition_by_keys(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, which must not be heavily skewed.

    Downstream windows, joins and aggregations on these keys need no additional shuffle.
    """
    spark = df.sparkSession
    if row_count <= limit(spark, SHUFFLE_ROWS):
        return df.repartition(*keys)
    return df.repartition(estimate_num_partitions(spark, row_count), *keys)


def broadcast_or_shuffle_join(
    left: DataFrame,
    right: DataFrame,
    right_row_count: int,
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join by broadcasting ``right`` if it is small, otherwise by repartitioning both sides."""
    if right_row_count <= limit(left.sparkSession, BROADCAST_ROWS):
        return left.join(F.broadcast(right), join_key, how)
    total_rows = left.count() + right_row_count
    return repartition_by_keys(left, total_rows, join_key).join(
        repartition_by_keys(right, total_rows, join_key), join_key, how
    )


def repartition_skewed_groups(
    df: DataFrame, group_col: str, group_sizes: Mapping[Any, int], id_col: str
) -> DataFrame:
    """Repartition by ``group_col``, salting groups that are too large for one task.

    ``group_sizes`` maps each group to its row count; ``id_col`` identifies rows within a group.
    """
    max_rows = limit(df.sparkSession, SHUFFLE_ROWS)
    total_rows = sum(group_sizes.values())
    skewed_keys = [key for key, size in group_sizes.items() if size > max_rows]
    if not skewed_keys:
        return repartition_by_keys(df, total_rows, group_col)
    salt = F.pmod(
        F.xxhash64(id_col), F.lit(math.ceil(max(group_sizes.values()) / max_rows))
    )
    return repartition_by_keys(
        df, total_rows, group_col, F.when(F.col(group_col).isin(skewed_keys), salt)
    )
