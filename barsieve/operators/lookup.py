"""Lookup joins for feeds whose join key may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsieve.limits import BROADCAST_ROWS, TASK_ROWS, broadcast_if_small, limit
from barsieve.sources.scratch import written


def look_up(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a stored ``lookup_df`` with one row per key. ``df`` may be deduplicated.

    A small lookup table is broadcast, and a larger one is joined with ``salted_join``.
    """
    if lookup_df.count() <= limit(df.sparkSession, BROADCAST_ROWS):
        return df.join(F.broadcast(lookup_df), key)
    return salted_join(df.distinct(), lookup_df, key)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per key, salting the hot keys in ``df``.

    A hot key gets one salt value per task needed for its rows. ``df`` is read up to three times.
    """
    rows_per_task = limit(df.sparkSession, TASK_ROWS)
    if df.count() <= rows_per_task:
        return df.join(lookup_df, key, how)
    required_salts = F.ceil(F.count("*") / rows_per_task)
    hot_keys = written(
        df.groupBy(key).agg(required_salts.alias("_lanes")).filter("_lanes > 1")
    )
    hot_keys = broadcast_if_small(hot_keys, hot_keys.count())
    num_salts = F.coalesce("_lanes", F.lit(1))
    salt = F.pmod(F.xxhash64(*df.columns), num_salts).alias("_lane")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_lane")
    salted_df = df.join(hot_keys, key, "left").select(*df.columns, salt)
    replicated_df = lookup_df.join(hot_keys, key, "left").select(
        *lookup_df.columns, all_salts
    )
    return salted_df.join(replicated_df, [key, "_lane"], how).drop("_lane")
