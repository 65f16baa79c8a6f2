"""Shard rows by jump consistent hashing, using only built-in Spark functions.

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. When
shards are added, the only rows that move are the proportional share assigned to the new shards. See
Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.limits import TASK_ROWS, broadcast_if_small, limit
from barsieve.sources.scratch import written

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# Spark raises an error on overflow, so the generator works on 32-bit halves. Treating the
# multiplier's lower half as negative makes every product fit in a long.
_HIGH = (_MULTIPLIER >> 32) + 1
_LOW = _MULTIPLIER % 2**32 - 2**32
_LOW_32_MASK = 2**32 - 1

# A key needs about ln(num_shards) jumps. None of the 2^64 keys is expected to reach this limit.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``."""
    require_count("shards", num_shards)

    def build_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "ahead": next_shard}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        low = state["low"] * _LOW + 1
        cross_terms = _low_32_bits(state["high"] * _LOW) + _low_32_bits(
            state["low"] * _HIGH
        )
        high = _low_32_bits(F.shiftright(low, 32) + cross_terms)
        next_shard = (state["ahead"] + 1) * (2.0**31 / (F.shiftright(high, 1) + 1))
        next_state = build_state(high, _low_32_bits(low), state["ahead"], next_shard)
        return F.when(state["ahead"] < num_shards, next_state).otherwise(state)

    initial_state = build_state(
        F.shiftrightunsigned(key, 32), _low_32_bits(key), F.lit(0), F.lit(0)
    )
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(
        jumps, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_LOW_32_MASK)


def key_to_shard(key: Column | str, num_shards: int) -> Column:
    """Map a key of any type to its shard. Null is hashed like any other key."""
    return jump_hash(F.xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the contiguous 0-based row index within the shard.

    Slots are ordered by a hash of the whole row, so each shard has a deterministic pseudorandom
    order. Rows with equal keys, including nulls, share a shard; duplicate rows get separate slots.
    Existing ``shard`` and ``slot`` columns are replaced, and empty input returns no rows.

    To avoid sorting a whole shard in one task, each shard is split into buckets that are numbered
    in parallel and offset by the sizes of the preceding buckets. ``df`` is scanned three times.
    """
    df = df.drop("shard", "slot")
    num_buckets = df.count() // (num_shards * limit(df.sparkSession, TASK_ROWS)) + 1
    hashable_cols = [
        df[i] for i, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    ]
    bucketed = df.select(
        F.struct("*").alias("row"),
        key_to_shard(key, num_shards).alias("shard"),
        F.xxhash64(F.lit("slot"), *hashable_cols).alias("order"),
    ).withColumn("part", F.pmod("order", F.lit(num_buckets)))

    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    bucket_sizes = bucketed.groupBy("shard", "part").count()
    offsets = written(
        bucket_sizes.select(
            "shard", "part", (cumulative_count - F.col("count")).alias("offset")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("order")
    )
    joined = bucketed.join(
        broadcast_if_small(offsets, num_shards * num_buckets), ["shard", "part"]
    )
    return joined.select(
        "row.*", "shard", (F.col("offset") + row_number - 1).alias("slot")
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their new ``shard``."""
    require_count("grown", new_num_shards, num_shards)
    return df.withColumn("shard", key_to_shard(key, new_num_shards)).filter(
        F.col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded = assign_shards(df, num_shards, key)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
