"""Group-by operations over billions of small records, such as one per word in a corpus.

As a Spark row, a record of a few small integers takes about 20 bytes in a shuffle. To reduce this
overhead, each task packs its records into one compressed row per shard, and Spark groups those
rows. Within a task, records are stored as a ``uint64`` array of shape ``(fields, records)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.limits import TASK_ROWS, limit
from barsieve.llm.arrays import sizes_to_offsets

BLOCK_SCHEMA = "route long, block binary"

Records = np.ndarray | Sequence[np.ndarray]

# Maximum number of blocks per batch of records. Smaller blocks would compress poorly.
_FAN_OUT = 1024

# Number of records to partition at a time, chosen to fit in the CPU cache.
_CACHED_RECORDS = 1 << 15


def estimate_num_shards(spark: SparkSession, records: int) -> int:
    """Choose a shard count that fits each shard in a task and, given enough data, uses all cores."""
    task_rows = limit(spark, TASK_ROWS)
    parallelism = min(spark.sparkContext.defaultParallelism, 4 * records // task_rows)
    return max(records // (4 * task_rows) + 1, parallelism)


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard using its high bits."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def pack_blocks(routes: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack records into one block per route. Compresses best when the first field is ascending."""
    compressor = zstandard.ZstdCompressor(level=1)
    min_route = routes.min() if len(routes) else 0
    sorted_records, offsets = _sort_by_route(routes - min_route, records)
    blocks = {
        route: _compress_records(sorted_records[:, start:end], compressor)
        for route, (start, end) in enumerate(pairwise(offsets.tolist()), min_route)
        if start < end
    }
    columns = pa.array(blocks, pa.int64()), pa.array(blocks.values(), pa.binary())
    return pa.table(columns, names=["route", "block"])


def _sort_by_route(
    routes: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort records by route with a stable counting sort; return them with the route offsets."""
    offsets = sizes_to_offsets(np.bincount(routes))
    output = np.zeros(records.shape, np.uint64)
    cursors = offsets[:-1].copy()
    nonzero_fields = [
        (dst, src) for dst, src in zip(output, records) if src.max(initial=0)
    ]
    for start in range(0, len(routes), _CACHED_RECORDS):
        chunk = routes[start : start + _CACHED_RECORDS]
        order = start + np.argsort(
            chunk.astype(np.min_scalar_type(len(cursors))), kind="stable"
        )
        sizes = np.bincount(chunk, minlength=len(cursors))
        positions = np.repeat(
            cursors - sizes_to_offsets(sizes)[:-1], sizes
        ) + np.arange(len(chunk))
        for dst, src in nonzero_fields:
            dst[positions] = src.take(order)
        cursors += sizes
    return output, offsets


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    records[0, 1:] = np.diff(records[0])
    widths = [
        (max_value.bit_length() + 7) // 8 for max_value in records.max(axis=1).tolist()
    ]
    num_fields, count = records.shape
    parts = [count.to_bytes(4), bytes([num_fields, *widths])]
    stream = compressor.compressobj(count * sum(widths))
    # The n-th bytes of a field's values tend to be similar, so compress one byte plane at a time.
    for field, width in zip(records.view(np.uint8), widths):
        for byte in range(width):
            parts.append(stream.compress(field[byte::8].copy()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack_blocks(table: pa.Table) -> np.ndarray:
    """Decompress one or more blocks into a single array of records."""
    blocks = table["block"].to_pylist()
    counts = [int.from_bytes(block[:4]) for block in blocks]
    num_fields = blocks[0][4]
    records = np.zeros((num_fields, sum(counts)), np.uint64)
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    for block, count in zip(blocks, counts):
        data = np.frombuffer(decompressor.decompress(block[5 + num_fields :]), np.uint8)
        block_records = records[:, start : start + count]
        planes = iter(data.reshape(-1, count))
        for field, width in zip(
            block_records.view(np.uint8), block[5 : 5 + num_fields]
        ):
            for byte in range(width):
                field[byte::8] = next(planes)
        np.cumsum(block_records[0], out=block_records[0])
        start += count
    return records


def concat_rows_and_blocks(rows: pa.Table, *blocks: pa.Table) -> pa.Table:
    """Concatenate regular rows and blocks into one table, filling missing columns with nulls."""
    empty = pack_blocks(np.empty(0, np.int64), np.empty((1, 0), np.uint64))
    return pa.concat_tables(
        [rows, empty, *blocks], promote_options="default"
    ).combine_chunks()


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions records into ``shards`` groups so that records with the same hash are co-located.

    ``combine`` pre-aggregates a batch of records and returns ``(hashes, combined_records)``.
    With more than 1,024 shards, records are shuffled in several stages and combined at each one.
    This bounds skew: a group receives even a hot key from at most about 1,024 upstream senders.
    """

    shards: int
    combine: Callable[[Records], tuple[np.ndarray, np.ndarray]]

    def send(self, records: Records) -> pa.Table:
        """Combine records within a map task and pack them into blocks for the shuffle."""
        hashes, records = self.combine(records)
        return pack_blocks(hash_to_shard(hashes, self._routes()[0]), records)

    def apply(
        self,
        blocks: DataFrame,
        func: Callable[[int, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(shard, records)`` to each non-empty shard."""
        blocks = blocks.select("route", "block").filter(F.col("route").isNotNull())
        for num_routes, next_num_routes in pairwise(self._routes()):
            # A retried task may pack different blocks, but its records get the same salt.
            salt = F.spark_partition_id() % (self.shards // num_routes + 1)
            groups = blocks.withColumn("lane", salt).groupBy("route", "lane")
            blocks = groups.applyInArrow(
                self._relay(num_routes, next_num_routes), BLOCK_SCHEMA
            )

        def process_shard(key, table):
            return func(key[0].as_py(), unpack_blocks(table))

        return blocks.groupBy("route").applyInArrow(process_shard, schema)

    def _routes(self) -> list[int]:
        """Return the number of hash ranges at each shuffle stage."""
        route_counts = [min(_FAN_OUT, self.shards)]
        while route_counts[-1] < self.shards:
            route_counts.append(min(route_counts[-1] * _FAN_OUT, self.shards))
        return route_counts

    def _relay(self, num_routes: int, next_num_routes: int) -> Callable:
        def combine_and_repartition(key, table):
            hashes, records = self.combine(unpack_blocks(table))
            # Keep records within this route's range even if ``combine`` changed their hash.
            first, last = (
                (key[0].as_py() + end) * next_num_routes // num_routes for end in (0, 1)
            )
            route_offsets = (hash_to_shard(hashes, next_num_routes) - first) % (
                last - first + 1
            )
            return pack_blocks(first + route_offsets, records)

        return combine_and_repartition
