"""Read-only lookup tables from 64-bit hashes to integer fields, backed by memory-mapped arrays.

A table is a directory with one Arrow file per shard. Entries are grouped into small buckets and
sorted by bucket, then by the low 32 bits of their hash, which are the only bits stored. Values are
dictionary-encoded. Each entry takes about six bytes, and the false positive rate for lookups is
about one in 500 million.

Workers on the same host share the mapped pages, which the OS evicts under memory pressure.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from barsieve.llm.arrays import (
    chain_hash_columns,
    downcast_unsigned,
    sizes_to_offsets,
    run_starts,
    argsort_rows,
)
from barsieve.llm.blocks import hash_to_shard
from barsieve.sources.files import qualify_path
from barsieve.sources.scratch import allocate_output_dir

_BUCKET_ENTRIES = 8

# An odd multiplier that makes an entry's bucket depend on all bits of its hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The OS limits memory mappings per process. Past this cap, shards are evicted and remapped on demand.
_MOST_MAPPED = 8192


def new_table_folder(spark: SparkSession, label: str) -> str:
    """Allocate a shared directory and return its fully qualified URI.

    The scheme is required because tasks do not know Spark's default filesystem.
    """
    return qualify_path(spark, allocate_output_dir(spark, label))


def _mounted_path(folder: str) -> str | None:
    """Return the local path for a ``file:`` URI, or None for remote storage."""
    scheme, _, path = folder.partition(":")
    return "/" + path.lstrip("/") if scheme == "file" else None


def write_shard(
    folder: str, shard: int, hashes: np.ndarray, values: np.ndarray
) -> None:
    """Write distinct ``hashes`` and their ``values`` (one row per field) from within a task.

    The write is atomic and idempotent, so task retries are safe.
    """
    num_buckets = len(hashes) // _BUCKET_ENTRIES + 1
    buckets = hash_to_shard(hashes * _HASH_MULTIPLIER, num_buckets)
    checks = hashes.astype(np.uint32)
    sort_idx = argsort_rows((buckets << 32 | checks).view(np.uint64))
    value_codes = (
        pa.array(chain_hash_columns(values)).dictionary_encode().indices.to_numpy()
    )
    unique_indices = np.empty(value_codes.max() + 1, np.int64)
    unique_indices[value_codes] = np.arange(len(value_codes))
    arrays = {
        "bounds": downcast_unsigned(
            sizes_to_offsets(np.bincount(buckets, minlength=num_buckets))
        ),
        "checks": checks.take(sort_idx),
        "kinds": downcast_unsigned(value_codes).take(sort_idx),
        "values": downcast_unsigned(values[:, unique_indices].ravel()),
    }
    columns = {
        key: pa.LargeListArray.from_arrays([0, len(a)], a) for key, a in arrays.items()
    }
    batch = pa.record_batch(columns)

    local_path = _mounted_path(folder)
    remote_uri = folder.replace("s3a://", "s3://", 1)
    filesystem, path = (
        (fs.LocalFileSystem(), local_path)
        if local_path
        else fs.FileSystem.from_uri(remote_uri)
    )
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, f"{path}/{shard}.arrow")


def distribute_table(spark: SparkSession, folder: str) -> None:
    """Distribute a remote table to every executor. Locally mounted tables are mapped in place."""
    if not _mounted_path(folder):
        spark.sparkContext.addFile(folder, recursive=True)


@dataclass(frozen=True)
class HashTable:
    """Location and layout of a sharded table. Shards in ``empty`` have no entries and no file."""

    folder: str
    fields: int
    shards: int
    empty: frozenset[int]


class MappedTable:
    """Per-task table reader that lazily memory-maps shards."""

    def __init__(self, table: HashTable):
        self.table = table
        folder_name = table.folder.rpartition("/")[2]
        self.folder = _mounted_path(table.folder) or SparkFiles.get(folder_name)
        self.mapped: dict[int, list[np.ndarray]] = {}

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a value matrix with one row per field, and each hash's column index into it.

        Missing hashes map to zeros. Hashes are sorted first so that files are read sequentially.
        """
        shards = hash_to_shard(hashes, self.table.shards)
        sort_idx = argsort_rows(
            shards.view(np.uint64), hashes * _HASH_MULTIPLIER, exact=False
        )
        sorted_hashes = hashes.take(sort_idx)
        run_offsets = run_starts(sorted_hashes)
        query_hashes = sorted_hashes.take(run_offsets)
        shards = hash_to_shard(query_hashes, self.table.shards)
        values = [np.zeros((self.table.fields, 1), np.int64)]
        num_values = 1
        result_indices = np.zeros(len(query_hashes), np.int32)
        for start, end in pairwise([*run_starts(shards).tolist(), len(shards)]):
            if shards[start] not in self.table.empty:
                bounds, checks, value_codes, flat_values = self._arrays(
                    int(shards[start])
                )
                found, positions = _search_buckets(
                    bounds, checks, query_hashes[start:end]
                )
                shard_values = flat_values.reshape(self.table.fields, -1)
                codes = value_codes.take(positions)
                if shard_values.shape[1] > len(positions):
                    shard_values = shard_values.take(codes, axis=1)
                    codes = np.arange(len(positions))
                result_indices[start:end] = (
                    codes.astype(np.int32) + num_values
                ) * found
                values.append(shard_values.astype(np.int64))
                num_values += shard_values.shape[1]
        value_indices = np.empty(len(hashes), np.int32)
        value_indices[sort_idx] = result_indices.repeat(
            np.diff(run_offsets, append=len(hashes))
        )
        return np.hstack(values), value_indices

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self.mapped:
            if len(self.mapped) >= _MOST_MAPPED:
                self.mapped.popitem()
            with pa.memory_map(f"{self.folder}/{shard}.arrow") as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self.mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self.mapped[shard]


def _search_buckets(
    bounds: np.ndarray, checks: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Binary-search each hash's bucket and return a match mask and the entry positions."""
    buckets = hash_to_shard(hashes * _HASH_MULTIPLIER, len(bounds) - 1)
    targets = hashes.astype(np.uint32)
    lows = bounds.take(buckets).astype(np.int64)
    highs = bounds[1:].take(buckets).astype(np.int64) - 1
    positions = np.minimum(lows, highs)
    for power in reversed(range(int((highs - positions).max()).bit_length())):
        probes = np.minimum(positions + (1 << power), highs)
        positions += (probes - positions) * (checks.take(probes) <= targets)
    return (lows <= highs) & (checks.take(positions) == targets), positions
