"""NumPy helpers for hashing, sorting and grouping within Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The seed of Spark's xxhash64 function, and the five primes of XXH64.
SEED = 42
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_FIRST_LANES = [
    (SEED + lane) % 2**64 for lane in (int(_P1) + int(_P2), int(_P2), 0, -int(_P1))
]


def mix(seeds: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each 64-bit value with its corresponding seed."""
    lane = values * _P2
    state = (lane << 31 | lane >> 33) * _P1 ^ (seeds + (_P5 + 8))
    state = (state << 27 | state >> 37) * _P1 + _P4
    return _avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _round(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(state + values * _P2, 31) * _P1


def _avalanche(state: np.ndarray) -> np.ndarray:
    for shift, prime in ((33, _P2), (29, _P3)):
        state ^= state >> shift
        state *= prime
    return state ^ state >> 32


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute XXH64 of each ``data[start:end]``. Vectorized across slices; best for short ones."""
    sizes = ends - starts
    cursors = ends - sizes % 32

    def read_uints(width: int, offsets: np.ndarray) -> np.ndarray:
        uint_view = sliding_window_view(np.frombuffer(data, np.uint8), width).view(
            f"<u{width}"
        )
        return uint_view[:, 0][offsets].astype(np.uint64, copy=False)

    def consume_tail(width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while len(indexes := np.flatnonzero(ends - cursors >= width)):
            yield indexes, read_uints(width, cursors[indexes])
            cursors[indexes] += width

    # Accumulate full 32-byte stripes in four lanes, then consume the tail in 8/4/1-byte chunks.
    state = np.full(len(sizes), SEED + _P5)
    for num_stripes in range(1, sizes.max(initial=0) // 32 + 1):
        indexes = np.flatnonzero(sizes // 32 == num_stripes)
        lanes = list(_FIRST_LANES)
        slice_starts = starts[indexes]
        for step in range(4 * num_stripes):
            lanes[step % 4] = _round(
                lanes[step % 4], read_uints(8, slice_starts + 8 * step)
            )
        merged = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            merged = (merged ^ _round(0, lane)) * _P1 + _P4
        state[indexes] = merged
    state += sizes.astype(np.uint64)
    for indexes, chunk in consume_tail(8):
        state[indexes] = _rotate_left(state[indexes] ^ _round(0, chunk), 27) * _P1 + _P4
    for indexes, chunk in consume_tail(4):
        state[indexes] = _rotate_left(state[indexes] ^ chunk * _P1, 23) * _P2 + _P3
    for indexes, chunk in consume_tail(1):
        state[indexes] = _rotate_left(state[indexes] ^ chunk * _P5, 11) * _P1
    return _avalanche(state)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row, matching Spark's ``xxhash64`` on columns of type long."""
    return reduce(mix, columns, SEED)


def chain(first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
    """Hash an ordered pair of hashes or IDs. Much cheaper than ``mix``; no Spark equivalent."""
    state = np.multiply(first, _P1)
    state ^= state >> 32
    state += second
    state *= _P2
    return state


def chain_hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row by combining the columns with ``chain``."""
    return reduce(chain, columns, SEED)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def argsort_rows(*columns: np.ndarray, exact: bool = True) -> np.ndarray:
    """Return the indexes that sort rows lexicographically by their ``uint64`` columns.

    NumPy's sort is several times faster than argsort, so each row's leading 40 or so bits and its
    index are packed into one sort key. If ``exact`` is set, rows that tie on this prefix are
    re-sorted by their full values.
    """
    num_rows = len(columns[0])
    keys = np.arange(num_rows, dtype=np.uint64)
    index_bits = num_rows.bit_length()
    free_bits = 64 - num_rows.bit_length()
    for column in columns if num_rows else ():
        values = column - column.min()
        width = int(values.max()).bit_length()
        if width and free_bits > 0:
            values >>= max(width - free_bits, 0)
            values <<= max(free_bits - width, 0) + index_bits
            keys |= values
        free_bits -= width
    keys.sort()
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    if exact and free_bits < 0:
        ties, _ = _find_sorted_duplicates(keys >> index_bits)
        rows = order[ties]
        order[ties] = rows[
            np.lexsort([column.take(rows) for column in reversed(columns)])
        ]
    return order


def _find_sorted_duplicates(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    positions = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    return positions, np.flatnonzero(~equals_previous[positions])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(is_start)


def find_duplicate_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of all duplicate hashes, grouped by hash, and each run's start offset."""
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    ties, _ = _find_sorted_duplicates(keys >> index_bits)
    candidates = (keys[ties] & (1 << index_bits) - 1).view(np.int64)
    full_hashes = hashes.take(candidates)
    order = np.argsort(full_hashes, kind="stable")
    positions, starts = _find_sorted_duplicates(full_hashes[order])
    return candidates[order[positions]], starts


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all sliding windows of ``width`` values, as one array per position in the window."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(width)]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in sorted ``keys``; return a match mask and the matched key positions."""
    positions = np.searchsorted(keys, queries)
    found = positions < len(keys)
    found[found] = keys[positions[found]] == queries[found]
    return found, positions[found]


def group_indexes(labels: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct label (a small integer) with its indexes in ascending order."""
    if not len(labels):
        return []
    # NumPy sorts narrow integers in linear time.
    order = np.argsort(downcast_unsigned(labels - labels.min()), kind="stable")
    starts = run_starts(labels[order])
    return list(zip(labels[order[starts]].tolist(), np.split(order, starts[1:])))
