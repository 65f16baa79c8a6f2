"""Co-movement analysis: correlated pairs, the first principal component and correlated groups.

The matrix products run in NumPy inside tasks. Task functions are closures that use only NumPy and
Arrow, so executors do not need this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.functions.dates import date_literal
from barsieve.functions.numeric import pct_change, varies
from barsieve.functions.series import shift
from barsieve.limits import TASK_ROWS, limit
from barsieve.operators.calendar import Sessions
from barsieve.operators.components import component_roots
from barsieve.sources.scratch import materialize

# Approximate number of symbols on each side of a tile's matrix product.
TILE_SYMBOLS = 2048

_BYTE_RANGE = 127


def build_return_vectors(bars: DataFrame, length: int) -> DataFrame:
    """Return ``(code, vector)`` with the last ``length`` returns, centred and L2-normalized.

    The dot product of two vectors is then their correlation. Only symbols with a positive close on
    each of the table's last ``length + 1`` dates, and with non-constant returns, are included.
    """
    start_date = date_literal(Sessions.of(bars).last(length + 1).earliest)
    gain = F.col("gain")
    return (
        bars.filter((F.col("dt") >= start_date) & (F.col("close") > 0))
        .withColumn("gain", pct_change(F.col("close"), shift("close")))
        .filter(gain.isNotNull())
        .groupBy("code")
        .agg(
            F.sort_array(F.collect_list(F.struct("dt", gain)))["gain"].alias("gains"),
            F.avg(gain).alias("mean"),
            F.sqrt(F.var_pop(gain) * length).alias("norm"),
            ((F.count("*") == length) & varies(gain)).alias("takes_part"),
        )
        .filter("takes_part")
        .select(
            "code",
            F.transform("gains", lambda x: (x - F.col("mean")) / F.col("norm")).alias(
                "vector"
            ),
        )
    )


def find_similar_pairs(
    vectors: DataFrame,
    length: int,
    min_correlation: float,
    *,
    miss_rate: float = 0.01,
    seed: int = 0,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Return ``(code_a, code_b, correlation)`` for pairs at or above ``min_correlation``.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002), with enough bands that
    the false negative rate is ``miss_rate`` at the threshold and lower for more similar pairs.
    Only int8-quantized vectors are shuffled to the buckets. The few candidate pairs are then
    verified at full precision, so there are no false positives.
    """
    if not (0 < min_correlation < 1 and 0 < miss_rate < 1):
        raise ValueError("min_correlation and miss_rate must lie between 0 and 1")
    vectors = materialize(vectors)
    angle = math.acos(min_correlation)
    num_bits = max(math.ceil(math.log2(max(4 * vectors.count() / tile_symbols, 1))), 1)
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-((1 - angle / math.pi) ** num_bits))
    )
    planes = np.random.default_rng(seed).standard_normal((num_bands, length, num_bits))

    # Quantization shifts each coordinate by at most half a step, which bounds the angular error.
    angle_error = math.asin(min(math.sqrt(length) / (2 * _BYTE_RANGE), 1))
    tiles = _split_into_tiles(
        materialize(_assign_lsh_buckets(vectors, planes)), tile_symbols
    )
    candidates = _find_pairs_in_tiles(
        tiles, math.cos(min(angle + 2 * angle_error, math.pi))
    )
    return (
        candidates.join(vectors.toDF("code_a", "a"), "code_a")
        .join(vectors.toDF("code_b", "b"), "code_b")
        .select(
            "code_a",
            "code_b",
            _correlation(F.col("a"), F.col("b")).alias("correlation"),
        )
        .filter(F.col("correlation") >= min_correlation)
    )


def _assign_lsh_buckets(vectors: DataFrame, planes: np.ndarray) -> DataFrame:
    """Quantize each vector to int8 and assign it an LSH bucket in every band of ``planes``."""
    num_bands, length, num_bits = planes.shape
    bit_weights = 1 << np.arange(num_bits)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, length)
            buckets = np.stack(
                [(matrix @ band > 0) @ bit_weights for band in planes], axis=1
            )
            scale = _BYTE_RANGE / np.abs(matrix).max(axis=1, keepdims=True)
            quantized = [
                row.tobytes() for row in np.rint(matrix * scale).astype(np.int8)
            ]
            columns = {
                "code": batch["code"],
                "rounded": quantized,
                "buckets": list(buckets),
            }
            yield pa.record_batch(columns)

    return vectors.mapInArrow(
        hash_batches, "code STRING, rounded BINARY, buckets ARRAY<BIGINT>"
    )


def _split_into_tiles(hashed: DataFrame, tile_symbols: int) -> DataFrame:
    """Split oversized buckets into parts, with one tile per pair of parts, including self-pairs."""
    members = hashed.select("*", F.posexplode("buckets").alias("band", "bucket"))
    required_parts = F.ceil(F.count("*") / tile_symbols)
    part_counts = members.groupBy("band", "bucket").agg(required_parts.alias("parts"))
    oversized_buckets = materialize(part_counts.filter(F.col("parts") > 1))
    num_parts = F.coalesce("parts", F.lit(1))
    return (
        members.join(oversized_buckets, ["band", "bucket"], "left")
        .withColumn("part", F.pmod(F.xxhash64("code"), num_parts))
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {"left": F.least("part", "met"), "right": F.greatest("part", "met")}
        )
        .withColumn("earlier_buckets", F.slice("buckets", 1, F.col("band")))
        .drop("parts", "met", "buckets")
    )


def _find_pairs_in_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return pairs at or above ``min_cosine``, each only from the first band where it collides."""

    def find_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("part")
        quantized = np.frombuffer(b"".join(tile["rounded"].to_pylist()), np.int8)
        matrix = quantized.reshape(len(tile), -1).astype(np.float32)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        part = tile["part"].to_numpy()
        left, right = (
            np.flatnonzero(part == tile[side].to_numpy()) for side in ("left", "right")
        )
        rows, columns = np.nonzero(matrix[left] @ matrix[right].T >= min_cosine)
        a, b = left[rows], right[columns]
        is_new = a < b
        earlier_buckets = tile["earlier_buckets"].combine_chunks().flatten().to_numpy()
        for buckets in earlier_buckets.reshape(len(tile), -1).T:
            is_new &= buckets[a] != buckets[b]
        return pa.table(
            {"a": tile["code"].take(a[is_new]), "b": tile["code"].take(b[is_new])}
        )

    by_tile = tiles.groupBy("band", "bucket", "left", "right")
    pairs = by_tile.applyInArrow(find_candidates, "a STRING, b STRING")
    return pairs.select(
        F.least("a", "b").alias("code_a"), F.greatest("a", "b").alias("code_b")
    )


def first_principal_component(vectors: DataFrame, length: int) -> DataFrame:
    """Return ``(code, loading, explained)`` for the first principal component of the vectors.

    The component is an eigenvector of the dates-by-dates Gram matrix, which is built from
    per-partition partial sums. Its size depends only on ``length``, not on the number of symbols.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((length + 1, length))
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, length)
            sums += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    vectors = materialize(vectors)
    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell BIGINT, total DOUBLE"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((length + 1, length))
    sums.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    gram, vector_sum = sums[:length], sums[length]

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    component = eigenvectors[:, -1] * math.copysign(1, vector_sum @ eigenvectors[:, -1])
    return vectors.select(
        "code",
        _correlation(F.col("vector"), F.lit(component)).alias("loading"),
        F.try_divide(F.lit(float(eigenvalues[-1])), F.lit(float(gram.trace()))).alias(
            "explained"
        ),
    )


def find_correlated_groups(
    returns: DataFrame, min_dates: int, min_correlation: float
) -> DataFrame:
    """Return ``(code, group_code, group_size)`` from the ``(dt, code, gain)`` of top symbols.

    Two symbols share an edge if their returns reach ``min_correlation`` over at least ``min_dates``
    common dates, and each group is a connected component. Correlations are exact, so the cost is
    quadratic in the number of symbols. Each date is split into enough tiles to limit task size.
    """
    returns = materialize(returns.select("dt", "code", "gain"))
    symbols = returns.select("code").distinct()
    valid = returns.dropna()
    num_symbols = symbols.count()
    tiles = (
        min(num_symbols**2 // limit(returns.sparkSession, TASK_ROWS), num_symbols) + 1
    )
    left = valid.toDF("dt", "one", "x").withColumn(
        "tile", F.pmod(F.xxhash64("one"), F.lit(tiles))
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    right = valid.toDF("dt", "other", "y").withColumn("tile", all_tiles)

    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    is_comparable = (F.count("*") >= min_dates) & varies("x") & varies("y")
    pairs = (
        left.join(right, ["dt", "tile"]).filter("one < other").groupBy("one", "other")
    )
    pairs = pairs.agg(
        (is_comparable & (correlation >= min_correlation)).alias("linked")
    )
    roots = component_roots(pairs.filter("linked").drop("linked")).toDF("code", "root")

    group_code = F.coalesce("root", "code").alias("group_code")
    members = symbols.join(roots, "code", "left").select("code", group_code)
    group_sizes = members.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_code").select(
        "code", "group_code", "group_size"
    )


def _correlation(a: Column, b: Column) -> Column:
    dot = F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.greatest(F.least(dot, F.lit(1.0)), F.lit(-1.0))
