"""Near-duplicate detection by SimHash, with meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``radius`` only if some variant lies within half that
radius of both. Each distinct fingerprint therefore emits all its variants within half the radius,
the variants are shuffled, and fingerprints that share a variant are verified and linked by an edge.

The shuffle key is a variant's bit prefix, called its *cell*. A fingerprint's variants in one cell
are shuffled as a single row and expanded by the receiving task. For a radius of 4, 79 rows encode
2,081 variants. A cell that would overload a task is split on a longer prefix, so group sizes stay
bounded even for a larger corpus or a dense cluster of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.limits import TASK_ROWS, broadcast_if_small, limit
from barsieve.llm.arrays import chain, find_duplicate_runs, group_indexes, run_starts
from barsieve.llm.corpus import document_key
from barsieve.llm.expressions import constant_array
from barsieve.llm.shipping import map_texts
from barsieve.llm.words import LOWER_CASE, Words, text_chunks
from barsieve.operators.components import component_roots
from barsieve.operators.lookup import salted_join
from barsieve.sources.scratch import written

# Counting set bits takes 64 passes over a chunk, so it should fit in the CPU cache.
_CHUNK_BYTES = 1 << 19

# Cell prefix lengths in bits: initially, then after each split.
_CELL_BITS = (12, 20, 28, 36, 44, 52, 64)


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in more than half of its shingle hashes."""
    words = Words(texts, LOWER_CASE)
    lengths = np.minimum(words.counts, shingle_words)
    text_indexes, starts = words.windows(lengths)
    hashes = words.passage_hashes(starts, starts + lengths[text_indexes])
    text_starts = run_starts(text_indexes)
    half_counts = np.diff(text_starts, append=len(text_indexes)) // 2
    majority_bits = np.zeros(len(text_starts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, text_starts)
        majority_bits |= (bit_counts > half_counts).astype(np.uint64) << bit
    fingerprints = np.zeros(len(texts), np.uint64)
    fingerprints[text_indexes[text_starts]] = majority_bits
    return fingerprints.view(np.int64)


def _compute_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and materialize the result."""
    require_count("shingle_words", shingle_words)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            fingerprints = pa.array(compute_simhashes(chunk["text"], shingle_words))
            yield chunk.drop_columns("text").append_column("fingerprint", fingerprints)

    schema = f"{df.drop('text').schema.toDDL()}, fingerprint long"
    return written(map_texts(df, fingerprint_batches, schema))


def _bit_flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` bits set in positions ``[low, high)``."""
    bit_sets = (
        bits for n in range(max_flips + 1) for bits in combinations(range(low, high), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def find_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return enough edges ``(one, other)`` within ``radius`` bits to connect all such pairs.

    Fingerprints that share a variant are paired only with the one nearest to that variant, so the
    edge count is linear in the number of variants rather than quadratic in the cluster size.
    """
    require_count("radius", radius, 0)
    max_flips = math.ceil(radius / 2)
    variants_per_task = 4 * limit(fingerprints.sparkSession, TASK_ROWS)
    distinct = written(fingerprints.select("fingerprint").distinct())
    df = distinct.withColumn("variant", F.col("fingerprint"))
    remaining_flips = max_flips - _hamming_distance("fingerprint", "variant")
    edges, high = None, 64
    for low in (64 - bits for bits in _CELL_BITS):
        masks = [
            constant_array(_bit_flip_masks(low, high, n).tolist(), "long")
            for n in range(max_flips + 1)
        ]
        # Repartition explicitly: Spark cannot infer the explode's fan-out from file sizes.
        num_partitions = (
            df.count() * len(_bit_flip_masks(low, high, max_flips)) // variants_per_task
            + 1
        )
        df = df.repartition(num_partitions, "fingerprint")
        df = df.select("*", F.explode(F.array(*masks)[remaining_flips]).alias("mask"))
        variant = F.col("variant").bitwiseXOR(F.col("mask"))
        cell = F.shiftrightunsigned(variant, low)
        df = df.select("fingerprint", variant.alias("variant"), cell.alias("cell"))

        num_variants = F.lit(
            [len(_bit_flip_masks(0, low, n)) for n in range(max_flips + 1)]
        )[remaining_flips]
        cell_loads = written(df.groupBy("cell").agg(F.sum(num_variants).alias("load")))
        is_skewed = (F.col("load") > variants_per_task) & F.lit(low > 0)
        unskewed_sum = F.sum(F.when(~is_skewed, F.col("load")))
        num_skewed, unskewed_load = cell_loads.agg(
            F.count_if(is_skewed), unskewed_sum
        ).first()
        skewed_cells = broadcast_if_small(
            cell_loads.filter(is_skewed).select("cell"), num_skewed
        )

        num_groups = 2 * (unskewed_load or 0) // variants_per_task + 1
        pairs = _pair_matching_variants(
            df.join(skewed_cells, "cell", "left_anti"), num_groups, low, max_flips
        )
        edges = pairs if edges is None else edges.union(pairs)
        if not num_skewed:
            break
        df, high = written(df.join(skewed_cells, "cell", "left_semi").drop("cell")), low
    return edges.distinct().filter(_hamming_distance("one", "other") <= radius)


def _pair_matching_variants(
    df: DataFrame, num_groups: int, suffix_bits: int, max_flips: int
) -> DataFrame:
    """Shuffle by cell, expand the lowest ``suffix_bits`` and pair fingerprints by shared variant."""
    masks = [_bit_flip_masks(0, suffix_bits, n) for n in range(max_flips + 1)]

    def find_candidate_pairs(table):
        sources = table["fingerprint"].to_numpy()
        base_variants = table["variant"].to_numpy()
        by_remaining_flips = group_indexes(
            max_flips - np.bitwise_count((sources ^ base_variants).view(np.uint64))
        )
        variants = np.concatenate(
            [
                (base_variants[idx, None] ^ masks[n]).ravel()
                for n, idx in by_remaining_flips
            ]
        )
        fingerprints = np.concatenate(
            [sources[idx].repeat(len(masks[n])) for n, idx in by_remaining_flips]
        )
        # A fingerprint's variants are too similar to sort well. Bit mixing keeps them distinct.
        matches, starts = find_duplicate_runs(
            chain(variants.view(np.uint64), np.uint64(0))
        )
        variants = variants[matches]
        fingerprints = fingerprints[matches]
        sizes = np.diff(starts, append=len(matches))

        distances = np.bitwise_count((variants ^ fingerprints).view(np.uint64))
        fingerprints = fingerprints[
            np.lexsort([fingerprints, distances, np.repeat(starts, sizes)])
        ]
        nearest = np.repeat(fingerprints[starts], sizes)
        pairs = pa.table({"one": nearest, "other": fingerprints}).filter(
            nearest != fingerprints
        )
        return pairs.group_by(["one", "other"], use_threads=False).aggregate([])

    group = F.pmod(F.xxhash64("cell"), F.lit(num_groups)).alias("group")
    bucketed = df.select(group, "fingerprint", "variant")
    return bucketed.groupBy("group").applyInArrow(
        find_candidate_pairs, "one long, other long"
    )


def _with_component_min(df: DataFrame, value_col: str, radius: int) -> DataFrame:
    """Return each distinct fingerprint with its component's minimum ``value_col`` as ``least``."""
    distinct = written(df.groupBy("fingerprint").agg(F.min(value_col).alias("least")))
    roots = component_roots(find_fingerprint_edges(distinct, radius))
    labeled = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled = written(labeled.withColumn("root", F.coalesce("root", "fingerprint")))
    component_mins = labeled.groupBy("root").agg(F.min("least").alias("least"))
    return salted_join(labeled.drop("least"), component_mins, "root").drop("root")


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for every row.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts
    as one shingle, and long texts are not truncated. Null and blank texts have fingerprint 0 and
    are matched like any other. ``component_id`` is the minimum id in the connected component, and
    is null only if all its ids are null. Duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs.select("doc_id", "text"), shingle_words)
    joined = salted_join(
        fingerprints, _with_component_min(fingerprints, "doc_id", radius), "fingerprint"
    )
    return joined.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``.

    The row with the minimum id is kept, treating null as 0. Ties are broken by a hash of the text.
    """
    key = document_key(docs).alias("key")
    fingerprints = _compute_fingerprints(docs.select(key, "text"), shingle_words)
    component_mins = _with_component_min(fingerprints, "key", radius)
    retained_keys = written(component_mins.select("least.*").distinct())
    # Join on top-level columns rather than a struct so deduplication needs no second shuffle.
    keyed = docs.select(key, F.struct("*").alias("row")).select("key.*", "row")
    return (
        keyed.join(retained_keys, retained_keys.columns)
        .dropDuplicates(retained_keys.columns)
        .select("row.*")
    )
