"""Remove passages that occur in an earlier document, using prefix doubling.

A window of words is *shared* if it occurs in at least two documents. Both of its halves must then
be shared too, so the search starts with short windows and doubles the length of only the shared
ones, until no candidates remain. One step overlaps the halves to reach exactly the removal length:
for 13 words the levels are 4, 8, 13, 26, 52 and so on.

Texts are read for the first level only. Equal windows have the same 64-bit *label*: initially a
hash of their words, then a hash of their halves' labels. A false positive therefore requires a hash
collision between two windows whose halves are all shared.

A shared window is relabeled by the position of its first occurrence. Labels are then consecutive
along a duplicated passage, so its windows are partitioned together and compress well, unlike
plain hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.llm.arrays import (
    SEED,
    chain,
    find_duplicate_runs,
    sizes_to_offsets,
    run_starts,
    sliding_windows,
    argsort_rows,
)
from barsieve.llm.blocks import (
    BLOCK_SCHEMA,
    HashPartitioner,
    estimate_num_shards,
    concat_rows_and_blocks,
)
from barsieve.llm.corpus import document_key, estimate_word_count
from barsieve.llm.expressions import SPANS_TYPE
from barsieve.llm.shipping import map_texts
from barsieve.llm.words import Words, text_chunks
from barsieve.sources.scratch import materialize_step, written

# Fields of a window record. The label is start + shift, so the shift is constant within a passage.
_DOC, _TAG, _START, _SHIFT, _STATE = range(5)

# Window states: no match yet, also in a later document, also in an earlier document.
_ALONE, _ORIGINAL, _REPEAT = range(3)

# Approximate number of records per run of consecutive labels, counting all copies. The limit keeps
# long or frequent passages distributed across shards.
_STRETCH_RECORDS = 2048

# A window is a hot key if it occurs this many times in one task. Lower counts cannot overload a
# shard, even when summed over all upstream tasks.
_HOT_KEY_THRESHOLD = 16

_FINDINGS_SCHEMA = f"doc long, tag long, spans {SPANS_TYPE}, candidates long"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mark_duplicate_windows(
    windows: np.ndarray, min_count: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Update the states in place for each group of at least ``min_count`` equal windows.

    Return the indexes of those windows, ordered by group, and the group sizes.
    """
    # Temporarily overwrite the shifts with the labels to avoid allocating another array.
    windows[_SHIFT] += windows[_START]
    order, starts = find_duplicate_runs(windows[_SHIFT])
    windows[_SHIFT] -= windows[_START]
    sizes = np.diff(starts, append=len(order))
    order = order[np.repeat(sizes >= min_count, sizes)]
    sizes = sizes[sizes >= min_count]
    doc_ids = windows[_DOC].view(np.int64)[order]
    starts = sizes_to_offsets(sizes)[:-1]
    previous_states = windows[_STATE][order]
    has_later = doc_ids < np.repeat(np.maximum.reduceat(doc_ids, starts), sizes)
    has_earlier = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    windows[_STATE][order] = np.where(
        has_earlier, _REPEAT, np.maximum(previous_states, has_later)
    )
    return order, sizes


def _mark_and_relabel_windows(windows: np.ndarray) -> None:
    """Mark a shard's duplicate windows and relabel them by position in the earliest document.

    If any window in a group was matched before the shuffle, others were salted across shards, so
    the whole group keeps its old label.
    """
    already_matched = windows[_STATE] != _ALONE
    order, sizes = _mark_duplicate_windows(windows)
    starts = sizes_to_offsets(sizes)[:-1]
    positions = windows[_START][order]
    run_lengths = np.repeat(_STRETCH_RECORDS // sizes + 1, sizes).view(np.uint64)
    doc_keys = (windows[field][order] for field in (_DOC, _TAG))
    labels = (
        reduce(chain, doc_keys, chain(positions // run_lengths * run_lengths, SEED))
        + positions
    )
    labels[windows[_STATE][order] == _REPEAT] = np.iinfo(np.uint64).max
    shifts = np.repeat(np.minimum.reduceat(labels, starts), sizes) - positions
    is_shard_local = np.repeat(
        ~np.logical_or.reduceat(already_matched[order], starts), sizes
    )
    windows[_SHIFT][order[is_shard_local]] = shifts[is_shard_local]


def _key_by_content(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key windows by label, salting known duplicates of hot keys as they need no further matching."""
    _mark_duplicate_windows(windows, _HOT_KEY_THRESHOLD)
    hashes = windows[_START] + windows[_SHIFT]
    is_duplicate = windows[_STATE] == _REPEAT
    hashes[is_duplicate] = chain(windows[_DOC][is_duplicate], hashes[is_duplicate])
    return hashes, windows


def _key_by_document(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return chain(windows[_DOC], windows[_TAG]), windows


@dataclass(frozen=True)
class _Level:
    """One doubling step, from windows of ``length`` words to candidates of ``next_length``."""

    length: int
    next_length: int
    reports_spans: bool
    by_content: HashPartitioner
    by_document: HashPartitioner

    def keep_shared(self, _: int, windows: np.ndarray) -> pa.Table:
        _mark_and_relabel_windows(windows)
        return self.by_document.send(
            windows.compress(windows[_STATE] != _ALONE, axis=1)
        )

    def extend(self, _: int, windows: np.ndarray) -> pa.Table:
        """Build one result row per document and the next level's candidates from shared windows."""
        windows = windows.take(argsort_rows(*windows[:_SHIFT]), axis=1)
        unique_indexes = run_starts(*windows[:_SHIFT])
        if len(unique_indexes) < windows.shape[1]:
            windows = windows.take(unique_indexes, axis=1)
        doc_starts = run_starts(windows[_DOC], windows[_TAG])
        doc_indexes = np.repeat(
            np.arange(len(doc_starts)), np.diff(doc_starts, append=windows.shape[1])
        )
        positions = doc_indexes << 32 | windows[_START].astype(np.int64)

        # A candidate requires both halves and every window between them to be shared.
        step = self.next_length - self.length
        extendable = np.flatnonzero(positions[step:] - positions[:-step] == step)
        candidates = windows.take(extendable, axis=1)
        # Hash only the difference between the halves' labels so consecutive labels stay consecutive.
        candidates[_SHIFT] += chain(
            windows[_SHIFT][extendable + step] - candidates[_SHIFT], 0
        )
        candidates[_STATE] = _ALONE

        duplicate_positions = positions[
            (windows[_STATE] == _REPEAT) & self.reports_spans
        ]
        doc_results = {
            "doc": windows[_DOC][doc_starts].view(np.int64),
            "tag": windows[_TAG][doc_starts].view(np.int64),
            "spans": self._covered(duplicate_positions, len(doc_starts)),
            "candidates": np.bincount(
                doc_indexes[extendable], minlength=len(doc_starts)
            ),
        }
        return concat_rows_and_blocks(
            pa.table(doc_results), self.by_content.send(candidates)
        )

    def _covered(self, positions: np.ndarray, num_docs: int) -> pa.ListArray:
        """Merge the windows at the ascending ``positions`` into word spans for each document."""
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = np.diff(positions) > self.length
        starts = positions[is_boundary[:-1]]
        ends = positions[is_boundary[1:]] + self.length
        bounds = [starts.astype(np.int32), ends.astype(np.int32)]
        offsets = sizes_to_offsets(
            np.bincount(starts >> 32, minlength=num_docs)
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(offsets, spans)


def _build_initial_windows(
    texts: DataFrame, length: int, partitioner: HashPartitioner
) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            keys = np.array([chunk["doc"], chunk["tag"]]).view(np.uint64)
            keys, unique_indexes = np.unique(keys, axis=1, return_index=True)
            words = Words(chunk["text"].take(unique_indexes))
            (doc_indexes, starts), hashes = words.windows(length), words.hashes()
            records = np.zeros((5, len(starts)), np.uint64)
            keys.take(doc_indexes, axis=1, out=records[:_START], mode="clip")
            records[_START] = starts - words.firsts[doc_indexes]
            records[_SHIFT] = (
                reduce(chain, sliding_windows(hashes, length))[starts] - records[_START]
            )
            yield from partitioner.send(records).to_batches()

    # A window's target shard depends on its chunk, so a retried task must produce the same chunks.
    return texts.sortWithinPartitions("doc", "tag").mapInArrow(
        generate_windows, BLOCK_SCHEMA
    )


def _find_repeated_spans(
    docs: DataFrame, key: Column, window_words: int, first_words: int
) -> DataFrame:
    """Return ``key``, ``spans`` and ``longest_shared`` for documents that share a full window."""
    spark = docs.sparkSession
    keyed = docs.filter(docs["doc_id"].isNotNull()).select(key.alias("key"), "text")
    texts = keyed.select("key.*", "text")
    length = min(first_words, window_words)
    num_candidates = estimate_word_count(texts)
    partitioner = HashPartitioner(
        estimate_num_shards(spark, num_candidates), _key_by_content
    )
    blocks = _build_initial_windows(texts, length, partitioner)
    previous_table = None
    level_results = [
        spark.createDataFrame([], f"doc long, tag long, spans {SPANS_TYPE}, length int")
    ]
    while num_candidates:
        num_shards = estimate_num_shards(spark, num_candidates)
        level = _Level(
            length,
            min(2 * length, window_words) if length < window_words else 2 * length,
            reports_spans=length == window_words,
            by_content=HashPartitioner(num_shards, _key_by_content),
            by_document=HashPartitioner(num_shards, _key_by_document),
        )
        shared = partitioner.apply(blocks, level.keep_shared, BLOCK_SCHEMA)
        extended = level.by_document.apply(
            shared, level.extend, f"{_FINDINGS_SCHEMA}, {BLOCK_SCHEMA}"
        )
        table = materialize_step(extended)
        if previous_table:
            previous_table.remove()
        doc_results = table.rows.filter(F.col("doc").isNotNull())
        if length >= window_words:
            level_results.append(
                written(doc_results.select("doc", "tag", "spans", F.lit(length)))
            )
        num_candidates = doc_results.agg(F.sum("candidates")).first()[0]
        blocks = table.rows
        partitioner = level.by_content
        length = level.next_length
        previous_table = table
    if previous_table:
        previous_table.remove()
    per_document = reduce(DataFrame.union, level_results).groupBy(
        F.struct("doc", "tag").alias("key")
    )
    spans = F.flatten(F.collect_list("spans")).alias("spans")
    return written(per_document.agg(spans, F.max("length").alias("longest_shared")))


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words in ``spans``, and their trailing whitespace, from the text."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    offsets = word_starts[
        [span[bound] for span in spans for bound in ("start", "end")]
    ].tolist()
    return b"".join(
        text[a:b] for a, b in zip([0, *offsets[1::2]], [*offsets[::2], len(text)])
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    first_words: int = 4,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Texts are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repetition within a single document is kept. ``first_words``
    sets the initial window length and affects only performance.

    Every row is returned with ``doc_id``, the remaining ``text`` (with its original whitespace if
    ``keep_layout``, otherwise single spaces), ``n_words`` before removal, the ``removed`` word
    spans, and ``longest_shared``. The latter is the window length of the last level at which the
    document matches any other, or 0 if it shares no window of ``window_words``. It distinguishes
    a quoted line from a full copy.

    Null texts stay null and have no words; long texts are not truncated. Rows with a null id are
    excluded from matching, so they neither lose words nor cause removals. Rows with equal ids are
    not deduplicated against each other. Other columns are ignored; empty input returns no rows.
    """
    require_count("window_words", window_words)
    require_count("first_words", first_words)
    key = document_key(docs)
    repeated_spans = _find_repeated_spans(docs, key, window_words, first_words)
    joined = docs.select(key.alias("key"), "doc_id", "text").join(
        repeated_spans, "key", "left"
    )
    annotated = joined.select(
        "doc_id",
        "text",
        F.coalesce("spans", F.array()).alias("removed"),
        F.coalesce("longest_shared", F.lit(0)).alias("longest_shared"),
    )

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            word_counts, cleaned_texts = [], []
            for text, spans in zip(texts, chunk["removed"].to_pylist()):
                cleaned = _remove_spans(text, spans) if spans else text
                words = (cleaned or b"").split()
                word_counts.append(
                    len(words) + sum(span["end"] - span["start"] for span in spans)
                )
                cleaned_texts.append(
                    cleaned if keep_layout or cleaned is None else b" ".join(words)
                )
            chunk = chunk.set_column(
                1, "text", pa.array(cleaned_texts, pa.binary()).view(pa.string())
            )
            yield chunk.append_column("n_words", pa.array(word_counts, pa.int64()))

    result = map_texts(
        annotated, apply_removals, f"{annotated.schema.toDDL()}, n_words long"
    )
    return result.select("doc_id", "text", "n_words", "removed", "longest_shared")
