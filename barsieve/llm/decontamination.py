"""Detect benchmark passages in training documents using winnowing.

The fingerprint of a word window is its minimum k-gram hash. Adjacent windows usually share a
fingerprint, so each text has relatively few. A fingerprint depends only on the words in its window,
so a window shared by a document and a benchmark item has the same fingerprint in both, and joining
on fingerprints has no false negatives. The windows around each match are then verified word by word.
See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.limits import BROADCAST_ROWS, limit
from barsieve.llm.arrays import chain, find_sorted, run_starts, sliding_windows
from barsieve.llm.corpus import document_key, estimate_word_count, exclude_by_key
from barsieve.llm.expressions import SPANS_TYPE, merge_spans
from barsieve.llm.shipping import broadcast_object, map_texts
from barsieve.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, Words, text_chunks
from barsieve.sources.scratch import written

# The scan does not shuffle, so larger chunks would only increase memory usage.
_CHUNK_BYTES = 1 << 20

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def winnow(hashes: np.ndarray, window_words: int, gram_words: int) -> np.ndarray:
    """Return the minimum k-gram hash of each full sliding window of words."""
    gram_words = min(gram_words, window_words)
    gram_hashes = reduce(chain, sliding_windows(hashes, gram_words))
    return reduce(
        np.minimum, sliding_windows(gram_hashes, window_words - gram_words + 1)
    )


class _ItemWindows:
    """Index of fixed-length word windows from benchmark items."""

    def __init__(
        self,
        items: Words,
        item_indices: np.ndarray,
        starts: np.ndarray,
        length: int,
        gram: int,
    ):
        self.items = items
        self.length = length
        self.gram = gram
        self.fingerprints = np.unique(winnow(items.hashes(), length, gram)[starts])
        keys = items.passage_hashes(starts, starts + length)
        sort_idx = np.argsort(keys)
        self.keys = keys[sort_idx]
        self.owners = item_indices[sort_idx]
        self.starts = starts[sort_idx]

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, start offset and item indices of each match in ``words``."""
        text_indices, starts = words.windows(self.length)
        fingerprints = winnow(hashes, self.length, self.gram)[starts]
        run_offsets = run_starts(fingerprints)
        run_matched, _ = find_sorted(self.fingerprints, fingerprints[run_offsets])
        is_candidate = np.repeat(run_matched, np.diff(run_offsets, append=len(starts)))
        return self._extended(words, text_indices[is_candidate], starts[is_candidate])

    def _extended(
        self, words: Words, text_indices: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple]:
        # Many items can share a common phrase's fingerprint, so look up candidates by window hash.
        keys = words.passage_hashes(starts, starts + self.length)
        lows, highs = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        candidates = np.array([text_indices, starts, lows, highs]).T[lows < highs]
        for text_idx, start, low, high in candidates.tolist():
            window = words.passage(start, start + self.length)
            hash_matches = zip(
                self.owners[low:high].tolist(), self.starts[low:high].tolist()
            )
            matched_items = [
                i
                for i, pos in hash_matches
                if self.items.passage(pos, pos + self.length) == window
            ]
            if matched_items:
                yield text_idx, start, matched_items


class BenchmarkIndex:
    """Fingerprint and window index for a size-limited block of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int, gram_words: int):
        self.item_ids = items["item_id"].to_pylist()
        words = Words(items["text"], LOWER_CASE_WITHOUT_PUNCTUATION)
        lengths = np.minimum(words.counts, window_words)
        item_indices, starts = words.windows(lengths)
        self.by_length = []
        for length in np.unique(lengths[item_indices]).tolist():
            mask = lengths[item_indices] == length
            self.by_length.append(
                _ItemWindows(
                    words, item_indices[mask], starts[mask], length, gram_words
                )
            )

    def overlaps(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the word count, matched word spans and matched item ids for each text."""
        words = Words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        hashes = words.hashes()
        offsets = words.firsts.tolist()
        spans = [[] for _ in range(len(texts))]
        item_ids = [set() for _ in range(len(texts))]
        for windows in self.by_length:
            for text_idx, start, matched_items in windows.occurrences(words, hashes):
                spans[text_idx].append(
                    (
                        start - offsets[text_idx],
                        start - offsets[text_idx] + windows.length,
                    )
                )
                item_ids[text_idx].update(
                    self.item_ids[item_idx] for item_idx in matched_items
                )
        return {
            "n_words": pa.array(words.counts),
            "spans": pa.array(map(_merge_windows, spans), _SPANS_TYPE),
            "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        }


def _merge_windows(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(windows):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _scan_with_index(docs: DataFrame, index: Broadcast) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            passthrough_cols = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            yield pa.record_batch(
                passthrough_cols | index.value.overlaps(chunk["text"])
            )

    overlap_schema = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
    return map_texts(
        docs, scan_batches, f"{docs.drop('text').schema.toDDL()}, {overlap_schema}"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by ``n_words``, ``spans`` and ``item_ids``."""
    require_count("window_words", window_words)
    require_count("gram_words", gram_words)
    spark = docs.sparkSession
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = written(benchmark.select(item_id.alias("item_id"), "text").distinct())
    num_blocks = estimate_word_count(items) // limit(spark, BROADCAST_ROWS) + 1

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        return broadcast_object(
            spark, BenchmarkIndex(block_items.toArrow(), window_words, gram_words)
        )

    if num_blocks == 1:
        return _scan_with_index(docs, broadcast_index(0))

    docs = docs.withColumn("row", F.struct(docs[0], F.xxhash64("text")))
    block_results = []
    for block in range(num_blocks):
        index = broadcast_index(block)
        overlaps = _scan_with_index(docs, index)
        block_results.append(
            written(overlaps.filter(F.size("spans") > 0) if block_results else overlaps)
        )
        index.destroy()
    merged_overlaps = (
        reduce(DataFrame.union, block_results)
        .groupBy("row")
        .agg(
            merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    return (
        block_results[0]
        .drop("spans", "item_ids")
        .join(merged_overlaps, "row")
        .drop("row")
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched word ``spans`` and sorted ``item_ids`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Every sequence of ``window_words``
    words shared by a document and an item is detected; shorter items must match in full.
    ``gram_words`` only affects performance. Text is split on non-alphanumeric ASCII characters, and
    ASCII letters are lowercased.

    The benchmark is sized and broadcast, so the corpus is never shuffled. If it exceeds the
    broadcast limit, it is processed in blocks, with one corpus scan per block.

    Null and empty texts have no words, and long texts are not truncated. Document ids may be null
    or duplicated: each row gets its own result. Items with the same id count once, and a null item
    id becomes the empty string. Other columns are ignored. An empty benchmark produces no spans,
    and an empty corpus produces no rows.
    """
    return _find_overlaps(
        docs.select("doc_id", "text"), benchmark, window_words, gram_words
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Drop rows with overlaps (see ``find_benchmark_overlaps``), preserving all columns."""
    key = document_key(docs)
    overlaps = _find_overlaps(
        docs.select(key.alias("key"), "text"), benchmark, window_words, gram_words
    )
    return exclude_by_key(docs, key, overlaps.filter(F.size("spans") > 0))
