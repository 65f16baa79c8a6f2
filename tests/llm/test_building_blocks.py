import operator
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsieve.llm import blocks, hash_arrays
from barsieve.llm.arrays import (
    SEED,
    find_duplicate_runs,
    hash_columns,
    mix,
    argsort_rows,
)
from barsieve.llm.expressions import SPANS_TYPE, merge_spans, redact_spans, prefix_scan
from barsieve.llm.shipping import use_small_batches
from barsieve.llm.words import CHUNK_BYTES, LOWER_CASE, Words, text_chunks
from tests.llm.support import ascii_lower, split_words
from tests.support import collect_sorted_rows


def test_hash_columns_matches_spark_xxhash64(spark):
    rows = [(0, 1), (-1, 2**63 - 1), (-(2**63), 12345)]
    expected = (
        spark.createDataFrame(rows, "a long, b long")
        .select(F.xxhash64("a", "b"))
        .collect()
    )
    actual = hash_columns(np.array(rows).T.astype(np.uint64)).view(np.int64)
    assert actual.tolist() == [row[0] for row in expected]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\v\f\rAaÉé\x00\x1c\x85\u00a0")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words(pa.array(texts, pa.string()), LOWER_CASE)
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = [word for doc_words in expected for word in doc_words]
    assert [
        words.passage(i, i + 1).decode() for i in range(len(flat_words))
    ] == flat_words
    assert len(set(zip(flat_words, words.hashes().tolist()))) == len(set(flat_words))


def test_passage_hashes_match_xxhash_for_any_length():
    texts = [None, "", *(f"{'é' * (n // 2)}{'x' * (n % 2)} {n}" for n in range(200))]
    for words in Words(pa.array(texts)), Words(pa.array(["a"])), Words(pa.array([" "])):
        starts, ends = np.triu_indices(len(words.offsets), 1)
        expected = [
            xxhash.xxh64_intdigest(words.passage(*span), SEED)
            for span in zip(starts, ends)
        ]
        assert words.passage_hashes(starts, ends).tolist() == expected


def test_chunking_preserves_rows_without_splitting_texts():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4, 4)] + [None]
    chunks = list(text_chunks([pa.record_batch({"text": texts})], 10))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert len(chunks) == 3


def test_explicit_session_batch_size_is_not_overridden(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    use_small_batches(session)
    assert session.conf.get(config_key) == str(CHUNK_BYTES)
    session.conf.set(config_key, "1m")
    use_small_batches(session)
    assert session.conf.get(config_key) == "1m"


# Cover duplicates, values that differ only in their low bits, and values that are far apart.
UINT64_VALUES = st.sampled_from(
    [0, 1, 2, 2**63, 2**64 - 2, 2**64 - 1]
) | st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(UINT64_VALUES, UINT64_VALUES)))
def test_sorting_packed_values_is_exact(rows):
    first, second = np.array(rows, np.uint64).reshape(-1, 2).T
    assert [rows[index] for index in argsort_rows(first, second)] == sorted(rows)
    order, starts = find_duplicate_runs(first)
    runs = [run.tolist() for run in np.split(first[order], starts)[1:]]
    assert runs == [
        [value] * n for value, n in sorted(Counter(first.tolist()).items()) if n > 1
    ]


ROUTED_ROWS = st.tuples(
    st.integers(0, 3), st.integers(0, 2**64 - 1), st.integers(0, 300), st.just(0)
)


@settings(deadline=None)
@given(st.lists(ROUTED_ROWS))
def test_pack_unpack_round_trip(rows):
    table = np.array(rows, np.uint64).reshape(-1, 4).T
    packed = blocks.pack_blocks(table[0].astype(np.int64), table[1:])
    unpacked = [
        (route, *record)
        for row, route in enumerate(packed["route"].to_pylist())
        for record in blocks.unpack_blocks(packed.slice(row, 1)).T.tolist()
    ]
    assert unpacked == sorted(rows, key=lambda row: row[0])


def test_multi_stage_shuffle_routes_records_to_correct_shard(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_OUT", 3)
    partitioner = blocks.HashPartitioner(
        20, lambda records: (mix(SEED, records[0]), records)
    )
    values = np.arange(500, dtype=np.uint64)
    routed_blocks = pa.concat_tables(
        partitioner.send(batch[None]) for batch in np.split(values, 5)
    )
    assert len(set(routed_blocks["route"].to_pylist())) == 3

    def tag_with_shard(shard, records):
        return pa.table(
            {"value": records[0].astype(np.int64), "shard": [shard] * records.shape[1]}
        )

    shuffled_df = partitioner.apply(
        spark.createDataFrame(routed_blocks), tag_with_shard, "value long, shard long"
    )
    assert collect_sorted_rows(shuffled_df) == list(
        enumerate(blocks.hash_to_shard(mix(SEED, values), 20).tolist())
    )


def test_hash_lookup_returns_stored_values_or_zero_for_missing_keys(tmp_path):
    keys = np.arange(20_000, dtype=np.uint64)
    hashes = mix(SEED, keys)
    values = np.array([keys % 7 + 1, keys << 30])
    shards = blocks.hash_to_shard(hashes, 3)
    stored_mask = (keys % 2 == 0) & (shards != 1)
    for shard in (0, 2):
        shard_mask = stored_mask & (shards == shard)
        hash_arrays.write_shard(
            f"file:{tmp_path}", shard, hashes[shard_mask], values[:, shard_mask]
        )
    table = hash_arrays.HashTable(f"file://{tmp_path}", 2, 3, frozenset({1}))
    mapped_table = hash_arrays.MappedTable(table)
    assert np.array_equal(
        np.take(*mapped_table.look_up(hashes), axis=1), values * stored_mask
    )
    assert not any(array.flags.owndata for array in mapped_table.mapped[0])


def test_prefix_scan_span_merging_and_redaction(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 7, 8, 9, 100)]
    arrays_df = spark.createDataFrame(
        [(items,) for items in arrays], "items array<int>"
    )
    prefix_sums = arrays_df.select(prefix_scan(F.col("items"), operator.add)).collect()
    assert [row[0] for row in prefix_sums] == [
        list(accumulate(items)) for items in arrays
    ]

    spans = [(6, 7), (0, 2), (1, 2), (2, 3), (5, 9)]
    df = spark.createDataFrame(
        [("ab\U0001f600défghij", spans)], f"text string, spans {SPANS_TYPE}"
    )
    merged, text = df.select(
        merge_spans(df.spans), redact_spans(df.text, df.spans, "#")
    ).first()
    assert (list(map(tuple, merged)), text) == ([(0, 3), (5, 9)], "#dé#j")
