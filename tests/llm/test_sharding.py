import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barsieve.llm.jobs import shard_manifest
from barsieve.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    key_to_shard,
    write_shards,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    read_sample_documents,
    with_edge_case_rows,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_jump_hash_matches_arbitrary_precision_reference(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = [row[0] for row in df.select(jump_hash(df.key, shards)).collect()]
    assert actual == [reference_jump_hash(key, shards) for key in keys]


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    ids_df = spark.range(40_000).toDF("doc_id")
    rows = ids_df.select(
        "doc_id", key_to_shard("doc_id", 8), key_to_shard("doc_id", 10)
    ).collect()
    assert all(4700 < size < 5300 for size in Counter(row[1] for row in rows).values())
    moved = [
        (doc_id, new_shard)
        for doc_id, old_shard, new_shard in rows
        if old_shard != new_shard
    ]
    assert 7600 < len(moved) < 8400
    assert sort_rows(rows_to_move(ids_df, 8, 10).collect()) == sort_rows(moved)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, lowered):
    lowered(5, 0)
    skewed_rows = [(n if n % 3 else 0, f"text {n}") for n in range(90)]
    rows = with_edge_case_rows([*skewed_rows, (99, "x" * 10**6)])
    docs_df = make_documents_df(spark, rows).withColumn(
        "extra", F.create_map(F.lit(1), F.lit(2))
    )
    assigned = assign_shards(docs_df, 3).collect()
    assert sort_rows(row[:2] for row in assigned) == sort_rows(rows)
    assert len({(row.doc_id, row.shard) for row in assigned}) == len(
        {row[0] for row in rows}
    )
    assert_contiguous_slots(assigned)
    assert sort_rows(assign_shards(docs_df.repartition(7), 3).collect()) == sort_rows(
        assigned
    )
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(50)]
    write_shards(make_documents_df(spark, rows), str(tmp_path / "shards"), 4)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows(row[:2] for row in written_rows) == sort_rows(rows)
    assert_contiguous_slots(written_rows)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_shard_manifest_on_sample_corpus(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir).collect()
    encoded = [
        (doc_id, text.encode()) for doc_id, text in read_sample_documents(sample_dir)
    ]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert sort_rows(row[:4] for row in manifest) == sort_rows(expected)
    assert {row.shard for row in manifest} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in manifest)
    assert_contiguous_slots(manifest)
