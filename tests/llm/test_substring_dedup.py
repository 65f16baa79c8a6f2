import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barsieve.llm import blocks
from barsieve.llm.jobs import repeated_passage_report
from barsieve.llm.substring_dedup import remove_repeated_passages
from barsieve.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    sha256,
    read_sample_documents,
    with_edge_case_rows,
    split_words,
)


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def build_substring_index(rows, length):
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        for window in windows(split_words(text), length) if doc_id is not None else ():
            doc_ids_by_window[window].add(doc_id)
    return doc_ids_by_window


def reference_removal(rows, length=13):
    doc_ids_by_window = build_substring_index(rows, length)
    result = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, window in enumerate(windows(words, length)):
            if doc_id is not None and min(doc_ids_by_window[window]) < doc_id:
                removed.update(range(start, start + length))
        result.append(
            (doc_id, len(words), [w for i, w in enumerate(words) if i not in removed])
        )
    return result


def reference_longest_shared(rows, length):
    longest = [0] * len(rows)
    while shared := {
        window
        for window, ids in build_substring_index(rows, length).items()
        if len(ids) > 1
    }:
        for index, (doc_id, text) in enumerate(rows):
            if doc_id is not None and not shared.isdisjoint(
                windows(split_words(text), length)
            ):
                longest[index] = length
        length *= 2
    return longest


def make_partitioned_df(spark, rows, num_partitions):
    """Build a multi-partition DataFrame so duplicates are only co-located after a shuffle."""
    return spark.sparkContext.parallelize(rows, num_partitions).toDF(
        "doc_id long, text string"
    )


def assert_removal_matches_reference(spark, rows, length, **options):
    result = remove_repeated_passages(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in result]
    assert sort_rows(actual) == sort_rows(reference_removal(rows, length))
    return result


def test_removes_duplicate_passages_and_keeps_near_matches(spark):
    passage = " ".join(f"p{n}" for n in range(60))
    below_threshold, at_threshold = (
        " ".join(passage.split()[20 : 20 + length]) for length in (12, 13)
    )
    rows = [
        (5, f"{generate_text(5, 20)} {passage}"),
        (3, f"{passage}\n{generate_text(3, 20)}"),
        (7, f"start\t{at_threshold}\n\nmiddle  {below_threshold} end"),
        (8, passage.upper()),
        (9, "again and " * 40),
        (10, " ".join(f"long{n}" for n in range(100_000)) + " " + at_threshold),
    ]
    result = {
        row.doc_id: row
        for row in assert_removal_matches_reference(
            spark, with_edge_case_rows(rows), 13
        )
    }
    assert result[7].text == f"start\tmiddle  {below_threshold} end"
    assert list(map(tuple, result[7].removed)) == [(1, 14)]
    assert [result[n].longest_shared for n in (3, 7, 8, 9, 10)] == [52, 13, 0, 0, 13]
    assert result[9001].text is None


def test_dense_overlaps_across_many_shards_and_shuffle_rounds(
    spark, lowered, monkeypatch
):
    lowered(15)
    monkeypatch.setattr(blocks, "_FAN_OUT", 3)
    rows = [((n * 37) % 41 - 20, generate_text(n % 30, 19, 3)) for n in range(40)]
    assert_removal_matches_reference(spark, rows, 5, first_words=2)


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_removal_matches_reference_for_skewed_and_unskewed_passages(
    spark, lowered, monkeypatch, fan_out
):
    lowered(200)
    monkeypatch.setattr(blocks, "_FAN_OUT", fan_out)
    rng = random.Random(0)
    sources = [generate_text(n, 400).split() for n in range(8)] + [
        ["again", "and"] * 200
    ]

    def sample_passage():
        start = rng.randrange(300)
        return " ".join(
            rng.choice(sources)[start : start + rng.choice([12, 13, 26, 60, 200])]
        )

    rows = with_edge_case_rows(
        [
            ((n * 37) % 41 - 20, f"{sample_passage()} {sample_passage()}")
            for n in range(30)
        ]
    )
    rows += [(100 + n, " ".join(sources[0][100 + n % 3 : 140])) for n in range(60)]
    result = remove_repeated_passages(make_partitioned_df(spark, rows, 4)).collect()
    actual = [
        (row.doc_id, row.n_words, split_words(row.text), row.longest_shared)
        for row in result
    ]
    expected = zip(reference_removal(rows), reference_longest_shared(rows, 13))
    assert sort_rows(actual) == sort_rows(
        (*removal, longest) for removal, longest in expected
    )


def test_later_levels_shuffle_fewer_bytes_than_first_for_duplicate_text(
    spark, monkeypatch
):
    shuffle_bytes = []
    original_apply = blocks.HashPartitioner.apply

    def measure_and_apply(partitioner, blocks_df, *args):
        blocks_df = materialize(blocks_df)
        shuffle_bytes.append(blocks_df.agg(F.sum(F.octet_length("block"))).first()[0])
        return original_apply(partitioner, blocks_df, *args)

    monkeypatch.setattr(blocks.HashPartitioner, "apply", measure_and_apply)
    text = " ".join(f"word{n}" for n in range(800))
    result_df = remove_repeated_passages(
        make_partitioned_df(spark, [(1, text), (2, f"see {text}")], 2)
    )
    assert dict(result_df.select("text", "longest_shared").collect()) == {
        text: 416,
        "see ": 416,
    }
    assert sum(shuffle_bytes[2:]) < sum(shuffle_bytes[:2])


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_removal_matches_reference(spark, [], 13)
    assert_removal_matches_reference(spark, [(1, "too short"), (2, "too short")], 13)


def test_repeated_passage_report_on_sample_corpus(spark, corpus_dir):
    reference_rows = reference_removal(read_sample_documents(corpus_dir))
    expected = [
        (doc_id, n_words, n_words - len(retained), sha256(" ".join(retained)))
        for doc_id, n_words, retained in reference_rows
    ]
    report_df = repeated_passage_report(spark, corpus_dir).drop("longest_shared")
    assert sort_rows(report_df.collect()) == sort_rows(expected)
