import re

import pytest

from barsieve.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from barsieve.llm.jobs import contamination_report
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    sha256,
    read_sample_documents,
    with_edge_case_rows,
)

# Synthetic benchmark: a long item and its duplicates, short items, and items with no words or ID.
LONG_ITEM = " ".join(f"q{n}" for n in range(30))
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM),
    (9, LONG_ITEM),
    (2, "Is École's door open?"),
    (3, "solo"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
    *((100 + n, generate_text(100 + n, 14, 2)) for n in range(8)),
]


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlaps(rows, items):
    ids_by_ngram = {}
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - 9, 1)) if words else ():
            item_key = "" if item_id is None else str(item_id)
            ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_key
            )
    lengths, result = set(map(len, ids_by_ngram)), []
    for doc_id, text in rows:
        words = reference_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result.append(
            (doc_id, len(words), sorted(matched_positions), sorted(matched_ids))
        )
    return result


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "gram_words, broadcast_rows", [(5, 1_000_000), (1, 1_000_000), (5, 50)]
)
def test_overlaps_match_brute_force_reference(
    spark, lowered, gram_words, broadcast_rows
):
    lowered(250_000, broadcast_rows)
    words = LONG_ITEM.split()
    texts = [
        f"x {' '.join(words[start : start + size])} y"
        for size in (10, 9)
        for start in range(21)
    ]
    texts += [
        "IS École-s door\nopen",
        "is école s door open",
        "la " * 40,
        "so solo, nameless item",
    ]
    texts += [
        "filler " * 200_000 + LONG_ITEM.upper(),
        *(generate_text(n, 60, 2) for n in range(20)),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS),
        10,
        gram_words,
    )
    actual = [
        (
            doc_id,
            n_words,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for doc_id, n_words, spans, item_ids in overlaps_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_overlaps(rows, BENCHMARK_ITEMS))


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, "harmless"), (1, "harmless"), (None, "fine"), (2, None), (3, "")]
    docs_df = make_documents_df(spark, [*clean_rows, (1, "a solo"), (None, LONG_ITEM)])
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(clean_rows)


def test_empty_tables(spark):
    assert (
        find_benchmark_overlaps(
            make_documents_df(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    unmatched_df = find_benchmark_overlaps(
        make_documents_df(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert sort_rows(unmatched_df.collect()) == [(1, 2, [], [])]


def test_contamination_report_on_sample_corpus(spark, sample_dir):
    overlaps = reference_overlaps(
        read_sample_documents(sample_dir),
        read_sample_documents(sample_dir, "benchmark"),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(contamination_report(spark, sample_dir).collect()) == sort_rows(
        expected
    )
