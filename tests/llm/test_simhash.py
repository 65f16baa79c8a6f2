import random
from unittest import mock

import pyarrow as pa
import pytest
import xxhash

from barsieve.llm.jobs import near_duplicate_report
from barsieve.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_components,
    compute_simhashes,
)
from barsieve.sources.scratch import materialize
from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    find_component_ids,
    generate_text,
    read_sample_documents,
    with_edge_case_rows,
    split_words,
)


def plain_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(rows):
    items = [(doc_id, plain_simhash(text)) for doc_id, text in rows]
    component_ids = find_component_ids(items, lambda a, b: hamming_distance(a, b) <= 4)
    return [(*item, component_id) for item, component_id in zip(items, component_ids)]


def test_only_long_shingles_are_hashed_individually():
    rows = with_edge_case_rows(
        [(1, generate_text(1, 20_000)), (2, "ÜBERLÄNGE " * 9), (3, "x" * 5000)]
    )
    texts = [text for _, text in rows]
    with mock.patch(
        "xxhash.xxh64_intdigest", wraps=xxhash.xxh64_intdigest
    ) as digest_spy:
        fingerprints = compute_simhashes(pa.array(texts), 4).tolist()
    assert [value % 2**64 for value in fingerprints] == list(map(plain_simhash, texts))
    assert digest_spy.call_count == 1


def test_components_match_brute_force(spark):
    long_text = generate_text(0, 20_000)
    rows = [(n, f"{long_text} {generate_text(n, 20 * n)}") for n in range(1, 6)]
    short_rows = [
        (7, generate_text(7, 50)),
        (8, "Three short WORDS"),
        (6, "three\nshort  words"),
    ]
    rows = with_edge_case_rows(short_rows + rows)
    result = simhash_components(make_documents_df(spark, rows)).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result
    ]
    assert sort_rows(actual) == sort_rows(reference_components(rows))


@pytest.mark.parametrize(
    "radius, task_rows", [(4, 10**5), (4, 1_500), (3, 10**5), (0, 10**5)]
)
def test_edges_connect_exactly_the_fingerprints_within_hamming_radius(
    spark, lowered, radius, task_rows
):
    lowered(task_rows)
    rng, values = random.Random(radius), {0, -1}
    for _ in range(6):
        base_hash = rng.getrandbits(64)
        for num_flips in (0, 1, 2, 3, 3, 4, 4, 5, 5, 6, 7):
            values.add(
                (base_hash ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)))
                - 2**63
            )
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = set(map(frozenset, find_fingerprint_edges(df, radius).collect()))
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    items = [(value, value) for value in values]
    expected = find_component_ids(items, lambda a, b: hamming_distance(a, b) <= radius)
    assert find_component_ids(items, lambda *pair: frozenset(pair) in edges) == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 5000)
    rows = [
        (5, text + " end"),
        (3, text),
        (3, text),
        (4, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_texts_are_shuffled_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_near_duplicates(
        materialize(make_documents_df(session, [(1, "a"), (2, "b")]))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == len(["texts", "keys to keep"])


def test_empty_input_returns_no_components(spark):
    assert simhash_components(make_documents_df(spark, [])).collect() == []


def test_near_duplicate_report_on_sample_corpus(spark, corpus_dir):
    components = reference_components(read_sample_documents(corpus_dir))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in components
    ]
    assert sort_rows(near_duplicate_report(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
