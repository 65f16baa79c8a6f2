import random
import re

import pytest
from pyspark.sql import functions as F

from barsieve.llm.jobs import spot_signature_classes
from barsieve.llm.spotsigs import COMMON_WORDS, SpotSigs, jaccard_similarity
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    find_component_ids,
    read_sample_documents,
    with_edge_case_rows,
)


def reference_signatures(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    has_anchor = any(word in COMMON_WORDS for word in words)
    signatures, next_content_words = set(), []
    for word in reversed(words):
        if word in COMMON_WORDS or not has_anchor:
            signatures.add(":".join([word, *next_content_words]))
        if word not in COMMON_WORDS:
            next_content_words = [word, *next_content_words[:1]]
    return signatures


def reference_clusters(rows):
    items = [(doc_id, reference_signatures(text)) for doc_id, text in rows]
    cluster_ids = find_component_ids(
        items, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    return [
        (doc_id, len(signatures), cluster_id)
        for (doc_id, signatures), cluster_id in zip(items, cluster_ids)
    ]


def fingerprints(spark, texts, spotsigs=SpotSigs()):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    return [
        row[0] for row in docs_df.select(spotsigs.fingerprint(F.col("text"))).collect()
    ]


def test_signatures_chain_content_words_after_each_anchor(spark):
    texts = [
        "The quick, brown fox is in the Garden of",
        "Home | News | Login",
        None,
        " ?! ",
    ]
    assert fingerprints(spark, texts) == [
        ["in:garden", "is:garden", "of", "the:garden", "the:quick:brown"],
        ["home:news:login", "login", "news:login"],
        [],
        [],
    ]
    strided_spotsigs = SpotSigs(anchors=("the",), chain_words=2, spot_distance=2)
    text = "the one two the three four five"
    assert fingerprints(spark, [text], strided_spotsigs) == [
        ["the:four", "the:two:four"]
    ]


def test_long_texts_are_fingerprinted_without_truncation(spark):
    texts = [" ".join(f"the w{n}" for n in range(50_000)), "the " * 100_000 + "end"]
    assert fingerprints(spark, texts) == [
        sorted(reference_signatures(text)) for text in texts
    ]


def test_jaccard_similarity_with_and_without_length_filter(spark):
    pairs = [([1, 2, 3], [2, 3, 4]), ([], []), ([1], []), ([1], [1, 2, 3, 4])]
    df = spark.createDataFrame(pairs, "a array<int>, b array<int>")
    result = df.select(
        jaccard_similarity(df.a, df.b), jaccard_similarity(df.a, df.b, 0.5)
    ).collect()
    assert list(map(tuple, result)) == [(0.5, 0.5), (1.0, 1.0), (0.0, 0.0), (0.25, 0.0)]


def test_compare_scores_text_columns_within_each_row(spark):
    docs_df = make_documents_df(
        spark, [(1, "the red fox and the old dog", "the red fox"), (None, None, None)]
    )
    compared_df = SpotSigs().compare(docs_df, ["lang"])
    assert compared_df.columns == [*docs_df.columns, "lang_fingerprint", "near_lang"]
    assert [row[-2:] for row in compared_df.collect()] == [
        (["the:red:fox"], 1 / 3),
        ([], 1.0),
    ]


def test_clusters_match_brute_force(spark, lowered):
    lowered(150)
    rng = random.Random(3)
    # Use few phrases so most texts share their rarest phrases and many pairs are near the threshold.
    phrases = [f"the p{n} q{n}" for n in range(16)]
    texts = [" ".join(rng.sample(phrases, rng.randint(4, 12))) for _ in range(120)]
    rows = with_edge_case_rows(list(enumerate(texts)))
    expected = reference_clusters(rows)
    assert 20 < len({row[2] for row in expected}) < 115
    assert sort_rows(
        SpotSigs().classes(make_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_clustering_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert SpotSigs().classes(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SpotSigs().classes(make_documents_df(spark, []), 0)


def test_spot_signature_classes_on_sample_corpus(spark, corpus_dir):
    expected = reference_clusters(read_sample_documents(corpus_dir))
    assert sort_rows(spot_signature_classes(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
