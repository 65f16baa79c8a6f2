import math
import zlib
from collections import Counter

import pytest

from barsieve.llm import blocks, hash_arrays
from barsieve.llm.jobs import language_model_scores
from barsieve.llm.lm_scoring import score_texts, train_language_model
from tests.llm.plain_kneser_ney import END, START, ReferenceModel, tokenize
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_documents,
    with_edge_case_rows,
)

TRAINING_ROWS = with_edge_case_rows(
    [(n, generate_text(n, 15 * n, 200)) for n in range(1, 20)]
)
SCORING_ROWS = [
    *TRAINING_ROWS,
    (50, generate_text(50, 300)),
    (51, "never seen before"),
    (52, "w0 " * 2000),
]


def assert_scores_match_reference(spark, order):
    model = train_language_model(make_documents_df(spark, TRAINING_ROWS), order)
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], order)
    rows = score_texts(make_documents_df(spark, SCORING_ROWS), model).collect()
    for row, (doc_id, text) in zip(rows, SCORING_ROWS, strict=True):
        assert (row.doc_id, row.n_tokens) == (doc_id, len(tokenize(text)))
        assert row.score == pytest.approx(reference.score(tokenize(text)))
    assert rows[0].perplexity == pytest.approx(
        10 ** (-rows[0].score / rows[0].n_tokens)
    )


def test_reference_probabilities_sum_to_one_with_estimated_discounts():
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], 3)
    assert reference.discounts[3] != [0, 0.5, 1, 1.5] and END in reference.followers[()]
    words = [*reference.followers[()], "unknown"]
    for context in [(START, START), ("w0", "w1"), ("unknown", "w0"), ("w0", "unknown")]:
        total = sum(reference.probability((*context, word)) for word in words)
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference(spark, order):
    assert_scores_match_reference(spark, order)


def test_scores_match_reference_with_many_shards_and_shuffle_stages(
    spark, lowered, monkeypatch
):
    lowered(60)
    monkeypatch.setattr(blocks, "_FAN_OUT", 4)
    monkeypatch.setattr(hash_arrays, "_MOST_MAPPED", 3)
    assert_scores_match_reference(spark, 3)


def test_model_is_fetched_from_unmounted_storage(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_mounted_path", lambda path: None)
    assert_scores_match_reference(spark, 2)


def test_handles_empty_tables_and_text_exceeding_chunk_size(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    row = score_texts(
        make_documents_df(spark, [(1, "longer " * 1_000_000)]), model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        1_000_001,
        0,
        0.0,
        0.0,
    )


def test_scores_on_sample_corpus(spark, sample_dir):
    tokens_by_doc = {
        doc_id: tokenize(text) for doc_id, text in read_sample_documents(sample_dir)
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_doc)
    for row in rows:
        tokens = tokens_by_doc[row.doc_id]
        n_known = sum(token in counts for token in tokens)
        assert row[1:5] == (
            row.doc_id in held_out,
            len(tokens),
            n_known,
            counts.total(),
        )
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(unigram_score)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
