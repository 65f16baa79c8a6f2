from collections import Counter

import pyarrow.parquet as pq
import pytest

from barsieve.llm.corpus import read_corpus_table
from barsieve.llm.jobs import read_trusted_ids
from barsieve.llm.quality import (
    QualityClassifier,
    train_trusted_model,
    compute_perplexities,
)
from tests.llm.plain_kneser_ney import ReferenceModel, tokenize
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def mask_repeated_tokens(tokens):
    return [
        "" if i > 1 and tokens[i - 2 : i] == [t, t] else t for i, t in enumerate(tokens)
    ]


@pytest.mark.parametrize("order, task_rows, broadcast_rows", [(3, 100, 400), (1, 5, 0)])
def test_join_based_perplexities_match_reference(
    spark, lowered, order, task_rows, broadcast_rows
):
    lowered(task_rows, broadcast_rows)
    trusted_rows = with_edge_case_rows(
        [(n, generate_text(n, 15 * n, 200)) for n in range(1, 16)]
    )
    rows = [
        *trusted_rows,
        (50, generate_text(50, 300)),
        (51, "never seen before"),
        (52, "w1 " * 3000),
    ]
    rows.append((53, "x" * 2_000_000))
    model = train_trusted_model(make_documents_df(spark, trusted_rows), order)
    reference = ReferenceModel([text for _, text in trusted_rows], order)
    tokenized = [
        (doc_id, mask_repeated_tokens(tokenize(text))) for doc_id, text in set(rows)
    ]
    expected = sort_rows(
        (doc_id, len(tokens), 10 ** (-reference.score(tokens) / len(tokens)))
        for doc_id, tokens in tokenized
    )
    actual = sort_rows(
        compute_perplexities(make_documents_df(spark, rows), model)
        .drop("lang")
        .collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-5
    )


def test_thresholds_are_computed_per_language(spark):
    small_vocab_rows = [(n, generate_text(n, 400, 20), "plain") for n in range(30)]
    large_vocab_rows = [(n, generate_text(n, 400, 5000), None) for n in range(30, 60)]
    unlabelled_rows = [
        (n, generate_text(n, 400, 300), "unlabelled") for n in range(60, 63)
    ]
    large_vocab_text = generate_text(99, 400, 5000)
    eval_rows = [
        (70, large_vocab_text, None),
        (71, large_vocab_text, "plain"),
        (72, "w0 " * 400, "plain"),
    ]
    eval_rows += [
        (73, None, "plain"),
        (74, " ", None),
        (None, generate_text(98, 400, 20), "plain"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *small_vocab_rows,
            *large_vocab_rows,
            *unlabelled_rows,
            *eval_rows,
            eval_rows[0],
        ],
    )
    predictions = (
        QualityClassifier()
        .classify(docs_df, ids(spark, [*range(60), 3, None, 777]))
        .collect()
    )
    assert len(predictions) == 69
    assert {row.doc_id for row in predictions if not row.keep} == {71, 72, 73, 74}
    tiers = [row.tier for row in predictions if row.lang == "unlabelled"]
    assert sorted(tiers) == ["head", "middle", "tail"]


def test_keeps_all_non_blank_texts_without_trusted_documents(spark):
    rows = [(1, "some words"), (1, "some words"), (2, "other words here"), (3, "")]
    docs_df = make_documents_df(spark, rows)
    accepted_df = QualityClassifier(order=2).keep_accepted(docs_df, ids(spark, []))
    assert accepted_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in accepted_df.collect()) == sort_rows(rows[:3])


def test_accuracy_on_held_out_labels(spark, sample_dir):
    train_ids_df = read_trusted_ids(spark, sample_dir).filter("doc_id % 3 != 0")
    predictions_df = QualityClassifier().classify(
        read_corpus_table(spark, sample_dir), train_ids_df
    )
    keep_by_doc = dict(predictions_df.select("doc_id", "keep").collect())
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out_labels = [
        row for row in labels if row["doc_id"] % 3 == 0 or not row["quality"]
    ]
    confusion_matrix = Counter(
        (row["quality"], keep_by_doc[row["doc_id"]]) for row in held_out_labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
