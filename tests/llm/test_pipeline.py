import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barsieve.llm.jobs import default_tokenizer_file
from barsieve.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

CLEAN_DOCS = [(n, generate_text(n, 300, 60), "xx") for n in range(30)]
BENCHMARK_ITEM = generate_text(500, 20, 60)
LONG_TEXT = generate_text(501, 30_000, 60)

# The low-quality text and the password are synthetic test data.
INJECTED_DOCS = [
    (40, " ".join(f"junk{n}###" for n in range(300)), "xx"),
    (41, CLEAN_DOCS[3][1], "xx"),
    (42, LONG_TEXT, "xx"),
    (43, LONG_TEXT + " w1", "xx"),
    (44, f"{generate_text(44, 200, 60)} {BENCHMARK_ITEM}", "xx"),
    (45, f"{generate_text(45, 200, 60)} password=made-up-for-tests w1", "xx"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, 0) for doc_id, *_ in CLEAN_DOCS] + [
        (40, 0, 0),
        (41, None, None),
    ]
    tables = {
        "documents": make_documents_df(
            spark, [*CLEAN_DOCS, *INJECTED_DOCS, (46, None, None)], clashing=False
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    result = corpus_pipeline.run(spark, folder).collect()
    redacted_text = f"{generate_text(45, 200, 60)} [REDACTED] w1"
    expected = [*(row[:2] for row in CLEAN_DOCS), (42, LONG_TEXT), (45, redacted_text)]
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids)) for row in result]
    assert sort_rows(decoded) == sort_rows(expected)


@pytest.mark.parametrize(
    "stage, rows_left",
    [
        (corpus_pipeline.filter_quality, 35),
        (corpus_pipeline.deduplicate, 33),
        (corpus_pipeline.decontaminate, 39),
        (corpus_pipeline.redact, 39),
    ],
)
def test_stages_preserve_or_drop_edge_case_rows(spark, folder, stage, rows_left):
    docs_df = make_documents_df(spark, with_edge_case_rows(CLEAN_DOCS))
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert len(rows) == rows_left and set(rows) <= set(docs_df.collect())


def test_redaction_recomputes_n_chars(spark, folder):
    row = corpus_pipeline.redact(
        spark, make_documents_df(spark, INJECTED_DOCS[-1:]), folder
    ).first()
    assert row.n_chars == len(row.text) < len(INJECTED_DOCS[-1][1])


def test_empty_table_passes_through_all_stages(spark, folder):
    docs_df = make_documents_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert docs_df.collect() == []
