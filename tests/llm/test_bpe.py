import hashlib
import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsieve.llm.bpe import BpeCodec, Encoder, Vocabulary
from barsieve.llm.jobs import default_tokenizer_file, token_round_trip
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    sha256,
    read_sample_documents,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c\x00'.1é語\U0001f600",
    *["  ", "'ll", "'s", "a", "l", " the", "ing", "<|endoftext|>", "<|"],
    *["a" * 41, "=" * 70, " " * 35],
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=90).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    tokenizer_json = Path(default_tokenizer_file()).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, Vocabulary(json.loads(tokenizer_json)))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS | st.text(), max_size=5))
def test_cached_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode_all(pa.array(["skipped", *texts], pa.string())[1:])
    assert encoded.to_pylist() == [encode_text(tokenizer, text) for text in texts]


@settings(max_examples=400, deadline=None)
@given(TEXTS, st.integers(1, 12), st.floats(0, 1))
def test_concatenated_chunks_match_full_text_encoding(
    tokenizer, encoder, text, repeats, split_ratio
):
    text *= repeats
    split_index = int(len(text) * split_ratio)
    encoded_chunks = (
        encoder.encode(chunk.encode())
        for chunk in (text[:split_index], text[split_index:])
    )
    assert encoder.concatenate(*encoded_chunks).tolist() == encode_text(tokenizer, text)


def test_long_texts_round_trip_through_tree_merge(spark, tokenizer):
    texts = [
        generate_text(1, 200),
        "a" * 1501,
        "語\U0001f600" * 150,
        "<|endoftext|>" * 41,
    ]
    texts += [" " * 999 + "x", "b" * 101]
    rows = with_edge_case_rows(list(enumerate(texts)))
    codec = BpeCodec(spark, default_tokenizer_file())
    encoded_df = codec.encode(make_documents_df(spark, rows), piece_chars=100)
    result = encoded_df.select(
        "doc_id", "token_ids", codec.decode("token_ids")
    ).collect()
    expected = [
        (doc_id, encode_text(tokenizer, text), text or "") for doc_id, text in rows
    ]
    assert sort_rows(result) == sort_rows(expected)


def test_codec_handles_invalid_and_empty_input(spark, tokenizer):
    codec = BpeCodec(spark, default_tokenizer_file())
    invalid_ids = encode_text(tokenizer, "a\U0001f600")[:-1] + [50256, 99_999]
    ids_df = spark.createDataFrame(
        [(invalid_ids,), ([],), (None,), ([None, -1],)], "ids array<int>"
    )
    decoded = [row[0] for row in ids_df.select(codec.decode("ids")).collect()]
    assert decoded == [
        tokenizer.decode(invalid_ids, skip_special_tokens=False),
        "",
        "",
        "",
    ]
    assert codec.encode(make_documents_df(spark, [])).collect() == []
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert codec.encode(invalid_utf8_df).first().token_ids == encode_text(
        tokenizer, "a\ufffd"
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(
            spark, str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
        )


def test_round_trip_on_sample_corpus(spark, sample_dir, tokenizer, capsys):
    expected = []
    for doc_id, text in read_sample_documents(sample_dir):
        ids = encode_text(tokenizer, text)
        checksum = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.append((doc_id, len(ids), checksum, sha256(text)))
    result_df = token_round_trip(spark, sample_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    result_df.explain()
    assert "ArrowEvalPython [check(encode(" in capsys.readouterr().out
