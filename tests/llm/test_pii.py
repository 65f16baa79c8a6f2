"""PII detection and redaction tests. All PII here is synthetic or a published example number."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsieve.llm.jobs import personal_data_report
from barsieve.llm.pii import (
    CORE_KINDS,
    find_personal_data,
    redact_personal_data,
    scan_personal_data,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    sha256,
    read_sample_documents,
    with_edge_case_rows,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(digits):
    luhn_terms = (
        n * 2 - 9 * (n > 4) if i % 2 else n for i, n in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda text: is_card(extract_digits(text))),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, validator) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]


TEXT_FRAGMENTS = [
    *"@.+-_ (é",
    "a",
    "a@b.c",
    "0",
    "25",
    "256",
    "1.2.",
    "0001.",
    "4111 1111",
    "+49 30",
    "\n",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_core_kinds_match_reference_regexes(text):
    actual = [
        finding[:3] for finding in find_personal_data(text) if finding[0] in CORE_KINDS
    ]
    assert actual == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.85)],
        ),
        ("IBAN DE89370400440532013000", [("iban", "DE89370400440532013000", 1.0)]),
        ("IBAN DE89370400440532013001", []),
        ("078-05-1120", []),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120", 0.75)]),
        ("SSN: 000-05-1120", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143", 0.65)]),
        ("part 202-555-0143", []),
        ("Visa 4111-1111-1111-1111", [("card", "4111-1111-1111-1111", 1.0)]),
        ("order 4111-1111-1111-1111", [("card", "4111-1111-1111-1111", 0.35)]),
        ("Visa 4111-1111-1111-1112", []),
    ],
)
def test_matches_are_validated_and_scored_by_context(text, expected):
    assert [
        (kind, text[start:end], score)
        for kind, start, end, score in find_personal_data(text)
    ] == expected


@pytest.mark.parametrize("run", ["a", "1", "1.", "1 ", "+1", "a.", "a@", "AB12 "])
def test_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    find_personal_data(run * 200_000 + " @1")
    assert time.process_time() - start_time < 20


def test_rows_are_scanned_and_redacted_independently(spark):
    texts = [
        "é\U0001f600 ann@example.org at 192.0.2.1",
        "x " * 200_000 + "+1 (202) 555-0143",
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    docs_df = make_documents_df(spark, rows)
    scanned_rows = scan_personal_data(docs_df).collect()
    actual = [(doc_id, [span[:3] for span in spans]) for doc_id, spans in scanned_rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    redacted_df = redact_personal_data(docs_df, mark="#")
    assert redacted_df.columns == docs_df.columns
    redacted_texts = [row.text for row in redacted_df.collect()]
    assert redacted_texts[:4] == ["é\U0001f600 # at #", "x " * 200_000 + "#", None, ""]
    assert scan_personal_data(make_documents_df(spark, [])).collect() == []


def test_pii_report_on_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_documents(sample_dir):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    report_df = personal_data_report(spark, sample_dir).drop("top_score")
    assert sort_rows(report_df.collect()) == sort_rows(expected)
