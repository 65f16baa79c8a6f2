"""Tests for number, date and JSON parsing. The malformed inputs are synthetic."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from barsieve.arguments import as_date
from barsieve.functions.parsing import (
    any_malformed_number,
    is_malformed_figure,
    parse_json_records,
    parse_figure,
    parse_iso_date,
)
from tests.support import make_df


def evaluate(spark, column_fn, texts):
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parses_valid_numbers_and_flags_malformed_values(spark):
    valid = {
        "1,234.5": 1234.5,
        "-1,200": -1200.0,
        "007": 7.0,
        ",1,,2,": 12.0,
        None: None,
    }
    invalid = [
        "-",
        "",
        ",",
        " 1",
        "1\n",
        "1d",
        "1e3",
        "NaN",
        "Infinity",
        "+1",
        ".5",
        "5.",
        "٣",
    ]
    assert evaluate(spark, parse_figure, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }
    flags = evaluate(spark, is_malformed_figure, [*valid, *invalid])
    assert flags == {**dict.fromkeys(valid, False), **dict.fromkeys(invalid, True)}


def test_any_malformed_number_matches_per_column_checks(spark):
    texts = ["1", "-2,000.5", None, "", " ", "1 2", "3 ", "-", "4\n"]
    df = make_df(spark, "a STRING, b STRING, c STRING", product(texts, repeat=3))
    columns = [df[name] for name in df.columns]
    expected_flag = F.greatest(*map(is_malformed_figure, columns))
    assert (
        df.filter(any_malformed_number(columns) == expected_flag).count()
        == len(texts) ** 3
    )


INVALID_DATES = [
    *("2023-02-29", "0000-01-01"),
    *("2024-6-5", "20240605", " 2024-06-05", "2024-06-05\n", ""),
]


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys([*INVALID_DATES, None]),
    }
    assert evaluate(spark, parse_iso_date, expected) == expected


def test_as_date_converts_and_validates_arguments():
    assert (
        as_date("2024-02-29") == as_date(datetime(2024, 2, 29, 9)) == date(2024, 2, 29)
    )
    for text in (*INVALID_DATES, None):
        with pytest.raises(ValueError):
            as_date(text)


def test_parse_json_records_requires_single_complete_json_object(spark):
    valid_bodies = {
        '{"rows": []}': [],
        ' {"more": {"a": 1},\n "rows": [{"x": "\\u0031"}]} ': ["1"],
        '{"rows": [{"x": null}, {"y": "2"}]}': [None, None],
    }
    invalid_bodies = [
        *(
            None,
            "",
            "null",
            "{}",
            "<html>",
            '{"ROWS": []}',
            '{"rows": "x"}',
            '{"rows": {}}',
        ),
        *(
            '{"rows": [{"x": "1"}]',
            '{"rows": [{"x": "1"}',
            "{'rows': []}",
            '[{"rows": []}]',
        ),
        *(
            '{"rows": []} x',
            '{"rows": []}]',
            '{"rows": []},null',
            '{"rows": [], "n": NaN}',
        ),
        *(
            '{"rows": []},null]',
            '{"rows": []},{}] <html>',
            '{"rows": []},{"_end": ""}]',
        ),
    ]
    expected = {**valid_bodies, **dict.fromkeys(invalid_bodies)}
    actual = evaluate(
        spark, lambda body: parse_json_records(body, "rows", ["x"])["x"], expected
    )
    assert actual == expected
