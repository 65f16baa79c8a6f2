"""Strict parsers for the numbers, dates and JSON bodies in exchange responses."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept padding, exponents, "NaN" and partial dates, so validate with a regex first.
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated so that a response body cannot spoof the sentinel element.
_END_SENTINEL = uuid.uuid4().hex


def _remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def is_malformed_figure(text: Column) -> Column:
    """Check for non-null text that is not a number such as ``-27,150.5``. Never returns null."""
    return text.isNotNull() & ~_remove_commas(text).rlike(rf"\A{_NUMBER_PATTERN}\z")


def any_malformed_number(columns: Sequence[Column]) -> Column:
    """Check whether any column holds a malformed number, using a single regex match per row."""
    joined = F.concat_ws(" ", *(F.coalesce(text, F.lit("0")) for text in columns))
    return ~_remove_commas(joined).rlike(
        rf"\A{' '.join([_NUMBER_PATTERN] * len(columns))}\z"
    )


def cast_number(text: Column) -> Column:
    """Cast an already validated numeric string to double."""
    return _remove_commas(text).try_cast("double")


def parse_figure(text: Column) -> Column:
    """Parse a numeric string as a double, returning null if it is malformed."""
    return F.when(~is_malformed_figure(text), cast_number(text))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for any other text."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_json_records(body: Column, array_key: str, fields: Iterable[str]) -> Column:
    """Parse the records in ``{array_key: [...]}``, or return null unless the entire body matches.

    ``from_json`` stops after the first value and ignores the rest. Wrapping the body in an array,
    followed by a sentinel element, detects trailing content in the same pass.
    """
    record_schema = ", ".join(f"{field}: STRING" for field in fields)
    items = F.from_json(
        F.concat(F.lit("["), body, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]')),
        f"ARRAY<STRUCT<{array_key}: ARRAY<STRUCT<{record_schema}>>, _end: STRING>>",
        _STANDARD_JSON,
    )

    def is_fully_parsed(parsed: Column) -> Column:
        return (F.size(parsed) == 2) & (F.get(parsed, 1)["_end"] == _END_SENTINEL)

    validated = F.filter(F.array(items), is_fully_parsed)
    return F.get(F.get(validated, 0), 0)[array_key]
