"""Detect personally identifiable information (PII) in text.

For each PII kind, a regular expression finds candidate spans, a validator confirms them, and
context words raise or lower the score. Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barsieve.llm.expressions import redact_spans
from barsieve.llm.shipping import use_small_batches

# Validated spans of these kinds are always reported. Other kinds must also meet the minimum score.
CORE_KINDS = ("email", "ip", "card", "phone")

# The context window around a span, in characters, and the score adjustment for a context word.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.35

# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "article build invoice isbn order part release serial sku tracking version".split()
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    undoubled_sum = sum(map(int, digits[-1::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the ISO 7064 mod-97 checksum."""
    rotated = iban[4:] + iban[:4]
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


# A validator returns the length of the candidate's valid prefix, or 0 to reject it.
def _full_match_validator(predicate: Callable[[str], bool]) -> Callable[[str], int]:
    return lambda candidate: len(candidate) if predicate(candidate) else 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _iban_length(text: str) -> int:
    """Return the longest valid IBAN prefix's length, or 0. A match may include trailing words."""
    groups = text.split(" ")
    while len(iban := "".join(groups)) >= 15:
        if len(iban) <= 34 and passes_mod_97(iban):
            return len(" ".join(groups))
        groups.pop()
    return 0


@dataclass(frozen=True)
class Recognizer:
    """Regex-based detector for one kind of PII.

    ``not_after`` is a character class used as a negative lookbehind when searching. It prevents the
    pattern from being retried at every position of a long run of those characters.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], int]
    score: float
    context_words: str
    not_after: str = ""
    needs: str = ""

    def findings(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        for match in self._proposals(text) if self.needs in text else ():
            if length := self.confirm(match[0]):
                start, end = match.start(), match.start() + length
                yield self.kind, start, end, self._score_in_context(text, start, end)

    def _proposals(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping candidate matches."""
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.not_after}){self.pattern}")
            if self.not_after
            else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield match
            position = match.end()

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = (
            text[max(start - _CONTEXT_BEFORE, 0) : start],
            text[end : end + _CONTEXT_AFTER],
        )
        words = set(re.findall(r"[^\W\d_]+", " ".join(context).lower()))
        evidence = bool(words & set(self.context_words.split())) - bool(
            words & _NEGATIVE_CONTEXT_WORDS
        )
        return round(min(max(self.score + _CONTEXT_WEIGHT * evidence, 0.0), 1.0), 2)


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        len,
        0.85,
        "contact correo courriel email mail write",
        not_after=r"[A-Za-z0-9._%+-]",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        _full_match_validator(_is_ip),
        0.6,
        "address client gateway host ip login server",
        not_after=r"[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _full_match_validator(_is_card),
        0.7,
        "amex card carte credit debit karte mastercard payment tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _full_match_validator(_is_phone),
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{1,4}){3,8})\b",
        _iban_length,
        0.85,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _full_match_validator(_is_social_security_number),
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        len,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(text: str | None, min_score: float = 0.5) -> list[tuple]:
    """Return ``(kind, start, end, score)`` with code point offsets, by recognizer then by start."""
    if not text or not re.search(r"[0-9@]", text):
        return []
    return [
        (kind, start, end, score)
        for recognizer in RECOGNIZERS
        for kind, start, end, score in recognizer.findings(text)
        if kind in CORE_KINDS or score >= min_score
    ]


def personal_data_spans(text: Column, min_score: float = 0.5) -> Column:
    """Apply ``find_personal_data`` to a text column. Invalid UTF-8 bytes are treated as U+FFFD."""

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_personal_data(t.as_py(), min_score) for t in texts], _FINDINGS_TYPE
        )

    return find(F.make_valid_utf8(text))


def scan_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, without a shuffle.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so IDs may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    use_small_batches(docs.sparkSession)
    return docs.select(
        "doc_id", personal_data_spans(F.col("text"), min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, min_score: float = 0.5, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace PII spans with ``mark``, preserving all rows and columns. Null texts stay null."""
    use_small_batches(docs.sparkSession)
    spans = personal_data_spans(F.col("text"), min_score)
    scanned = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    redacted_text = redact_spans(F.col("row.text"), F.col("spans"), mark)
    return scanned.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
