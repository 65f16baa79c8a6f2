"""Detect credentials in text using only built-in Spark functions.

Three regex rules match well-known formats. Any other long token is scored by two character-level
Markov models, one for random strings and one for ordinary identifiers. It is flagged as a secret if
it is much more likely under the first model than under the second.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.functions.planning import prevent_inlining
from barsieve.llm.corpus import sample_ids, get_sampled_texts, text_or_empty
from barsieve.llm.expressions import (
    constant_array,
    array_indexes,
    let,
    redact_spans,
    prefix_scan,
)

# Regex rules. An assignment is reported only if its value (capture group 2) is long enough.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_STRING_PATTERN = r"[0-9a-f]{16,}"

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Candidate tokens for the Markov models, and their alphabet.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
_ALPHABET = string.ascii_letters + string.digits + "+/_-="

# A character's state is its 1-based index in the alphabet, or 0 if it is not in the alphabet.
_NUM_STATES = len(_ALPHABET) + 1

# Words that are common in source code identifiers, regardless of the corpus language.
_IDENTIFIER_WORDS = """
    abstract access account adapter address application array async auth backup base batch block
    buffer build button cache callback channel check class click client column command config
    connection context controller convert copy count create customer data database debug default
    delete description display document download dynamic element empty engine environment error
    event exception execute export factory field file filter find first flag format function get
    global graph group handler hash header helper http image impl index info input instance internal
    item job json key layout length level limit list load local lock manager map max memory message
    method model module name network next node number object option order output package parser
    payment policy process project property provider proxy public query queue read request response
    result retry schema search security server service session set settings size source sql start
    status stream string switch system table task temp test thread timeout type unique update url
    user utils validate value version view widget window worker write xml zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier holding the log-likelihood ratio of each character state transition.

    A token is a secret if its total, in nats, is at least ``least_total`` and its mean per
    character is at least ``least_mean``.
    """

    log_ratios: tuple[float, ...]
    least_total: float = 12.0
    least_mean: float = 0.5

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (random string vs. identifier), in nats."""
        log_ratios = constant_array(self.log_ratios, "double")
        return F.aggregate(
            _steps(token),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )

    def is_secret(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.least_total), self.least_mean * F.length(token)
        )
        return self.log_likelihood_ratio(token) >= threshold


def _steps(token: Column) -> Column:
    """Return the transition index of each pair of consecutive characters in the token."""

    def encode_transitions(states: Column) -> Column:
        next_states = F.slice(states, 2, F.size(states))
        return F.transform(
            next_states, lambda state, i: states[i] * _NUM_STATES + state
        )

    return let(
        F.transform(F.split(token, ""), lambda c: F.instr(F.lit(_ALPHABET), c)),
        encode_transitions,
    )


def train_secret_model(samples: DataFrame, smoothing: float = 0.02) -> SecretModel:
    """Fit both models to samples with ``token`` and ``is_secret``. Rows with a null are skipped.

    Each model is mixed with a uniform distribution, weighted by ``smoothing``, so that no single
    transition dominates. Without samples, the models are identical and detect nothing. Only the
    transition counts are collected to the driver, and their size is bounded by the alphabet.
    """
    valid_samples = samples.select("token", "is_secret").dropna()
    transitions = valid_samples.select(
        "is_secret", F.explode(_steps(F.col("token"))).alias("step")
    )
    counts, totals = Counter(), Counter()
    for is_secret, transition, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret, transition] = count
        totals[is_secret, transition // _NUM_STATES] += count

    def log_probability(is_secret: bool, transition: int) -> float:
        probability = (counts[is_secret, transition] + 1) / (
            totals[is_secret, transition // _NUM_STATES] + _NUM_STATES
        )
        return math.log((1 - smoothing) * probability + smoothing / _NUM_STATES)

    log_ratios = (
        log_probability(True, t) - log_probability(False, t)
        for t in range(_NUM_STATES**2)
    )
    return SecretModel(tuple(round(ratio, 3) for ratio in log_ratios))


def generate_training_samples(
    docs: DataFrame, max_docs: int = 400, num_synthetic: int = 40_000
) -> DataFrame:
    """Generate labeled training samples for an unlabeled corpus.

    Negative samples are identifiers in common naming styles, built from the words of at most
    ``max_docs`` documents, plus ``num_synthetic`` more built from common programming words.
    Positive samples are ``num_synthetic / 2`` hash digests in common encodings.
    """
    texts = get_sampled_texts(docs, sample_ids(docs, max_docs))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\w)[a-z]+(?!\w)"), 0)

    def split_into_triples(items: Column) -> Column:
        end_indices = F.filter(array_indexes(items), lambda i: i % 3 == 2)
        return F.transform(
            end_indices, lambda i: F.array(items[i - 2], items[i - 1], items[i])
        )

    seeds = docs.sparkSession.range(num_synthetic)
    vocabulary = F.split(F.lit(" ".join(_IDENTIFIER_WORDS)), " ")
    sampled_words = [
        _pick_by_hash(vocabulary, F.xxhash64("id", F.lit(position)))
        for position in range(3)
    ]
    triples = texts.select(F.explode(let(words, split_into_triples)).alias("words"))
    triples = triples.union(seeds.select(F.array(*sampled_words)))
    negatives = triples.select(_generate_identifier(F.col("words")), F.lit(False))
    positives = seeds.filter("id % 2 = 0").select(
        _random_string(F.col("id")), F.lit(True)
    )
    return negatives.union(positives).toDF("token", "is_secret")


def _pick_by_hash(choices: Column, hash_value: Column) -> Column:
    return choices[F.pmod(hash_value, F.size(choices))]


def _generate_identifier(words: Column) -> Column:
    capitalised = F.transform(words, lambda word: F.initcap(word))
    number = F.pmod(F.hash(words), F.lit(3000)).cast("string")
    styles = F.array(
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        *(F.array_join(capitalised, separator) for separator in ("", "-")),
        F.concat(words[0], capitalised[1], capitalised[2]),
        F.concat_ws("_", words[0], number, words[1]),
    )
    return _pick_by_hash(styles, F.xxhash64(words))


def _random_string(seed: Column) -> Column:
    hexadecimal = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/=", "")
    encodings = F.array(
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/=", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    return _pick_by_hash(encodings, F.xxhash64(seed))


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Return secrets as ``(kind, start, end)`` with code point offsets, by start then by kind.

    Spans of the same kind never overlap; spans of different kinds may.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    spans = F.concat(
        _match_spans(text, 0, ASSIGNMENT_PATTERN, has_long_value),
        _match_spans(text, 1, ACCESS_KEY_PATTERN, lambda _: F.lit(True)),
        _match_spans(text, 2, HEX_STRING_PATTERN, lambda _: F.lit(True)),
        _match_spans(text, 3, _CANDIDATE_PATTERN, model.is_secret),
    )
    kinds = F.lit([*RULE_KINDS, MODEL_KIND])

    def label_span(span: Column) -> Column:
        bounds = span["start"].alias("start"), span["end"].alias("end")
        return F.struct(kinds[span["rank"]].alias("kind"), *bounds)

    return F.transform(F.sort_array(spans), label_span)


def _match_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``(start, rank, end)`` for each match that satisfies ``predicate``.

    Spark does not expose match offsets, so they come from a prefix sum of match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(i: Column) -> Column:
                start = ends[i] - F.length(matches[i])
                fields = (
                    start.alias("start"),
                    F.lit(rank).alias("rank"),
                    ends[i].alias("end"),
                )
                return F.struct(*fields)

            return F.transform(
                F.filter(array_indexes(matches), lambda i: predicate(matches[i])),
                build_span,
            )

        gaps = F.split(text, pattern)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = let(prefix_scan(segment_lengths, operator.add), build_spans)
        return F.when(F.exists(matches, predicate), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for every row, without a shuffle.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so IDs may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    return docs.select(
        "doc_id", prevent_inlining(secret_spans(text_or_empty(), model)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets with ``mark``, preserving all rows and columns. Null texts stay null."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), secret_spans(text_or_empty(), model), mark)
    )
