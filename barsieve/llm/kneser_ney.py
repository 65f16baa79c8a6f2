"""Tokenization and discount estimation shared by the two Kneser-Ney operators.

The model is interpolated modified Kneser-Ney, as in Chen and Goodman, "An Empirical Study of
Smoothing Techniques for Language Modeling" (1998):

    p(w | h) = (c(hw) - D(c(hw))) / c(h*) + backoff(h) * p(w | h without its first token)

At the highest order, ``c`` is the raw count; at lower orders, it is the continuation count (the
number of distinct tokens preceding the n-gram). ``backoff(h)`` is the probability mass discounted
from n-grams with context ``h``, and an unseen context backs off entirely. Unigrams back off to a
uniform distribution over the vocabulary plus one unknown token. Each text is padded with
``order - 1`` start tokens and one end token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from barsieve.llm.arrays import SEED, mix, sizes_to_offsets, sliding_windows
from barsieve.llm.words import LOWER_CASE, Words

# Special token codes.
START, END, UNKNOWN = range(3)
_SPECIAL_HASHES = mix(SEED, np.array([START, END, UNKNOWN], np.uint64))

# Fallback discounts for counts 0, 1, 2 and 3+ when the data is too sparse to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    n = dict(enumerate(counts_of_counts, 1))
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def token_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and counts of the predicted tokens (words and end tokens)."""
    end_hashes = np.repeat(_SPECIAL_HASHES[END], len(texts))
    return np.unique(
        np.append(Words(texts, LOWER_CASE).hashes(), end_hashes), return_counts=True
    )


class Tokens:
    """Flattened tokens for a batch of texts, split on ASCII whitespace with A-Z lowercased.

    ``codes`` indexes into the token hashes in ``distinct``. Text ``t`` starts at offset
    ``firsts[t]`` and has ``counts[t]`` predicted tokens, which excludes only its start tokens.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words(texts, LOWER_CASE)
        distinct_hashes, codes = words.dictionary()
        self.distinct = np.concatenate([_SPECIAL_HASHES, distinct_hashes])
        self.counts = words.counts + 1
        offsets = sizes_to_offsets(words.counts + order)
        self.firsts = offsets[:-1]
        self.codes = np.full(offsets[-1], START, np.int32)
        shifts = np.repeat(self.firsts + order - 1 - words.firsts[:-1], words.counts)
        self.codes[np.arange(len(codes)) + shifts] = codes + len(_SPECIAL_HASHES)
        self.codes[offsets[1:] - 1] = END
        self.predicted = self.codes != START
        self.order = order

    def ngrams(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the highest-order n-gram ending at each predicted token.

        The result has one column per n-gram position, with token codes mapped through ``values``.
        """
        columns = sliding_windows(values.take(self.codes), self.order)
        return [column[self.predicted[self.order - 1 :]] for column in columns]

    def ngram_hashes(
        self, values: np.ndarray, extend_hash: Callable
    ) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for n from 1 to ``order``."""
        token_values = values.take(self.codes)
        hashes = extend_hash(SEED, values).take(self.codes)
        yield hashes
        for _ in range(1, self.order):
            hashes = extend_hash(np.roll(hashes, 1), token_values)
            yield hashes

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the predicted tokens of each text."""
        return np.add.reduceat(np.where(self.predicted, values, 0), self.firsts)
