"""Reference implementation of interpolated modified Kneser-Ney, used to verify the operators."""

import math
from collections import Counter, defaultdict

from tests.llm.support import ascii_lower, split_words

START, END = object(), object()


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(
            ngram for text in texts for ngram in self.grams(tokenize(text))
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, tokens):
        padded = [START] * (self.order - 1) + tokens
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens))]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers[ngram[:-1]]
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())

    def score(self, tokens):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(tokens))
