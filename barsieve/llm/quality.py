"""Score document quality by perplexity under a Kneser-Ney model trained on trusted text.

The model is stored as a table. A text's log probability is a sum over its n-grams: each n-gram in
the model contributes its log-probability gain over the next lower order, plus its backoff weight as
the context of the next token. Scoring is therefore a sharded join of the documents' n-grams to the
table, followed by a sum per document.

Two fixed-size summaries reduce the size and skew of that join without changing any score. The most
frequent n-grams are summed map-side, and a Bloom filter drops most n-grams absent from the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.limits import BROADCAST_ROWS, TASK_ROWS, broadcast_if_small, limit
from barsieve.llm.arrays import find_sorted, hash_columns, mix, run_starts
from barsieve.llm.blocks import (
    BLOCK_SCHEMA,
    pack_blocks,
    unpack_blocks,
    concat_rows_and_blocks,
)
from barsieve.llm.corpus import (
    document_key,
    estimate_word_count,
    sample_ids,
    get_sampled_texts,
    exclude_by_key,
)
from barsieve.llm.kneser_ney import UNKNOWN, Tokens, discounts
from barsieve.llm.shipping import broadcast_object, map_texts
from barsieve.llm.words import release_memory, text_chunks
from barsieve.sources.scratch import materialize_step, written

# Weights are integer multiples of this unit, so sums do not depend on the order of addition.
_WEIGHT_UNIT = 2.0**-24

# The Bloom filter has 2^20 64-bit words. Each n-gram sets two bits in a single word.
_BLOOM_FILTER_BITS = 20

# The model has few shards, so even small text chunks produce blocks that pack efficiently.
_CHUNK_BYTES = 2 << 20

# Bin width of the log10 perplexity histogram used to compute quantiles.
_BIN_WIDTH = 0.001

_PARTIAL_SCORES_SCHEMA = (
    "doc long, tag long, doc_id long, lang string, n_tokens long, score long"
)


@dataclass(frozen=True)
class TrustedModel:
    """N-gram model. ``weights`` holds each hash (``gram``), ``weight`` and frequency (``seen``)."""

    order: int
    weights: DataFrame
    unknown_score: float


def train_trusted_model(trusted_docs: DataFrame, order: int = 3) -> TrustedModel:
    """Count the n-grams in a bounded sample of ``text`` rows and convert the counts to weights."""
    require_count("order", order)
    word_cols = [f"w{position}" for position in range(order)]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            tokens = Tokens(chunk["text"], order)
            yield pa.record_batch(
                tokens.ngrams(tokens.distinct.view(np.int64)), names=word_cols
            )

    ngrams = map_texts(
        trusted_docs.select("text"),
        extract_ngrams,
        ", ".join(f"{name} long" for name in word_cols),
    )
    ngrams = ngrams.withColumn("seen", F.lit(1))
    counts_by_order = []
    for suffix_start in range(order):
        aggregations = F.count("*").alias("count"), F.sum("seen").alias("seen")
        counts_by_order.insert(
            0,
            materialize_step(
                ngrams.groupBy(*word_cols[suffix_start:]).agg(*aggregations)
            ),
        )
        ngrams = counts_by_order[0].rows

    unigrams, unknown_score = _unigram_probabilities(counts_by_order[0].rows)
    levels = [materialize_step(unigrams)]
    contexts = []
    for counts in counts_by_order[1:]:
        ngram_rows = _with_discounts(counts.rows)
        contexts.append(materialize_step(_aggregate_contexts(ngram_rows)))
        levels.append(
            materialize_step(
                _interpolate_probabilities(
                    ngram_rows, contexts[-1].rows, levels[-1].rows
                )
            )
        )
    contributions = [level.rows.select("gram", "gain", "seen") for level in levels]
    contributions += [
        context.rows.select("context", F.log10("backoff"), F.lit(0))
        for context in contexts
    ]
    weight = F.round(F.sum("gain") / _WEIGHT_UNIT).cast("long").alias("weight")
    per_ngram = reduce(DataFrame.union, contributions).groupBy("gram")
    weights = written(per_ngram.agg(weight, F.sum("seen").alias("seen")))
    for table in (*counts_by_order, *contexts, *levels):
        table.remove()
    return TrustedModel(order, weights, unknown_score)


def _with_discounts(counts: DataFrame) -> DataFrame:
    """Return each n-gram's counts and discount, with its n-gram, context and suffix hashes."""
    word_cols = counts.columns[:-2]
    count = F.col("count")
    discount_values = discounts(
        counts.agg(*(F.count_if(count == n) for n in (1, 2, 3, 4))).first()
    )
    hash_inputs = {
        "gram": word_cols,
        "context": word_cols[:-1],
        "suffix": word_cols[1:],
    }
    hashes = (
        F.xxhash64(*cols).alias(name) for name, cols in hash_inputs.items() if cols
    )
    discount = F.lit(list(discount_values))[F.least(count, F.lit(3))].alias("discount")
    return counts.select(*hashes, "count", "seen", discount)


def _unigram_probabilities(counts: DataFrame) -> tuple[DataFrame, float]:
    """Return unigram probabilities and gains, and the log10 probability of an unknown word."""
    unigrams = _with_discounts(counts)
    vocab_size, total, total_discount = unigrams.agg(
        F.count("*"), F.sum("count"), F.sum("discount")
    ).first()
    unknown_prob = total_discount / total / (vocab_size + 1) if vocab_size else 1.0
    return _with_gain(unigrams, F.lit(total or 1), F.lit(unknown_prob)), math.log10(
        unknown_prob
    )


def _aggregate_contexts(ngrams: DataFrame) -> DataFrame:
    backoff = F.sum("discount") / F.sum("count")
    return ngrams.groupBy("context").agg(
        F.sum("count").alias("total"), backoff.alias("backoff")
    )


def _interpolate_probabilities(
    ngrams: DataFrame, contexts: DataFrame, lower_order: DataFrame
) -> DataFrame:
    suffix_probs = lower_order.select(
        F.col("gram").alias("suffix"), F.col("probability").alias("lower")
    )
    joined = ngrams.join(contexts, "context").join(suffix_probs, "suffix")
    return _with_gain(joined, F.col("total"), F.col("backoff") * F.col("lower"))


def _with_gain(ngrams: DataFrame, total: Column, backoff_prob: Column) -> DataFrame:
    probability = (F.col("count") - F.col("discount")) / total + backoff_prob
    gain = F.log10(probability / backoff_prob)
    return ngrams.select(
        "gram", "seen", probability.alias("probability"), gain.alias("gain")
    )


@dataclass(frozen=True)
class _ModelSummary:
    """The most frequent n-grams, their weights and the model's Bloom filter (10 MB by default)."""

    frequent: pa.Array
    weights: np.ndarray
    filter: np.ndarray

    def resolve(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return frequent n-gram weights (else 0) and a mask of others that may be in the model."""
        indices = (
            pc.index_in(ngram_hashes.view(np.int64), self.frequent)
            .fill_null(-1)
            .to_numpy()
        )
        words = self.filter[ngram_hashes >> 64 - _BLOOM_FILTER_BITS]
        might_contain = (
            words >> (ngram_hashes >> 32 & 63) & words >> (ngram_hashes >> 38 & 63) & 1
        )
        return self.weights[indices], (indices < 0) & (might_contain > 0)


def _summarize_model(weights: DataFrame) -> _ModelSummary:
    max_frequent = limit(weights.sparkSession, BROADCAST_ROWS) // 8
    frequent = written(
        weights.orderBy(F.desc("seen"), "gram").limit(max_frequent)
    ).toArrow()
    word_index = F.shiftrightunsigned("gram", 64 - _BLOOM_FILTER_BITS).alias("word")
    bits = F.expr(
        "shiftleft(1L, int(gram >> 32 & 63)) | shiftleft(1L, int(gram >> 38 & 63))"
    )
    words = written(
        weights.groupBy(word_index).agg(F.bit_or(bits).alias("bits"))
    ).toArrow()
    bloom = np.zeros(1 << _BLOOM_FILTER_BITS, np.uint64)
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return _ModelSummary(
        frequent["gram"].combine_chunks(), np.append(frequent["weight"], 0), bloom
    )


def _tokens_to_score(texts: pa.Array, order: int) -> Tokens:
    """Tokenize texts, marking any word that repeats the previous two as unknown.

    This prevents keyword stuffing from scoring as fluent text.
    """
    tokens = Tokens(texts, order)
    codes = tokens.codes
    is_repeated = (
        (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]) & (codes[2:] > UNKNOWN)
    )
    codes[2:][is_repeated] = UNKNOWN
    return tokens


def _compute_perplexities(
    docs: DataFrame, key: Column, model: TrustedModel
) -> DataFrame:
    spark, order = docs.sparkSession, model.order
    keyed = docs.select(key.alias("key"), F.col("doc_id").cast("long"), "lang", "text")
    texts = keyed.select("key.*", "doc_id", F.col("lang").cast("string"), "text")
    summary = broadcast_object(spark, _summarize_model(model.weights))

    # Salt the join: replicate each shard in proportion to the corpus size and route each input
    # partition to one replica. This bounds both sides of every join group, even for hot n-grams.
    task_rows = limit(spark, TASK_ROWS)
    num_shards = model.weights.count() // task_rows + 1
    num_salts = estimate_word_count(texts) // (64 * task_rows * num_shards) + 1

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % num_salts
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            yield from _build_lookup_requests(
                chunk, summary.value, order, num_shards, salt
            ).to_batches()

    routes = F.sequence(
        F.pmod("gram", F.lit(num_shards)),
        F.lit(num_salts * num_shards - 1),
        F.lit(num_shards),
    )
    salted_weights = model.weights.select(
        F.explode(routes).alias("route"), "gram", "weight"
    )
    requests = map_texts(
        texts, generate_requests, f"{_PARTIAL_SCORES_SCHEMA}, {BLOCK_SCHEMA}"
    )
    cogrouped = requests.groupBy("route").cogroup(salted_weights.groupBy("route"))
    partial_scores = cogrouped.applyInArrow(_join_shard, _PARTIAL_SCORES_SCHEMA)

    num_copies = F.count("n_tokens")
    mean_log_prob = (
        F.sum("score") / num_copies * _WEIGHT_UNIT / F.max("n_tokens")
        + model.unknown_score
    )
    return partial_scores.groupBy(F.struct("doc", "tag").alias("key")).agg(
        *(F.max(name).alias(name) for name in ("doc_id", "lang", "n_tokens")),
        F.pow(10, -mean_log_prob).alias("perplexity"),
    )


def _build_lookup_requests(
    chunk: pa.RecordBatch,
    summary: _ModelSummary,
    order: int,
    num_shards: int,
    salt: int,
) -> pa.Table:
    """Return one row per document with its map-side score, plus blocks of n-grams to look up."""
    tokens = _tokens_to_score(chunk["text"], order)
    keys = np.array([chunk["doc"], chunk["tag"]]).view(np.uint64)
    doc_indices = np.repeat(np.arange(len(chunk)), tokens.counts + order - 1)
    scores = np.zeros(len(chunk), np.int64)
    lookups = []
    for length, ngram_hashes in enumerate(tokens.ngram_hashes(tokens.distinct, mix), 1):
        # Include the last start token, where the first word's contexts end.
        is_scored = tokens.predicted | (
            np.roll(tokens.predicted, -1) & (length < order)
        )
        weights, needs_lookup = summary.resolve(ngram_hashes)
        scores += np.add.reduceat(weights * is_scored, tokens.firsts)
        indices = np.flatnonzero(needs_lookup & is_scored)
        lookups.append(
            np.vstack([keys.take(doc_indices[indices], axis=1), ngram_hashes[indices]])
        )

    def compute_routes(hashes: np.ndarray) -> np.ndarray:
        return salt * num_shards + hashes.view(np.int64) % num_shards

    records = np.hstack(lookups)
    columns = {name: chunk[name] for name in ("doc", "tag", "doc_id", "lang")}
    columns |= {
        "n_tokens": tokens.counts,
        "score": scores,
        "route": compute_routes(hash_columns(keys)),
    }
    return concat_rows_and_blocks(
        pa.table(columns), pack_blocks(compute_routes(records[2]), records)
    )


def _join_shard(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Sum one shard's matching n-gram weights per document. Non-block rows pass through."""
    release_memory()
    shard = shard.sort_by("gram")
    ngram_hashes = shard["gram"].to_numpy()
    weights = shard["weight"].to_numpy()
    is_block = questions["block"].is_valid()
    partial_scores = [
        questions.drop_columns(["route", "block"]).filter(pc.invert(is_block))
    ]
    for row_index in np.flatnonzero(is_block.to_numpy()).tolist():
        docs, tags, lookup_hashes = unpack_blocks(questions.slice(row_index, 1)).view(
            np.int64
        )
        found, indices = find_sorted(ngram_hashes, lookup_hashes)
        docs, tags = docs[found], tags[found]
        starts = run_starts(docs, tags)
        scores = np.add.reduceat(weights[indices], starts)
        sums = pa.table({"doc": docs[starts], "tag": tags[starts], "score": scores})
        sums = sums.group_by(["doc", "tag"], use_threads=False).aggregate(
            [("score", "sum")]
        )
        partial_scores.append(sums.rename_columns({"score_sum": "score"}))
    return pa.concat_tables(partial_scores, promote_options="default").combine_chunks()


def compute_perplexities(docs: DataFrame, model: TrustedModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity`` for each distinct document."""
    return _compute_perplexities(docs, document_key(docs, "lang"), model).drop("key")


@dataclass(frozen=True)
class QualityClassifier:
    """Perplexity filter that compares documents with trusted documents in the same language.

    The model is trained on half of the trusted documents, capped at ``max_training_docs``. The rest
    are held out to set the thresholds: a language's threshold is the ``quantile`` of its held-out
    perplexities. With fewer than ``least_references`` held-out documents, it falls back to the
    median of all the language's documents outside the training set. A mean over few tokens is
    noisy, so a text of ``n`` tokens may exceed the threshold by ``tolerance / sqrt(n)`` in log10.
    """

    order: int = 3
    max_training_docs: int = 4_000
    quantile: float = 0.95
    least_references: int = 5
    tolerance: float = 3.0

    def classify(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Score each document and decide whether to keep it.

        Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold``, ``tier`` and
        ``keep``. ``trusted_ids`` must have a ``doc_id`` column. ``tier`` is ``head``, ``middle`` or
        ``tail``, by perplexity tercile within the language; ties go to the better tier.

        Null and blank texts are rejected, and long texts are not truncated. Null languages form one
        group. Rows with null IDs are classified but never trusted. Duplicate rows are deduplicated.
        Other columns are ignored, and empty input returns no rows. Without trusted documents, every
        perplexity is 1 and every text with at least one word is kept.
        """
        return self._verdicts(docs, document_key(docs, "lang"), trusted_ids).drop("key")

    def keep_accepted(self, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
        """Return the rows that ``classify`` accepts, preserving all columns and duplicates."""
        key = document_key(docs, "lang")
        return exclude_by_key(
            docs, key, self._verdicts(docs, key, trusted_ids).filter(~F.col("keep"))
        )

    def _verdicts(
        self, docs: DataFrame, key: Column, trusted_ids: DataFrame
    ) -> DataFrame:
        doc_ids = docs.select("doc_id").distinct()
        matched_ids = written(
            doc_ids.join(trusted_ids.select("doc_id").distinct(), "doc_id")
        )
        training_ids = sample_ids(
            matched_ids, min(math.ceil(matched_ids.count() / 2), self.max_training_docs)
        )
        model = train_trusted_model(get_sampled_texts(docs, training_ids), self.order)
        scored = written(_compute_perplexities(docs, key, model))
        scored = scored.withColumn("bin", F.ceil(F.log10("perplexity") / _BIN_WIDTH))

        cutoffs = written(self._limits(scored, matched_ids, training_ids))
        cutoffs = broadcast_if_small(cutoffs, cutoffs.count())
        margin = self.tolerance / F.sqrt("n_tokens")
        threshold = F.pow(10, F.col("limit") * _BIN_WIDTH + margin)
        tier = F.when(F.col("bin") <= F.col("head"), "head")
        tier = tier.when(F.col("bin") <= F.col("middle"), "middle").otherwise("tail")
        keep = (F.col("n_tokens") > 1) & (F.col("perplexity") <= threshold)
        joined = scored.join(cutoffs, F.col("lang").eqNullSafe(F.col("language")))
        result_cols = (
            threshold.alias("threshold"),
            tier.alias("tier"),
            keep.alias("keep"),
        )
        return joined.select(
            "key", "doc_id", "lang", "n_tokens", "perplexity", *result_cols
        )

    def _limits(
        self, scored: DataFrame, trusted_ids: DataFrame, training_ids: DataFrame
    ) -> DataFrame:
        """Return each language's last head-tier bin, last middle-tier bin and threshold bin."""
        held_out = scored.join(F.broadcast(training_ids), "doc_id", "left_anti")
        subsets = {
            "all": scored,
            "unseen": held_out,
            "trusted": held_out.join(trusted_ids, "doc_id"),
        }
        labeled_subsets = (
            subsets[name].select("lang", "bin", F.lit(name).alias("of"))
            for name in subsets
        )
        counts = (F.count_if(F.col("of") == name).alias(name) for name in subsets)
        histogram = (
            reduce(DataFrame.union, labeled_subsets).groupBy("lang", "bin").agg(*counts)
        )

        lang_window = Window.partitionBy("lang")
        for name in subsets:
            cumulative_count = F.sum(name).over(lang_window.orderBy("bin"))
            cumulative_share = F.try_divide(
                cumulative_count, F.sum(name).over(lang_window)
            )
            histogram = histogram.withColumn(f"{name}_share", cumulative_share)

        def find_quantile_bin(name: str, probability: float) -> Column:
            return F.min(F.when(F.col(f"{name}_share") >= probability, F.col("bin")))

        has_enough_references = F.sum("trusted") >= self.least_references
        trusted_cutoff = F.when(
            has_enough_references, find_quantile_bin("trusted", self.quantile)
        )
        return histogram.groupBy(F.col("lang").alias("language")).agg(
            find_quantile_bin("all", 1 / 3).alias("head"),
            find_quantile_bin("all", 2 / 3).alias("middle"),
            F.coalesce(
                trusted_cutoff,
                find_quantile_bin("unseen", 0.5),
                find_quantile_bin("all", 1.0),
            ).alias("limit"),
        )
