"""Score texts with a Kneser-Ney model trained on a full corpus and memory-mapped by the workers.

Spark counts words, then the highest-order n-grams, and derives each lower order from the one above.
The model is not pruned. Each task writes its aggregated shard of counts as sorted hash arrays, so
the model is never collected on a single machine and scoring requires no shuffle.

An n-gram record holds its token ids and count. Below the highest order, it also holds four context
statistics for the n-grams that extend it: their total count, and how many of them have a count of
1, 2 and 3+.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.llm.arrays import (
    SEED,
    chain,
    chain_hash_columns,
    downcast_unsigned,
    sizes_to_offsets,
    run_starts,
    argsort_rows,
)
from barsieve.llm.blocks import (
    BLOCK_SCHEMA,
    HashPartitioner,
    Records,
    estimate_num_shards,
    concat_rows_and_blocks,
)
from barsieve.llm.corpus import estimate_word_count
from barsieve.llm.hash_arrays import (
    HashTable,
    MappedTable,
    distribute_table,
    new_table_folder,
    write_shard,
)
from barsieve.llm.kneser_ney import START, Tokens, discounts, token_counts
from barsieve.llm.shipping import map_texts
from barsieve.llm.words import text_chunks
from barsieve.sources.scratch import materialize_step, written

# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2

# Additive smoothing constant for the unigram baseline.
_BASELINE_SMOOTHING = 0.1

# Per-shard statistics: the number of entries with a nonzero count, their total count, and how many
# have counts 1 to 4. N-grams made up of start tokens serve only as contexts and have a count of 0.
_STATS_COLUMNS = ("entries", "total", "n1", "n2", "n3", "n4")
_STATS_SCHEMA = ", ".join(f"{name} long" for name in ("shard", *_STATS_COLUMNS))


@dataclass(frozen=True)
class NgramLevel:
    """Lookup table and count statistics for a single n-gram order."""

    table: HashTable
    tally: Row

    @property
    def discounts(self) -> np.ndarray:
        return np.array(discounts([self.tally[f"n{count}"] for count in (1, 2, 3, 4)]))


@dataclass(frozen=True)
class LanguageModel:
    """Handle to a stored model. ``vocabulary`` maps each word to its id and frequency."""

    vocabulary: NgramLevel
    levels: tuple[NgramLevel, ...]


def train_language_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model on the ``text`` column and write it to the shared directory.

    Null texts are treated as empty and contribute only an end token. Rows are not deduplicated.
    """
    require_count("order", order)
    spark = docs.sparkSession
    texts = docs.select("text")
    vocabulary = _count_words(texts)
    top_partitioner = HashPartitioner(
        estimate_num_shards(spark, vocabulary.tally.total),
        partial(_preaggregate_ngrams, order),
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_table = MappedTable(vocabulary.table)
        for chunk in text_chunks(batches):
            tokens = Tokens(chunk["text"], order)
            ngrams = tokens.ngrams(_lookup_ids_and_counts(tokens, vocab_table)[0])
            yield from top_partitioner.send(
                [*ngrams, np.ones(len(ngrams[0]), np.uint8)]
            ).to_batches()

    blocks = map_texts(texts, count_ngrams, BLOCK_SCHEMA)
    partitioner = top_partitioner
    levels = []
    prev_step = None
    for length in range(order, 0, -1):
        folder = new_table_folder(spark, f"{length}-grams")
        lower_partitioner = HashPartitioner(
            top_partitioner.shards, partial(_preaggregate_ngrams, length - 1)
        )
        finalize = partial(_finalize_shard, folder, length, lower_partitioner)
        step = materialize_step(
            partitioner.apply(blocks, finalize, f"{_STATS_SCHEMA}, {BLOCK_SCHEMA}")
        )
        if prev_step:
            prev_step.remove()
        num_fields = 1 if length == order else 5
        levels.insert(
            0, _build_level(step.rows, folder, num_fields, partitioner.shards)
        )
        blocks = step.rows
        partitioner = lower_partitioner
        prev_step = step
    prev_step.remove()
    return LanguageModel(vocabulary, tuple(levels))


def _count_words(texts: DataFrame) -> NgramLevel:
    """Build the vocabulary, giving frequent words small ids so n-gram records compress well."""
    folder = new_table_folder(texts.sparkSession, "words")
    num_shards = estimate_num_shards(texts.sparkSession, estimate_word_count(texts))
    partitioner = HashPartitioner(num_shards, partial(_preaggregate_ngrams, 1))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield from partitioner.send(token_counts(chunk["text"])).to_batches()

    def write_vocab_shard(shard: int, records: np.ndarray) -> pa.Table:
        hashes, (_, counts) = _aggregate_ngrams(1, records)
        ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
        ids = (ranks * num_shards + shard + _FIRST_WORD_ID).astype(np.uint64)
        write_shard(folder, shard, hashes, np.array([ids, counts]))
        return _build_shard_stats(shard, counts)

    shard_stats = written(
        partitioner.apply(
            map_texts(texts, count_tokens, BLOCK_SCHEMA),
            write_vocab_shard,
            _STATS_SCHEMA,
        )
    )
    return _build_level(shard_stats, folder, 2, num_shards)


def _lookup_ids_and_counts(
    tokens: Tokens, vocabulary: MappedTable
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = np.take(*vocabulary.look_up(chain(SEED, tokens.distinct)), axis=1)
    ids[START] = _START_ID
    return ids.astype(np.uint64), counts


def _aggregate_ngrams(length: int, records: Records) -> tuple[np.ndarray, np.ndarray]:
    """Group records by n-gram and return each n-gram's hash and summed record."""
    return _sum_records(
        length, records, argsort_rows(chain_hash_columns(records[:length]))
    )


def _preaggregate_ngrams(
    length: int, records: Records
) -> tuple[np.ndarray, np.ndarray]:
    """Partially aggregate n-grams in the sort order that compresses best.

    Unlike ``_aggregate_ngrams``, this may occasionally leave multiple records for an n-gram.
    """
    sort_idx = argsort_rows(
        records[0], chain_hash_columns(records[:length]), exact=False
    )
    return _sum_records(length, records, sort_idx)


def _sum_records(
    length: int, records: Records, sort_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    fields = [downcast_unsigned(field).take(sort_idx) for field in records]
    starts = run_starts(*fields[:length])
    totals = np.zeros((len(fields), len(starts)), np.uint64)
    bounds = np.append(starts, len(sort_idx))
    for field_idx, field in enumerate(fields):
        if field_idx < length:
            totals[field_idx] = field.take(starts)
        elif field.any():
            totals[field_idx] = np.diff(sizes_to_offsets(field).take(bounds))
    return chain_hash_columns(totals[:length]), totals


def _finalize_shard(
    folder: str, length: int, lower: HashPartitioner, shard: int, records: np.ndarray
) -> pa.Table:
    """Write one n-gram shard and return its statistics and the records for the next lower order."""
    hashes, records = _aggregate_ngrams(length, records)
    write_shard(folder, shard, hashes, records[length:])
    counts = records[length]
    if length == 1:
        return concat_rows_and_blocks(_build_shard_stats(shard, counts))
    zeros = np.zeros(len(counts), np.uint8)
    suffixes = [*records[1:length], counts > 0, zeros, zeros, zeros, zeros]
    contexts = [
        *records[: length - 1],
        zeros,
        counts,
        counts == 1,
        counts == 2,
        counts > 2,
    ]
    return concat_rows_and_blocks(
        _build_shard_stats(shard, counts), lower.send(suffixes), lower.send(contexts)
    )


def _build_shard_stats(shard: int, counts: np.ndarray) -> pa.Table:
    stats = (
        shard,
        (counts > 0).sum(),
        counts.sum(),
        *((counts == n).sum() for n in (1, 2, 3, 4)),
    )
    return pa.table(
        {name: [int(value)] for name, value in zip(("shard", *_STATS_COLUMNS), stats)}
    )


def _build_level(
    shard_stats: DataFrame, folder: str, num_fields: int, num_shards: int
) -> NgramLevel:
    """Aggregate per-shard statistics into an ``NgramLevel`` and distribute its table."""
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _STATS_COLUMNS
    )
    totals, num_nonempty = shard_stats.agg(
        F.struct(*sum_exprs), F.count("shard")
    ).first()
    empty_shards_df = shard_stats.sparkSession.range(num_shards).subtract(
        shard_stats.select("shard").dropna()
    )
    empty_shards = frozenset(
        row.id
        for row in (empty_shards_df.collect() if num_nonempty < num_shards else ())
    )
    if num_nonempty:
        distribute_table(shard_stats.sparkSession, folder)
    return NgramLevel(HashTable(folder, num_fields, num_shards, empty_shards), totals)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text, including its end token.
    ``base_score`` is the same measure under a unigram baseline with add-0.1 smoothing. ``n_known``
    is the number of in-vocabulary tokens.

    Null and empty texts contain only the end token. Rows are scored independently, so ids may be
    null or duplicated. Other columns are ignored, and empty input produces no rows. A model trained
    on an empty corpus scores every text as 0.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_table = MappedTable(model.vocabulary.table)
        tables = [MappedTable(level.table) for level in model.levels]
        vocab_stats = model.vocabulary.tally
        smoothed_total = vocab_stats.total + _BASELINE_SMOOTHING * (
            vocab_stats.entries + 1
        )
        for chunk in text_chunks(batches):
            tokens = Tokens(chunk["text"], len(model.levels))
            ids, counts = _lookup_ids_and_counts(tokens, vocab_table)
            baseline = np.log10((counts + _BASELINE_SMOOTHING) / smoothed_total)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.counts,
                "n_known": tokens.sums((counts > 0)[tokens.codes]),
                "base_score": tokens.sums(baseline[tokens.codes]),
                "score": tokens.sums(
                    np.log10(_compute_token_probabilities(tokens, ids, model, tables))
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return map_texts(texts, score_batches, schema).withColumn("perplexity", perplexity)


def _compute_token_probabilities(
    tokens: Tokens, ids: np.ndarray, model: LanguageModel, tables: list[MappedTable]
) -> np.ndarray:
    """Compute each token's probability given its context, interpolating from unigrams upward."""
    unigrams = model.levels[0].tally
    contexts = np.array(
        [
            [unigrams.total],
            [unigrams.n1],
            [unigrams.n2],
            [unigrams.entries - unigrams.n1 - unigrams.n2],
        ]
    )
    probabilities = 1 / (model.vocabulary.tally.entries + 1)
    context_indices = 0
    for level, table, hashes in zip(
        model.levels, tables, tokens.ngram_hashes(ids, chain)
    ):
        if table is tables[0]:
            values, value_indices = table.look_up(chain(SEED, ids))
            value_indices = value_indices.take(tokens.codes)
        else:
            values, value_indices = table.look_up(hashes)
        discount = level.discounts
        counts = values[0]
        totals = contexts[0]
        discounted_counts = counts - discount[np.minimum(counts, 3)]
        # An unseen context has no counts, so it backs off entirely to the lower order.
        backoff_mass = (discount[1:, None] * contexts[1:]).sum(axis=0) + (totals == 0)
        mass = (
            discounted_counts.take(value_indices)
            + backoff_mass.take(context_indices) * probabilities
        )
        probabilities = mass / np.maximum(totals, 1.0).take(context_indices)
        # A token's context is the n-gram ending at the previous position.
        contexts = values[1:]
        context_indices = np.roll(value_indices, 1)
    return probabilities
