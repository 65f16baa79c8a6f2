"""Jobs that run each operator on a data directory and report per-document metrics and checksums.

The checksums allow two runs to be compared without storing their texts, spans or tokens.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.llm.bpe import BpeCodec
from barsieve.llm.corpus import read_corpus_table, text_or_empty
from barsieve.llm.decontamination import find_benchmark_overlaps
from barsieve.llm.lm_scoring import score_texts, train_language_model
from barsieve.llm.pii import CORE_KINDS, scan_personal_data
from barsieve.llm.quality import QualityClassifier
from barsieve.llm.secret_scan import (
    RULE_KINDS,
    generate_training_samples,
    scan_secrets,
    train_secret_model,
)
from barsieve.llm.sharding import assign_shards, key_to_shard
from barsieve.llm.simhash import simhash_components
from barsieve.llm.spotsigs import SpotSigs
from barsieve.llm.substring_dedup import remove_repeated_passages
from barsieve.sources.scratch import written

# Storage overhead per record, excluding its text.
_RECORD_BYTES = 16


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def _span_report(scanned: DataFrame, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a checksum of those spans, and all spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(scanned["spans"], lambda span: span["kind"].isin(*kinds))

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    checksum = F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias(
        "base_sha256"
    )
    return [*counts, checksum, serialize_spans(scanned["spans"]).alias("spans")]


def _covered(spans: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document. The counts and checksum cover rule-based matches only."""
    docs = read_corpus_table(spark, data_dir)
    scanned = scan_secrets(docs, train_secret_model(generate_training_samples(docs)))
    return scanned.select("doc_id", *_span_report(scanned, RULE_KINDS))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document. The counts and checksum cover ``CORE_KINDS`` only."""
    scanned = scan_personal_data(read_corpus_table(spark, data_dir))
    top_score = F.array_max(scanned["spans"]["score"]).alias("top_score")
    return scanned.select("doc_id", *_span_report(scanned, CORE_KINDS), top_score)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex-encoded SimHash and the minimum id among its near-duplicates."""
    components = simhash_components(read_corpus_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using SpotSigs."""
    return SpotSigs().classes(read_corpus_table(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 3
) -> DataFrame:
    """Score all documents with a language model trained on a 90% split.

    A document is held out if its id is null or the CRC-32 of its id is divisible by 10.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)
    )
    model = train_language_model(docs.filter(~held_out), order)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tally.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document."""
    codec = BpeCodec(spark, tokenizer_file or default_tokenizer_file())
    return codec.checked(
        codec.encode(read_corpus_table(spark, data_dir)), keep_ids=False
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report substring deduplication results for each document.

    Includes the number of words removed as duplicates of earlier documents and a checksum of the
    remaining words.
    """
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir), keep_layout=False
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        _covered("removed").alias("n_removed"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
        "longest_shared",
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Report each document's shard, keyed on id only, for ``shards`` and ``shards + 1`` shards."""
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _RECORD_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(written(records), shards)
    return assignments.withColumn("grown_shard", key_to_shard("doc_id", shards + 1))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a summary of matched benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_overlaps(
        read_corpus_table(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        _covered("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and quality classification.

    The model is trained on the documents labelled as high quality.
    """
    docs = read_corpus_table(spark, data_dir)
    return QualityClassifier().classify(docs, read_trusted_ids(spark, data_dir))
