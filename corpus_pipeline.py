"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory, which also contains ``labels`` and ``benchmark``. Every stage but
the last preserves its input columns, and all stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.llm.bpe import BpeCodec
from barsieve.llm.corpus import read_corpus_table
from barsieve.llm.decontamination import drop_contaminated
from barsieve.llm.jobs import default_tokenizer_file, read_trusted_ids
from barsieve.llm.quality import QualityClassifier
from barsieve.llm.secret_scan import (
    generate_training_samples,
    redact_secrets,
    train_secret_model,
)
from barsieve.llm.simhash import drop_near_duplicates
from barsieve.sources.scratch import materialize_step

REDACTION_MARKER = "[REDACTED]"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return QualityClassifier().keep_accepted(docs, read_trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the lowest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars`` for those rows. Null texts stay null."""
    redacted_docs = redact_secrets(
        docs, train_secret_model(generate_training_samples(docs)), REDACTION_MARKER
    )
    new_length = F.when(F.col("text").contains(REDACTION_MARKER), F.length("text"))
    return redacted_docs.withColumn("n_chars", F.coalesce(new_length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs with checksums of the IDs and decoded text. Null texts have no tokens."""
    codec = BpeCodec(spark, default_tokenizer_file())
    return codec.checked(codec.encode(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        table = materialize_step(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.remove()
        docs, previous_table = table.rows, table
    return docs
