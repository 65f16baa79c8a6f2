"""Utilities for reading, sizing, sampling and filtering document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.limits import broadcast_if_small
from barsieve.sources.scratch import written


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the text size in bytes. Only used to size shuffles."""
    total_bytes, row_count = docs.agg(
        F.sum(F.octet_length("text")), F.count("*")
    ).first()
    return (total_bytes or 0) // 6 + row_count


def document_key(docs: DataFrame, *content_cols: str) -> Column:
    """Build a ``(doc, tag)`` struct of longs that identifies documents even without unique ids.

    If any id is null or duplicated, ``tag`` is a hash of the id, the text and ``content_cols``.
    Otherwise it is 0, which adds no overhead to a compressed shuffle.
    """
    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    content_hash = F.xxhash64(
        *(docs[name] for name in ("doc_id", "text", *content_cols))
    )
    tag = F.lit(0) if row_count == distinct_id_count else content_hash
    doc_id = F.coalesce(docs["doc_id"], F.lit(0))
    return F.struct(doc_id.cast("long").alias("doc"), tag.cast("long").alias("tag"))


def sample_ids(ids: DataFrame, max_ids: int) -> DataFrame:
    """Sample up to ``max_ids`` distinct non-null ``doc_id`` values deterministically by hash."""
    distinct_ids = ids.select("doc_id").dropna().distinct()
    return written(distinct_ids.orderBy(F.xxhash64("doc_id")).limit(max_ids))


def get_sampled_texts(docs: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Return one text for each id selected by ``sample_ids``."""
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    return sampled_docs.groupBy("doc_id").agg(F.min("text").alias("text"))


def exclude_by_key(docs: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` appears in ``excluded_df.key``, preserving all columns."""
    excluded_keys = written(excluded_df.select("key").distinct())
    excluded_keys = broadcast_if_small(excluded_keys, excluded_keys.count())
    return docs.join(excluded_keys, key == excluded_keys["key"], "left_anti")
