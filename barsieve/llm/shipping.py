"""Arrow batching and broadcast helpers for sending text and objects to Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from barsieve.llm.words import CHUNK_BYTES

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already configures a size.

    With the 64 MB default, every task holds several off-heap copies of a batch, in both the JVM and
    the Python worker. Spark reads the setting at execution time, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, CHUNK_BYTES)


def map_texts(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, using small batches."""
    use_small_batches(texts.sparkSession)
    return texts.mapInArrow(func, schema)


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped value, even if the value's class is not importable."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object defined in this package. The caller must ensure its size is bounded."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))
