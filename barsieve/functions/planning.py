"""Expressions that control how Spark optimizes a query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so that Spark does not inline it into downstream operators.

    Spark copies a projected expression into every filter and constraint that references it. This
    repeats expensive work and compounds across dependent columns. A generator's output acts as an
    optimization barrier.
    """
    return F.explode(F.array(value))
