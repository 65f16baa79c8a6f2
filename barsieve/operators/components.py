"""Distributed connected components, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsieve.operators.lookup import salted_join
from barsieve.sources.scratch import materialize_step


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its minimum node.

    ``links`` is a two-column edge list. The number of iterations grows logarithmically with
    component size, even for long chains, and the number of edges never increases.
    """
    endpoints = links.columns
    directed = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    current = materialize_step(directed.filter("node != root").distinct())
    while not _is_star_forest(current.rows):
        for step in (_large_star, _small_star):
            previous = current
            current = materialize_step(step(current.rows).distinct())
            previous.remove()
    return current.rows


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = salted_join(links, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(links, _min_neighbours(links), "node")
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source.alias("node"), F.col("least").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    nodes = links.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = nodes.groupBy("end").agg(
        F.max("points_down").alias("down"), F.count("*").alias("n")
    )
    return degrees.filter("down = 1 AND n > 1").count() == 0
