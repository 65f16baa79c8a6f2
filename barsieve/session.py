"""SparkSession factory for the CLI and local development. The jobs run on any session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def create_local_session(cores: int | str = "*", **settings: str) -> SparkSession:
    """Get or create a local SparkSession with shuffle partitions sized for a workstation."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Listing a few hundred local partitions on the driver is faster than one task for each.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # A load job compiles more stages than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site of every column takes longer than running a small job.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("barsieve")
    return builder.config(map={**defaults, **settings}).getOrCreate()
