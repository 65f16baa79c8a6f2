"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, can be read column by column, and has a true size, so Spark
broadcasts it only when it is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barsieve.sources.files import OwnedDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_dirs: ContextVar[list[OwnedDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory that is
    removed at process exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="barsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def allocate_scratch_dir(spark: SparkSession, label: str) -> OwnedDirectory:
    """Allocate a unique checkpoint subdirectory, cleaned up by the enclosing ``scratch_scope``."""
    directory = OwnedDirectory(spark, get_checkpoint_dir(spark), label)
    tracked_dirs = _scoped_dirs.get()
    if tracked_dirs is not None:
        tracked_dirs.append(directory)
    return directory


def allocate_output_dir(spark: SparkSession, label: str) -> str:
    """Allocate a unique scratch path for jobs with no configured output directory."""
    return allocate_scratch_dir(spark, label).path


class ScratchTable:
    """A DataFrame materialized to scratch storage. Loops should remove superseded tables."""

    def __init__(self, df: DataFrame):
        self._folder = allocate_scratch_dir(df.sparkSession, "table")
        df.write.parquet(self._folder.path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self._folder.path)

    def remove(self) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once."""
    return ScratchTable(df).rows


def materialize_step(df: DataFrame) -> ScratchTable:
    """Materialize one step's result with shuffle file cleanup enabled.

    Shuffle files otherwise remain until garbage collection, so disk usage accumulates across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return ScratchTable(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``materialize_step`` and return the resulting DataFrame."""
    return materialize_step(df).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch tables and directories created inside the block."""
    tracked_dirs: list[OwnedDirectory] = []
    token = _scoped_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for directory in tracked_dirs:
            directory.remove()
