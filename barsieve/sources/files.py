"""Directory listing, move and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and configuration, cached as lookup costs more than most uses."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and working directory resolved."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths are equal after ``qualify_path``."""
    return qualify_path(spark, left) == qualify_path(spark, right)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. ``target`` must not exist, but its parent must."""
    file_system, source_path = _resolve(spark, source)
    target_path = _get_hadoop_handles(spark.sparkContext)[0](target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class MovedDirectory:
    """A subdirectory moved from an ``OwnedDirectory`` to a path other writers can overwrite."""

    def __init__(self, spark: SparkSession, path: str, write_ids: frozenset[str]):
        self._spark = spark
        self._path = path
        self._write_ids = write_ids

    def remove_if_unchanged(self) -> bool:
        """Delete the directory if its write IDs are unchanged, and return whether it was deleted."""
        file_system, hadoop_path = _resolve(self._spark, self._path)
        unchanged = _write_ids(self._spark, self._path) == self._write_ids
        return unchanged and file_system.delete(hadoop_path, True)


def _write_ids(spark: SparkSession, directory: str) -> frozenset[str]:
    """Extract Spark's per-write UUIDs from part file names. Other files use their name as ID."""
    names = list_dir(spark, directory)
    return frozenset(
        re.sub(r"part-\d+-([0-9a-f-]{36}).*", r"\1", name) for name in names
    )


class OwnedDirectory:
    """A directory with a unique random name. Only the instance that named it can delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._write_ids: frozenset[str] = frozenset()

    def move_out(self, name: str, target: str) -> MovedDirectory:
        """Move a subdirectory to an unused path. All subdirectories must come from one write."""
        move(self._spark, f"{self.path}/{name}", target)
        self._write_ids = self._write_ids or _write_ids(self._spark, target)
        return MovedDirectory(self._spark, target, self._write_ids)

    def remove(self, marker: str | None = None) -> None:
        """Delete ``marker``, then the directory, so a partly deleted one never looks complete."""
        for path in [f"{self.path}/{marker}", self.path] if marker else [self.path]:
            file_system, hadoop_path = _resolve(self._spark, path)
            file_system.delete(hadoop_path, True)
