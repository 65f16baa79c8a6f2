"""Append-only logs of rejected input, and versioned reports that are replaced in full."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsieve.sources.files import OwnedDirectory, list_dir, touch

_PUBLISHED_MARKER = "_PUBLISHED"

# Retain several versions, as a reader may still be using one that was just superseded.
_MAX_RETAINED_VERSIONS = 3


def append_new(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append one row for each key not already in the log, so that reruns are idempotent."""
    spark = df.sparkSession
    new_rows = df.dropDuplicates(list(key))
    if list_dir(spark, path):
        existing = spark.read.schema(df.schema).parquet(path)
        join_condition = [new_rows[name].eqNullSafe(existing[name]) for name in key]
        new_rows = new_rows.join(existing, join_condition, "left_anti")
    new_rows.write.mode("append").parquet(path)


class VersionedReport:
    """A report published as numbered versions. Readers see the latest complete version.

    Each instance retains only the most recent few of the versions it published itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: deque[OwnedDirectory] = deque()

    def publish(self, df: DataFrame) -> None:
        """Publish ``df`` as the new version, even if it is empty."""
        version = max(self._editions(), default=0) + 1
        version_dir = OwnedDirectory(self.spark, self.path, f"edition-{version}")
        df.write.parquet(version_dir.path)
        touch(self.spark, f"{version_dir.path}/{_PUBLISHED_MARKER}")
        self._own.append(version_dir)
        if len(self._own) > _MAX_RETAINED_VERSIONS:
            self._own.popleft().remove(marker=_PUBLISHED_MARKER)

    def read(self) -> DataFrame | None:
        """Return the latest published version, or None if nothing has been published."""
        for _, version_dir in sorted(self._editions().items(), reverse=True):
            if _PUBLISHED_MARKER in list_dir(self.spark, version_dir):
                return self.spark.read.parquet(version_dir)
        return None

    def _editions(self) -> dict[int, str]:
        names = (
            name
            for name in list_dir(self.spark, self.path)
            if name.startswith("edition-")
        )
        return {int(name.split("-")[1]): f"{self.path}/{name}" for name in names}
