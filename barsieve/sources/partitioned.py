"""A Parquet table with partition-level overwrite and merge."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barsieve.limits import BROADCAST_ROWS, TASK_ROWS, broadcast_if_small, limit
from barsieve.operators.spreading import repartition_by_keys, estimate_num_partitions
from barsieve.operators.versions import keep_first, keep_last
from barsieve.schemas import BAR_KEY
from barsieve.sources.files import (
    MovedDirectory,
    OwnedDirectory,
    make_dirs,
    move,
    list_dir,
    touch,
)

# Spark's readers skip names that start with an underscore.
_STAGING_DIR = "_staged"
_REPLACED_DIR = "_replaced"
_READY_MARKER = "_READY"


class PartitionedTable:
    """A plain partitioned Parquet table with one row per key. Supports one writer at a time.

    Only the partitions affected by a batch are read and rewritten. They are written once under
    ``_staged``, marked as ready, and then moved into place. If the job is interrupted before the
    move completes, ``read`` includes the staged partitions and the next writer finishes the move.

    A partition written by this instance is deleted when it is merged again. Any other replaced
    partition is backed up under ``_replaced``, which the table's owner may clear at any time.

    With a ``base``, the table is a copy-on-write overlay of that read-only DataFrame: a partition
    is copied on its first write, and is read from the base until then.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str] = BAR_KEY,
        partition: str = "dt",
        base: DataFrame | None = None,
    ):
        if partition not in key:
            raise ValueError("the partition column has to be part of the key")
        self.spark = spark
        self.path = path
        self.schema: StructType = StructType.fromDDL(schema)
        self.key = list(key)
        self.partition = partition
        self._base = self._conform(spark.range(0).limit(0) if base is None else base)
        self._own: dict[str, MovedDirectory] = {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the full table, or only ``partitions`` without listing files in the others."""
        df, prefix = self._base, f"{self.partition}="
        for root in (self.path, *self._ready()):
            stored_values = {
                name.removeprefix(prefix) for name in self._partition_names(root)
            }
            if partitions is not None:
                stored_values &= set(partitions)
            if stored_values:
                paths = [f"{root}/{prefix}{value}" for value in sorted(stored_values)]
                reader = self.spark.read.schema(self.schema).option("basePath", root)
                stored = (
                    reader.parquet(root)
                    if partitions is None
                    else reader.parquet(*paths)
                )
                df = df.filter(~self._within(stored_values)).unionByName(stored)
        return df if partitions is None else df.filter(self._within(partitions))

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count for each partition value in ``df``."""
        counts = df.groupBy(self.partition).count()
        return dict(
            counts.select(F.col(self.partition).cast("string"), "count").collect()
        )

    def replace(
        self,
        df: DataFrame,
        sized_like: DataFrame | None = None,
        *,
        sizes: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        ``df`` may be derived from this table. Its rows are counted to set the write parallelism,
        unless ``sized_like`` provides a cheaper DataFrame of similar size or ``sizes`` provides the
        row count per partition. Upper bounds are sufficient for both.
        """
        if sizes is None:
            sizes = self.partitions_of(df if sized_like is None else sized_like)
        if sizes:
            self._commit(self._spread(self._conform(df), sizes))

    def upsert(self, batch: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Upsert a batch, overwriting all columns of stored rows with a matching key.

        The batch is deduplicated to the last row by ``order_by``; without it, keys must be unique.
        """

        def resolve_conflicts(_: DataFrame, incoming: DataFrame) -> DataFrame:
            return keep_last(incoming, self.key, order_by) if order_by else incoming

        self._merge(batch, resolve_conflicts)

    def keep_newest(self, batch: DataFrame, order_by: Sequence[str]) -> None:
        """Merge a batch, keeping each key's last row by ``order_by`` regardless of arrival order."""

        def resolve_conflicts(matched: DataFrame, incoming: DataFrame) -> DataFrame:
            tagged = matched.withColumn("_side", F.lit(0)), incoming.withColumn(
                "_side", F.lit(1)
            )
            return keep_last(
                DataFrame.unionByName(*tagged), self.key, [*order_by, "_side"]
            )

        self._merge(batch, resolve_conflicts)

    def keep_earliest(self, batch: DataFrame, order_by: Sequence[str]) -> None:
        """Merge a batch, keeping each key's first row by ``order_by`` regardless of arrival order."""

        def resolve_conflicts(matched: DataFrame, incoming: DataFrame) -> DataFrame:
            return keep_first(matched.unionByName(incoming), self.key, order_by)

        self._merge(batch, resolve_conflicts)

    def _merge(
        self, batch: DataFrame, resolve_conflicts: Callable[..., DataFrame]
    ) -> None:
        """Merge a batch, resolving conflicts on matching keys and keeping unmatched stored rows."""
        partition_counts = self.partitions_of(batch)
        if not partition_counts:
            return
        batch_size = sum(partition_counts.values())
        batch, stored = self._conform(batch), self.read(partition_counts)
        is_broadcast = batch_size <= limit(self.spark, BROADCAST_ROWS)
        if not is_broadcast:
            row_count = batch_size + stored.count()
            batch, stored = (
                repartition_by_keys(df, row_count, *self.key) for df in (batch, stored)
            )
        keys = broadcast_if_small(batch.select(*self.key), batch_size)
        unmatched = self._conform(stored.join(keys, self.key, "left_anti"))
        resolved = self._conform(
            resolve_conflicts(stored.join(keys, self.key, "left_semi"), batch)
        )
        if is_broadcast:
            self._commit(unmatched.union(self._spread(resolved, partition_counts)))
        else:
            self._commit(unmatched.union(resolved).hint("rebalance", self.partition))

    def _spread(self, df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
        if max(sizes.values()) <= limit(self.spark, TASK_ROWS):
            # Avoid small files by not splitting small partitions; each task sorts only a few.
            num_tasks = min(
                len(sizes), estimate_num_partitions(self.spark, sum(sizes.values()))
            )
            return df.repartition(num_tasks, self.partition)
        # Adaptive query execution splits a large partition across as many write tasks as needed.
        return df.hint("rebalance", self.partition)

    def _commit(self, df: DataFrame) -> None:
        # df may read an interrupted job's staged files, so move those only after the write.
        pending_dirs = self._ready()
        staged = OwnedDirectory(self.spark, f"{self.path}/{_STAGING_DIR}", "merge")
        df.write.partitionBy(self.partition).parquet(staged.path)
        for directory in pending_dirs:
            for name in self._make_room(directory):
                move(self.spark, f"{directory}/{name}", f"{self.path}/{name}")
        touch(self.spark, f"{staged.path}/{_READY_MARKER}")
        for name in self._make_room(staged.path):
            self._own[name] = staged.move_out(name, f"{self.path}/{name}")
        staged.remove(marker=_READY_MARKER)

    def _make_room(self, staged_dir: str) -> Iterator[str]:
        """Yield each staged partition name after deleting or backing up the one it replaces."""
        existing = set(self._partition_names(self.path))
        backup_dir = f"{self.path}/{_REPLACED_DIR}/{staged_dir.rpartition('/')[2]}"
        for name in self._partition_names(staged_dir):
            removed = name in self._own and self._own.pop(name).remove_if_unchanged()
            if name in existing and not removed:
                make_dirs(self.spark, backup_dir)
                move(self.spark, f"{self.path}/{name}", f"{backup_dir}/{name}")
            yield name

    def _ready(self) -> list[str]:
        """Return the fully written staging directories. At most one still contains partitions."""
        staging_root = f"{self.path}/{_STAGING_DIR}"
        staged_dirs = (
            f"{staging_root}/{name}" for name in list_dir(self.spark, staging_root)
        )
        return [
            path for path in staged_dirs if _READY_MARKER in list_dir(self.spark, path)
        ]

    def _partition_names(self, directory: str) -> list[str]:
        names = [
            name for name in list_dir(self.spark, directory) if name[0] not in "._"
        ]
        if not all(name.startswith(f"{self.partition}=") for name in names):
            raise ValueError(
                f"{directory} is not divided by {self.partition}; import it first"
            )
        return names

    def _within(self, partitions: Collection[str]) -> Column:
        if not partitions:
            return F.lit(False)
        data_type = self.schema[self.partition].dataType.simpleString()
        values = ", ".join(
            f"CAST('{value}' AS {data_type})" for value in sorted(partitions)
        )
        return F.expr(f"{self.partition} IN ({values})")

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder ``df`` to match the table schema, filling missing columns with null."""
        input_columns = set(df.columns)

        def build_cast_expr(field: StructField) -> str:
            value = f"`{field.name}`" if field.name in input_columns else "NULL"
            return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

        return df.selectExpr(*map(build_cast_expr, self.schema))
