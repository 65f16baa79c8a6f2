"""Output storage for load jobs: both bar tables, the quarantine and the catch-up journal."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.schemas import BAR_COLUMNS, BAR_SCHEMA
from barsieve.sources.files import list_dir, is_same_path, touch
from barsieve.sources.partitioned import PartitionedTable
from barsieve.sources.reports import append_new
from barsieve.sources.responses import KINDS, union_by_kind
from barsieve.sources.scratch import allocate_output_dir
from barsieve.sources.tables import read_index_bars, read_stock_bars

# Lineage columns identify each bar's source response record or update. The two feeds have
# independent sequence numbers, so each has its own columns; all are null for imported bars.
STORED_BAR_SCHEMA = f"{BAR_SCHEMA}, seq BIGINT, record_no INT, update_seq BIGINT"

_READERS = {"stock": read_stock_bars, "index": read_index_bars}


class BarStore:
    """The stock and index tables, partitioned by date, under one ``root``.

    Table names match those of an input data directory, so any job can read a store that contains
    all of its date partitions. If ``copy_of`` names a data directory, the tables are writable
    copies of its tables. ``root`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        copy_of: str | None = None,
    ):
        self.spark = spark
        self.root = (root or allocate_output_dir(spark, "store")).rstrip("/")
        self._source = (
            None
            if copy_of is None or is_same_path(spark, copy_of, self.root)
            else copy_of
        )
        self._tables: dict[str, PartitionedTable] = {}

    def table(self, kind: str) -> PartitionedTable:
        """Return the ``stock`` or ``index`` table."""
        if kind not in self._tables:
            base_df = _READERS[kind](self.spark, self._source) if self._source else None
            path = f"{self.root}/{kind}_bars.parquet"
            self._tables[kind] = PartitionedTable(
                self.spark, path, STORED_BAR_SCHEMA, base=base_df
            )
        return self._tables[kind]

    def bars(self, kind: str) -> DataFrame:
        """Read the currently stored ``stock`` or ``index`` bars."""
        return self.table(kind).read().select(*BAR_COLUMNS)

    def all_bars(self) -> DataFrame:
        """Return the union of both tables, with a ``kind`` column identifying the source."""
        return union_by_kind({kind: self.bars(kind) for kind in KINDS})

    def quarantine(self, parsed_df: DataFrame) -> None:
        """Idempotently append rejected responses to the quarantine, with body and ``reason``."""
        rejected_df = parsed_df.filter(F.col("fault").isNotNull()).select(
            "kind", "seq", "dt", "status", F.col("fault").alias("reason"), "body"
        )
        append_new(rejected_df, f"{self.root}/quarantine", ("kind", "seq"))

    @contextmanager
    def catching_up(self, start_date: date, end_date: date) -> Iterator[date]:
        """Record a catch-up run in the journal and yield the date it must start from.

        After the stock table is merged, its latest date no longer reflects the index's progress.
        The start date is therefore recorded first, so the next run can resume any incomplete runs.
        """
        journal_dir = f"{self.root}/catch_ups"
        touch(self.spark, f"{journal_dir}/{start_date}_{end_date}_{uuid.uuid4().hex}")
        marker_names = set(list_dir(self.spark, journal_dir))
        pending_runs = {
            name: [date.fromisoformat(part) for part in name.split("_")[:2]]
            for name in marker_names
            if not name.endswith(".done") and f"{name}.done" not in marker_names
        }
        yield min(run_start for run_start, _ in pending_runs.values())
        for name, (_, run_end) in pending_runs.items():
            if run_end <= end_date:
                touch(self.spark, f"{journal_dir}/{name}.done")
