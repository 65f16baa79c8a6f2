"""Run a streaming query against a store with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsieve.sources.scratch import scratch_scope
from barsieve.sources.store import BarStore
from barsieve.sources.tables import stream_table


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options for a streaming job.

    By default the job processes all available input and returns; rerunning it on the same store
    resumes from the checkpoint. With an ``interval`` such as ``"30 seconds"`` it runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(spark, data_dir, table_name, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        store: BarStore,
        name: str,
        handler: Callable[[DataFrame], None],
    ) -> None:
        """Call ``handler`` on each micro-batch. The checkpoint is stored alongside the output."""
        self.run_numbered(stream, store, name, lambda batch, _: handler(batch))

    def run_numbered(
        self,
        stream: DataFrame,
        store: BarStore,
        name: str,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Like ``run``, but also pass the zero-based batch ID, which is stable across replays."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{store.root}/progress/{name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
