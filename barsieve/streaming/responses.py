"""Streaming jobs that process the stock and index feeds together.

Both feeds run in one query, so a single checkpoint orders their writes and neither blocks the
other. Each job returns its stored table when the query terminates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.functions.series import shift
from barsieve.operators.calendar import filter_trading_days
from barsieve.operators.factors import benchmark_returns, with_returns
from barsieve.operators.lead_in import earliest_change_dates, with_lead_in
from barsieve.operators.uptrend import UptrendScreen
from barsieve.plans.ingest import parse_and_quarantine, read_holidays
from barsieve.schemas import BAR_KEY, BENCHMARK
from barsieve.sources.partitioned import PartitionedTable
from barsieve.sources.reports import VersionedReport
from barsieve.sources.responses import (
    KINDS,
    RECORD_ORDER,
    filter_by_kind,
    union_by_kind,
)
from barsieve.sources.scratch import materialize
from barsieve.sources.store import BarStore
from barsieve.streaming.runner import Pace
from barsieve.streaming.updates import merge_updates

# A row is stored as unmatched until the benchmark has a bar for its date.
_RELATIVE_STRENGTH_SCHEMA = (
    "dt DATE, code STRING, stock_return DOUBLE, rs DOUBLE, is_matched BOOLEAN"
)


def stream_load_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Build both bar tables in ``store_dir`` from scratch as exchange responses arrive."""
    store = BarStore(spark, store_dir)
    responses = _read_responses(spark, data_dir, pace)
    pace.run(
        responses,
        store,
        "load_responses",
        lambda batch: _merge_response_batch(store, data_dir, batch),
    )
    return store.all_bars()


def stream_relative_strength(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the relative strength of streamed bars in ``store_dir/strength``.

    A bar affects both its own return and the next bar's. Each batch therefore recomputes returns
    for changed symbols, and ratios for dates whose benchmark return may have changed.
    """
    store = BarStore(spark, store_dir, copy_of=data_dir)
    rs_table = PartitionedTable(
        spark, f"{store.root}/strength", _RELATIVE_STRENGTH_SCHEMA
    )

    def upsert_rs(batch: DataFrame) -> None:
        changed_bars = _merge_response_batch(store, data_dir, batch)
        index_bars = store.bars("index")
        new_returns = _compute_streamed_returns(store, changed_bars["stock"])
        affected_dates = rs_table.partitions_of(
            _with_next_dates(index_bars, changed_bars["index"])
        )
        old_returns = rs_table.read(affected_dates).select(*new_returns.columns)
        returns = new_returns.unionByName(
            old_returns.join(new_returns, list(BAR_KEY), "left_anti")
        )
        index_returns = benchmark_returns(index_bars).withColumn(
            "is_matched", F.lit(True)
        )
        joined_returns = returns.join(F.broadcast(index_returns), "dt", "left")
        ratio = F.try_divide("stock_return", "index_return")
        rs_table.upsert(materialize(joined_returns.withColumn("rs", ratio)))

    pace.run(_read_responses(spark, data_dir, pace), store, "strength", upsert_rs)
    return rs_table.read().filter("is_matched").select(*BAR_KEY, "rs")


def stream_trend_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Refresh the picks in ``store_dir/picks`` as bar updates and index responses arrive."""
    store = BarStore(spark, store_dir, copy_of=data_dir)
    picks_report = VersionedReport(spark, f"{store.root}/picks")

    def publish_picks() -> None:
        picks_report.publish(
            settings.latest_picks(store.bars("stock"), store.bars("index"))
        )

    def process_batch(batch: DataFrame) -> None:
        merge_updates(store, filter_by_kind(batch, "stock"))
        index_bars = parse_and_quarantine(
            store, {"index": filter_by_kind(batch, "index")}
        )["index"]
        store.table("index").keep_newest(index_bars, RECORD_ORDER)
        publish_picks()

    streams = {
        "stock": pace.read(spark, data_dir, "bar_updates"),
        "index": pace.read(spark, data_dir, "index_responses"),
    }
    pace.run(union_by_kind(streams), store, "trend_screen", process_batch)
    if picks_report.read() is None:
        publish_picks()
    return picks_report.read()


def _read_responses(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return union_by_kind(
        {kind: pace.read(spark, data_dir, f"{kind}_responses") for kind in KINDS}
    )


def _merge_response_batch(
    store: BarStore, data_dir: str, batch: DataFrame
) -> dict[str, DataFrame]:
    """Merge a batch of responses into both tables, and return its bars by kind."""
    responses = filter_trading_days(batch, read_holidays(store.spark, data_dir))
    changed_bars = parse_and_quarantine(
        store, {kind: filter_by_kind(responses, kind) for kind in KINDS}
    )
    for kind, bars in changed_bars.items():
        store.table(kind).keep_newest(bars, RECORD_ORDER)
    return changed_bars


def _compute_streamed_returns(store: BarStore, changed_bars: DataFrame) -> DataFrame:
    """Compute returns for each changed symbol's streamed bars, starting at its earliest change."""
    bars = with_lead_in(
        store.table("stock").read(), earliest_change_dates(changed_bars), bars_back=1
    )
    is_affected = (F.col("dt") >= F.col("since")) & F.col("seq").isNotNull()
    returns = with_returns(bars, "stock_return").filter(is_affected)
    return materialize(returns.select(*BAR_KEY, "stock_return"))


def _with_next_dates(index_bars: DataFrame, changed_bars: DataFrame) -> DataFrame:
    """Return the date of each changed benchmark bar and of the bar that follows it."""
    benchmark_bars = index_bars.filter(F.col("code") == BENCHMARK)
    date_pairs = benchmark_bars.withColumn("dates", F.array("dt", shift("dt", -1)))
    return (
        date_pairs.join(changed_bars, "dt", "left_semi")
        .select(F.explode("dates").alias("dt"))
        .dropna()
    )
