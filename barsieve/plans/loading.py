"""Load landed responses into the stored bar tables.

Every job writes to ``store_dir``. If that is the data directory, its tables are updated in place;
otherwise the store holds writable copies and the data directory is read-only. All jobs are
idempotent, including when rerun after a partial failure.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.arguments import as_date
from barsieve.functions.dates import date_literal
from barsieve.functions.parsing import parse_iso_date
from barsieve.operators.calendar import (
    latest_date,
    filter_matching_dates,
    filter_trading_days,
)
from barsieve.operators.uptrend import UptrendScreen
from barsieve.operators.versions import keep_last
from barsieve.plans.ingest import parse_and_quarantine, read_holidays
from barsieve.schemas import BAR_COLUMNS, BAR_KEY
from barsieve.sources.files import is_same_path
from barsieve.sources.reports import append_new
from barsieve.sources.responses import KINDS, RECORD_ORDER, union_by_kind
from barsieve.sources.scratch import materialize, scratch_scope
from barsieve.sources.store import BarStore
from barsieve.sources.tables import read_index_bars, read_stock_bars, read_table

DateFilter = Callable[[DataFrame], DataFrame]


def write_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Import both bar tables into a date-partitioned store and return the stored bars.

    Dates present in the data directory are overwritten; other stored dates are preserved.
    """
    store = BarStore(spark, store_dir)
    if is_same_path(spark, store.root, data_dir):
        raise ValueError(
            "bars cannot be imported into the folder that they are read from"
        )
    store.table("stock").replace(read_stock_bars(spark, data_dir))
    store.table("index").replace(read_index_bars(spark, data_dir))
    return store.all_bars()


def load_session(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | str = "2024-05-31",
    store_dir: str | None = None,
) -> DataFrame:
    """Load a single date if it is a trading day, and return both stored tables."""
    day = as_date(day)
    store = BarStore(spark, store_dir, copy_of=data_dir)
    _upsert_landed_bars(
        store,
        data_dir,
        lambda responses: responses.filter(F.col("dt") == date_literal(day)),
    )
    return store.all_bars()


def catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    until: date | str = "2024-06-27",
    store_dir: str | None = None,
) -> DataFrame:
    """Load every session from the latest stored stock date through ``until``; return both tables.

    The latest stored date is reloaded because it may have been written before the market closed.
    If the store is empty, the load has no lower date bound.
    """
    return _catch_up_store(spark, data_dir, until, store_dir).all_bars()


def catch_up_and_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    until: date | str = "2024-06-27",
    store_dir: str | None = None,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Run the daily pipeline: incrementally load both tables, then screen the stored bars."""
    store = _catch_up_store(spark, data_dir, until, store_dir)
    return settings.latest_picks(store.bars("stock"), store.bars("index"))


def reload_sessions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Reload every date requested by users, and return both stored tables.

    Requests without a valid ``yyyy-MM-dd`` date are reported in ``store_dir/invalid_requests``,
    except those with a null ``dt_text``, which are ignored.
    """
    store = BarStore(spark, store_dir, copy_of=data_dir)
    requests = read_table(spark, data_dir, "load_requests").filter(
        F.col("dt_text").isNotNull()
    )
    parsed_date = parse_iso_date(F.col("dt_text"))
    append_new(
        requests.filter(parsed_date.isNull()),
        f"{store.root}/invalid_requests",
        ["request_id"],
    )
    requested_dates = requests.select(parsed_date.alias("dt"))
    _upsert_landed_bars(
        store,
        data_dir,
        lambda responses: filter_matching_dates(responses, requested_dates),
    )
    return store.all_bars()


def backfill_missing_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill missing bars up to the latest stored stock date, and return the inserted bars.

    Incremental loads never revisit these gaps. Existing bars are not updated, even if their OHLCV
    values are null.
    """
    store = BarStore(spark, store_dir, copy_of=data_dir)
    max_date = date_literal(latest_date(store.bars("stock")))
    landed_bars = _read_landed_bars(
        store, data_dir, lambda responses: responses.filter(F.col("dt") <= max_date)
    )

    def find_missing_bars(kind: str) -> DataFrame:
        table = store.table(kind)
        stored_bars = table.read(table.partitions_of(landed_bars[kind]))
        missing_bars = landed_bars[kind].join(stored_bars, list(BAR_KEY), "left_anti")
        return keep_last(missing_bars, BAR_KEY, RECORD_ORDER)

    new_bars = materialize(
        union_by_kind({kind: find_missing_bars(kind) for kind in KINDS})
    )
    for kind in KINDS:
        store.table(kind).upsert(new_bars.filter(F.col("kind") == kind))
    return new_bars.select("kind", *BAR_COLUMNS)


def _catch_up_store(
    spark: SparkSession, data_dir: str, until: date | str, store_dir: str | None
) -> BarStore:
    until = as_date(until)
    store = BarStore(spark, store_dir, copy_of=data_dir)
    with store.catching_up(
        latest_date(store.bars("stock")) or date.min, until
    ) as start:
        in_date_range = F.col("dt").between(date_literal(start), date_literal(until))
        _upsert_landed_bars(
            store, data_dir, lambda responses: responses.filter(in_date_range)
        )
    return store


def _upsert_landed_bars(
    store: BarStore, data_dir: str, date_filter: DateFilter
) -> None:
    with scratch_scope():
        for kind, bars in _read_landed_bars(store, data_dir, date_filter).items():
            store.table(kind).upsert(bars, RECORD_ORDER)


def _read_landed_bars(
    store: BarStore, data_dir: str, date_filter: DateFilter
) -> dict[str, DataFrame]:
    """Return all valid bar versions for trading days matching ``date_filter``, keyed by kind."""
    holidays = read_holidays(store.spark, data_dir)

    def read_responses(kind: str) -> DataFrame:
        responses = read_table(store.spark, data_dir, f"{kind}_responses")
        return filter_trading_days(date_filter(responses), holidays)

    return parse_and_quarantine(store, {kind: read_responses(kind) for kind in KINDS})
