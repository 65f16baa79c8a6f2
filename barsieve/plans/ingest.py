"""Parse landed exchange responses into typed bars and a holiday calendar."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.functions.series import shift, cumulative_window
from barsieve.operators.calendar import filter_trading_days
from barsieve.operators.versions import keep_last
from barsieve.schemas import BAR_COLUMNS, BAR_KEY
from barsieve.sources.reports import append_new
from barsieve.sources.responses import (
    RECORD_ORDER,
    parse_holiday_entries,
    parse_lenient,
    extract_holiday_dates,
    extract_market_listings,
    filter_by_kind,
    parse_deduplicated,
    union_by_kind,
    parse_strict,
)
from barsieve.sources.scratch import materialize
from barsieve.sources.store import BarStore
from barsieve.sources.tables import read_table


def parse_and_quarantine(
    store: BarStore, responses: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Parse responses once, quarantine the invalid ones and return the valid bars by kind.

    Duplicate responses produce duplicate bars, which a downstream merge deduplicates.
    """
    return _get_valid_bars(
        store, {kind: parse_strict(df, kind) for kind, df in responses.items()}
    )


def _get_valid_bars(
    store: BarStore, parsed_by_kind: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    records = materialize(union_by_kind(parsed_by_kind))
    store.quarantine(records)
    valid_bars = records.filter(F.col("fault").isNull()).select(
        "kind", *RECORD_ORDER, *BAR_COLUMNS
    )
    return {kind: filter_by_kind(valid_bars, kind) for kind in parsed_by_kind}


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday dates from the holiday responses in ``data_dir``."""
    return extract_holiday_dates(read_table(spark, data_dir, "holiday_responses"))


def ingest_stock_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Parse each record of every valid stock response into a bar.

    One invalid record sends its whole response to ``store_dir/quarantine``. Only redelivered
    responses are deduplicated; other duplicate bars and bars on non-trading days are retained.
    """
    responses = read_table(spark, data_dir, "stock_responses")
    parsed = parse_deduplicated(responses, lambda df: parse_strict(df, "stock"))
    return _get_valid_bars(BarStore(spark, store_dir), {"stock": parsed})["stock"]


def ingest_stock_bars_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each bar, with malformed numbers set to null and counted."""
    records = parse_lenient(read_table(spark, data_dir, "stock_responses"), "stock")
    return keep_last(records, BAR_KEY, RECORD_ORDER).select(*BAR_COLUMNS, "bad_figures")


def ingest_index_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return the latest benchmark bar per date, writing rejects to ``store_dir/quarantine``."""
    responses = {"index": read_table(spark, data_dir, "index_responses")}
    records = parse_and_quarantine(BarStore(spark, store_dir), responses)["index"]
    return keep_last(records, BAR_KEY, RECORD_ORDER).select(*BAR_COLUMNS)


def ingest_holidays(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build the holiday calendar from all landed holiday responses.

    Unparseable response bodies and invalid dates are reported in ``store_dir/invalid_holidays``.
    """
    responses = read_table(spark, data_dir, "holiday_responses")
    invalid_entries = parse_holiday_entries(responses).filter(
        F.col("fault").isNotNull()
    )
    report = invalid_entries.select(
        *RECORD_ORDER, "text", F.col("fault").alias("reason")
    )
    append_new(
        report, f"{BarStore(spark, store_dir).root}/invalid_holidays", RECORD_ORDER
    )
    return extract_holiday_dates(responses)


def market_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contiguous periods in which each symbol belonged to one market.

    Stored bars omit the market, so it comes from the latest record with a non-null market on each
    trading day. Missing dates do not split a period. ``next_dt`` is the next period's start date.
    """
    responses = read_table(spark, data_dir, "stock_responses")
    listings = extract_market_listings(
        filter_trading_days(responses, read_holidays(spark, data_dir))
    )
    daily_listings = keep_last(listings.dropna(subset="market"), BAR_KEY, RECORD_ORDER)
    periods = (
        daily_listings.withColumn("moved", F.col("market") != shift("market"))
        .withColumn("moves", F.count_if("moved").over(cumulative_window()))
        .groupBy("code", "market", "moves")
        .agg(
            F.min("dt").alias("dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("sessions"),
        )
    )
    first_dt = F.col("dt").alias("first_dt")
    next_dt = shift("dt", -1).alias("next_dt")
    return periods.select("code", "market", first_dt, "last_dt", "sessions", next_dt)
