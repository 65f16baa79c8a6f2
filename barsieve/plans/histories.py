"""Compute factors and indicators over the full bar history."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.functions import series
from barsieve.functions.dates import date_literal
from barsieve.operators.factor_set import FactorSet, Supplied
from barsieve.operators.factors import MovingAverage, indicator, with_returns
from barsieve.operators.lead_in import earliest_change_dates, with_lead_in
from barsieve.operators.per_symbol import apply_per_symbol
from barsieve.operators.spreading import repartition_by_keys, broadcast_or_shuffle_join
from barsieve.operators.uptrend import UptrendScreen
from barsieve.plans.updates import get_latest_updates
from barsieve.schemas import BAR_KEY, FIGURES
from barsieve.sources.files import list_dir, touch
from barsieve.sources.partitioned import PartitionedTable
from barsieve.sources.reports import VersionedReport
from barsieve.sources.scratch import materialize, scratch_scope
from barsieve.sources.store import BarStore
from barsieve.sources.tables import (
    read_bar_updates,
    read_index_bars,
    read_stock_bars,
    read_table,
)

# Marker file written once a factor table's initial full load has completed.
_BUILT = "_BUILT"


def factor_history(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Write each bar's eight factors to ``store_dir/factors`` and return the stored table."""
    factors = settings.factors(read_index_bars(spark, data_dir))
    table = _factor_table(BarStore(spark, store_dir), "factors", factors)
    bars = read_stock_bars(spark, data_dir)
    table.replace(factors.history(bars), sized_like=bars)
    return table.read()


def factor_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Upsert the fetched bars and incrementally refresh ``store_dir/price_factors``.

    The first run writes factors for all stored bars. After that, only new or changed bars are
    upserted. No factor looks ahead, so each symbol is recomputed only from its earliest changed
    bar onward. A run with no changes writes nothing.
    """
    store = BarStore(spark, store_dir, copy_of=data_dir)
    factors = settings.price_factors()
    table = _factor_table(store, "price_factors", factors)
    # Count the stored bars by date at most once and reuse the counts to size every later step.
    sizes: dict[str, int] = {}
    if _BUILT not in list_dir(spark, table.path):
        stored_bars = store.bars("stock")
        sizes = table.partitions_of(stored_bars)
        table.replace(factors.history(stored_bars, sum(sizes.values())), sizes=sizes)
        touch(spark, f"{table.path}/{_BUILT}")

    # Changes cannot be detected after the upsert, so checkpoint each symbol's start date first.
    checkpoint = VersionedReport(spark, f"{store.root}/price_factors_due")
    with scratch_scope():
        changed_bars = _find_changed_bars(
            store.table("stock"), read_bar_updates(spark, data_dir), sizes
        )
        changed_keys = changed_bars.select("code", "dt")
        pending_starts = checkpoint.read()
        start_dates = earliest_change_dates(
            changed_keys
            if pending_starts is None
            else changed_keys.union(pending_starts)
        )
        symbol_count, min_date = start_dates.agg(F.count("*"), F.min("since")).first()
        if symbol_count:
            checkpoint.publish(start_dates)
            sizes = sizes or table.partitions_of(store.bars("stock"))
            # An upper bound, since a changed bar may replace a stored one.
            merged_sizes = Counter(sizes) + Counter(table.partitions_of(changed_bars))
            store.table("stock").upsert(changed_bars)
            bars = store.bars("stock")
            is_affected_date = F.col("dt") >= date_literal(min_date)
            lookback_bars = max(*settings.windows, settings.momentum_period + 1)
            input_bars = with_lead_in(
                bars, start_dates, lookback_bars, 7 * settings.weeks
            )
            needs_recompute = F.col("dt") >= F.col("since")
            estimated_rows = min(merged_sizes.total(), symbol_count * len(merged_sizes))
            recomputed = (
                factors.history(input_bars, estimated_rows)
                .where(needs_recompute)
                .select(*table.schema.names)
            )
            unchanged = broadcast_or_shuffle_join(
                table.read(), start_dates, symbol_count, "code", "left"
            )
            unchanged = unchanged.where(
                is_affected_date & ~needs_recompute.eqNullSafe(True)
            ).drop("since")
            affected_sizes = {
                day: size
                for day, size in merged_sizes.items()
                if day and day >= str(min_date)
            }
            table.replace(unchanged.unionByName(recomputed), sizes=affected_sizes)
            checkpoint.publish(start_dates.limit(0))
    return table.read()


def _find_changed_bars(
    stock_table: PartitionedTable, updates: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Return each fetched bar's latest version if it is new or differs from the stored bar.

    ``sizes`` maps each date to its stored row count, or is empty if no counts are available yet.
    """
    latest_updates = materialize(get_latest_updates(updates))
    update_partitions = stock_table.partitions_of(latest_updates)
    stored_bars = stock_table.read(update_partitions)
    stored_count = (
        sum(sizes.get(day, 0) for day in update_partitions)
        if sizes
        else stored_bars.count()
    )
    row_count = stored_count + sum(update_partitions.values())

    def prepare_join_side(bars: DataFrame, alias: str) -> DataFrame:
        return (
            repartition_by_keys(bars, row_count, *BAR_KEY)
            .withColumn("figures", F.struct(*FIGURES))
            .alias(alias)
        )

    join_conditions = [F.col(f"new.{name}") == F.col(f"old.{name}") for name in BAR_KEY]
    # Use between() because equality would make the struct a join key and reshuffle both sides.
    join_conditions.append(
        F.col("new.figures").between(F.col("old.figures"), F.col("old.figures"))
    )
    changed_bars = prepare_join_side(latest_updates, "new").join(
        prepare_join_side(stored_bars, "old"), join_conditions, "left_anti"
    )
    return materialize(changed_bars.drop("figures"))


def daily_return(
    spark: SparkSession, data_dir: str, *, lookback: int = 20
) -> DataFrame:
    """Compute the row number, close change, lagged close and return of each symbol's bars."""
    return with_returns(read_stock_bars(spark, data_dir), "daily_return").select(
        *BAR_KEY,
        series.bar_number().alias("bar_no"),
        series.diff("close").alias("close_diff"),
        series.shift("close", lookback).alias(f"close_{lookback}_back"),
        "daily_return",
    )


def named_indicator(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[tuple[str, str, int]] = (
        ("sma", "close", 50),
        ("sma", "close", 200),
        ("sma", "volume", 50),
    ),
) -> DataFrame:
    """Compute one indicator column per ``(name, field, window)`` request for every bar."""
    indicators = {
        "_".join(map(str, request)): indicator(*request) for request in requests
    }
    return (
        FactorSet(indicators)
        .history(read_stock_bars(spark, data_dir))
        .select(*BAR_KEY, *indicators)
    )


def smoothed_close(spark: SparkSession, data_dir: str, *, span: int = 50) -> DataFrame:
    """Compute the exponential moving average of each symbol's close with a custom pandas function.

    The calculation is recursive, so a window frame cannot express it. A null close carries the
    previous value forward.
    """
    name = f"ema{span}"

    def add_ema(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf[name] = pdf["close"].ewm(span=span, adjust=False, ignore_na=True).mean()
        return pdf

    closes = read_stock_bars(spark, data_dir).select(*BAR_KEY, "close")
    return apply_per_symbol(
        closes, add_ema, f"dt DATE, code STRING, close DOUBLE, {name} DOUBLE"
    )


def user_factor_history(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("eps_growth", "roe", "float_ratio"),
) -> DataFrame:
    """Return the user-supplied factor values as of each bar's date."""
    user_factors = read_table(spark, data_dir, "user_factors")
    factors = FactorSet({name: Supplied(user_factors, name) for name in names})
    return factors.history(read_stock_bars(spark, data_dir).select(*BAR_KEY))


def weekly_bars(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = (10, 30, 40)
) -> DataFrame:
    """Aggregate daily bars into Monday-to-Sunday weeks and add moving averages of the close."""

    def date_if_not_null(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("day"))

    bars = read_stock_bars(spark, data_dir)
    row_count = bars.count()
    # Partition by code so that the aggregation and the moving averages share one shuffle.
    weekly_df = (
        repartition_by_keys(bars, row_count, "code")
        .withColumnRenamed("dt", "day")
        .groupBy(F.date_sub("day", F.weekday("day")).alias("dt"), "code")
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("volume_valued").alias("volume_valued"),
        )
    )
    moving_averages = FactorSet(
        {f"sma{window}w": MovingAverage(window) for window in windows}
    )
    return moving_averages.history(weekly_df, row_count).withColumnRenamed(
        "dt", "week_start"
    )


def _factor_table(store: BarStore, name: str, factors: FactorSet) -> PartitionedTable:
    schema = ", ".join(
        ["dt DATE, code STRING", *(f"{column} DOUBLE" for column in factors.names)]
    )
    return PartitionedTable(store.spark, f"{store.root}/{name}", schema)
