"""Jobs on the bar update log, where the version with the highest ``seq`` takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.operators.calendar import filter_matching_dates
from barsieve.operators.versions import (
    classify_changes,
    keep_last,
    build_revision_history,
)
from barsieve.schemas import BAR_KEY, FIGURES
from barsieve.sources.store import BarStore
from barsieve.sources.tables import read_bar_updates, read_stock_bars


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each updated bar's latest OHLCV values, with ``seq`` renamed to ``update_seq``."""
    versions = updates.select(*BAR_KEY, F.col("seq").alias("update_seq"), *FIGURES)
    return keep_last(versions, BAR_KEY, ["update_seq"])


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to the latest version of each bar, and add a ``versions`` count."""
    updates = read_bar_updates(spark, data_dir)
    # Count separately: a distinct count shuffles every version, so keep OHLCV columns out of it.
    version_counts = updates.groupBy(*BAR_KEY).agg(
        F.count_distinct("seq").alias("versions")
    )
    return keep_last(updates, BAR_KEY, ["seq"]).join(version_counts, list(BAR_KEY))


def upsert_bars(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the log into the stock table in ``store_dir``, then read back and return the table."""
    store = BarStore(spark, store_dir, copy_of=data_dir)
    store.table("stock").upsert(get_latest_updates(read_bar_updates(spark, data_dir)))
    return store.bars("stock")


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows an upsert would insert, update or leave unchanged, without writing."""
    updates = read_bar_updates(spark, data_dir)
    stored = filter_matching_dates(read_stock_bars(spark, data_dir), updates)
    return classify_changes(stored, keep_last(updates, BAR_KEY, ["seq"]))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each updated bar, starting from its stored version.

    To query the table as of a given ``seq``, filter on ``from_seq <= seq < to_seq``, treating a
    null bound as unbounded.
    """
    updates = read_bar_updates(spark, data_dir)
    return build_revision_history(
        filter_matching_dates(read_stock_bars(spark, data_dir), updates), updates
    )
