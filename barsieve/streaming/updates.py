"""Streaming jobs over bar updates. Each returns its stored table when the query terminates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.functions.dates import date_literal, half_hour_start
from barsieve.operators.calendar import Sessions
from barsieve.operators.factors import Extreme
from barsieve.operators.lookup import look_up
from barsieve.operators.spreading import (
    repartition_by_keys,
    repartition_skewed_groups,
    estimate_num_partitions,
)
from barsieve.operators.versions import keep_first, keep_last
from barsieve.plans.updates import get_latest_updates
from barsieve.schemas import BAR_KEY
from barsieve.sources.partitioned import PartitionedTable
from barsieve.sources.reports import VersionedReport
from barsieve.sources.scratch import materialize
from barsieve.sources.store import BarStore
from barsieve.sources.tables import read_stock_bars
from barsieve.streaming.runner import Pace

# Compaction interval for the price board, in batches.
_BOARD_SLOTS = 64
_PRICE_BOARD_SCHEMA = (
    "slot INT, code STRING, dt DATE, seq BIGINT, close DOUBLE, volume DOUBLE"
)
_ALERT_SCHEMA = "dt DATE, code STRING, seq BIGINT, fetched_at TIMESTAMP_NTZ, high DOUBLE, high52 DOUBLE"
_FEED_HEALTH_SCHEMA = (
    "day DATE, window_start TIMESTAMP_NTZ, "
    "updates BIGINT, codes BIGINT, corrections BIGINT, null_closes BIGINT"
)


def merge_updates(store: BarStore, updates: DataFrame) -> None:
    """Upsert bar updates into the stock table. A lower ``seq`` never overwrites a higher one."""
    store.table("stock").keep_newest(
        materialize(get_latest_updates(updates)), ["update_seq"]
    )


def stream_upsert_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert bar updates into the stock table in ``store_dir`` as they arrive."""
    store = BarStore(spark, store_dir, copy_of=data_dir)
    updates = pace.read(spark, data_dir, "bar_updates")
    pace.run(updates, store, "upsert_bars", lambda batch: merge_updates(store, batch))
    return store.bars("stock")


def stream_price_factor(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest price for each symbol in ``store_dir/price_board``.

    A late correction to an older session never replaces a newer session. ``is_current`` indicates
    whether the symbol has a bar in the latest session overall, and so would be visible to a screen.

    Each batch writes only its own symbols to its own ``slot`` partition, and reads take the latest
    row across all slots. When the slot number wraps around, the whole table is compacted into
    slot 0 so that the other slots can be reused.
    """
    store = BarStore(spark, store_dir)
    price_table = PartitionedTable(
        spark,
        f"{store.root}/price_board",
        _PRICE_BOARD_SCHEMA,
        key=("slot", "code"),
        partition="slot",
    )
    columns = price_table.schema.names[1:]

    def get_latest_prices(df: DataFrame) -> DataFrame:
        latest_per_session = keep_last(df.select(*columns), BAR_KEY, ["seq"])
        return keep_last(latest_per_session, ["code"], ["dt"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        slot = batch_id % _BOARD_SLOTS
        df = batch.select(*columns)
        if slot == 0:
            df = df.unionByName(price_table.read().drop("slot"))
        slot_col = {"slot": F.lit(slot)}
        price_table.replace(
            get_latest_prices(df).withColumns(slot_col),
            sized_like=df.withColumns(slot_col),
        )

    pace.run_numbered(
        pace.read(spark, data_dir, "bar_updates"), store, "price_board", write_batch
    )
    prices = get_latest_prices(price_table.read())
    return prices.withColumn(
        "is_current", F.col("dt") == prices.agg(F.max("dt")).scalar()
    )


def stream_new_high_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Record each symbol's first 52-week-high breakout per new session in ``store_dir/alerts``.

    The stored highs are snapshotted on the first run and stay fixed, even if bars are loaded before
    a restart. A late row with an earlier fetch time replaces the alert; alerts are never retracted.
    """
    store = BarStore(spark, store_dir)
    alerts = PartitionedTable(spark, f"{store.root}/alerts", _ALERT_SCHEMA)
    highs_snapshot = VersionedReport(spark, f"{store.root}/alert_levels")
    if highs_snapshot.read() is None:
        highs_snapshot.publish(_compute_stored_highs(read_stock_bars(spark, data_dir)))
    highs = highs_snapshot.read()
    order_cols = ["fetched_at", "seq"]

    def upsert_alerts(batch: DataFrame) -> None:
        is_breakout = (F.col("dt") > F.col("stored_through")) & (
            F.col("high") > F.col("high52")
        )
        breakouts = (
            look_up(batch, highs, "code")
            .filter(is_breakout)
            .select(*alerts.schema.names)
        )
        alerts.keep_earliest(
            materialize(keep_first(breakouts, BAR_KEY, order_cols)), order_cols
        )

    updates = pace.read(spark, data_dir, "bar_updates").select(
        *BAR_KEY, *order_cols, "high"
    )
    pace.run(updates, store, "alerts", upsert_alerts)
    return alerts.read()


def _compute_stored_highs(bars: DataFrame) -> DataFrame:
    sessions = Sessions.of(bars)
    high = Extreme("high", 52).latest(sessions)
    last_stored_date = date_literal(sessions.latest)
    return (
        bars.filter(F.col("dt") > F.date_sub(last_stored_date, high.days))
        .groupBy("code")
        .agg(high.value.alias("high52"), last_stored_date.alias("stored_through"))
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain exact feed counts per 30-minute window in ``store_dir/feed_health``.

    Distinct counts are not additive across batches, so a few columns of each update are appended to
    a ledger that is deduplicated on read. The ledger is partitioned by half hour, and only the
    partitions affected by a batch are read and reaggregated.
    """
    store = BarStore(spark, store_dir)
    ledger_dir = f"{store.root}/feed_ledger"
    health_table = PartitionedTable(
        spark,
        f"{store.root}/feed_health",
        _FEED_HEALTH_SCHEMA,
        key=("day", "window_start"),
        partition="day",
    )

    def update_metrics(batch: DataFrame) -> None:
        # Safe to collect: there are at most 48 half-hour windows per day.
        partition_counts = dict(batch.groupBy("half_hour").count().collect())
        if partition_counts:
            partitioned_df = repartition_skewed_groups(
                batch, "half_hour", partition_counts, "seq"
            )
            partitioned_df.write.partitionBy("half_hour").mode("append").parquet(
                ledger_dir
            )
            paths = [
                f"{ledger_dir}/half_hour={half_hour}" for half_hour in partition_counts
            ]
            entries = (
                spark.read.schema(batch.schema)
                .option("basePath", ledger_dir)
                .parquet(*paths)
            )
            health_table.upsert(
                materialize(_aggregate_feed_metrics(entries, health_table.key))
            )

    fetch_date = F.col("fetched_at").cast("date")
    window_start = half_hour_start(F.col("fetched_at"))
    entries = pace.read(spark, data_dir, "bar_updates").select(
        "seq",
        "code",
        window_start.alias("window_start"),
        F.translate(window_start.cast("string"), " :", "T").alias("half_hour"),
        (F.col("dt") < fetch_date).alias("is_correction"),
        F.col("close").isNull().alias("lacks_close"),
        fetch_date.alias("day"),
    )
    pace.run(entries, store, "feed_health", update_metrics)
    return health_table.read().drop("day")


def _aggregate_feed_metrics(entries: DataFrame, window: list[str]) -> DataFrame:
    """Aggregate by salted key, then symbol, then window. Salting reduces skew from hot symbols."""
    counts = {
        "updates": F.count("*"),
        "corrections": F.count_if("is_correction"),
        "null_closes": F.count_if("lacks_close"),
    }
    sums = [F.sum(name).alias(name) for name in counts]
    num_rows = entries.count()
    symbol_key = [*window, "code"]
    salt = F.pmod(
        F.xxhash64("seq"),
        F.lit(estimate_num_partitions(entries.sparkSession, num_rows)),
    )
    by_salt = (
        repartition_by_keys(
            entries.drop("half_hour").withColumn("piece", salt),
            num_rows,
            *symbol_key,
            "piece",
        )
        .distinct()
        .groupBy(*symbol_key, "piece")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    by_symbol = (
        repartition_by_keys(by_salt, num_rows, *symbol_key)
        .groupBy(*symbol_key)
        .agg(*sums)
    )
    return by_symbol.groupBy(*window).agg(F.count("code").alias("codes"), *sums)
