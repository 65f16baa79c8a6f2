"""Data quality audits of landed and stored data, including range checks that loads do not run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsieve.functions.series import shift
from barsieve.operators.calendar import (
    filter_matching_dates,
    filter_trading_days,
    with_closed_flags,
)
from barsieve.operators.splits import (
    COMMON_RATIOS,
    adjust_for_splits,
    get_active_splits,
)
from barsieve.operators.versions import classify_changes, keep_last
from barsieve.plans.ingest import read_holidays
from barsieve.schemas import BAR_COLUMNS, BAR_KEY, FIGURES, PRICE_COLUMNS
from barsieve.sources.responses import (
    KINDS,
    RECORD_ORDER,
    union_by_kind,
    parse_strict,
    validate_responses,
)
from barsieve.sources.tables import read_index_bars, read_stock_bars, read_table


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed response so that failed requests can be retried.

    ``verdict`` is the first match among ``closed_day``, ``bad_status``, ``bad_body``,
    ``bad_record``, ``empty`` and ``ok``. Response bodies are reduced to counts before any shuffle.
    """

    def summarize_responses(kind: str) -> DataFrame:
        validated = validate_responses(
            read_table(spark, data_dir, f"{kind}_responses"), kind
        )
        record_count = F.array_size("records").alias("records")
        return validated.select("seq", "dt", record_count, "bad_records", "fault")

    deliveries = union_by_kind({kind: summarize_responses(kind) for kind in KINDS})
    responses = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("deliveries")
    )
    verdict = F.coalesce(
        F.when(F.col("is_closed"), "closed_day"),
        F.col("fault"),
        F.when(F.col("records") == 0, "empty").otherwise("ok"),
    )
    return with_closed_flags(responses, read_holidays(spark, data_dir)).select(
        "kind",
        "seq",
        "dt",
        "deliveries",
        "records",
        "bad_records",
        verdict.alias("verdict"),
    )


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages requested for trading days that never received a valid response.

    ``reason`` is the outcome of the last request: ``no_response``, ``bad_status``, ``bad_body`` or
    ``bad_record``. Response bodies are reduced to validation results before any shuffle.
    """
    requests = read_table(spark, data_dir, "page_requests")
    attempts = (
        filter_trading_days(requests, read_holidays(spark, data_dir))
        .groupBy("dt", "page", F.col("response_seq").alias("seq"))
        .agg(
            F.count_distinct("request_id").alias("attempts"),
            F.max("request_id").alias("last"),
        )
    )
    validated = validate_responses(
        read_table(spark, data_dir, "stock_responses"), "stock"
    )
    verdicts = validated.select(
        "seq", F.coalesce("fault", F.lit("ok")).alias("verdict")
    ).distinct()

    # Requests without a response all have a null join key, so they bypass the join to avoid skew.
    has_no_response = F.col("seq").isNull()
    joined = attempts.filter(~has_no_response).join(verdicts, "seq", "left")
    return (
        joined.unionByName(attempts.filter(has_no_response), allowMissingColumns=True)
        .fillna({"verdict": "no_response"})
        .groupBy("dt", "page")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max("last").alias("last_request_id"),
            F.max_by("verdict", "last").alias("reason"),
            F.bool_or(F.col("verdict") == "ok").alias("has_landed"),
        )
        .filter("NOT has_landed")
        .drop("has_landed")
    )


def bar_quality_audit(
    spark: SparkSession, data_dir: str, *, jump_percent: float = 30.0
) -> DataFrame:
    """List stored bars that would distort the factors, one row per bar and issue.

    A ``jump`` is a close-to-close change above ``jump_percent``, e.g. from an unadjusted split.
    """
    bars = read_stock_bars(spark, data_dir)
    ohlcv = [F.col(name) for name in FIGURES]
    prices = [F.col(name) for name in PRICE_COLUMNS]
    outside_range = (F.least("open", "close") < F.col("low")) | (
        F.greatest("open", "close") > F.col("high")
    )
    checks = {
        "null_figure": reduce(or_, (value.isNull() for value in ohlcv)),
        "negative_figure": reduce(or_, (value < 0 for value in ohlcv)),
        "zero_price": reduce(or_, (price == 0 for price in prices)),
        "bad_range": reduce(and_, (price > 0 for price in prices)) & outside_range,
    }
    issues = F.array(*(F.when(check, issue) for issue, check in checks.items()))
    row_issues = (
        bars.filter(reduce(or_, checks.values()))
        .select(*BAR_KEY, F.explode(issues).alias("issue"))
        .dropna()
    )

    # Only this check compares across rows, so the close is the only OHLCV column shuffled.
    close = F.col("close")
    prev_close = F.col("previous")
    jump_issues = (
        bars.withColumn("previous", shift("close"))
        .filter((close > 0) & (prev_close > 0))
        .filter(F.abs(close - prev_close) * 100 > prev_close * jump_percent)
        .select(*BAR_KEY, F.lit("jump").alias("issue"))
    )
    return row_issues.unionByName(jump_issues)


def stale_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored stock bars that differ from the exchange's latest valid response for their date.

    Incremental loads do not revisit older dates, so these dates need an explicit reload.
    """
    responses = read_table(spark, data_dir, "stock_responses")
    stored_bars = read_stock_bars(spark, data_dir)
    matching_responses = filter_trading_days(
        filter_matching_dates(responses, stored_bars), read_holidays(spark, data_dir)
    )
    records = parse_strict(matching_responses, "stock").filter(F.col("fault").isNull())
    latest_bars = keep_last(
        records.select(*RECORD_ORDER, *BAR_COLUMNS), BAR_KEY, RECORD_ORDER
    )
    changes = classify_changes(
        filter_matching_dates(stored_bars, responses), latest_bars
    )
    return changes.filter(F.col("outcome") == "update").drop("outcome")


def split_adjusted_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    ratios: Sequence[float] = COMMON_RATIOS,
    tolerance: float = 0.1,
    max_gap_days: int = 10,
) -> DataFrame:
    """Adjust stock bars for splits inferred from their prices.

    An unadjusted split looks like a price crash and excludes a symbol from the screen for a year.
    """
    return adjust_for_splits(
        read_stock_bars(spark, data_dir), ratios, tolerance, max_gap_days
    )


def split_audit(
    spark: SparkSession, data_dir: str, *, jump_percent: float = 30.0
) -> DataFrame:
    """Reconcile splits inferred from prices with announced splits.

    Only positive closes are considered. A split is ``recognised`` if the current and next closes
    each differ from both preceding closes by more than ``jump_percent``, which rules out a single
    bad close. ``verdict`` is ``unannounced`` if there is no active announcement, ``contradicted``
    if the price still jumps after applying the announced ratio, and ``consistent`` otherwise.
    """

    def is_jump(later: Column, earlier: Column) -> Column:
        return F.abs(later - earlier) * 100 > earlier * jump_percent

    def multiply_shares(prefix: str) -> Column:
        return F.aggregate(
            F.col("due")[f"{prefix}_shares"], F.lit(1.0), lambda acc, x: acc * x
        )

    # A symbol has at most one active split per day, so the number of dates bounds the array size.
    split = F.struct("effective_dt", "old_shares", "new_shares")
    splits = get_active_splits(read_table(spark, data_dir, "corporate_actions"))
    splits_by_symbol = splits.groupBy("code").agg(
        F.sort_array(F.collect_list(split)).alias("splits")
    )

    def is_in_bar_interval(split: Column) -> Column:
        return (split["effective_dt"] > F.col("prev_dt")) & (
            split["effective_dt"] <= F.col("dt")
        )

    close = F.col("close")
    prev_close = F.col("previous")
    close_pairs = product(
        (close, shift("close", -1)), (shift("close"), shift("close", 2))
    )
    is_detected = reduce(
        and_, (F.coalesce(is_jump(*pair), F.lit(True)) for pair in close_pairs)
    )
    is_announced = F.array_size("due") > 0
    is_contradicted = is_jump(
        close * multiply_shares("new"), prev_close * multiply_shares("old")
    )
    verdict = F.when(is_announced & is_contradicted, "contradicted").when(
        is_announced, "consistent"
    )
    return (
        read_stock_bars(spark, data_dir)
        .filter(close > 0)
        .withColumns(
            {
                "prev_dt": shift("dt"),
                "previous": shift("close"),
                "recognised": is_detected,
            }
        )
        .filter(prev_close.isNotNull())
        .join(splits_by_symbol, "code", "left")
        .withColumn("due", F.filter("splits", is_in_bar_interval))
        .filter(F.col("recognised") | is_announced)
        .select(
            "code",
            "dt",
            "prev_dt",
            (prev_close / close).alias("price_ratio"),
            F.when(is_announced, multiply_shares("new") / multiply_shares("old")).alias(
                "announced_ratio"
            ),
            "recognised",
            verdict.otherwise("unannounced").alias("verdict"),
        )
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range of each series and its lag, measured in stored stock sessions."""
    tables = {
        "stock": read_stock_bars(spark, data_dir),
        "index": read_index_bars(spark, data_dir),
    }
    bars = union_by_kind(tables)
    series = bars.groupBy("kind", "code").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("bars"),
    )

    # One row per kind and date in either table, so this lookup is small enough to broadcast.
    date_desc_window = Window.partitionBy("kind").orderBy(F.desc("dt"))
    later_dates_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    dates = (
        bars.groupBy("dt")
        .agg(*(F.bool_or(F.col("kind") == kind).alias(kind) for kind in tables))
        .withColumn("is_session", F.col("stock"))
        .unpivot(["dt", "is_session"], list(tables), "kind", "is_held")
        .select(
            "kind",
            F.col("dt").alias("last_dt"),
            F.max(F.when(F.col("is_held"), F.col("dt")))
            .over(date_desc_window)
            .alias("table_last_dt"),
            F.count_if("is_session").over(later_dates_window).alias("sessions_behind"),
        )
    )
    return series.join(F.broadcast(dates), ["kind", "last_dt"]).select(
        *series.columns, "table_last_dt", "sessions_behind"
    )
