"""Trading calendar jobs: trading-day flags, catch-up planning and per-symbol gap detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.arguments import as_date
from barsieve.functions.dates import date_literal, explode_date_range, request_keys
from barsieve.functions.series import shift
from barsieve.operators.calendar import (
    Sessions,
    generate_date_spine,
    filter_trading_days,
    with_closed_flags,
)
from barsieve.plans.ingest import read_holidays
from barsieve.sources.responses import HTTP_OK, KINDS
from barsieve.sources.tables import read_stock_bars, read_table


def trading_day_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every calendar day of the stored history as open or closed. Monday is weekday 0."""
    date_spine = generate_date_spine(read_stock_bars(spark, data_dir))
    flagged_days = with_closed_flags(date_spine, read_holidays(spark, data_dir))
    return flagged_days.select(
        "dt", F.weekday("dt").alias("weekday"), "is_holiday", "is_closed"
    )


def days_to_catch_up(
    spark: SparkSession, data_dir: str, *, until: date | str = "2024-07-05"
) -> DataFrame:
    """List every calendar day from the latest stored stock date through ``until``."""
    max_date_df = read_stock_bars(spark, data_dir).agg(F.max("dt").alias("latest"))
    return max_date_df.select(
        explode_date_range(F.col("latest"), date_literal(as_date(until))).alias("dt")
    )


def sessions_due(
    spark: SparkSession, data_dir: str, *, until: date | str = "2024-07-05"
) -> DataFrame:
    """List catch-up sessions with their request keys and whether their responses have landed."""
    days = days_to_catch_up(spark, data_dir, until=until)
    sessions = filter_trading_days(days, read_holidays(spark, data_dir))
    sessions = sessions.withColumns(request_keys(F.col("dt")))
    for kind in KINDS:
        flag_col = f"{kind}_landed"
        ok_responses = read_table(spark, data_dir, f"{kind}_responses").filter(
            F.col("status") == HTTP_OK
        )
        landed_dates = (
            ok_responses.select("dt").distinct().withColumn(flag_col, F.lit(True))
        )
        sessions = sessions.join(F.broadcast(landed_dates), "dt", "left").fillna(
            {flag_col: False}
        )
    return sessions


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing trading days between each symbol's first and last bar.

    Sessions are numbered once, so a gap is a jump in session number between consecutive bars.
    This avoids cross joining symbols with the calendar.
    """
    bars = read_stock_bars(spark, data_dir).select("code", "dt")
    trading_days = Sessions.of(
        filter_trading_days(generate_date_spine(bars), read_holidays(spark, data_dir))
    )
    sessions = trading_days.to_frame(spark)

    # Map each calendar day to the latest session on or before it.
    covered_dates = explode_date_range(
        F.col("dt"), F.coalesce(F.date_sub("next_dt", 1), F.col("dt"))
    )
    session_lookup = sessions.select(
        F.col("dt").alias("session"), "session_no", covered_dates.alias("dt")
    )
    fallback_session_no = F.when(
        F.col("dt") > date_literal(trading_days.latest), len(trading_days) - 1
    ).otherwise(-1)
    as_of_session_no = F.coalesce("session_no", fallback_session_no)
    is_session = F.col("dt").eqNullSafe(F.col("session"))

    # A bar on a non-trading day does not split a gap, but it can be a symbol's first or last bar.
    gaps = (
        bars.withColumn("is_end", shift("dt").isNull() | shift("dt", -1).isNull())
        .join(F.broadcast(session_lookup), "dt", "left")
        .filter(is_session | F.col("is_end"))
        .select(
            "code",
            (shift(as_of_session_no) + 1).alias("first_no"),
            (as_of_session_no - is_session.cast("int")).alias("last_no"),
        )
        .filter(F.col("first_no") <= F.col("last_no"))
    )
    for bound in ("first", "last"):
        bound_dates = sessions.select("session_no", "dt").toDF(
            f"{bound}_no", f"{bound}_missing"
        )
        gaps = gaps.join(F.broadcast(bound_dates), f"{bound}_no")
    gap_length = (F.col("last_no") - F.col("first_no") + 1).cast("long")
    return gaps.select(
        "code", "first_missing", "last_missing", gap_length.alias("sessions")
    )
