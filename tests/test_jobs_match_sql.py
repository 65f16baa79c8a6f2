"""Check that each job with a SQL equivalent matches its DuckDB reference query."""

import pytest

from barsieve.plans import (
    backtests,
    backtests_sql,
    calendar,
    calendar_sql,
    comovement,
    comovement_sql,
    estimates,
    estimates_sql,
    histories,
    histories_sql,
    ingest,
    ingest_sql,
    inspection,
    inspection_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    screens,
    screens_sql,
    signals,
    signals_sql,
    single_rules,
    single_rules_sql,
    snapshots,
    snapshots_sql,
    strength,
    strength_sql,
    updates,
    updates_sql,
)
from barsieve.sources import tables, tables_sql
from barsieve.streaming import responses as response_streams
from barsieve.streaming import responses_sql as response_streams_sql
from barsieve.streaming import updates as update_streams
from barsieve.streaming import updates_sql as update_streams_sql
from tests.support import assert_same_rows, run_sql

REFERENCE_QUERIES = {
    ingest.ingest_stock_bars: ingest_sql.VALID_STOCK_RECORDS,
    ingest.ingest_stock_bars_lenient: ingest_sql.LENIENT_STOCK_BARS,
    ingest.ingest_index_bars: ingest_sql.DEDUPLICATED_INDEX_BARS,
    ingest.ingest_holidays: ingest_sql.LISTED_HOLIDAYS,
    ingest.market_membership_history: ingest_sql.MARKET_PERIODS,
    loading.write_bars: loading_sql.IMPORTED_TABLES,
    loading.load_session: loading_sql.TABLES_AFTER_ONE_SESSION,
    loading.catch_up: loading_sql.TABLES_AFTER_CATCH_UP,
    loading.catch_up_and_screen: loading_sql.PICKS_AFTER_CATCH_UP,
    loading.reload_sessions: loading_sql.TABLES_AFTER_RELOAD,
    loading.backfill_missing_bars: loading_sql.BACKFILLED_BARS,
    calendar.trading_day_flag: calendar_sql.FLAGGED_DAYS,
    calendar.sessions_due: calendar_sql.SESSIONS_DUE,
    calendar.missing_sessions: calendar_sql.MISSING_SESSIONS,
    updates.dedup_keep_last: updates_sql.COMPACTED_LOG,
    updates.upsert_bars: updates_sql.UPDATED_STOCK_TABLE,
    updates.upsert_change_log: updates_sql.CHANGE_LOG,
    updates.bar_revision_history: updates_sql.REVISION_HISTORY,
    quality.response_audit: quality_sql.RESPONSE_VALIDATION_RESULTS,
    quality.bar_quality_audit: quality_sql.BAR_ISSUES,
    quality.high_water_mark: quality_sql.SERIES_COVERAGE,
    quality.stale_bars: quality_sql.STALE_BARS,
    quality.split_adjusted_bars: quality_sql.SPLIT_ADJUSTED_BARS,
    quality.split_audit: quality_sql.SPLIT_VALIDATION_RESULTS,
    quality.pages_to_refetch: quality_sql.UNANSWERED_PAGES,
    snapshots.price_factor: snapshots_sql.LATEST_FIELDS,
    snapshots.sma_factor: snapshots_sql.LATEST_AVERAGES,
    snapshots.extreme_factor: snapshots_sql.LATEST_EXTREMES,
    snapshots.momentum_factor: snapshots_sql.LATEST_MOMENTUM,
    snapshots.rs_factor: snapshots_sql.LATEST_RELATIVE_STRENGTH,
    snapshots.align_factors: snapshots_sql.LATEST_FACTORS,
    snapshots.market_leaders: snapshots_sql.MARKET_LEADERS,
    histories.factor_history: histories_sql.FACTOR_HISTORY,
    histories.factor_refresh: histories_sql.REFRESHED_FACTORS,
    histories.daily_return: histories_sql.DAILY_RETURNS,
    histories.named_indicator: histories_sql.REQUESTED_INDICATORS,
    histories.smoothed_close: histories_sql.SMOOTHED_CLOSES,
    histories.user_factor_history: histories_sql.USER_FACTORS_IN_FORCE,
    histories.weekly_bars: histories_sql.WEEKLY_BARS,
    strength.relative_strength: strength_sql.RELATIVE_STRENGTH_BY_BENCHMARK,
    strength.strongest_by_date: strength_sql.STRONGEST_BY_DATE,
    strength.rs_rating: strength_sql.RATINGS,
    strength.rs_outlier_clipping: strength_sql.CLIPPED_RANGES,
    strength.benchmark_beta: strength_sql.QUARTERLY_BETAS,
    signals.new_highs_lows: signals_sql.NEW_HIGHS_AND_LOWS,
    signals.sma_crossovers: signals_sql.CROSSOVERS,
    signals.rising_average_streak: signals_sql.RISING_STREAKS,
    signals.uptrend_spells: signals_sql.UPTREND_PERIODS,
    screens.trend_screen: screens_sql.PICKS,
    screens.trend_screen_as_of: screens_sql.AS_OF_PICKS,
    screens.rule_report: screens_sql.RULE_RESULTS,
    screens.growth_screen: screens_sql.GROWTH_PICKS,
    backtests.trend_screen_history: backtests_sql.PICKS_BY_DATE,
    backtests.rated_trend_screen: backtests_sql.RATED_PICKS_BY_DATE,
    backtests.rule_breadth: backtests_sql.RULE_BREADTH,
    backtests.screen_entries_exits: backtests_sql.ENTRIES_AND_EXITS,
    backtests.screen_forward_returns: backtests_sql.FORWARD_RETURNS,
    backtests.pick_portfolio: backtests_sql.PORTFOLIO_GROWTH,
    backtests.threshold_sweep: backtests_sql.PICKS_BY_THRESHOLDS,
    backtests.factor_decile_returns: backtests_sql.DECILE_RETURNS,
    response_streams.stream_load_responses: response_streams_sql.STREAMED_TABLES,
    response_streams.stream_relative_strength: response_streams_sql.STREAMED_RELATIVE_STRENGTH,
    response_streams.stream_trend_screen: response_streams_sql.STREAMED_PICKS,
    update_streams.stream_upsert_bars: update_streams_sql.UPDATED_STOCK_TABLE,
    update_streams.stream_price_factor: update_streams_sql.PRICE_BOARD,
    update_streams.stream_new_high_alerts: update_streams_sql.NEW_HIGH_ALERTS,
    update_streams.stream_feed_health: update_streams_sql.FEED_HEALTH,
    estimates.busiest_symbols: estimates_sql.BUSIEST_SYMBOLS,
    comovement.leader_groups: comovement_sql.LEADER_GROUPS,
    single_rules.above_long_averages: single_rules_sql.ABOVE_LONG_AVERAGES,
    single_rules.long_averages_in_order: single_rules_sql.LONG_AVERAGES_IN_ORDER,
    single_rules.positive_momentum: single_rules_sql.POSITIVE_MOMENTUM,
    single_rules.short_average_leads: single_rules_sql.SHORT_AVERAGE_ABOVE_LONG,
    single_rules.above_short_average: single_rules_sql.ABOVE_SHORT_AVERAGE,
    single_rules.off_the_low: single_rules_sql.ABOVE_52_WEEK_LOW,
    single_rules.near_the_high: single_rules_sql.NEAR_52_WEEK_HIGH,
    single_rules.strength_leaders: single_rules_sql.RELATIVE_STRENGTH_LEADERS,
    single_rules.above_price_floor: single_rules_sql.ABOVE_PRICE_FLOOR,
    single_rules.golden_crosses: single_rules_sql.GOLDEN_CROSSES,
    single_rules.breakdowns: single_rules_sql.BREAKDOWNS,
    single_rules.pullbacks: single_rules_sql.PULLBACKS,
    single_rules.overextended: single_rules_sql.OVEREXTENDED,
    tables.read_stock_bars: tables_sql.STOCK_BARS,
    inspection.stock_records_as_text: inspection_sql.STOCK_RECORDS_AS_TEXT,
    inspection.stock_records_as_numbers: inspection_sql.STOCK_RECORDS_AS_NUMBERS,
    inspection.bars_by_kind: inspection_sql.BARS_BY_KIND,
    inspection.latest_bars: inspection_sql.LATEST_BARS,
    inspection.merge_candidates: inspection_sql.MERGE_CANDIDATES,
    inspection.responses_on_trading_days: inspection_sql.RESPONSES_ON_TRADING_DAYS,
    inspection.response_request_keys: inspection_sql.RESPONSE_REQUEST_KEYS,
    inspection.bars_per_session: inspection_sql.BARS_PER_SESSION,
    inspection.bars_per_weekday: inspection_sql.BARS_PER_WEEKDAY,
    calendar.days_to_catch_up: calendar_sql.DAYS_TO_CATCH_UP,
    inspection.factor_by_name: inspection_sql.LATEST_SMA150,
    inspection.bar_numbers: inspection_sql.BAR_NUMBERS,
    inspection.close_changes: inspection_sql.CLOSE_CHANGES,
    inspection.earlier_closes: inspection_sql.LAGGED_CLOSES,
    inspection.filled_returns: inspection_sql.FILLED_RETURNS,
    inspection.average_history: inspection_sql.SMA_HISTORY,
    inspection.high_history: inspection_sql.HIGH_HISTORY,
    inspection.low_history: inspection_sql.LOW_HISTORY,
    inspection.momentum_history: inspection_sql.MOMENTUM_HISTORY,
    strength.paired_returns: strength_sql.PAIRED_RETURNS,
    strength.read_strength: strength_sql.RELATIVE_STRENGTH_HISTORY,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, job):
    expected = run_sql(data_dir, REFERENCE_QUERIES[job])
    assert len(expected) > 0
    assert_same_rows(job(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "job",
    [
        snapshots.align_factors,
        screens.trend_screen,
        backtests.threshold_sweep,
        strength.rs_rating,
        updates.bar_revision_history,
    ],
    ids=lambda job: job.__name__,
)
def test_small_table_plans_match_sql_on_edge_cases(spark, awkward_dir, job):
    assert_same_rows(
        job(spark, awkward_dir).toArrow(), run_sql(awkward_dir, REFERENCE_QUERIES[job])
    )
