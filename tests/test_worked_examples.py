"""Small, hand-computed test cases that catch bugs shared by a job and its reference SQL."""

import json
from datetime import datetime

import pytest

from barsieve import FactorSet, MovingAverage, UptrendScreen
from barsieve.operators.splits import holding_return, with_holding_value
from barsieve.plans import (
    backtests,
    calendar,
    histories,
    ingest,
    inspection,
    quality,
    signals,
)
from barsieve.plans.comovement import leader_groups
from barsieve.plans.snapshots import market_leaders
from barsieve.plans.strength import benchmark_beta, rs_outlier_clipping
from tests.support import (
    make_bar,
    make_bars_df,
    date_range,
    make_holiday_response,
    june,
    make_response,
    collect_sorted_rows,
    make_stock_record,
    make_stock_response,
    write_tables,
)

NOON = datetime(2024, 6, 1, 12)


def history(code, closes):
    """Build one bar per calendar day, starting on Monday, June 3rd."""
    return [
        make_bar(day, code, close)
        for day, close in zip(date_range(june(3), len(closes)), closes)
    ]


def collect_column(df, column):
    return [row[1] for row in collect_sorted_rows(df, "dt", column)]


def test_holding_return_is_unaffected_by_splits_and_invalid_closes(spark):
    bars = history("A", [100, 510, None, 0, 561, 561, 561, 280.5, 308.55])
    bars[5]["close"] = 5_610
    bars[6].update(open=0, high=0, low=0)
    returns_df = with_holding_value(make_bars_df(spark, bars)).withColumn(
        "gain", holding_return(1)
    )
    assert collect_column(returns_df, "gain") == pytest.approx(
        [0.02, 0, 0, 0.1, 0, 0, 0, 0.1, None]
    )
    assert collect_sorted_rows(
        returns_df.drop("holding_value", "gain")
    ) == collect_sorted_rows(make_bars_df(spark, bars))


def test_portfolio_handles_reverse_split_and_missing_benchmark_close(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stock_bars=history("A", [10, 20, 30, 40, 210, 0, 100, 90, 80]),
        index_bars=history("kospi", [100, 101, 102, 103, 104, None, 150, 151, 152]),
    )
    settings = UptrendScreen(2, 3, 4, momentum_period=1)
    growth_df = backtests.pick_portfolio(spark, data_dir, settings=settings)
    final_growth = dict(
        collect_sorted_rows(
            growth_df.filter(growth_df.dt == june(11)), "series", "growth"
        )
    )
    assert final_growth == pytest.approx(
        {"picks": 210 / 5 / 40, "benchmark": 152 / 103}
    )


def test_moving_averages_depend_only_on_values_in_window(spark, tmp_path):
    averages = FactorSet(
        {f"sma{window}": MovingAverage(window) for window in (3, 57, 200)}
    )
    bars_df = make_bars_df(spark, history("A", [1e18] + [1001] * 200))
    latest = collect_sorted_rows(
        averages.history(bars_df), "dt", "code", *averages.names
    )[-1:]
    assert latest == collect_sorted_rows(averages.snapshot(bars_df)) and latest[0][
        2:
    ] == (1001, 1001, 1001)

    flat_price_dir = write_tables(tmp_path, stock_bars=history("A", [1000 / 3] * 400))
    assert signals.sma_crossovers(spark, flat_price_dir).count() == 0
    assert (
        len(
            set(
                collect_column(
                    inspection.average_history(spark, flat_price_dir), "sma200"
                )[199:]
            )
        )
        == 1
    )


def test_stale_bars_differ_from_latest_valid_response(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stock_bars=[make_bar(june(3), code, 10) for code in "AB"],
        stock_responses=[
            make_stock_response(
                1, june(3), make_stock_record("A", "99"), make_stock_record("B", "10")
            ),
            make_stock_response(
                2, june(3), make_stock_record("A", "10"), make_stock_record("NEW", "1")
            ),
            make_stock_response(
                3, june(3), make_stock_record("B", "10", TDD_CLSPRC="11")
            ),
            make_stock_response(4, june(3), make_stock_record("A", "77"), status=500),
        ],
    )
    assert collect_sorted_rows(quality.stale_bars(spark, data_dir)) == [
        (june(3), "B", 3, "close", 10, 11)
    ]


def test_weekly_bars_span_monday_to_sunday_and_ignore_nulls(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stock_bars=history("A", [None, 5, 9, 2, 4, 6, None, 8])
    )
    assert collect_sorted_rows(histories.weekly_bars(spark, data_dir, windows=[2])) == [
        (june(3), "A", 7, 5, 9, 2, 6, 26, 26, None),
        (june(10), "A", 1, 8, 8, 8, 8, 8, 8, 7),
    ]


def test_non_trading_days_neither_count_as_missing_nor_end_gaps(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stock_bars=[make_bar(june(day), "A", 1) for day in (3, 4, 8, 11)]
        + [make_bar(june(14), "B", 1)],
        holiday_responses=[make_holiday_response(1, "2024-06-06")],
    )
    assert collect_sorted_rows(calendar.missing_sessions(spark, data_dir)) == [
        ("A", june(5), june(10), 3)
    ]


def test_beta_and_leader_groups_with_positive_and_negative_index_correlation(
    spark, tmp_path
):
    closes_by_code = {
        "DOUBLE": [100, 120, 96],
        "SAME": [200, 220, 198],
        "AGAINST": [100, 90, 99],
    }
    data_dir = write_tables(
        tmp_path,
        stock_bars=[
            row
            for code, closes in closes_by_code.items()
            for row in history(code, closes)
        ],
        index_bars=history("kospi", [100, 110, 99]),
    )
    betas = collect_sorted_rows(
        benchmark_beta(spark, data_dir, min_pairs=3), "code", "beta", "correlation"
    )
    assert [value for row in betas for value in row[1:]] == pytest.approx(
        [-1, -1, 2, 1, 1, 1]
    )
    assert collect_sorted_rows(
        leader_groups(spark, data_dir, k=5_000, min_dates=3)
    ) == [
        ("AGAINST", "AGAINST", 1),
        ("DOUBLE", "DOUBLE", 2),
        ("SAME", "DOUBLE", 2),
    ]


def test_iterative_clipping_removes_masked_outlier(spark, tmp_path):
    final_closes = [150] * 20 + [600, 50_100]
    data_dir = write_tables(
        tmp_path,
        stock_bars=[
            row
            for code, close in enumerate(final_closes)
            for row in history(str(code), [100, close])
        ],
        index_bars=history("kospi", [100, 150]),
    )
    assert collect_sorted_rows(rs_outlier_clipping(spark, data_dir)) == [
        (june(4), 22, 20, 2, 1, 1, 1)
    ]


def test_market_membership_uses_latest_record_per_trading_day(spark, tmp_path):
    def make_listing(seq, day, market, code="A"):
        return make_stock_response(
            seq, june(day), make_stock_record(code, "-", MKT_NM=market)
        )

    listings = [
        make_listing(1, 3, "X"),
        make_listing(2, 4, "Y"),
        make_listing(3, 4, "X"),
        make_listing(4, 5, "Y"),
    ]
    listings += [
        make_listing(5, 5, None),
        make_listing(6, 8, "Z"),
        make_listing(0, 10, "X"),
        make_listing(7, 3, "X", "B"),
    ]
    data_dir = write_tables(
        tmp_path,
        stock_bars=[
            *history("A", [10, 5]),
            *history("B", [10, 8]),
            *history("C", [10, 10]),
        ],
        stock_responses=listings * 2,
    )
    assert collect_sorted_rows(
        ingest.market_membership_history(spark, data_dir).filter("code = 'A'")
    ) == [
        ("A", "X", june(3), june(4), 2, june(5)),
        ("A", "X", june(10), june(10), 1, None),
        ("A", "Y", june(5), june(5), 1, june(10)),
    ]
    assert collect_sorted_rows(
        market_leaders(spark, data_dir), "market", "place", "code", "nearness"
    ) == [
        ("UNKNOWN", 1, "C", 1),
        ("X", 1, "B", 0.8),
        ("X", 2, "A", 0.5),
    ]
    assert inspection.responses_on_trading_days(spark, data_dir).count() == 7
    assert inspection.response_request_keys(spark, data_dir).count() == 8


def test_page_needs_refetch_until_any_response_is_valid(spark, tmp_path):
    # Deliberately malformed body: a valid JSON object followed by trailing text.
    malformed_body = json.dumps({"OutBlock_1": []}) + ",{}] <html>"
    requests = [(1, 3, 1, 10), (2, 3, 1, 11), (3, 3, 2, None), (4, 3, 2, 11)]
    requests += [(5, 3, 3, 99), (6, 8, 1, 11)]
    data_dir = write_tables(
        tmp_path,
        stock_responses=[
            make_stock_response(10, june(3)),
            make_response(11, june(3), malformed_body),
        ]
        * 2,
        page_requests=[
            (request_id, NOON, june(day), *rest)
            for request_id, day, *rest in requests * 2
        ],
    )
    assert collect_sorted_rows(quality.pages_to_refetch(spark, data_dir)) == [
        (june(3), 2, 2, 4, "bad_body"),
        (june(3), 3, 1, 5, "no_response"),
    ]


def test_split_audit_reconciles_against_active_corporate_actions(spark, tmp_path):
    closes_by_code = {
        "KNOWN": [600, 600, 0, 100, 100],
        "OFF": [100, 100, 50],
        "TYPO": [100, 100, 1_000, 100, 100],
        "WRONG": [100, 130],
    }
    announcements = [
        ("KNOWN", 5, 2, None),
        ("KNOWN", 6, 3, False),
        ("WRONG", 4, 2, False),
    ]
    announcements += [("OFF", 5, 2, False), ("OFF", 5, 2, True)]
    data_dir = write_tables(
        tmp_path,
        stock_bars=[
            row
            for code, closes in closes_by_code.items()
            for row in history(code, closes)
        ],
        corporate_actions=[
            (seq, NOON, code, "split", june(day), 1, shares, withdrawn)
            for seq, (code, day, shares, withdrawn) in enumerate(announcements)
        ],
    )
    assert collect_sorted_rows(quality.split_audit(spark, data_dir)) == [
        ("KNOWN", june(6), june(4), 6, 6, True, "consistent"),
        ("OFF", june(5), june(4), 2, None, True, "unannounced"),
        ("WRONG", june(4), june(3), 100 / 130, 2, False, "contradicted"),
    ]
