import math
import random
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsieve import (
    Extreme,
    Factor,
    FactorSet,
    Latest,
    Momentum,
    MovingAverage,
    Price,
    RelativeStrength,
    Sessions,
    Supplied,
    apply_per_symbol,
    indicator,
)
from barsieve.functions.series import shift
from barsieve.operators.extremes import with_rolling_extremes
from barsieve.operators.lead_in import with_lead_in
from barsieve.plans import histories, snapshots
from barsieve.schemas import INPUT_TABLES
from tests.support import (
    make_bar,
    make_bars_df,
    date_range,
    make_df,
    june,
    collect_sorted_rows,
)

# Each example runs a Spark job, so limit the number of examples and skip shrinking.
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

# One dict per symbol, mapping each day it traded (as an offset from a start date) to its price.
MARKET_STRATEGY = st.lists(
    st.dictionaries(
        st.integers(0, 45), st.none() | st.integers(-3, 9), min_size=1, max_size=30
    ),
    min_size=12,
    max_size=20,
)


def make_sparse_market(seed):
    """Generate price histories for 400 symbols, ranging from daily to very sparse."""
    rng = random.Random(seed)
    return [
        {
            day: rng.choice([None, rng.randrange(9)])
            for day in rng.sample(range(46), 1 + i % 46)
        }
        for i in range(400)
    ]


def market_to_bars(market, start_date=june(1)):
    return [
        make_bar(start_date + timedelta(offset), f"S{symbol_index}", price)
        for symbol_index, prices in enumerate(market)
        for offset, price in prices.items()
    ]


def test_moving_average_and_momentum_count_bars_not_calendar_days(spark):
    closes = {3: 10, 4: 20, 10: 30, 11: 25, 24: 50, 25: 60}
    bars_df = make_bars_df(
        spark, [make_bar(june(day), "A", closes[day]) for day in reversed(closes)]
    )
    history_df = FactorSet({"sma": MovingAverage(3), "momentum": Momentum(2)}).history(
        bars_df
    )
    assert [
        row[1:] for row in collect_sorted_rows(history_df, "dt", "sma", "momentum")
    ] == [
        (None, None),
        (None, None),
        (20, None),
        (25, 10),
        (35, 10),
        (45, -5),
    ]


def test_moving_average_recovers_after_missing_value_leaves_window(spark):
    closes = [1, None, 3, 5, math.nan, math.inf, 7, 9]
    bars_df = make_bars_df(
        spark, [make_bar(june(day), "A", close) for day, close in enumerate(closes, 1)]
    )
    history_df = FactorSet({"sma": MovingAverage(2)}).history(bars_df)
    assert [sma for _, sma in collect_sorted_rows(history_df, "dt", "sma")] == [
        *[None] * 3,
        4,
        *[None] * 3,
        8,
    ]


def test_window_excludes_bar_exactly_52_weeks_old(spark, either_plan):
    bars_df = make_bars_df(
        spark,
        [
            make_bar(june(7) - timedelta(364), "A", 1, high=900, low=1),
            make_bar(june(7) - timedelta(363), "A", 1, high=500, low=5),
            make_bar(june(7), "A", 1, high=100, low=50),
        ],
    )
    extremes = FactorSet({"high52": Extreme("high"), "low52": Extreme("low")})
    assert collect_sorted_rows(extremes.history(bars_df), "high52", "low52") == [
        (500, 5),
        (900, 1),
        (900, 1),
    ]
    assert collect_sorted_rows(extremes.snapshot(bars_df)) == [(june(7), "A", 500, 5)]


@FAST_HYPOTHESIS_SETTINGS
@given(market=MARKET_STRATEGY, days=st.integers(1, 15), include_own=st.booleans())
@example(market=make_sparse_market(1), days=3, include_own=False)
@example(market=make_sparse_market(2), days=8, include_own=True)
def test_rolling_extremes_match_brute_force(spark, market, days, include_own):
    # These dates span the Unix epoch, so epoch day numbers change sign.
    start_date = date(1969, 12, 10)
    bars = market_to_bars(market, start_date)
    expected = {}
    for symbol_index, prices in enumerate(market):
        for day in prices:
            lags = range(0 if include_own else 1, days)
            window = {prices.get(day - lag) for lag in lags} - {None}
            extremes = (max(window, default=None), min(window, default=None))
            expected[start_date + timedelta(day), f"S{symbol_index}"] = extremes
    result_df = with_rolling_extremes(
        make_bars_df(spark, bars), days, "h", "l", include_own=include_own
    )
    assert {
        (row.dt, row.code): (row.h, row.l) for row in result_df.collect()
    } == expected


@FAST_HYPOTHESIS_SETTINGS
@given(market=MARKET_STRATEGY)
@example(market=make_sparse_market(3))
def test_snapshot_matches_last_date_of_history(spark, either_plan, market):
    daily_prices = dict(enumerate(range(46)))
    active_prices = [{**prices, 45: 4} for prices in market]
    bars_df = make_bars_df(
        spark, market_to_bars([daily_prices, *active_prices, {0: 1}])
    )
    factors = FactorSet(
        {
            "close": Price(),
            "sma": MovingAverage(3),
            "peak": Extreme("high", 2),
            "trough": Extreme("low", 1),
            "momentum": Momentum(2),
            "doubled": F.col("sma") * 2,
        }
    )
    last_date_df = factors.history(bars_df).filter(
        F.col("dt") == june(1) + timedelta(45)
    )
    assert collect_sorted_rows(factors.snapshot(bars_df)) == collect_sorted_rows(
        last_date_df, "dt", "code", *factors.names
    )


@pytest.fixture
def lagging_index(spark):
    index_closes = {3: 1000, 4: 1250, 5: 937.5, 7: 937.5}
    stock_closes = {
        "A": {3: 100, 4: 150, 5: 75, 6: 80, 7: 150},
        "B": {3: 100, 5: 150},
        "C": {6: 5},
    }
    index_bars = [
        make_bar(june(day), "kospi", close) for day, close in index_closes.items()
    ]
    relative_strength = RelativeStrength(make_bars_df(spark, index_bars))
    bars = [
        make_bar(june(d), code, c)
        for code, closes in stock_closes.items()
        for d, c in closes.items()
    ]
    return FactorSet({"rs": relative_strength}), make_bars_df(spark, bars)


def test_relative_strength_preserves_sign_and_is_null_on_flat_or_missing_index_days(
    lagging_index,
):
    factors, bars_df = lagging_index
    history_df = factors.history(bars_df)
    assert history_df.count() == bars_df.count()
    assert collect_sorted_rows(history_df.dropna(), "dt", "code", "rs") == [
        (june(4), "A", 2),
        (june(5), "A", 2),
        (june(5), "B", -2),
    ]


def test_latest_relative_strength_uses_last_date_shared_with_index(
    lagging_index, either_plan
):
    factors, bars_df = lagging_index
    snapshot_df = factors.snapshot(bars_df, Sessions.of(bars_df).through(june(6)))
    assert collect_sorted_rows(snapshot_df) == [(june(6), "A", 2), (june(6), "C", None)]


def test_invalid_supplied_value_does_not_fall_back_to_older_values(spark):
    supplied_rows = [
        (1, "roe", june(1), "A", 1.0),
        (3, "roe", june(4), "A", 3.0),
        (2, "roe", june(4), "A", 2.0),
        (0, "roe", june(5), "A", None),
        (4, "roe", june(6), "A", math.inf),
        (5, "ROE", june(6), "A", 9.0),
    ]
    supplied_df = make_df(spark, INPUT_TABLES["user_factors"], supplied_rows)
    factors = FactorSet({"quality": Supplied(supplied_df, "roe")})
    bars_df = make_bars_df(
        spark, [make_bar(day, "A", 1) for day in date_range(june(3), 4)]
    )
    history_rows = collect_sorted_rows(factors.history(bars_df), "dt", "quality")
    assert [value for _, value in history_rows] == [1, 3, None, None]
    assert collect_sorted_rows(factors.snapshot(bars_df)) == [(june(6), "A", None)]


def test_custom_factor_works_in_histories_and_snapshots(spark, either_plan):
    class PreviousVolume(Factor):
        def history(self, name):
            return shift("volume")

        def latest(self, sessions):
            return Latest(F.max(F.when(F.col("age") == 1, F.col("volume"))), bars=2)

    trading_days = {"DAILY": (3, 4, 5), "GAP": (3, 5)}
    bars_df = make_bars_df(
        spark,
        [
            make_bar(june(day), code, day)
            for code in trading_days
            for day in trading_days[code]
        ],
    )
    factors = FactorSet({"before": PreviousVolume()})
    last_date_df = factors.history(bars_df).filter(F.col("dt") == june(5))
    for df in (last_date_df, factors.snapshot(bars_df)):
        assert collect_sorted_rows(df, "code", "before") == [("DAILY", 4), ("GAP", 3)]


def test_nan_in_user_defined_factor_becomes_null(spark):
    factors = FactorSet({"close": Price()}).register("root", F.sqrt("close"))
    bars_df = make_bars_df(
        spark, [make_bar(june(3), "A", 4), make_bar(june(3), "B", -4)]
    )
    assert collect_sorted_rows(factors.snapshot(bars_df), "code", "root") == [
        ("A", 2),
        ("B", None),
    ]


def test_lookback_excludes_old_bars_except_across_gaps(spark, large_plans):
    days = date_range(june(1), 30)
    trading_days = {"DAILY": days, "GAP": days[:2] + days[-2:], "UNTOUCHED": days}
    bars_df = make_bars_df(
        spark,
        [
            make_bar(day, code, 1)
            for code, dates in trading_days.items()
            for day in dates
        ],
    )
    start_dates_df = make_df(
        spark, "code STRING, since DATE", [("DAILY", june(30)), ("GAP", june(29))]
    )
    assert collect_sorted_rows(
        with_lead_in(bars_df, start_dates_df, bars_back=2, days_back=4), "code", "dt"
    ) == [
        *(("DAILY", day) for day in days[-5:]),
        *(("GAP", day) for day in trading_days["GAP"]),
    ]


def test_apply_per_symbol_passes_full_sorted_history_across_arrow_batches(spark):
    bar_counts = {"A": 1, "B": 7, "C": 8, "D": 23, "SKIPPED": 3}
    bars = [
        make_bar(day, code, day.day)
        for code, n in bar_counts.items()
        for day in date_range(june(1), n)
    ]

    def summarize_history(history_pdf):
        is_increasing = history_pdf.close.is_monotonic_increasing
        summary_pdf = history_pdf.tail(1).assign(
            bars=len(history_pdf), rising=is_increasing
        )
        return summary_pdf.loc[
            summary_pdf.code != "SKIPPED", ["rising", "bars", "code"]
        ]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        result_df = apply_per_symbol(
            make_bars_df(spark, bars[::-1]),
            summarize_history,
            "code STRING, bars INT, rising BOOLEAN",
        )
        assert collect_sorted_rows(result_df) == [
            (code, bar_counts[code], True) for code in "ABCD"
        ]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    "build",
    [
        lambda: Price("turnover"),
        lambda: Extreme("close"),
        lambda: MovingAverage(0),
        lambda: Momentum(-1),
        lambda: indicator("SMA", "close", 5),
        lambda: FactorSet({"code": Price()}),
        lambda: FactorSet({"a": Price(), "A": Price()}),
        lambda: FactorSet({"a": Price()}).register("a", Price()),
        lambda: FactorSet({"a": Price()}).only("b"),
    ],
)
def test_rejects_invalid_factor_definitions(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (snapshots.price_factor, {"fields": ["dt"]}),
        (snapshots.extreme_factor, {"fields": ["close"]}),
        (histories.named_indicator, {"requests": [("rsi", "close", 14)]}),
    ],
)
def test_jobs_reject_unknown_fields_and_indicators(spark, sample_dir, job, options):
    with pytest.raises(ValueError, match="unknown"):
        job(spark, sample_dir, **options)
