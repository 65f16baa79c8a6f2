import pytest

from barsieve.operators.splits import adjust_for_splits
from tests.support import make_bar, make_bars_df, june, collect_sorted_rows


def run_split_adjustment(spark, bars):
    return adjust_for_splits(
        make_bars_df(spark, bars), [2.0, 5.0, 10.0], 0.1, max_gap_days=10
    )


def test_split_adjustments_compound_and_preserve_traded_value(spark):
    closes = [1_000, 1_020, 510, 500, 2_500]
    bars = [
        make_bar(june(day), "A", close, volume=10)
        for day, close in enumerate(closes, 3)
    ]
    _, close, volume = zip(
        *collect_sorted_rows(run_split_adjustment(spark, bars), "dt", "close", "volume")
    )
    assert close == pytest.approx([2_500, 2_550, 2_550, 2_500, 2_500])
    assert volume == pytest.approx([4, 4, 2, 2, 10])


def test_split_detection_ignores_typos_crashes_halts_and_long_gaps(spark):
    bars = [
        *(make_bar(june(3), code, 100) for code in ("TYPO", "CRASH", "HALT", "AWAY")),
        make_bar(june(4), "TYPO", 1_000, open=100),
        make_bar(june(5), "TYPO", 100),
        make_bar(june(4), "CRASH", 65),
        make_bar(june(4), "HALT", 100, open=0),
        make_bar(june(5), "HALT", 100),
        make_bar(june(28), "AWAY", 50),
    ]
    assert collect_sorted_rows(run_split_adjustment(spark, bars), "adjustment") == [
        (1,)
    ] * len(bars)
