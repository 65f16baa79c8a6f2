"""Check that estimates match the exact results within their documented error bounds."""

from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from barsieve.plans import estimates, strength_sql
from barsieve.plans.shared_sql import MARKET_CTES
from tests.support import make_bar, june, run_sql, write_tables


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a dataset with 1 to 30,000 symbols per date to force sketch compression."""
    rng = np.random.default_rng(5)
    symbol_counts = dict(
        enumerate([30_000, 30_000, 1, 2, 3, 99, 127, 128, 129, 260, 700, 9_000], 1)
    )
    bars = [
        make_bar(june(day), f"S{i}", float(close), volume=i % 5)
        for day, count in symbol_counts.items()
        for i, close in enumerate(
            np.where(rng.random(count) < 0.6, 500, rng.integers(1, 10**4, count))
        )
    ]
    index_bars = [make_bar(june(day), "kospi", 100 + day % 3) for day in symbol_counts]
    return write_tables(
        tmp_path_factory.mktemp("wide"), stock_bars=bars, index_bars=index_bars
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "wide_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_ratings_are_within_two_points_and_monotonic_in_strength(spark, any_dir):
    exact_pdf = run_sql(any_dir, strength_sql.RATINGS).to_pandas()
    approx_pdf = estimates.approx_rs_rating(spark, any_dir).toArrow().to_pandas()
    joined_pdf = exact_pdf.merge(
        approx_pdf, on=["dt", "code", "rs"], suffixes=("_exact", "")
    )
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    assert joined_pdf.rating.between(1, 99).all()
    assert (joined_pdf.rating - joined_pdf.rating_exact).abs().max() <= 2
    assert joined_pdf.groupby(["dt", "rs"]).rating.nunique().max() == 1
    assert (
        joined_pdf.sort_values("rs").groupby("dt").rating.is_monotonic_increasing.all()
    )


def test_approx_quantiles_are_input_values_within_rank_error(spark, any_dir):
    ratios_pdf = run_sql(
        any_dir,
        f"""WITH {MARKET_CTES} FROM (
          SELECT dt, "close" / nullif(high52, 0) AS near_high, "close" / nullif(low52, 0) AS off_low
          FROM history
        ) UNPIVOT (ratio FOR factor IN (near_high, off_low))""",
    ).to_pandas()
    sorted_ratios = {
        key: np.sort(group.ratio) for key, group in ratios_pdf.groupby(["dt", "factor"])
    }
    result_pdf = estimates.approx_factor_quantiles(spark, any_dir).toArrow().to_pandas()
    assert len(result_pdf) == 7 * len(sorted_ratios)
    for row in result_pdf.itertuples():
        values = sorted_ratios[row.dt, row.factor]
        target_rank = row.n * row.percent / 100
        tolerance = row.n / 100 + 1
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n == len(values)
        assert np.abs(ranks - target_rank).min() <= tolerance
    quantile_groups = result_pdf.sort_values("percent").groupby(["dt", "factor"])
    assert quantile_groups.estimate.is_monotonic_increasing.all()


def test_approx_active_symbols_are_within_five_percent(spark, any_dir):
    query = "SELECT CAST(dt AS DATE) AS day, code, volume FROM stock_bars"
    bars_pdf = run_sql(any_dir, query).to_pandas()
    active_by_day = bars_pdf[bars_pdf.volume > 0].groupby("day").code.agg(set).to_dict()
    result = estimates.approx_active_symbols(spark, any_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        product(set(bars_pdf.day), (1, 4, 52))
    )
    for day, weeks, approx_count in result:
        exact_count = len(
            set().union(
                *(active_by_day.get(day - timedelta(n), ()) for n in range(7 * weeks))
            )
        )
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_week_without_trades_has_zero_active_symbols(spark, tmp_path):
    volumes = {3: 1, 9: 0, 10: None}
    bars = [
        make_bar(june(day), "A", 1, volume=volume) for day, volume in volumes.items()
    ]
    data_dir = write_tables(tmp_path, stock_bars=bars)
    result_df = estimates.approx_active_symbols(spark, data_dir, spans=[1])
    assert {row.dt.day: row.symbols for row in result_df.collect()} == {
        3: 1,
        9: 1,
        10: 0,
    }
