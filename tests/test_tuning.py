from itertools import product

import pandas as pd
import pytest

from barsieve.plans import tuning
from barsieve.plans.backtests_sql import HOLDING_VALUES
from barsieve.plans.shared_sql import DATE_WINDOW, MARKET_CTES, moving_average_sql
from tests.support import collect_sorted_rows, run_sql

WINDOWS = [(10, 30, 60), (50, 150, 200)]
GRID = {"low_multiples": [1.1, 1.3], "high_floors": [0.75, 0.95], "top_ks": [10]}
DEFAULT_PARAMS = (50, 150, 200, 1.3, 0.75, 99)


def reference_picks(data_dir, params):
    fast, medium, slow, low_multiple, high_floor, top_k = params
    return run_sql(
        data_dir,
        f"""WITH {MARKET_CTES}, {HOLDING_VALUES}
        SELECT lead(worth, 20) OVER w / worth - 1 AS gain, date_trunc('month', dt) AS bought,
          CAST(lead(dt, 20) OVER w AS TIMESTAMP) AS sold,
          {moving_average_sql(fast)} AS a, {moving_average_sql(medium)} AS b, {moving_average_sql(slow)} AS c
        FROM (SELECT * EXCLUDE (gain) FROM ranked) JOIN holdings USING (code, dt) {DATE_WINDOW}
        QUALIFY "close" > a AND a > b AND b > c AND sma_momentum > 0 AND place <= {top_k}
          AND "close" > {low_multiple} * low52 AND "close" > {high_floor} * high52
          AND "close" < 1.25 * high52 AND gain IS NOT NULL""",
    ).to_pandas(date_as_object=False)


def test_walk_forward_selects_best_monthly_params_without_lookahead(spark, data_dir):
    grid = [(*windows, *rest) for windows, *rest in product(WINDOWS, *GRID.values())]
    picks = {
        params: reference_picks(data_dir, params) for params in [DEFAULT_PARAMS, *grid]
    }

    def summarize(returns):
        return len(returns), pytest.approx(returns.mean()) if len(returns) else None

    expected = []
    for month in pd.date_range("2021-01-01", "2024-05-31", freq="MS"):
        train_start = month - pd.DateOffset(months=3)
        train = {
            key: p.gain[(p.bought >= train_start) & (p.sold < month)]
            for key, p in picks.items()
        }
        test = {key: p.gain[p.bought == month] for key, p in picks.items()}
        scores = {
            key: round(g.sum() / (len(g) + 30), 10)
            for key, g in train.items()
            if len(g)
        }
        if scores:
            best = max(scores, key=scores.get)
            metrics = (
                *summarize(train[best]),
                *summarize(test[best]),
                *summarize(test[DEFAULT_PARAMS]),
            )
            expected.append((train_start.date(), month.date(), *best, *metrics))

    result = tuning.walk_forward_tuning(
        spark, data_dir, windows=WINDOWS, train_months=3, **GRID
    )
    assert collect_sorted_rows(result) == expected
    assert len({row[2:8] for row in expected}) > 1
