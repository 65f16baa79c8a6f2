"""DuckDB reference queries for the backtest jobs."""

from barsieve.plans.shared_sql import (
    DATE_WINDOW,
    FACTOR_COLUMNS,
    MARKET_CTES,
    RULES,
    combine_rules_except,
)

PICKS_BY_DATE = f"WITH {MARKET_CTES} SELECT dt, code, {FACTOR_COLUMNS}, rs FROM ranked WHERE {combine_rules_except()}"

RATED_PICKS_BY_DATE = f"""
WITH {MARKET_CTES}
SELECT dt, code, "close", sma200 - lag(sma200, 20) OVER w AS sma200_change, rating
FROM ranked {DATE_WINDOW}
QUALIFY {combine_rules_except("r3", "r8")} AND sma200_change > 0 AND rating >= 70
"""

RULE_BREADTH = f"""
WITH {MARKET_CTES}
SELECT dt, count(*) AS bars,
  {", ".join(f"count(*) FILTER ({rule}) AS {name}" for name, rule in RULES.items())},
  count(*) FILTER ({combine_rules_except()}) AS picks
FROM ranked GROUP BY dt
"""

ENTRIES_AND_EXITS = f"""
WITH {MARKET_CTES},
picks AS (SELECT dt, code FROM ranked WHERE {combine_rules_except()}),
steps AS (
  SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous FROM (SELECT DISTINCT dt FROM stocks)
  QUALIFY previous IS NOT NULL
),
held AS (SELECT dt, code FROM steps JOIN picks USING (dt)),
held_before AS (SELECT steps.dt, code FROM steps JOIN picks ON picks.dt = previous)
SELECT *, 'entry' AS move FROM (FROM held EXCEPT FROM held_before)
UNION ALL SELECT *, 'exit' FROM (FROM held_before EXCEPT FROM held)
"""

FORWARD_RETURNS = f"""
WITH {MARKET_CTES}
SELECT dt, coalesce({combine_rules_except()}, false) AS passed, count(*) AS bars,
  count(*) FILTER (gain > 0) AS winners, avg(gain) AS mean_return
FROM ranked WHERE gain IS NOT NULL GROUP BY ALL
"""

HOLDING_VALUES = f"""
real_prices AS (
  SELECT code, dt, "close" AS price, if(open > 0, open, "close") AS opening FROM stocks
  WHERE "close" > 0 AND (low > 0 AND ("close" > 2 * high OR 2 * "close" < low)) IS NOT TRUE
),
price_moves AS (
  SELECT *, price / lag(price) OVER w AS close_move, opening / lag(opening) OVER w AS open_move,
    dt - lag(dt) OVER w AS gap
  FROM (SELECT code, dt, price, opening FROM stocks ASOF LEFT JOIN real_prices USING (code, dt))
  {DATE_WINDOW}
),
holdings AS (
  SELECT code, dt, price / coalesce(product(step) OVER w, 1) AS worth
  FROM price_moves
  LEFT JOIN (SELECT unnest([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10]) AS step)
    ON abs(open_move / step - 1) <= 0.1 AND abs(close_move / step - 1) <= 0.1 AND gap <= 10
  {DATE_WINDOW}
)"""

_NEXT_RETURN = "lead(worth) OVER w / worth - 1"

PORTFOLIO_GROWTH = f"""
WITH {MARKET_CTES}, {HOLDING_VALUES},
picks AS (
  SELECT dt, {_NEXT_RETURN} AS earned FROM ranked JOIN holdings USING (code, dt) {DATE_WINDOW}
  QUALIFY {combine_rules_except()}
),
levels AS (SELECT code, dt, "close" AS worth FROM indexes WHERE "close" > 0),
market AS (
  SELECT dt, {_NEXT_RETURN} AS earned FROM indexes ASOF LEFT JOIN levels USING (code, dt)
  WHERE code = 'kospi' {DATE_WINDOW}
  QUALIFY dt >= (SELECT min(dt) FROM picks)
),
gains AS (
  SELECT dt, 'benchmark' AS series, coalesce(earned, 0) AS gain FROM market
  UNION ALL
  SELECT dt, 'picks', coalesce(avg(picks.earned), 0)
  FROM market LEFT JOIN picks USING (dt) GROUP BY dt
)
SELECT *, growth / greatest(max(growth) OVER (PARTITION BY series ORDER BY dt), 1) - 1 AS drawdown
FROM (SELECT *, product(1 + gain) OVER (PARTITION BY series ORDER BY dt) AS growth FROM gains)
"""

PICKS_BY_THRESHOLDS = f"""
WITH {MARKET_CTES},
grid AS (
  SELECT *, unnest([25, 99, 250]) AS k FROM (
    SELECT *, unnest(CAST([0.65, 0.75, 0.85] AS DOUBLE[])) AS high_floor
    FROM (SELECT unnest(CAST([1.1, 1.3, 1.5] AS DOUBLE[])) AS low_multiple)
  )
)
SELECT low_multiple, high_floor, k,
  count(code) AS picks, count(DISTINCT code) AS codes, count(DISTINCT dt) AS dates
FROM grid
LEFT JOIN (FROM ranked WHERE {combine_rules_except("r6", "r7", "r8")} AND "close" < 1.25 * high52)
  ON "close" > low_multiple * low52 AND "close" > high_floor * high52 AND place <= k
GROUP BY ALL
"""

DECILE_RETURNS = f"""
WITH {MARKET_CTES},
deciles AS (
  SELECT factor, dt, gain,
    1 + 10 * (rank() OVER (d ORDER BY amount) - 1) // count(*) OVER d AS decile
  FROM history UNPIVOT (amount FOR factor IN (rs, sma_momentum))
  WINDOW d AS (PARTITION BY factor, dt)
)
SELECT factor, dt, decile, count(*) AS bars, avg(gain) AS mean_return
FROM deciles WHERE gain IS NOT NULL GROUP BY ALL
"""
