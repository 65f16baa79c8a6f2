"""DuckDB reference queries for the signal jobs."""

from barsieve.plans.shared_sql import (
    BAR_CTES,
    DATE_WINDOW,
    MARKET_CTES,
    combine_rules_except,
)

NEW_HIGHS_AND_LOWS = f"""
WITH {BAR_CTES},
earlier AS (
  SELECT *, max(high) OVER w AS highest, min(low) OVER w AS lowest
  FROM stocks
  WINDOW w AS (
    PARTITION BY code ORDER BY dt
    RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
  )
)
SELECT dt, code, 'high' AS side, high AS price, highest AS previous_extreme
FROM earlier WHERE high > highest
UNION ALL SELECT dt, code, 'low', low, lowest FROM earlier WHERE low < lowest
"""

_CROSSINGS = (f"""
SELECT dt, code, '{fast}' AS fast, '{slow}' AS slow,
  if("{fast}" > {slow}, 'up', 'down') AS direction
FROM history {DATE_WINDOW} QUALIFY ("{fast}" > {slow}) <> lag("{fast}" > {slow}) OVER w
""" for fast, slow in (("close", "sma50"), ("sma50", "sma200"), ("sma150", "sma200")))

CROSSOVERS = f"WITH {MARKET_CTES} {'UNION ALL'.join(_CROSSINGS)}"

RISING_STREAKS = f"""
WITH {MARKET_CTES},
flat AS (SELECT dt, code FROM history {DATE_WINDOW} QUALIFY (sma200 > lag(sma200) OVER w) IS NOT TRUE),
streaks AS (
  SELECT code, count(*) AS rising_bars, min(dt) AS rising_since
  FROM stocks JOIN (SELECT code, max(dt) AS last_flat FROM flat GROUP BY code) USING (code)
  WHERE dt > last_flat GROUP BY code
)
SELECT dt, code, sma200, coalesce(rising_bars, 0) AS rising_bars, rising_since
FROM on_latest LEFT JOIN streaks USING (code)
"""

UPTREND_PERIODS = f"""
WITH {MARKET_CTES},
qualifying AS (
  SELECT *, number - row_number() OVER w AS spell
  FROM (SELECT *, row_number() OVER w AS number FROM history {DATE_WINDOW})
  WHERE {combine_rules_except("r8")} {DATE_WINDOW}
)
SELECT code, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS bars,
  arg_min("close", dt) AS first_close, arg_max("close", dt) AS last_close,
  last_dt = (SELECT max(dt) FROM stocks) AS ongoing
FROM qualifying GROUP BY code, spell
"""
