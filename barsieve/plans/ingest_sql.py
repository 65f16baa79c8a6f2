"""DuckDB reference queries for the ingest jobs."""

from barsieve.plans.shared_sql import (
    OHLCV_COLUMNS,
    HOLIDAYS_CTE,
    IS_TRADING_DAY,
    RESPONSE_CTES,
)

VALID_STOCK_RECORDS = f"""
WITH {RESPONSE_CTES}
SELECT seq, record_no, dt, code, {OHLCV_COLUMNS} FROM sound_records WHERE kind = 'stock'
"""

LENIENT_STOCK_BARS = f"""
WITH {RESPONSE_CTES}
SELECT dt, code, {OHLCV_COLUMNS}, bad_figures FROM readable_stock_records
QUALIFY row_number() OVER (PARTITION BY dt, code ORDER BY seq DESC, record_no DESC) = 1
"""

DEDUPLICATED_INDEX_BARS = f"""
WITH {RESPONSE_CTES} SELECT dt, code, {OHLCV_COLUMNS} FROM newest_bars WHERE kind = 'index'
"""

LISTED_HOLIDAYS = f"WITH {HOLIDAYS_CTE} SELECT dt FROM holidays"

MARKET_PERIODS = f"""
WITH {HOLIDAYS_CTE}, {RESPONSE_CTES},
daily AS (
  FROM readable_stock_records WHERE market IS NOT NULL AND {IS_TRADING_DAY}
  QUALIFY row_number() OVER (PARTITION BY dt, code ORDER BY seq DESC, record_no DESC) = 1
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY dt)
    - row_number() OVER (PARTITION BY code, market ORDER BY dt) AS island
  FROM daily
)
SELECT code, market, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS sessions,
  lead(min(dt)) OVER (PARTITION BY code ORDER BY min(dt)) AS next_dt
FROM islands GROUP BY code, market, island
"""
