"""DuckDB reference queries for the factor snapshots."""

from barsieve.plans.shared_sql import (
    FACTOR_COLUMNS,
    OHLCV_COLUMNS,
    MARKET_CTES,
    RESPONSE_CTES,
)

LATEST_FIELDS = f"""
WITH {MARKET_CTES}
FROM (SELECT dt, code, {OHLCV_COLUMNS} FROM on_latest)
UNPIVOT INCLUDE NULLS (factor_value FOR field IN ({OHLCV_COLUMNS}))
"""

LATEST_AVERAGES = (
    f"WITH {MARKET_CTES} SELECT dt, code, sma50, sma150, sma200 FROM on_latest"
)

LATEST_EXTREMES = f"WITH {MARKET_CTES} SELECT dt, code, high52, low52 FROM on_latest"

LATEST_MOMENTUM = f"WITH {MARKET_CTES} SELECT dt, code, sma_momentum FROM on_latest"

LATEST_RELATIVE_STRENGTH = (
    f"WITH {MARKET_CTES} SELECT dt, code, stock_return, index_return, rs FROM on_shared"
)

LATEST_FACTORS = (
    f"WITH {MARKET_CTES} SELECT dt, code, {FACTOR_COLUMNS}, rs FROM snapshot"
)

MARKET_LEADERS = f"""
WITH {MARKET_CTES}, {RESPONSE_CTES},
markets AS (
  SELECT code, market AS listed_in FROM readable_stock_records
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY dt DESC, seq DESC, record_no DESC) = 1
),
candidates AS (
  SELECT dt, code, coalesce(listed_in, 'UNKNOWN') AS market, "close" / high52 AS nearness
  FROM on_latest LEFT JOIN markets USING (code)
  WHERE high52 > 0 AND "close" IS NOT NULL
)
SELECT dt, market, row_number() OVER (PARTITION BY market ORDER BY nearness DESC, code) AS place,
  code, nearness
FROM candidates QUALIFY place <= 10
"""
