"""DuckDB SQL for the expected output of the bar update streaming jobs."""

from barsieve.plans.shared_sql import STORED_CTES, UPDATE_CTES

UPDATED_STOCK_TABLE = f"WITH {STORED_CTES}, {UPDATE_CTES} FROM updated_stocks"

PRICE_BOARD = f"""
WITH {STORED_CTES}, {UPDATE_CTES}
SELECT code, dt, seq, "close", volume, dt = max(dt) OVER () AS is_current
FROM updates QUALIFY row_number() OVER (PARTITION BY code ORDER BY dt DESC, seq DESC) = 1
"""

NEW_HIGH_ALERTS = f"""
WITH {STORED_CTES}, {UPDATE_CTES},
latest AS (SELECT max(dt) FROM stored_stocks),
highs AS (
  SELECT code, max(high) AS high52 FROM stored_stocks WHERE dt > (FROM latest) - 364 GROUP BY code
)
SELECT dt, code, seq, fetched_at, high, high52
FROM updates JOIN highs USING (code) WHERE dt > (FROM latest) AND high > high52
QUALIFY row_number() OVER (PARTITION BY dt, code ORDER BY fetched_at, seq) = 1
"""

FEED_HEALTH = f"""
WITH {STORED_CTES}, {UPDATE_CTES}
SELECT time_bucket(INTERVAL 30 MINUTES, fetched_at) AS window_start,
  count(*) AS updates, count(DISTINCT code) AS codes,
  count(*) FILTER (dt < CAST(fetched_at AS DATE)) AS corrections,
  count(*) FILTER ("close" IS NULL) AS null_closes
FROM updates GROUP BY ALL
"""
