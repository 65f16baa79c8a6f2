"""DuckDB reference queries for the calendar jobs."""

from barsieve.plans.shared_sql import BAR_CTES, HOLIDAYS_CTE, IS_TRADING_DAY


def _date_spine_cte(start_expr: str, end_expr: str) -> str:
    return f"""days AS (
  SELECT CAST(unnest(generate_series({start_expr}, {end_expr}, INTERVAL 1 DAY)) AS DATE) AS dt FROM stocks
)"""


_STORED_DAYS = _date_spine_cte("min(dt)", "max(dt)")
_UPCOMING_DAYS = _date_spine_cte("max(dt)", "DATE '2024-07-05'")

FLAGGED_DAYS = f"""
WITH {BAR_CTES}, {HOLIDAYS_CTE}, {_STORED_DAYS}
SELECT dt, isodow(dt) - 1 AS weekday, dt IN (SELECT dt FROM holidays) AS is_holiday,
  NOT {IS_TRADING_DAY} AS is_closed
FROM days
"""

DAYS_TO_CATCH_UP = f"WITH {BAR_CTES}, {_UPCOMING_DAYS} FROM days"

SESSIONS_DUE = f"""
WITH {BAR_CTES}, {HOLIDAYS_CTE}, {_UPCOMING_DAYS}
SELECT dt, strftime(dt, '%Y%m%d') AS day_key, strftime(dt, '%Y') AS year_key,
  dt IN (SELECT dt FROM stock_responses WHERE status = 200) AS stock_landed,
  dt IN (SELECT dt FROM index_responses WHERE status = 200) AS index_landed
FROM days WHERE {IS_TRADING_DAY}
"""

MISSING_SESSIONS = f"""
WITH {BAR_CTES}, {HOLIDAYS_CTE}, {_STORED_DAYS},
open_days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS number FROM days WHERE {IS_TRADING_DAY}),
lives AS (SELECT code, min(dt) AS first_dt, max(dt) AS last_dt FROM stocks GROUP BY code),
missed AS (
  SELECT code, dt, number - row_number() OVER (PARTITION BY code ORDER BY dt) AS run
  FROM (FROM lives JOIN open_days ON dt BETWEEN first_dt AND last_dt)
  ANTI JOIN stocks USING (code, dt)
)
SELECT code, min(dt) AS first_missing, max(dt) AS last_missing, count(*) AS sessions
FROM missed GROUP BY code, run
"""
