"""DuckDB reference queries for the factor history jobs."""

from barsieve.plans.shared_sql import (
    BAR_CTES,
    DATE_WINDOW,
    FACTOR_CTES,
    FACTOR_COLUMNS,
    MARKET_CTES,
    STORED_CTES,
    UPDATE_CTES,
    moving_average_sql,
)

FACTOR_HISTORY = (
    f"WITH {MARKET_CTES} SELECT dt, code, {FACTOR_COLUMNS}, rs FROM history"
)

REFRESHED_FACTORS = f"""
WITH {STORED_CTES}, {UPDATE_CTES}, stocks AS (FROM updated_stocks), indexes AS (FROM stored_indexes),
{FACTOR_CTES}
SELECT dt, code, {FACTOR_COLUMNS} FROM history
"""

DAILY_RETURNS = f"""
WITH {MARKET_CTES}
SELECT dt, code, row_number() OVER w AS bar_no, "close" - lag("close") OVER w AS close_diff,
  lag("close", 20) OVER w AS close_20_back, stock_return AS daily_return
FROM history {DATE_WINDOW}
"""

REQUESTED_INDICATORS = f"""
WITH {BAR_CTES}
SELECT dt, code, {moving_average_sql(50)} AS sma_close_50, {moving_average_sql(200)} AS sma_close_200,
  {moving_average_sql(50, "volume")} AS sma_volume_50
FROM stocks {DATE_WINDOW}
"""

SMOOTHED_CLOSES = f"""
WITH {BAR_CTES}
SELECT dt, code, "close",
  list_reduce(
    list("close") FILTER ("close" IS NOT NULL) OVER w, lambda ema, x: ema + 2 / 51 * (x - ema)
  ) AS ema50
FROM stocks {DATE_WINDOW}
"""

AS_OF_VALUES = """
stated AS (
  SELECT factor, code, dt, if(isfinite(factor_value), factor_value, NULL) AS amount
  FROM user_factors
  QUALIFY row_number() OVER (PARTITION BY factor, code, dt ORDER BY seq DESC) = 1
),
in_force AS (
  SELECT s.dt, s.code, e.amount AS eps_growth, r.amount AS roe, f.amount AS float_ratio
  FROM stocks s
  ASOF LEFT JOIN (FROM stated WHERE factor = 'eps_growth') e ON s.code = e.code AND s.dt >= e.dt
  ASOF LEFT JOIN (FROM stated WHERE factor = 'roe') r ON s.code = r.code AND s.dt >= r.dt
  ASOF LEFT JOIN (FROM stated WHERE factor = 'float_ratio') f ON s.code = f.code AND s.dt >= f.dt
)"""

USER_FACTORS_IN_FORCE = f"WITH {BAR_CTES}, {AS_OF_VALUES} FROM in_force"

WEEKLY_BARS = f"""
WITH {BAR_CTES},
weeks AS (
  SELECT CAST(date_trunc('week', dt) AS DATE) AS week_start, code, count(*) AS bars,
    arg_min(open, dt) AS open, max(high) AS high, min(low) AS low, arg_max("close", dt) AS "close",
    sum(volume) AS volume, sum(volume_valued) AS volume_valued
  FROM stocks GROUP BY ALL
)
SELECT *, {moving_average_sql(10)} AS sma10w, {moving_average_sql(30)} AS sma30w, {moving_average_sql(40)} AS sma40w
FROM weeks WINDOW w AS (PARTITION BY code ORDER BY week_start)
"""
