"""DuckDB reference queries for the inspection views."""

from barsieve.plans.shared_sql import (
    BAR_CTES,
    DATE_WINDOW,
    OHLCV_COLUMNS,
    HOLIDAYS_CTE,
    IS_TRADING_DAY,
    MARKET_CTES,
    RESPONSE_CTES,
)

RESPONSES_ON_TRADING_DAYS = f"""
WITH {HOLIDAYS_CTE} SELECT DISTINCT seq, dt, status FROM stock_responses WHERE {IS_TRADING_DAY}
"""

RESPONSE_REQUEST_KEYS = """
SELECT DISTINCT seq, dt, strftime(dt, '%Y%m%d') AS day_key, strftime(dt, '%Y') AS year_key
FROM stock_responses
"""

STOCK_RECORDS_AS_TEXT = f"""
WITH {RESPONSE_CTES}
SELECT seq, record_no, dt, code, texts[1] AS open, texts[2] AS high, texts[3] AS low,
  texts[4] AS "close", texts[5] AS volume, texts[6] AS volume_valued
FROM readable_stock_records
"""

STOCK_RECORDS_AS_NUMBERS = f"""
WITH {RESPONSE_CTES} SELECT seq, record_no, dt, code, {OHLCV_COLUMNS}, bad_figures FROM readable_stock_records
"""

MERGE_CANDIDATES = f"""
WITH {BAR_CTES}
SELECT *, NULL AS seq FROM stocks UNION ALL SELECT dt, code, {OHLCV_COLUMNS}, seq FROM bar_updates
"""

BARS_BY_KIND = f"WITH {BAR_CTES} FROM stored"

LATEST_BARS = f"WITH {BAR_CTES} FROM stocks WHERE dt = (SELECT max(dt) FROM stocks)"

BARS_PER_SESSION = (
    f"WITH {BAR_CTES} SELECT dt, count(*) AS bars FROM stocks GROUP BY dt"
)

BARS_PER_WEEKDAY = f"""
WITH {BAR_CTES} SELECT isodow(dt) - 1 AS weekday, count(*) AS bars FROM stocks GROUP BY ALL
"""

LATEST_SMA150 = f"WITH {MARKET_CTES} SELECT dt, code, sma150 FROM on_latest"

BAR_NUMBERS = f"WITH {BAR_CTES} SELECT dt, code, row_number() OVER w AS bar_no FROM stocks {DATE_WINDOW}"

CLOSE_CHANGES = f"""
WITH {BAR_CTES} SELECT dt, code, "close" - lag("close") OVER w AS close_diff FROM stocks {DATE_WINDOW}
"""

LAGGED_CLOSES = f"""
WITH {BAR_CTES}
SELECT dt, code, lag(dt, 20) OVER w AS earlier_dt, lag("close", 20) OVER w AS earlier_close
FROM stocks {DATE_WINDOW}
"""

FILLED_RETURNS = f"""
WITH {MARKET_CTES}
SELECT dt, code, stock_return AS daily_return,
  "close" IS NULL OR lag("close") OVER w IS NULL AS is_filled
FROM history {DATE_WINDOW}
"""

SMA_HISTORY = f"WITH {MARKET_CTES} SELECT dt, code, sma50, sma150, sma200 FROM history"

HIGH_HISTORY = f"WITH {MARKET_CTES} SELECT dt, code, high52 FROM history"

LOW_HISTORY = f"WITH {MARKET_CTES} SELECT dt, code, low52 FROM history"

MOMENTUM_HISTORY = f"WITH {MARKET_CTES} SELECT dt, code, sma_momentum FROM history"
