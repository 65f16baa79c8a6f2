"""DuckDB reference queries for the data quality audits."""

from barsieve.plans.shared_sql import (
    BAR_CTES,
    DATE_WINDOW,
    OHLCV_COLUMNS,
    HOLIDAYS_CTE,
    IS_TRADING_DAY,
    RESPONSE_CTES,
)
from barsieve.plans.updates_sql import CHANGED_FIELDS

RESPONSE_VALIDATION_RESULTS = f"""
WITH {HOLIDAYS_CTE}, {RESPONSE_CTES},
used AS (SELECT kind, seq, count(*) AS used FROM records GROUP BY ALL),
bad AS (SELECT kind, seq, count(*) AS bad FROM bad_records GROUP BY ALL)
SELECT kind, seq, dt, deliveries,
  if(entries IS NULL, NULL, coalesce(used, 0)) AS records,
  if(entries IS NULL, NULL, coalesce(bad, 0)) AS bad_records,
  CASE WHEN NOT {IS_TRADING_DAY} THEN 'closed_day'
       WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
       WHEN entries IS NULL THEN 'bad_body'
       WHEN bad > 0 THEN 'bad_record'
       WHEN used IS NULL THEN 'empty'
       ELSE 'ok' END AS verdict
FROM responses LEFT JOIN used USING (kind, seq) LEFT JOIN bad USING (kind, seq)
"""

BAR_ISSUES = f"""
WITH {BAR_CTES},
checked AS (
  SELECT dt, code,
    list_count([{OHLCV_COLUMNS}]) < 6 AS null_figure,
    least({OHLCV_COLUMNS}) < 0 AS negative_figure,
    0 IN (open, high, low, "close") AS zero_price,
    open > 0 AND high > 0 AND low > 0 AND "close" > 0
      AND NOT (open BETWEEN low AND high AND "close" BETWEEN low AND high) AS bad_range,
    "close" > 0 AND lag("close") OVER w > 0
      AND abs("close" - lag("close") OVER w) > 0.3 * lag("close") OVER w AS jump
  FROM stocks {DATE_WINDOW}
)
SELECT dt, code, issue
FROM checked
UNPIVOT (holds FOR issue IN (null_figure, negative_figure, zero_price, bad_range, jump))
WHERE holds
"""

STALE_BARS = f"""
WITH {BAR_CTES}, {HOLIDAYS_CTE}, {RESPONSE_CTES},
answered AS (
  FROM sound_records WHERE kind = 'stock' AND {IS_TRADING_DAY}
  QUALIFY row_number() OVER (PARTITION BY dt, code ORDER BY seq DESC, record_no DESC) = 1
)
SELECT dt, code, seq, {CHANGED_FIELDS} AS changed_fields,
  s."close" AS old_close, u."close" AS new_close
FROM answered u JOIN stocks s USING (dt, code) WHERE changed_fields <> ''
"""

SPLIT_ADJUSTED_BARS = f"""
WITH {BAR_CTES},
moves AS (
  SELECT *, open / nullif(lag(open) OVER w, 0) AS open_move,
    "close" / nullif(lag("close") OVER w, 0) AS close_move, dt - lag(dt) OVER w AS gap
  FROM stocks {DATE_WINDOW}
),
steps AS (SELECT unnest([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10]) AS step),
adjusted AS (
  SELECT *, coalesce(product(step) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
    AS adjustment
  FROM moves LEFT JOIN steps
    ON abs(open_move / step - 1) <= 0.1 AND abs(close_move / step - 1) <= 0.1 AND gap <= 10
  {DATE_WINDOW}
)
SELECT dt, code, COLUMNS(['open', 'high', 'low', 'close']) * adjustment,
  volume / adjustment AS volume, volume_valued, adjustment
FROM adjusted
"""

SERIES_COVERAGE = f"""
WITH {BAR_CTES},
series AS (
  SELECT kind, code, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS bars
  FROM stored GROUP BY ALL
)
SELECT *, max(last_dt) OVER (PARTITION BY kind) AS table_last_dt,
  (SELECT count(*) FROM (SELECT DISTINCT dt FROM stocks) WHERE dt > last_dt) AS sessions_behind
FROM series
"""

UNANSWERED_PAGES = f"""
WITH {HOLIDAYS_CTE}, {RESPONSE_CTES},
outcomes AS (
  SELECT DISTINCT asked.dt, page, request_id,
    CASE WHEN seq IS NULL THEN 'no_response'
         WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
         WHEN entries IS NULL THEN 'bad_body'
         WHEN seq IN (SELECT seq FROM bad_records WHERE kind = 'stock') THEN 'bad_record'
         ELSE 'ok' END AS outcome
  FROM (FROM page_requests WHERE {IS_TRADING_DAY}) asked
  LEFT JOIN responses ON seq = response_seq AND kind = 'stock'
)
SELECT dt, page, count(*) AS attempts, max(request_id) AS last_request_id,
  arg_max(outcome, request_id) AS reason
FROM outcomes GROUP BY dt, page HAVING NOT bool_or(outcome = 'ok')
"""


def _price_jump_sql(later: str, earlier: str) -> str:
    return f"coalesce(10 * abs({later} - {earlier}) > 3 * {earlier}, true)"


SPLIT_VALIDATION_RESULTS = f"""
WITH {BAR_CTES},
standing AS (
  FROM corporate_actions WHERE action = 'split'
  QUALIFY row_number() OVER (PARTITION BY code, effective_dt ORDER BY seq DESC) = 1
    AND withdrawn IS NOT TRUE AND old_shares > 0 AND new_shares > 0
),
pairs AS (
  SELECT code, dt, lag(dt) OVER w AS prev_dt, lag("close", 2) OVER w AS a, lag("close") OVER w AS b,
    "close" AS c, lead("close") OVER w AS d
  FROM stocks WHERE "close" > 0 {DATE_WINDOW} QUALIFY prev_dt IS NOT NULL
),
announced AS (
  SELECT pairs.*, product(new_shares / old_shares) AS announced_ratio
  FROM pairs LEFT JOIN standing
    ON pairs.code = standing.code AND effective_dt > prev_dt AND effective_dt <= dt
  GROUP BY ALL
)
SELECT code, dt, prev_dt, b / c AS price_ratio, announced_ratio,
  {" AND ".join(_price_jump_sql(later, earlier) for later in "cd" for earlier in "ab")} AS recognised,
  CASE WHEN announced_ratio IS NULL THEN 'unannounced'
       WHEN {_price_jump_sql("c * announced_ratio", "b")} THEN 'contradicted'
       ELSE 'consistent' END AS verdict
FROM announced WHERE recognised OR announced_ratio IS NOT NULL
"""
