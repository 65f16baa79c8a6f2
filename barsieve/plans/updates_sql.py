"""DuckDB reference queries for the bar update log jobs."""

from barsieve import schemas
from barsieve.plans.shared_sql import OHLCV_COLUMNS, STORED_CTES, UPDATE_CTES

COMPACTED_LOG = f"""
WITH {STORED_CTES}, {UPDATE_CTES}
FROM last_updates
JOIN (SELECT dt, code, count(*) AS versions FROM updates GROUP BY ALL) USING (dt, code)
"""

UPDATED_STOCK_TABLE = f"WITH {STORED_CTES}, {UPDATE_CTES} FROM updated_stocks"

_CHANGED = ", ".join(
    f"""if(u."{name}" IS DISTINCT FROM s."{name}", '{name}', NULL)"""
    for name in schemas.FIGURES
)
CHANGED_FIELDS = f"concat_ws(',', {_CHANGED})"

CHANGE_LOG = f"""
WITH {STORED_CTES}, {UPDATE_CTES},
compared AS (
  SELECT dt, code, seq, s.code IS NULL AS is_new, {CHANGED_FIELDS} AS changed,
    s."close" AS old_close, u."close" AS new_close
  FROM last_updates u LEFT JOIN stored_stocks s USING (dt, code)
)
SELECT dt, code, seq,
  CASE WHEN is_new THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS outcome,
  if(outcome = 'update', changed, NULL) AS changed_fields, old_close, new_close
FROM compared
"""

REVISION_HISTORY = f"""
WITH {STORED_CTES}, {UPDATE_CTES},
states AS (
  SELECT dt, code, seq, {OHLCV_COLUMNS} FROM updates
  UNION ALL SELECT dt, code, NULL, {OHLCV_COLUMNS} FROM stored_stocks SEMI JOIN updates USING (dt, code)
),
changes AS (
  FROM states QUALIFY [{OHLCV_COLUMNS}] IS DISTINCT FROM
    lag([{OHLCV_COLUMNS}]) OVER (PARTITION BY dt, code ORDER BY seq NULLS FIRST)
)
SELECT dt, code, row_number() OVER w AS version_no, seq AS from_seq, lead(seq) OVER w AS to_seq,
  {OHLCV_COLUMNS}
FROM changes WINDOW w AS (PARTITION BY dt, code ORDER BY seq NULLS FIRST)
"""
