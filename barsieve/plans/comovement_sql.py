"""DuckDB reference queries for the co-movement jobs that can be expressed in SQL."""

from barsieve.plans.shared_sql import MARKET_CTES

LEADER_GROUPS = f"""
WITH RECURSIVE {MARKET_CTES},
leaders AS (SELECT code FROM on_shared WHERE rs IS NOT NULL ORDER BY rs DESC, code LIMIT 99),
moves AS (
  SELECT dt, code, stock_return AS move FROM history JOIN leaders USING (code)
  WHERE stock_return IS NOT NULL
),
links AS (
  SELECT a.code AS one, b.code AS other FROM moves a JOIN moves b USING (dt) GROUP BY ALL
  HAVING count(*) >= 60 AND var_pop(a.move) * var_pop(b.move) > 0 AND corr(a.move, b.move) >= 0.5
),
reach AS (
  SELECT code, code AS reached FROM leaders
  UNION SELECT code, other FROM reach JOIN links ON one = reached
)
SELECT code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY code
"""
