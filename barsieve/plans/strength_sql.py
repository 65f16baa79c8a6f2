"""DuckDB reference queries for the relative strength jobs."""

from barsieve.plans.shared_sql import MARKET_CTES

RELATIVE_STRENGTH_HISTORY = f"WITH {MARKET_CTES} SELECT dt, code, rs FROM history"

RELATIVE_STRENGTH_BY_BENCHMARK = f"""
WITH {MARKET_CTES}
SELECT dt, h.code, i.code AS benchmark, stock_return, i.index_return,
  stock_return / nullif(i.index_return, 0) AS rs
FROM history h JOIN index_returns i USING (dt)
"""

PAIRED_RETURNS = f"""
WITH {MARKET_CTES} SELECT dt, code, stock_return, index_return FROM history SEMI JOIN kospi USING (dt)
"""

STRONGEST_BY_DATE = (
    f"WITH {MARKET_CTES} SELECT dt, code, rs, place FROM ranked WHERE place <= 99"
)

RATINGS = (
    f"WITH {MARKET_CTES} SELECT dt, code, rs, rating FROM ranked WHERE rs IS NOT NULL"
)

CLIPPED_RANGES = f"""
WITH RECURSIVE {MARKET_CTES},
clipping AS (
  SELECT dt, count(*) AS bars, list(rs) AS kept, 0 AS rounds
  FROM history WHERE rs IS NOT NULL GROUP BY dt
  UNION ALL
  SELECT dt, bars, inside, rounds + 1
  FROM (
    SELECT *, [x FOR x IN kept IF abs(x - mean) <= 4 * deviation] AS inside
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM clipping)
  )
  WHERE len(inside) < len(kept) AND list_min(kept) < list_max(kept)
)
SELECT dt, bars, len(kept) AS kept, rounds,
  list_avg(kept) AS mean_rs, list_min(kept) AS min_rs, list_max(kept) AS max_rs
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY dt)
"""

QUARTERLY_BETAS = f"""
WITH {MARKET_CTES}
SELECT code, CAST(date_trunc('quarter', dt) AS DATE) AS quarter_start, count(*) AS pairs,
  covar_pop(stock_return, index_return) / nullif(var_pop(index_return), 0) AS beta,
  if(var_pop(stock_return) * var_pop(index_return) > 0, corr(stock_return, index_return), NULL)
    AS correlation
FROM history WHERE stock_return IS NOT NULL AND index_return IS NOT NULL
GROUP BY ALL HAVING pairs >= 20
"""
