"""DuckDB reference queries for the single-date screens."""

from barsieve.plans.histories_sql import AS_OF_VALUES
from barsieve.plans.shared_sql import (
    FACTOR_CTES,
    LATEST_PICKS,
    MARKET_CTES,
    RULES,
    STORED_CTES,
)

PICKS = f"WITH {MARKET_CTES} {LATEST_PICKS}"

AS_OF_PICKS = f"""
WITH {STORED_CTES},
stocks AS (FROM stored_stocks WHERE dt <= DATE '2024-03-31'),
indexes AS (FROM stored_indexes WHERE dt <= DATE '2024-03-31'),
{FACTOR_CTES}
{LATEST_PICKS}
"""

RULE_RESULTS = f"""
WITH {MARKET_CTES}
SELECT dt, code, {", ".join(f"coalesce({rule}, false) AS {name}" for name, rule in RULES.items())},
  {" + ".join(f"CAST({name} AS INT)" for name in RULES)} AS rules_passed
FROM snapshot
"""

GROWTH_PICKS = f"""
WITH {MARKET_CTES}, {AS_OF_VALUES}
SELECT dt, code, "close", sma50, eps_growth, roe
FROM (
  FROM on_latest JOIN in_force USING (dt, code)
  WHERE eps_growth IS NOT NULL ORDER BY eps_growth DESC, code LIMIT 99
)
WHERE "close" > sma50 AND roe > 0
"""
