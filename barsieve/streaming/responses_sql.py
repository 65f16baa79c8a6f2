"""DuckDB SQL for the expected output of the combined stock and index streaming jobs."""

from barsieve.plans.shared_sql import (
    FACTOR_CTES,
    LATEST_PICKS,
    RESPONSE_CTES,
    STORED_CTES,
    UPDATE_CTES,
    build_load_ctes,
)

STREAMED_TABLES = f"WITH {build_load_ctes('true')} FROM batch"

STREAMED_RELATIVE_STRENGTH = f"""
WITH {build_load_ctes("true")}, {FACTOR_CTES}
SELECT dt, code, rs
FROM history
SEMI JOIN (FROM batch WHERE kind = 'stock') USING (dt, code)
SEMI JOIN kospi USING (dt)
"""

STREAMED_PICKS = f"""
WITH {STORED_CTES}, {UPDATE_CTES}, {RESPONSE_CTES},
stocks AS (FROM updated_stocks),
landed AS (SELECT * EXCLUDE (kind) FROM newest_bars WHERE kind = 'index'),
indexes AS (FROM landed UNION ALL FROM stored_indexes ANTI JOIN landed USING (dt, code)),
{FACTOR_CTES}
{LATEST_PICKS}
"""
