"""DuckDB reference queries for the loading jobs."""

from barsieve.plans.shared_sql import (
    FACTOR_CTES,
    LATEST_PICKS,
    STORED_CTES,
    iso_date_sql,
    build_load_ctes,
)

_LATEST_STORED_DATE = "(SELECT max(dt) FROM stored_stocks)"
_CATCH_UP_FILTER = f"dt BETWEEN {_LATEST_STORED_DATE} AND DATE '2024-06-27'"
_REQUESTED_DATES_FILTER = f"dt IN (SELECT {iso_date_sql('dt_text')} FROM load_requests)"

IMPORTED_TABLES = f"WITH {STORED_CTES} FROM stored"

TABLES_AFTER_ONE_SESSION = (
    f"""WITH {build_load_ctes("dt = DATE '2024-05-31'")} FROM loaded"""
)

TABLES_AFTER_CATCH_UP = f"WITH {build_load_ctes(_CATCH_UP_FILTER)} FROM loaded"

PICKS_AFTER_CATCH_UP = (
    f"WITH {build_load_ctes(_CATCH_UP_FILTER)}, {FACTOR_CTES} {LATEST_PICKS}"
)

TABLES_AFTER_RELOAD = f"WITH {build_load_ctes(_REQUESTED_DATES_FILTER)} FROM loaded"

BACKFILLED_BARS = f"""
WITH {build_load_ctes(f"dt <= {_LATEST_STORED_DATE}")} FROM batch ANTI JOIN stored USING (kind, dt, code)
"""
