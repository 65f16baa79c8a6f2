"""DuckDB reference queries for the estimate jobs that return exact results."""

BUSIEST_SYMBOLS = """
SELECT dt, code, count(*) AS updates, CAST(sum(count(*)) OVER (PARTITION BY dt) AS BIGINT) AS total
FROM bar_updates GROUP BY dt, code QUALIFY 100 * updates >= total
"""
