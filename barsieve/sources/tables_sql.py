"""DuckDB SQL equivalents of the table readers."""

STOCK_BARS = "SELECT * REPLACE (CAST(dt AS DATE) AS dt) FROM stock_bars"
