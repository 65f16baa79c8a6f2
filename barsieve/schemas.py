"""Explicit schemas for every table the library reads. Schema inference is not used."""

PRICE_COLUMNS = ("open", "high", "low", "close")
FIGURES = (*PRICE_COLUMNS, "volume", "volume_valued")
BAR_KEY = ("dt", "code")
BAR_COLUMNS = (*BAR_KEY, *FIGURES)

# Code of the default benchmark index that stocks are compared against.
BENCHMARK = "kospi"

_OHLCV_DDL = ", ".join(f"{name} DOUBLE" for name in FIGURES)

BAR_SCHEMA = f"dt DATE, code STRING, {_OHLCV_DDL}"
BAR_FILE_SCHEMA = f"dt TIMESTAMP_NTZ, code STRING, {_OHLCV_DDL}"
RESPONSE_SCHEMA = (
    "seq BIGINT, dt DATE, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
)

INPUT_TABLES = {
    "stock_bars": BAR_FILE_SCHEMA,
    "index_bars": BAR_FILE_SCHEMA,
    "bar_updates": (
        "seq BIGINT, fetched_at TIMESTAMP_NTZ, dt DATE, code STRING, "
        "open INT, high INT, low INT, close INT, volume BIGINT, volume_valued BIGINT"
    ),
    "stock_responses": RESPONSE_SCHEMA,
    "index_responses": RESPONSE_SCHEMA,
    "holiday_responses": "seq BIGINT, request_year STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "load_requests": "request_id BIGINT, requested_at TIMESTAMP_NTZ, dt_text STRING",
    "user_factors": "seq BIGINT, factor STRING, dt DATE, code STRING, factor_value DOUBLE",
    "saved_screens": "screen_id BIGINT, title STRING, rule_json STRING",
    "page_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, dt DATE, page BIGINT, response_seq BIGINT"
    ),
    "corporate_actions": (
        "seq BIGINT, announced_at TIMESTAMP_NTZ, code STRING, action STRING, effective_dt DATE, "
        "old_shares INT, new_shares INT, withdrawn BOOLEAN"
    ),
}
