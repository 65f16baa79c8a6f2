"""DuckDB reference queries for the single-rule watchlists."""

from barsieve.plans.shared_sql import FACTOR_COLUMNS, MARKET_CTES, RULES

_WITH_FACTORS = f"WITH {MARKET_CTES} SELECT dt, code, {FACTOR_COLUMNS} FROM on_latest"
_WITH_AVERAGES = (
    f'WITH {MARKET_CTES} SELECT dt, code, "close", sma50, sma200 FROM on_latest'
)

ABOVE_LONG_AVERAGES = f"{_WITH_FACTORS} WHERE {RULES['r1']}"
LONG_AVERAGES_IN_ORDER = f"{_WITH_FACTORS} WHERE {RULES['r2']}"
POSITIVE_MOMENTUM = f"{_WITH_FACTORS} WHERE {RULES['r3']}"
SHORT_AVERAGE_ABOVE_LONG = f"{_WITH_FACTORS} WHERE {RULES['r4']}"
ABOVE_SHORT_AVERAGE = f"{_WITH_FACTORS} WHERE {RULES['r5']}"
ABOVE_52_WEEK_LOW = f"{_WITH_FACTORS} WHERE {RULES['r6']}"
NEAR_52_WEEK_HIGH = f"{_WITH_FACTORS} WHERE {RULES['r7']}"
RELATIVE_STRENGTH_LEADERS = (
    f"WITH {MARKET_CTES} SELECT dt, code, rs FROM snapshot WHERE {RULES['r8']}"
)

ABOVE_PRICE_FLOOR = (
    f'WITH {MARKET_CTES} SELECT dt, code, "close" FROM on_latest WHERE "close" > 10000'
)
GOLDEN_CROSSES = f"{_WITH_AVERAGES} WHERE sma50 > sma200"
BREAKDOWNS = f'{_WITH_AVERAGES} WHERE "close" < sma200'
PULLBACKS = f'{_WITH_AVERAGES} WHERE "close" < sma50 AND "close" > sma200'
OVEREXTENDED = f'{_WITH_AVERAGES} WHERE "close" > 1.1 * sma50'
