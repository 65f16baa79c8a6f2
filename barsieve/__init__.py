"""Load daily price bars, compute factors and screen symbols with Spark."""

from barsieve.operators.calendar import Sessions
from barsieve.operators.factor_set import FactorSet, Supplied
from barsieve.operators.factors import (
    BarReturn,
    Extreme,
    Factor,
    Latest,
    Momentum,
    MovingAverage,
    Price,
    RelativeStrength,
    indicator,
)
from barsieve.operators.per_symbol import apply_per_symbol
from barsieve.operators.ranking import among_top
from barsieve.operators.uptrend import UptrendScreen, all_of
from barsieve.sources.scratch import materialize, scratch_scope
from barsieve.sources.store import BarStore
from barsieve.sources.tables import read_index_bars, read_stock_bars, read_table

__all__ = [
    "BarReturn",
    "BarStore",
    "Extreme",
    "Factor",
    "FactorSet",
    "Latest",
    "Momentum",
    "MovingAverage",
    "Price",
    "RelativeStrength",
    "Sessions",
    "Supplied",
    "UptrendScreen",
    "all_of",
    "among_top",
    "apply_per_symbol",
    "indicator",
    "materialize",
    "read_index_bars",
    "read_stock_bars",
    "read_table",
    "scratch_scope",
]
