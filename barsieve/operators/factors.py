"""Factor types that can be computed from a symbol's bars.

Each factor has two implementations, because they need different query plans: a window expression
that computes a value for every bar, and an aggregate that computes only the latest value. To add
a type, subclass ``Factor`` and register an instance in a ``FactorSet``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.arguments import require_choice, require_count
from barsieve.functions import series
from barsieve.functions.dates import date_literal
from barsieve.functions.numeric import bar_return, finite
from barsieve.operators.calendar import Sessions
from barsieve.operators.extremes import with_rolling_extremes
from barsieve.schemas import BENCHMARK, FIGURES


@dataclass(frozen=True)
class Latest:
    """The aggregate expression for a factor's latest value, and the lookback it requires.

    ``value`` aggregates one symbol's bars, which have an ``age`` of 0 for the newest, 1 for the one
    before and so on. It may read the last ``bars`` bars and any bars in the last ``days`` days.
    """

    value: Column
    bars: int = 1
    days: int = 1


class Factor(ABC):
    """Base class for a numeric value computed per symbol and date."""

    # Factors with a custom sort order are prepared first, so that the others share the last sort.
    reorders_bars = False

    def prepare(self, bars: DataFrame, name: str) -> DataFrame:
        """Add the helper columns that ``history`` reads."""
        return bars

    @abstractmethod
    def history(self, name: str) -> Column:
        """Return the expression evaluated on every prepared bar. It must not look ahead."""

    @abstractmethod
    def latest(self, sessions: Sessions) -> Latest:
        """Return the aggregate and lookback for the value on the last date in ``sessions``."""


@dataclass(frozen=True)
class Price(Factor):
    """A raw bar field, such as close or volume."""

    field: str = "close"

    def __post_init__(self):
        require_choice("field", self.field, FIGURES)

    def history(self, name: str) -> Column:
        return F.col(self.field)

    def latest(self, sessions: Sessions) -> Latest:
        return Latest(_at_age(self.field, 0))


@dataclass(frozen=True)
class MovingAverage(Factor):
    """Mean of a field over the last ``window`` bars; null if any value is missing."""

    window: int
    field: str = "close"

    def __post_init__(self):
        require_count("window", self.window)
        require_choice("field", self.field, FIGURES)

    def prepare(self, bars: DataFrame, name: str) -> DataFrame:
        sums = series.block_sums(self.field, self.window)
        return bars if sums.keys() <= set(bars.columns) else bars.withColumns(sums)

    def history(self, name: str) -> Column:
        return series.moving_average(self.field, self.window)

    def latest(self, sessions: Sessions) -> Latest:
        values = F.when(F.col("age") < self.window, finite(F.col(self.field)))
        mean = F.when(F.count(values) == self.window, F.sum(values) / self.window)
        return Latest(mean, bars=self.window)


@dataclass(frozen=True)
class Extreme(Factor):
    """Highest high or lowest low of the last ``weeks`` calendar weeks, allowing partial windows."""

    field: str
    weeks: int = 52

    reorders_bars = True

    def __post_init__(self):
        require_choice("field", self.field, ("high", "low"))
        require_count("weeks", self.weeks)

    def prepare(self, bars: DataFrame, name: str) -> DataFrame:
        high_name = f"_high_{self.weeks}"
        low_name = f"_low_{self.weeks}"
        if high_name in bars.columns:
            return bars
        return with_rolling_extremes(bars, 7 * self.weeks, high_name, low_name)

    def history(self, name: str) -> Column:
        return F.col(f"_{self.field}_{self.weeks}")

    def latest(self, sessions: Sessions) -> Latest:
        days = 7 * self.weeks
        values = F.when(
            F.datediff(date_literal(sessions.latest), "dt") < days, F.col(self.field)
        )
        return Latest(
            F.max(values) if self.field == "high" else F.min(values), days=days
        )


@dataclass(frozen=True)
class Momentum(Factor):
    """One-bar change in the close, lagged by ``period`` bars. No averaging is applied."""

    period: int = 20

    def __post_init__(self):
        require_count("period", self.period, least=0)

    def history(self, name: str) -> Column:
        return series.shift("close", self.period) - series.shift(
            "close", self.period + 1
        )

    def latest(self, sessions: Sessions) -> Latest:
        change = _at_age("close", self.period) - _at_age("close", self.period + 1)
        return Latest(change, bars=self.period + 2)


@dataclass(frozen=True)
class BarReturn(Factor):
    """Close-to-close return since the symbol's previous bar, regardless of date gaps."""

    def prepare(self, bars: DataFrame, name: str) -> DataFrame:
        return with_returns(bars, f"_return_{name}")

    def history(self, name: str) -> Column:
        return F.col(f"_return_{name}")

    def latest(self, sessions: Sessions) -> Latest:
        return Latest(_return_on(sessions.latest), bars=2)


@dataclass(frozen=True, eq=False)
class RelativeStrength(Factor):
    """The symbol's one-bar return divided by the benchmark's return on the same date.

    The ratio is not sign-adjusted: when the index falls, falling stocks score highest. The value
    is null when the index is flat or has no bar. The latest value uses the latest date present in
    both tables, so that a screen still works while the index is a session behind.
    """

    index_bars: DataFrame
    benchmark: str = BENCHMARK

    def prepare(self, bars: DataFrame, name: str) -> DataFrame:
        returns = benchmark_returns(self.index_bars, self.benchmark).toDF(
            "dt", f"_index_{name}"
        )
        return with_returns(bars, f"_return_{name}").join(
            F.broadcast(returns), "dt", "left"
        )

    def history(self, name: str) -> Column:
        return F.try_divide(F.col(f"_return_{name}"), F.col(f"_index_{name}"))

    def latest(self, sessions: Sessions) -> Latest:
        shared, index_return = self.last_shared(sessions)
        strength = F.try_divide(_return_on(shared.latest), index_return)
        return Latest(strength, bars=len(sessions) - len(shared) + 2 if shared else 1)

    def last_shared(self, sessions: Sessions) -> tuple[Sessions, Column]:
        """Return the sessions through the last one with a benchmark bar, and that bar's return."""
        benchmark_bars = self.index_bars.filter(F.col("code") == self.benchmark)
        # Safe to collect: one series has at most one bar a day, so it is as small as ``sessions``.
        closes = dict(benchmark_bars.select("dt", "close").collect())
        day = max(closes.keys() & set(sessions.dates), default=date.min)
        previous_day = max((dt for dt in closes if dt < day), default=None)
        close, previous_close = (
            F.lit(closes.get(dt)).cast("double") for dt in (day, previous_day)
        )
        return sessions.through(day), bar_return(close, previous_close)


def with_returns(bars: DataFrame, name: str) -> DataFrame:
    """Add the close-to-close return, which is 0 on each symbol's first bar."""
    with_previous = bars.withColumn(name, series.shift("close"))
    return with_previous.withColumn(name, bar_return(F.col("close"), F.col(name)))


def benchmark_returns(index_bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the benchmark's ``(dt, index_return)``. At one row a day, it is safe to broadcast."""
    benchmark_bars = index_bars.filter(F.col("code") == benchmark)
    return with_returns(benchmark_bars, "index_return").select("dt", "index_return")


# Registry of indicator constructors by name. Each takes a window and a field.
INDICATORS: dict[str, Callable[[int, str], Factor]] = {"sma": MovingAverage}


def indicator(name: str, field: str, window: int) -> Factor:
    """Create the named indicator over ``field``. Raise if the name is unknown."""
    require_choice("indicator", name, tuple(INDICATORS))
    return INDICATORS[name](window, field)


def create_factor(
    kind: str, settings: Mapping[str, Any], read_index_bars: Callable[[], DataFrame]
) -> Factor:
    """Create a factor from config, such as ``"average", {"window": 20, "field": "volume"}``.

    ``settings`` are passed to the factor's constructor. The index is read only if it is needed.
    """
    factories = {
        "field": Price,
        "average": MovingAverage,
        "extreme": Extreme,
        "momentum": Momentum,
        "relative_strength": lambda **kwargs: RelativeStrength(
            read_index_bars(), **kwargs
        ),
    }
    require_choice("kind of factor", kind, tuple(factories))
    try:
        return factories[kind](**settings)
    except TypeError as error:
        raise ValueError(
            f"a factor of kind {kind!r} cannot take {dict(settings)}"
        ) from error


def _at_age(field: str, age: int) -> Column:
    return F.max(F.when(F.col("age") == age, F.col(field)))


def _return_on(day: date | None) -> Column:
    """Build an aggregate for the symbol's return on ``day``; null if it has no bar that day."""
    dt, target_date = F.col("dt"), date_literal(day)
    close = F.max(F.when(dt == target_date, F.col("close")))
    previous_close = F.max_by("close", F.when(dt < target_date, dt))
    return F.when(F.bool_or(dt == target_date), bar_return(close, previous_close))
