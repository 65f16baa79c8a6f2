"""The eight-rule screen for symbols in an established uptrend."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.arguments import require_count
from barsieve.functions.series import bar_number
from barsieve.limits import broadcast_if_small, is_small_table
from barsieve.operators.calendar import Sessions
from barsieve.operators.factor_set import FactorSet
from barsieve.operators.factors import (
    Extreme,
    Momentum,
    MovingAverage,
    Price,
    RelativeStrength,
)
from barsieve.operators.ranking import top_per_group, top_symbols
from barsieve.schemas import BAR_KEY, BENCHMARK
from barsieve.sources.scratch import materialize

_WINDOW_SETTINGS = ("fast_window", "medium_window", "slow_window", "weeks")

# Largest top-k result collected to the driver so that its codes can be pushed down to the scan.
_MAX_LISTED_SYMBOLS = 2_000


def all_of(rules: Iterable[Column]) -> Column:
    """Combine one or more rules with AND, using a balanced tree to limit expression depth."""
    rules = list(rules)
    if not rules:
        raise ValueError("at least one rule is needed")
    mid = len(rules) // 2
    return all_of(rules[:mid]) & all_of(rules[mid:]) if mid else rules[0]


def relative_strength_history(
    bars: DataFrame, index_bars: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return ``(dt, code, rs)`` for every bar."""
    rs_factors = FactorSet({"rs": RelativeStrength(index_bars, benchmark)})
    return rs_factors.history(bars).select(*BAR_KEY, "rs")


@dataclass(frozen=True)
class UptrendScreen:
    """Window lengths, thresholds and benchmark for the uptrend screen.

    Seven rules use a symbol's own prices. The eighth requires its relative strength to be in the
    ``top_k`` of all symbols, ranked before the other rules apply. A null value fails a rule.
    """

    fast_window: int = 50
    medium_window: int = 150
    slow_window: int = 200
    weeks: int = 52
    momentum_period: int = 20
    low_multiple: float = 1.3
    high_floor: float = 0.75
    high_ceiling: float = 1.25
    top_k: int = 99
    benchmark: str = BENCHMARK

    def __post_init__(self):
        for name in (*_WINDOW_SETTINGS, "top_k"):
            require_count(name, getattr(self, name))
        require_count("momentum_period", self.momentum_period, least=0)

    @property
    def windows(self) -> tuple[int, int, int]:
        return self.fast_window, self.medium_window, self.slow_window

    def price_factors(self) -> FactorSet:
        """Return the seven factors that need no benchmark, named after their window lengths."""
        return FactorSet(
            {
                "close": Price("close"),
                **{f"sma{window}": MovingAverage(window) for window in self.windows},
                f"high{self.weeks}": Extreme("high", self.weeks),
                f"low{self.weeks}": Extreme("low", self.weeks),
                "sma_momentum": Momentum(self.momentum_period),
            }
        )

    def factors(self, index_bars: DataFrame) -> FactorSet:
        """Return the seven price factors plus relative strength."""
        return self.price_factors().register(
            "rs", RelativeStrength(index_bars, self.benchmark)
        )

    def price_rules(self, thresholds: Column | None = None) -> dict[str, Column]:
        """Return rules ``r1`` to ``r7`` as predicates over the ``price_factors`` columns.

        ``thresholds`` is an optional struct column that overrides the same-named threshold settings.
        """
        settings = asdict(self) if thresholds is None else thresholds
        close = F.col("close")
        fast, medium, slow = (F.col(f"sma{window}") for window in self.windows)
        high = F.col(f"high{self.weeks}")
        low = F.col(f"low{self.weeks}")
        return {
            "r1": (close > medium) & (close > slow),
            "r2": medium > slow,
            "r3": F.col("sma_momentum") > 0,
            "r4": (fast > medium) & (fast > slow),
            "r5": close > fast,
            "r6": close > low * settings["low_multiple"],
            "r7": (close > high * settings["high_floor"])
            & (close < high * settings["high_ceiling"]),
        }

    def passes_price_rules(self, thresholds: Column | None = None) -> Column:
        """Return a predicate that is true when all ``price_rules`` pass."""
        return all_of(self.price_rules(thresholds).values())

    def latest_leaders(
        self, bars: DataFrame, index_bars: DataFrame, sessions: Sessions | None = None
    ) -> DataFrame:
        """Return the ``top_k`` current symbols by relative strength, with ``rs``."""
        rs_snapshot = self.factors(index_bars).only("rs").snapshot(bars, sessions)
        return top_symbols(rs_snapshot, "rs", self.top_k)

    def latest_picks(
        self, bars: DataFrame, index_bars: DataFrame, as_of: date | None = None
    ) -> DataFrame:
        """Return passing symbols and their factors for the latest date, up to ``as_of`` if given.

        At most ``top_k`` symbols can pass, and relative strength needs only two bars. Large tables
        are therefore ranked first, and the long windows are computed only for the top symbols.
        """
        sessions = Sessions.of(
            bars if as_of is None else bars.filter(F.col("dt") <= as_of)
        )
        if (
            is_small_table(bars, sessions.table_rows)
            or self.top_k > _MAX_LISTED_SYMBOLS
        ):
            snapshot = self.factors(index_bars).snapshot(bars, sessions)
            return top_symbols(snapshot, "rs", self.top_k).filter(
                self.passes_price_rules()
            )
        leaders = self.latest_leaders(bars, index_bars, sessions).toArrow()
        codes = leaders["code"].to_pylist()
        return (
            self.price_factors()
            .snapshot(bars, sessions, symbols=codes)
            .join(bars.sparkSession.createDataFrame(leaders), list(BAR_KEY))
            .filter(self.passes_price_rules())
        )

    def picks_by_date(self, bars: DataFrame, index_bars: DataFrame) -> DataFrame:
        """Return passing bars and their factors for every date that has a benchmark bar."""
        candidates = _select_candidates([self], self.price_factors(), bars, index_bars)
        return candidates.filter(self.passes_price_rules()).drop("place")


def select_picks_by_variant(
    variants: Sequence[UptrendScreen],
    bars: DataFrame,
    index_bars: DataFrame,
    extra_factors: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the picks of several screens on all dates, with the screen's index as ``variant``.

    Bars are ranked once, up to the largest ``top_k``, and each factor is computed once.
    ``extra_factors`` defines additional columns over a symbol's history to return with each pick.
    """
    extra_factors = FactorSet(extra_factors or {})
    variants_by_windows = {
        (*variant.windows, variant.weeks): variant for variant in variants
    }
    factors = reduce(
        or_,
        (variant.price_factors() for variant in variants_by_windows.values()),
        extra_factors,
    )

    # Pass thresholds as data so the plan grows with the distinct window sets, not the variants.
    settings = F.col("settings")
    windows = F.array(*(settings[name] for name in _WINDOW_SETTINGS))
    predicates = [
        (windows == F.lit(list(lengths))) & variant.passes_price_rules(settings)
        for lengths, variant in variants_by_windows.items()
    ]
    return (
        _select_candidates(variants, factors, bars, index_bars)
        .withColumn("settings", F.explode(settings_array(variants)))
        .filter((F.col("place") <= settings["top_k"]) & reduce(or_, predicates))
        .select("settings.variant", *BAR_KEY, *extra_factors.names)
    )


def settings_array(variants: Sequence[UptrendScreen]) -> Column:
    """Build a literal array with one struct per screen: its index as ``variant`` and its settings."""
    sql_types = {int: "INT", float: "DOUBLE", str: "STRING"}
    ddl_fields = (
        f"{field.name}: {sql_types[type(field.default)]}"
        for field in fields(UptrendScreen)
    )
    rows = [
        {"variant": index, **asdict(variant)} for index, variant in enumerate(variants)
    ]
    schema = f"ARRAY<STRUCT<variant: INT, {', '.join(ddl_fields)}>>"
    return F.from_json(F.lit(json.dumps(rows)), schema)


def _select_candidates(
    variants: Sequence[UptrendScreen],
    factors: FactorSet,
    bars: DataFrame,
    index_bars: DataFrame,
) -> DataFrame:
    """Return each date's top-k candidates for any variant, with ``factors``, ``rs`` and ``place``.

    The result size is bounded by the number of dates, not symbols. Large tables are therefore
    ranked on the close alone first, and factors are computed only for candidate symbols.
    """
    if len({(variant.benchmark, variant.momentum_period) for variant in variants}) != 1:
        raise ValueError("variants have to share their benchmark and momentum period")
    max_k_variant = max(variants, key=lambda variant: variant.top_k)
    columns = [*BAR_KEY, *factors.names, "rs", "place"]
    row_count = bars.count()
    if is_small_table(bars, row_count):
        history = (factors | max_k_variant.factors(index_bars).only("rs")).history(
            bars, row_count
        )
        return top_per_group(history, "rs", max_k_variant.top_k).select(*columns)

    min_bars = min(max(variant.windows) for variant in variants)
    is_candidate = (bar_number() >= min_bars) & max_k_variant.price_rules()["r3"]
    prefilter_df = (
        max_k_variant.factors(index_bars)
        .only("sma_momentum", "rs")
        .history(bars, row_count)
    )
    leaders = top_per_group(
        prefilter_df.withColumn("might_pass", is_candidate), "rs", max_k_variant.top_k
    )
    leaders = materialize(leaders.filter("might_pass").select(*BAR_KEY, "rs", "place"))
    leaders = broadcast_if_small(leaders, leaders.count())
    history = factors.history(bars.join(leaders, "code", "left_semi"))
    return history.join(leaders, list(BAR_KEY)).select(*columns)
