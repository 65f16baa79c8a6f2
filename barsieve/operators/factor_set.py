"""Named factors, computed together as the columns of one table."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsieve.arguments import require_choice
from barsieve.functions.dates import date_literal
from barsieve.functions.numeric import not_nan
from barsieve.limits import broadcast_if_small, is_small_table
from barsieve.operators.as_of import get_values_as_of, join_values_as_of
from barsieve.operators.calendar import Sessions
from barsieve.operators.factors import Factor, Latest
from barsieve.operators.spreading import repartition_by_keys
from barsieve.schemas import BAR_KEY
from barsieve.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class Supplied:
    """A user-supplied factor, given as ``(seq, factor, dt, code, factor_value)`` rows."""

    values: DataFrame
    factor: str


class FactorSet:
    """A registry of named factors that rules can reference as ordinary columns.

    Each is a ``Factor`` computed from bars, a ``Supplied`` table of dated values, or a ``Column``
    derived from factors of those two kinds and from previously registered columns.
    """

    def __init__(self, factors: Mapping[str, Factor | Supplied | Column]):
        used_names = set(BAR_KEY)
        for name in factors:
            # Spark column names are case-insensitive.
            if not re.fullmatch(r"[^\W_]\w*", name) or name.lower() in used_names:
                raise ValueError(f"{name!r} is taken or cannot name a factor")
            used_names.add(name.lower())
        self._factors = dict(factors)

    @property
    def names(self) -> list[str]:
        return list(self._factors)

    def register(self, name: str, factor: Factor | Supplied | Column) -> FactorSet:
        """Return a new set with ``factor`` added."""
        if name in self._factors:
            raise ValueError(f"factor {name!r} is registered already")
        return FactorSet({**self._factors, name: factor})

    def only(self, *names: str) -> FactorSet:
        """Return a new set with only the named factors. Raise if a name is unknown."""
        for name in names:
            require_choice("factor", name, self.names)
        return FactorSet({name: self._factors[name] for name in names})

    def __or__(self, other: FactorSet) -> FactorSet:
        """Merge both sets, with ``other`` taking precedence on duplicate names."""
        return FactorSet({**self._factors, **other._factors})

    def history(self, bars: DataFrame, num_rows: int | None = None) -> DataFrame:
        """Add one column per factor to every bar. Built-in factors share one shuffle by code.

        The bars are counted to size that shuffle. If they are expensive to compute or already
        counted, pass the row count or an upper bound as ``num_rows``.
        """
        num_rows = bars.count() if num_rows is None else num_rows
        passthrough_cols = [
            column for column in bars.columns if column not in self._factors
        ]
        for values, names in self._supplied():
            bars = join_values_as_of(bars, values, names, num_rows)
        bars = repartition_by_keys(bars, num_rows, "code")
        computed = self._of_kind(Factor)
        for name in sorted(computed, key=lambda name: not computed[name].reorders_bars):
            bars = computed[name].prepare(bars, name)
        bars = bars.withColumns(
            {name: factor.history(name) for name, factor in computed.items()}
        )
        return self._with_derived(bars).select(*passthrough_cols, *self.names)

    def snapshot(
        self,
        bars: DataFrame,
        sessions: Sessions | None = None,
        *,
        symbols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return ``dt``, ``code`` and the factors for each symbol with a bar on the latest session.

        ``sessions`` are the table's dates; truncate them to get the factors as of an earlier day.
        A short list of ``symbols`` reduces the work and enables data skipping in the scan.
        """
        sessions = Sessions.of(bars) if sessions is None else sessions
        as_of = date_literal(sessions.latest)
        specs = {
            name: factor.latest(sessions)
            for name, factor in self._of_kind(Factor).items()
        }
        bars = bars.filter(F.col("dt") <= as_of)
        if symbols is not None:
            df = _latest_by_sorting(
                bars.filter(F.col("code").isin(list(symbols))), specs
            )
        elif is_small_table(bars, sessions.table_rows):
            df = _latest_by_sorting(bars, specs)
        else:
            df = _latest_by_calendar(bars, sessions, specs)
        df = df.filter(F.col("dt") == as_of)
        for values, names in self._supplied():
            df = df.join(get_values_as_of(as_of, values, names), "code", "left")
        return self._with_derived(df).select(*BAR_KEY, *self.names)

    def _of_kind(self, kind: type) -> dict:
        return {
            name: factor
            for name, factor in self._factors.items()
            if isinstance(factor, kind)
        }

    def _supplied(self) -> list[tuple[DataFrame, dict[str, str]]]:
        """Group supplied factors by source table, so that each table is read once."""
        names_by_table: dict[DataFrame, dict[str, str]] = {}
        for name, supplied in self._of_kind(Supplied).items():
            names_by_table.setdefault(supplied.values, {})[name] = supplied.factor
        return list(names_by_table.items())

    def _with_derived(self, df: DataFrame) -> DataFrame:
        for name, expr in self._of_kind(Column).items():
            df = df.withColumn(name, expr)
            if dict(df.dtypes)[name] in ("float", "double"):
                df = df.withColumn(name, not_nan(F.col(name)))
        return df


def _latest_by_calendar(
    bars: DataFrame, sessions: Sessions, specs: Mapping[str, Latest]
) -> DataFrame:
    """Compute each symbol's latest values without sorting or scanning most of the history.

    If a symbol traded in every recent session, each bar's age can be derived from its date, and
    one aggregation over the recent dates computes every factor. Only symbols with gaps fall back
    to reading and sorting their full history.
    """
    lookback_bars = max((spec.bars for spec in specs.values()), default=1)
    lookback_days = max((spec.days for spec in specs.values()), default=1)
    recent = sessions.last(lookback_bars)
    as_of = date_literal(sessions.latest)
    start_date = F.least(
        date_literal(recent.earliest), F.date_sub(as_of, lookback_days - 1)
    )
    ages = recent.to_frame(bars.sparkSession).select(
        "dt", (len(recent) - 1 - F.col("session_no")).alias("age")
    )
    bars_with_age = bars.filter(F.col("dt") >= start_date).join(
        F.broadcast(ages), "dt", "left"
    )
    has_no_gaps = (F.count("age") == len(recent)).alias("_unbroken")
    latest = materialize(
        _aggregate(bars_with_age, specs, has_no_gaps).filter(F.col("dt") == as_of)
    )
    without_gaps = latest.filter("_unbroken").drop("_unbroken")
    with_gaps = latest.filter("NOT _unbroken").select("code")
    num_with_gaps = with_gaps.count()
    if not num_with_gaps:
        return without_gaps
    fallback_bars = bars.join(
        broadcast_if_small(with_gaps, num_with_gaps), "code", "left_semi"
    )
    return without_gaps.unionByName(_latest_by_sorting(fallback_bars, specs))


def _latest_by_sorting(bars: DataFrame, specs: Mapping[str, Latest]) -> DataFrame:
    age = F.row_number().over(Window.partitionBy("code").orderBy(F.desc("dt"))) - 1
    return _aggregate(bars.withColumn("age", age), specs)


def _aggregate(
    bars_with_age: DataFrame, specs: Mapping[str, Latest], *extra: Column
) -> DataFrame:
    factor_aggs = [spec.value.alias(name) for name, spec in specs.items()]
    return bars_with_age.groupBy("code").agg(
        F.max("dt").alias("dt"), *factor_aggs, *extra
    )
