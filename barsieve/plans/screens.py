"""Single-date screens: the eight-rule screen, its per-rule report and user-defined rules."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import add
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.arguments import as_date, require_choice
from barsieve.operators.factor_set import FactorSet, Supplied
from barsieve.operators.factors import MovingAverage, Price, create_factor
from barsieve.operators.ranking import among_top
from barsieve.operators.saved_rules import RuleError, RuleCompiler, find_rule_matches
from barsieve.operators.uptrend import UptrendScreen
from barsieve.plans.snapshots import align_factors
from barsieve.schemas import BAR_KEY
from barsieve.sources.reports import append_new
from barsieve.sources.scratch import materialize, allocate_output_dir
from barsieve.sources.tables import read_index_bars, read_stock_bars, read_table

_log = logging.getLogger(__name__)

# A factor to register, as (name, kind, settings).
FactorSpec = tuple[str, str, Mapping[str, Any]]

_EXAMPLE_FACTORS = (
    ("close", "field", {"field": "close"}),
    ("volume", "field", {"field": "volume"}),
    *(
        (f"sma{window}", "average", {"window": window})
        for window in (20, 50, 75, 150, 200)
    ),
    ("high13", "extreme", {"field": "high", "weeks": 13}),
    ("high52", "extreme", {"field": "high", "weeks": 52}),
    ("low52", "extreme", {"field": "low", "weeks": 52}),
    ("sma_momentum", "momentum", {"period": 20}),
)

_LIQUID_NEAR_HIGH_RULE = """{"op": "and", "args": [
  {"op": "gt", "args": [{"op": "factor", "name": "volume"}, {"op": "constant", "value": 5000}]},
  {"op": "gt", "args": [{"op": "factor", "name": "close"}, {"op": "factor", "name": "sma20"}]},
  {"op": "gt", "args": [{"op": "factor", "name": "close"}, {"op": "mult", "args": [
    {"op": "constant", "value": 0.875}, {"op": "factor", "name": "high13"}]}]}
]}"""


def trend_screen(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Select the symbols that pass all eight uptrend rules on the latest stored date."""
    return settings.latest_picks(
        read_stock_bars(spark, data_dir), read_index_bars(spark, data_dir)
    )


def trend_screen_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | str = "2024-03-31",
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Run the eight-rule screen as of a past date."""
    bars = read_stock_bars(spark, data_dir)
    index_bars = read_index_bars(spark, data_dir)
    return settings.latest_picks(bars, index_bars, as_date(as_of))


def rule_report(
    spark: SparkSession, data_dir: str, *, settings: UptrendScreen = UptrendScreen()
) -> DataFrame:
    """Report which of the eight rules each current symbol passes."""
    snapshot = materialize(align_factors(spark, data_dir, settings=settings))
    rules = {
        **settings.price_rules(),
        "r8": among_top(snapshot, F.col("rs"), settings.top_k),
    }
    rule_results = [
        F.coalesce(rule, F.lit(False)).alias(name) for name, rule in rules.items()
    ]
    passed_count = reduce(add, (F.col(name).cast("int") for name in rules))
    return snapshot.select(*BAR_KEY, *rule_results).withColumn(
        "rules_passed", passed_count
    )


def saved_screens(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[FactorSpec] = (),
    user_factors: Sequence[str] = (),
    store_dir: str | None = None,
    settings: UptrendScreen = UptrendScreen(),
) -> DataFrame:
    """Evaluate all saved rules on the eight built-in factors, ``factors`` and ``user_factors``.

    Invalid rules are logged, reported in ``store_dir/invalid_screens`` and skipped.
    """
    factor_set = _register_factors(
        settings.factors(read_index_bars(spark, data_dir)), factors, spark, data_dir
    )
    if user_factors:
        factor_values = read_table(spark, data_dir, "user_factors")
        for name in user_factors:
            factor_set = factor_set.register(name, Supplied(factor_values, name))
    snapshot = materialize(factor_set.snapshot(read_stock_bars(spark, data_dir)))
    report_path = f"{store_dir or allocate_output_dir(spark, 'store')}/invalid_screens"
    return find_rule_matches(
        snapshot,
        _compile_valid_rules(_read_saved_rules(spark, data_dir), snapshot, report_path),
    )


def registered_factor_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[FactorSpec] = _EXAMPLE_FACTORS,
    rules: Sequence[str | dict] = (_LIQUID_NEAR_HIGH_RULE,),
    shown: Sequence[str] = ("volume", "sma20", "sma75", "high13"),
    store_dir: str | None = None,
) -> DataFrame:
    """Evaluate saved and caller-supplied rules on factors registered by the caller.

    Each factor is ``(name, kind, settings)``, and rules can reference only these names. The kinds
    are ``field``, ``average``, ``extreme``, ``momentum`` and ``relative_strength``. ``rules`` use
    the saved-rule format and are numbered from 0. Each match includes its ``origin`` and the
    factors in ``shown``. Invalid rules are reported in ``store_dir/invalid_rules`` and skipped.
    """
    factor_set = _register_factors(FactorSet({}), factors, spark, data_dir)
    for name in shown:
        require_choice("factor to show", name, factor_set.names)
    snapshot = materialize(factor_set.snapshot(read_stock_bars(spark, data_dir)))
    report_dir = f"{store_dir or allocate_output_dir(spark, 'store')}/invalid_rules"

    def evaluate_rules(
        origin: str, raw_rules: Iterable[tuple[int, str | None]]
    ) -> DataFrame:
        valid_rules = _compile_valid_rules(
            raw_rules, snapshot, f"{report_dir}/origin={origin}"
        )
        return find_rule_matches(snapshot, valid_rules, shown).select(
            F.lit(origin).alias("origin"), "*"
        )

    caller_rules = enumerate(
        rule if isinstance(rule, str) else json.dumps(rule) for rule in rules
    )
    return evaluate_rules("saved", _read_saved_rules(spark, data_dir)).union(
        evaluate_rules("caller", caller_rules)
    )


def _register_factors(
    known: FactorSet, specs: Sequence[FactorSpec], spark: SparkSession, data_dir: str
) -> FactorSet:
    for name, kind, settings in specs:
        factor = create_factor(kind, settings, lambda: read_index_bars(spark, data_dir))
        known = known.register(name, factor)
    return known


def _read_saved_rules(
    spark: SparkSession, data_dir: str
) -> Iterable[tuple[int, str | None]]:
    # Rules are handwritten and compiled into the query plan, so they are read on the driver.
    screens = read_table(spark, data_dir, "saved_screens")
    return screens.select("screen_id", "rule_json").toLocalIterator()


def _compile_valid_rules(
    raw_rules: Iterable[tuple[int, str | None]], snapshot: DataFrame, report_path: str
) -> dict[int, Column]:
    """Compile rules against the snapshot, keyed by screen ID. Log and report invalid rules."""
    compiler = RuleCompiler(
        snapshot, [name for name in snapshot.columns if name not in BAR_KEY]
    )
    rules, invalid_rules = {}, []
    for screen_id, rule_json in raw_rules:
        try:
            rules[screen_id] = compiler.read(rule_json)
        except RuleError as error:
            _log.warning("skipping screen %s: %s", screen_id, error)
            invalid_rules.append({"screen_id": screen_id, "reason": str(error)})
    if invalid_rules:
        report = snapshot.sparkSession.createDataFrame(
            pa.Table.from_pylist(invalid_rules)
        )
        append_new(report, report_path, report.columns)
    return rules


def growth_screen(spark: SparkSession, data_dir: str, *, k: int = 99) -> DataFrame:
    """Screen on a combination of user-supplied and built-in factors.

    A symbol is selected if it closed above its 50-bar moving average, has a positive ``roe``, and
    ranks in the top ``k`` of all current symbols by ``eps_growth``.
    """
    factor_values = read_table(spark, data_dir, "user_factors")
    factor_set = (
        FactorSet({"close": Price("close"), "sma50": MovingAverage(50)})
        .register("eps_growth", Supplied(factor_values, "eps_growth"))
        .register("roe", Supplied(factor_values, "roe"))
    )
    snapshot = materialize(factor_set.snapshot(read_stock_bars(spark, data_dir)))
    is_top_growth = among_top(snapshot, F.col("eps_growth"), k)
    return snapshot.filter(
        (F.col("close") > F.col("sma50")) & (F.col("roe") > 0) & is_top_growth
    )
