import json
from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql import functions as F

from barsieve import UptrendScreen, read_index_bars, read_stock_bars
from barsieve.operators.saved_rules import RuleError, RuleCompiler, find_rule_matches
from barsieve.plans import screens, single_rules, snapshots_sql
from barsieve.plans.shared_sql import DATE_WINDOW, MARKET_CTES, moving_average_sql
from tests.awkward_market import constant, factor, rule
from tests.support import (
    make_bar,
    date_range,
    make_df,
    june,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def test_price_thresholds_are_exclusive(spark):
    closes = [75, 76, 124, 125, 130, 131]
    schema = "close DOUBLE, high52 DOUBLE, low52 DOUBLE"
    df = make_df(spark, schema, [(close, 100, 100) for close in closes])
    rules = UptrendScreen().price_rules()
    assert collect_sorted_rows(df.filter(rules["r6"]), "close") == [(131,)]
    assert collect_sorted_rows(df.filter(rules["r7"]), "close") == [(76,), (124,)]


def test_single_date_picks_match_history_with_custom_settings(
    spark, sample_dir, either_plan
):
    settings = UptrendScreen(
        10, 30, 60, 13, 5, 1.05, 0.8, 1.2, top_k=40, benchmark="growth"
    )
    stock_df = read_stock_bars(spark, sample_dir)
    index_df = read_index_bars(spark, sample_dir)
    day = date(2024, 2, 15)
    picks_df = settings.latest_picks(stock_df, index_df, day)
    assert picks_df.columns[3:8] == ["sma10", "sma30", "sma60", "high13", "low13"]
    history_df = settings.picks_by_date(stock_df, index_df)
    assert (
        collect_sorted_rows(picks_df)
        == collect_sorted_rows(history_df.filter(F.col("dt") == day))
        != []
    )


def reference_matching_codes(node, rows):
    """Evaluate a rule row by row and return the matching codes. Raise if the rule is malformed."""

    def evaluate_operand(operand, row):
        if operand["op"] == "mult":
            left, right = (evaluate_operand(arg, row) for arg in operand["args"])
            return None if None in (left, right) else left * right
        return row[operand["name"]] if operand["op"] == "factor" else operand["value"]

    if node["op"] == "and":
        return set.intersection(
            *(reference_matching_codes(arg, rows) for arg in node["args"])
        )
    left, right = node["args"]
    evaluated_rows = [
        (evaluate_operand(left, row), evaluate_operand(right, row), row["code"])
        for row in rows
    ]
    non_null_rows = [values for values in evaluated_rows if None not in values]
    if node["op"] == "topk":
        if right["value"] < 1:
            raise ValueError(right)
        ranked = sorted((-x, code) for x, _, code in non_null_rows)
        return {code for _, code in ranked[: int(right["value"])]}
    sign = {"gt": 1, "lt": -1}[node["op"]]
    return {code for x, y, code in non_null_rows if sign * x > sign * y}


def test_saved_screens_match_row_by_row_evaluation(spark, data_dir, store_dir):
    rows = run_sql(data_dir, snapshots_sql.LATEST_FACTORS).to_pylist()
    expected, invalid_ids = [], []
    for screen in run_sql(data_dir, "FROM saved_screens").to_pylist():
        try:
            codes = reference_matching_codes(json.loads(screen["rule_json"]), rows)
        except (KeyError, TypeError, ValueError):
            invalid_ids.append((screen["screen_id"],))
        else:
            expected += [(screen["screen_id"], rows[0]["dt"], code) for code in codes]
    assert collect_sorted_rows(
        screens.saved_screens(spark, data_dir, store_dir=store_dir)
    ) == sorted(expected)
    report_df = spark.read.parquet(f"{store_dir}/invalid_screens")
    assert collect_sorted_rows(report_df, "screen_id") == sorted(invalid_ids)


def test_saved_rules_can_use_user_factor_once_registered(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stock_bars=[make_bar(june(3), code, 1) for code in "AB"],
        user_factors=[(1, "roe", june(1), "A", 0.1), (2, "roe", june(1), "B", 0.2)],
        saved_screens=[(7, None, json.dumps(rule("topk", factor("roe"), constant(1))))],
    )
    assert collect_sorted_rows(screens.saved_screens(spark, data_dir)) == []
    picks_df = screens.saved_screens(spark, data_dir, user_factors=["roe"])
    assert collect_sorted_rows(picks_df) == [(7, june(3), "B")]


@pytest.fixture
def snapshot(spark):
    rows = [(june(3), "A", 60), (june(3), "B", 0)]
    return make_df(spark, "dt DATE, code STRING, close DOUBLE", rows)


CLOSE = factor("close")


@pytest.mark.parametrize(
    ("malformed", "reason"),
    [
        ([], "expected a condition"),
        (rule("or", rule("gt", CLOSE, CLOSE)), "expected a condition"),
        (rule("and", CLOSE), "expected a condition"),
        (rule("gt", CLOSE, CLOSE, CLOSE), "3 argument"),
        (rule("gt", rule("gt", CLOSE, CLOSE), CLOSE), "expected a value"),
        (rule("gt", CLOSE, constant("1")), "expected a value"),
        (rule("gt", CLOSE, constant(True)), "expected a value"),
        (rule("gt", CLOSE, constant(float("nan"))), "invalid JSON"),
        (rule("gt", CLOSE, factor("code")), "unknown factor"),
        (rule("topk", CLOSE, constant(2.5)), "positive whole"),
        (rule("topk", CLOSE, CLOSE), "topk"),
    ],
)
def test_malformed_rules_raise_descriptive_errors(snapshot, malformed, reason):
    with pytest.raises(RuleError, match=reason):
        RuleCompiler(snapshot, ["close"]).read(json.dumps(malformed))


def test_large_rule_set_is_fully_evaluated(snapshot):
    rules = {threshold: F.col("close") > threshold for threshold in range(120)}
    assert collect_sorted_rows(
        find_rule_matches(snapshot, rules), "screen_id", "code"
    ) == [(n, "A") for n in range(60)]


def build_nested_rule_json(op, operands, innermost):
    """Build JSON for a right-nested rule of the form op(a, op(b, ... innermost))."""
    prefixes = [
        f'{{"op": "{op}", "args": [{json.dumps(operand)}, ' for operand in operands
    ]
    return "".join(prefixes) + json.dumps(innermost) + "]}" * len(prefixes)


def test_deeply_nested_rules_run_alongside_simple_rules(spark, tmp_path, store_dir):
    identity_expr = build_nested_rule_json(
        "mult", map(constant, [2, 0.5] * 1_000), CLOSE
    )
    # Evaluated as written, a close of 60 overflows before the 0.5 multipliers are applied.
    overflow_expr = build_nested_rule_json(
        "mult", map(constant, [0.5] * 1_100 + [2] * 1_100), CLOSE
    )
    min_price_rules = (rule("gt", CLOSE, constant(i / 1_000)) for i in range(10_000))
    json_rules = [
        json.dumps(rule("lt", CLOSE, constant(1))),
        f'{{"op": "gt", "args": [{identity_expr}, {json.dumps(constant(59))}]}}',
        f'{{"op": "topk", "args": [{identity_expr}, {json.dumps(constant(1))}]}}',
        f'{{"op": "gt", "args": [{overflow_expr}, {json.dumps(constant(1e300))}]}}',
        build_nested_rule_json("and", min_price_rules, rule("lt", CLOSE, constant(61))),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stock_bars=[
            make_bar(june(3), "A", 60),
            make_bar(june(3), "B", 0),
            make_bar(june(3), "C", None),
        ],
        saved_screens=[(i, None, rule_json) for i, rule_json in enumerate(json_rules)],
    )
    picks_df = screens.saved_screens(spark, data_dir, store_dir=store_dir)
    assert collect_sorted_rows(picks_df, "screen_id", "code") == list(
        enumerate("BAAAA")
    )


@pytest.mark.parametrize(
    "tail", ["", "]", "}}", "} []", '} "', ', "x": [1}}', ', "x": [[1] [2]]}']
)
def test_invalid_json_is_rejected_at_any_depth(snapshot, tail):
    unclosed_json = json.dumps(
        {"note": ['{[\\"', {}], **rule("gt", CLOSE, constant(1))}
    )[:-1]
    compiler = RuleCompiler(snapshot, ["close"])
    assert collect_sorted_rows(
        snapshot.filter(compiler.read(unclosed_json + "}")), "code"
    ) == [("A",)]
    with pytest.raises(RuleError, match="invalid JSON"):
        compiler.read(unclosed_json + tail)


def test_registered_factors_replace_built_in_factors(spark, data_dir):
    rows = run_sql(
        data_dir,
        f"""WITH {MARKET_CTES}
        SELECT dt, code, "close", volume, sma50, sma150, sma200, high52, low52, sma_momentum,
          {moving_average_sql(20)} AS sma20, {moving_average_sql(75)} AS sma75,
          max(high) OVER (w RANGE INTERVAL 90 DAYS PRECEDING) AS high13
        FROM history {DATE_WINDOW} QUALIFY dt = (SELECT max(dt) FROM stocks)""",
    ).to_pylist()
    near_high = rule("gt", CLOSE, rule("mult", constant(0.875), factor("high13")))
    is_liquid = rule("gt", factor("volume"), constant(5000))
    above_sma20 = rule("gt", CLOSE, factor("sma20"))
    json_rules = {
        ("caller", 0): json.dumps(rule("and", is_liquid, above_sma20, near_high))
    }
    for screen in run_sql(data_dir, "FROM saved_screens").to_pylist():
        json_rules["saved", screen["screen_id"]] = screen["rule_json"]
    expected = []
    output_columns = ("dt", "code", "volume", "sma20", "sma75", "high13")
    for key, rule_json in json_rules.items():
        with suppress(KeyError, TypeError, ValueError):
            codes = reference_matching_codes(json.loads(rule_json), rows)
            expected += [
                (*key, *map(row.get, output_columns))
                for row in rows
                if row["code"] in codes
            ]
    assert collect_sorted_rows(
        screens.registered_factor_screen(spark, data_dir)
    ) == sorted(expected)


def test_screens_accept_custom_factors_rules_and_settings(spark, tmp_path, store_dir):
    days = date_range(june(3), 2)
    data_dir = write_tables(
        tmp_path / "data",
        stock_bars=[make_bar(day, "A", day.day, volume=7) for day in days]
        + [make_bar(days[1], "B", 1)],
        index_bars=[make_bar(day, "other", day.day) for day in days],
        saved_screens=[
            (7, None, json.dumps(rule("gt", factor("volume"), constant(5))))
        ],
    )
    volume_factor = ("volume", "field", {"field": "volume"})
    assert collect_sorted_rows(
        screens.saved_screens(spark, data_dir, factors=[volume_factor])
    ) == [(7, days[1], "A")]
    picks_df = screens.registered_factor_screen(
        spark,
        data_dir,
        factors=[("power", "relative_strength", {"benchmark": "other"})],
        rules=["{", rule("gt", factor("power"), constant(0))],
        shown=["power"],
        store_dir=store_dir,
    )
    assert collect_sorted_rows(picks_df) == [("caller", 1, days[1], "A", 1.0)]
    report_df = spark.read.parquet(f"{store_dir}/invalid_rules")
    assert collect_sorted_rows(report_df, "origin", "screen_id") == [
        ("caller", 0),
        ("saved", 7),
    ]
    with pytest.raises(ValueError, match="cannot take"):
        screens.registered_factor_screen(
            spark, data_dir, factors=[("x", "average", {"span": 3})]
        )
    above_sma_df = single_rules.above_short_average(
        spark, data_dir, settings=UptrendScreen(fast_window=2)
    )
    assert collect_sorted_rows(above_sma_df, "code", "sma2") == [("A", 3.5)]
