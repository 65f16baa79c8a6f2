"""Tests for physical plan properties that affect job scalability."""

import re
from datetime import date

import pytest

from barsieve import UptrendScreen, limits, read_index_bars, read_stock_bars
from barsieve.plans import histories, loading, screens, signals, snapshots, strength
from barsieve.sources.responses import parse_deduplicated, parse_strict
from barsieve.sources.tables import read_table
from tests.support import make_bar, date_range, write_tables


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def test_all_eight_factors_share_one_shuffle_of_stock_bars(spark, sample_dir, plan_of):
    factors = UptrendScreen().factors(read_index_bars(spark, sample_dir))
    history_df = factors.history(read_stock_bars(spark, sample_dir))
    stock_plan, index_plan = plan_of(history_df.select(*factors.names)).split(
        "BroadcastExchange"
    )
    assert stock_plan.count("Exchange") == 1
    assert stock_plan.count("Sort [") == 3
    assert "FileScan parquet [dt,code,high,low,close]" in stock_plan
    assert "(code = kospi)" in index_plan
    assert not re.search("Python|Pandas|Arrow", stock_plan)


@pytest.mark.parametrize(
    "job", [histories.weekly_bars, signals.uptrend_spells, signals.sma_crossovers]
)
def test_downstream_operations_reuse_window_partitioning(
    spark, sample_dir, plan_of, job
):
    assert plan_of(job(spark, sample_dir)).count("Exchange hashpartitioning") == 1


def test_large_screen_pushes_down_filter_on_leader_codes(
    spark, sample_dir, large_plans, plan_of
):
    plan = plan_of(screens.trend_screen(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"PushedFilters: .*In\(code", plan)


def test_top_k_applies_partial_limit_before_each_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(strength.strongest_by_date(spark, sample_dir))
    partial_limits = re.findall(
        r"Exchange hashpartitioning\(dt.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert len(partial_limits) == 2


def test_large_ranking_partitions_by_date_and_slice(
    spark, sample_dir, large_plans, plan_of
):
    plan = plan_of(strength.rs_rating(spark, sample_dir))
    assert re.findall(r"hashpartitioning\((\w+, \w+)", plan) == ["dt, _slice"]


def test_dataframe_over_row_limit_is_not_broadcast(spark):
    df = spark.range(3)
    assert (
        limits.broadcast_if_small(df, limits.limit(spark, limits.BROADCAST_ROWS) + 1)
        is df
    )


def test_response_body_is_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(
        parse_strict(read_table(spark, sample_dir, "stock_responses"), "stock")
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_only_duplicate_response_bodies_are_shuffled(spark, sample_dir, plan_of):
    plan = plan_of(
        parse_deduplicated(
            read_table(spark, sample_dir, "stock_responses"), lambda df: df
        )
    )
    non_duplicate_plan = plan[: plan.index("FileScan")]
    assert "LeftAnti" in non_duplicate_plan
    assert "Exchange" not in non_duplicate_plan and "Sort" not in plan


def test_latest_prices_scan_is_pruned_to_one_partition(
    spark, tmp_path, store_dir, plan_of
):
    bars = [make_bar(day, "A", 1) for day in date_range(date(2024, 6, 3), 3)]
    loading.write_bars(
        spark, write_tables(tmp_path / "data", stock_bars=bars), store_dir=store_dir
    )
    prices_df = snapshots.price_factor(spark, store_dir, fields=["close"])
    assert re.search(r"PartitionFilters: \[[^]]*2024-06-05", plan_of(prices_df))
    assert prices_df.count() == 1
