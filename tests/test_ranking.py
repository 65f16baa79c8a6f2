import math
import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from barsieve import among_top, limits
from barsieve.operators.ranking import (
    rating,
    top_per_group,
    top_symbols,
    with_rank_counts,
)
from barsieve.operators.slicing import with_slices
from tests.support import make_df, june, collect_sorted_rows

SCHEMA = "dt DATE, code STRING, value DOUBLE"


@pytest.fixture
def snapshot(spark):
    values = {"A": 3.0, "C": 2.0, "B": 2.0, "D": None, "E": math.nan}
    return make_df(
        spark, SCHEMA, [(june(3), code, value) for code, value in values.items()]
    )


@pytest.fixture(scope="module")
def crowded():
    """Return rows heavily skewed to one of two dates, with about a third of the symbols tied."""
    rng = random.Random(1)
    values = [
        rng.choice([0.0, -0.0, *(rng.gauss(0, 1) ** 5 for _ in range(4))])
        for _ in range(3000)
    ]
    rows = [(june(3), f"{i:04d}", value) for i, value in enumerate(values)]
    return [*rows, (june(3), "top", math.inf), (june(4), "alone", -1.0)]


@pytest.mark.parametrize(("k", "expected"), [(2, "AB"), (5, "ABC"), (10**30, "ABC")])
def test_top_k_rule_skips_null_and_nan_and_breaks_ties_by_code(snapshot, k, expected):
    picks_df = snapshot.filter(among_top(snapshot, F.col("value"), k))
    assert collect_sorted_rows(picks_df, "code") == [(code,) for code in expected]


def test_ranking_is_computed_before_other_filters(snapshot):
    picks_df = snapshot.filter(F.col("value") < 3).filter(
        among_top(snapshot, F.col("value"), 2)
    )
    assert collect_sorted_rows(picks_df, "code") == [("B",)]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_operators_agree_and_treat_negative_zero_as_zero(
    spark, crowded, either_plan, k
):
    df = make_df(spark, SCHEMA, crowded[:-1]).repartition(5)
    top_codes = [
        code
        for _, code, _ in sorted(crowded[:-1], key=lambda row: (-row[2], row[1]))[:k]
    ]
    assert collect_sorted_rows(top_per_group(df, "value", k), "place", "code") == list(
        enumerate(top_codes, 1)
    )
    assert {row.code for row in top_symbols(df, "value", k).collect()} == set(top_codes)
    picks_df = df.filter(among_top(df, F.col("value"), k))
    assert {row.code for row in picks_df.collect()} == set(top_codes)


def test_rank_counts_use_strictly_lower_values(spark, crowded, either_plan):
    days = (june(3), june(4))
    values_by_date = {
        day: sorted(row[2] for row in crowded if row[0] == day) for day in days
    }
    expected = [
        (code, bisect_left(values_by_date[day], x), len(values_by_date[day]))
        for day, code, x in crowded
    ]
    ranked_df = with_rank_counts(
        make_df(spark, SCHEMA, [*crowded, (june(3), "none", None)]), "value"
    )
    assert collect_sorted_rows(ranked_df, "code", "lower", "peers") == sorted(expected)
    extremes_df = ranked_df.filter(F.col("code").isin("alone", "top")).select(
        "code", rating()
    )
    assert collect_sorted_rows(extremes_df) == [("alone", 1), ("top", 99)]


def test_slices_are_ordered_and_only_single_value_slices_are_oversized(
    spark, crowded, large_plans
):
    spark.conf.set(limits.TASK_ROWS, 100)
    spark.conf.unset(limits.BROADCAST_ROWS)
    sliced_df = with_slices(
        make_df(spark, SCHEMA, crowded[:-1]), ["dt"], "value", "code"
    )
    slice_stats = collect_sorted_rows(
        sliced_df.groupBy("_slice").agg(F.min("value"), F.max("value"), F.count("*"))
    )
    assert all(prev[2] < curr[1] for prev, curr in zip(slice_stats, slice_stats[1:]))
    assert all(low == high for slice_id, low, high, _ in slice_stats if slice_id % 2)
    assert max(size for slice_id, _, _, size in slice_stats if slice_id % 2 == 0) <= 200


def test_ranking_scales_to_tens_of_thousands_of_slices_per_date(spark, large_plans):
    spark.conf.unset(limits.BROADCAST_ROWS)
    num_rows = 100_000
    df = spark.range(num_rows).selectExpr(
        "1 AS dt", "string(id) AS code", "double(id) AS value"
    )
    assert with_rank_counts(df, "value").filter("lower = value").count() == num_rows
