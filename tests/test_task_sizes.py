"""Test that task counts scale with input size without changing job results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barsieve import limits
from barsieve.operators.spreading import repartition_by_keys, repartition_skewed_groups
from barsieve.plans import (
    backtests,
    backtests_sql,
    estimates,
    histories,
    histories_sql,
    inspection,
    inspection_sql,
    loading,
    loading_sql,
    models,
    signals,
    signals_sql,
)
from barsieve.sources.tables import read_table
from barsieve.streaming import updates, updates_sql
from tests.support import (
    assert_same_rows,
    make_bar,
    date_range,
    june,
    run_sql,
    update,
    write_tables,
)

# Tasks per core: each table takes this many waves of tasks to process.
TASK_WAVES = 2


@pytest.fixture
def tasks(spark):
    yield TASK_WAVES * spark.sparkContext.defaultParallelism
    spark.conf.unset(limits.SHUFFLE_ROWS)


@pytest.fixture
def sorted_joins(spark):
    """Disable automatic broadcast joins, which the small test tables would otherwise trigger."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def run_in_waves(spark, awkward_dir, tasks, monkeypatch, capsys):
    """Run a job with shuffles sized for ``tasks`` tasks and return its rows and physical plans."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write_parquet(writer, path)

    def run_job(job, table_name="stock_bars", data_dir=awkward_dir):
        row_count = read_table(spark, data_dir, table_name).count()
        spark.conf.set(limits.SHUFFLE_ROWS, row_count // tasks + 1)
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        result = job(spark, data_dir)
        result.explain()
        return result.toArrow(), re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return run_job


def get_shuffle_task_counts(plans, keys_pattern):
    """Return the task count of each shuffle on matching keys, excluding benchmark bar shuffles."""
    exchange_pattern = rf"Exchange hashpartitioning\({keys_pattern}, (\d+)\)(?!(?:.*\n){{1,3}}.*code = kospi)"
    return [int(count) for count in re.findall(exchange_pattern, plans)]


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("scale", [1, 5])
def test_partition_size_stays_bounded_as_table_grows(spark, tasks, scale):
    spark.conf.set(limits.SHUFFLE_ROWS, 1000)
    row_count = 1000 * tasks * scale
    assert (
        max_partition_rows(repartition_by_keys(spark.range(row_count), row_count, "id"))
        < 1200
    )


@pytest.mark.usefixtures("sorted_joins")
def test_factor_refresh_scales_window_and_join_partitions(
    run_in_waves, tmp_path, tasks, either_plan
):
    keys = [
        (day, str(code)) for day in date_range(june(3), 4) for code in range(5 * tasks)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stock_bars=[make_bar(*key, 1) for key in keys],
        bar_updates=[
            update(seq, *key, seq % 3 or None) for seq, key in enumerate(keys)
        ],
    )
    rows, plans = run_in_waves(histories.factor_refresh, data_dir=data_dir)
    sort_plans = "".join(
        plan for plan in plans.split("Physical Plan") if "Sort [" in plan
    )
    assert min(get_shuffle_task_counts(sort_plans, "code")) >= tasks
    assert min(get_shuffle_task_counts(sort_plans, "dt, code")) >= tasks
    assert_same_rows(rows, run_sql(data_dir, histories_sql.REFRESHED_FACTORS))


@pytest.mark.parametrize("job", [histories.weekly_bars, histories.user_factor_history])
def test_repartitioned_bars_are_not_shuffled_again(run_in_waves, tasks, job):
    assert get_shuffle_task_counts(run_in_waves(job)[1], "code") == [tasks]


def test_factor_quantiles_scale_window_partitions(
    spark, run_in_waves, awkward_dir, tasks
):
    expected = estimates.approx_factor_quantiles(spark, awkward_dir).toArrow()
    rows, plans = run_in_waves(estimates.approx_factor_quantiles)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert_same_rows(rows, expected)


def test_new_highs_and_lows_scale_window_partitions(run_in_waves, awkward_dir, tasks):
    rows, plans = run_in_waves(signals.new_highs_lows)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert_same_rows(rows, run_sql(awkward_dir, signals_sql.NEW_HIGHS_AND_LOWS))


def test_classifier_scales_window_partitions(spark, run_in_waves, awkward_dir, tasks):
    expected = models.rise_classifier(spark, awkward_dir).toArrow()
    rows, plans = run_in_waves(models.rise_classifier)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert_same_rows(rows, expected)


def test_clustering_scales_window_partitions(spark, run_in_waves, awkward_dir, tasks):
    expected = models.trend_stage_clusters(spark, awkward_dir).toArrow()
    rows, plans = run_in_waves(models.trend_stage_clusters)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    # Stage clusters are initialized from approximate quartiles, which depend on partitioning.
    assert_same_rows(rows.drop_columns("stage"), expected.drop_columns("stage"))
    assert set(rows["stage"].to_pylist()) == {0, 1, 2, 3}


def test_regression_scales_window_partitions(spark, run_in_waves, awkward_dir, tasks):
    expected = models.factor_return_regression(spark, awkward_dir).toArrow()
    rows, plans = run_in_waves(models.factor_return_regression)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert_same_rows(rows, expected)


def test_factor_history_scales_window_and_write_partitions(
    run_in_waves, awkward_dir, tasks
):
    rows, plans = run_in_waves(histories.factor_history)
    assert (
        get_shuffle_task_counts(plans, "code")
        == get_shuffle_task_counts(plans, "dt")
        == [tasks]
    )
    assert_same_rows(rows, run_sql(awkward_dir, histories_sql.FACTOR_HISTORY))


def test_rule_breadth_scales_window_and_ranking_partitions(
    run_in_waves, awkward_dir, tasks
):
    rows, plans = run_in_waves(backtests.rule_breadth)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert tasks in get_shuffle_task_counts(plans, "dt")
    assert_same_rows(rows, run_sql(awkward_dir, backtests_sql.RULE_BREADTH))


def test_only_skewed_groups_are_split_across_partitions(spark, tasks):
    spark.conf.set(limits.SHUFFLE_ROWS, 100)
    df = spark.range(5050).withColumn("is_large", F.col("id") >= 50)
    repartitioned_df = repartition_skewed_groups(
        df, "is_large", {False: 50, True: 5000}, "id"
    )
    assert max_partition_rows(repartitioned_df) < 800
    small_group_df = repartitioned_df.withColumn("task", F.spark_partition_id()).filter(
        "NOT is_large"
    )
    assert small_group_df.select("task").distinct().count() == 1


@pytest.mark.parametrize(
    ("either_plan", "keys"),
    [("small_plans", "dt"), ("large_plans", "dt, _slice, _lane")],
    indirect=["either_plan"],
)
def test_rated_screen_scales_ranking_partitions(
    run_in_waves, awkward_dir, tasks, either_plan, keys
):
    rows, plans = run_in_waves(backtests.rated_trend_screen)
    assert (
        get_shuffle_task_counts(plans, "code")
        == get_shuffle_task_counts(plans, keys)
        == [tasks]
    )
    assert_same_rows(rows, run_sql(awkward_dir, backtests_sql.RATED_PICKS_BY_DATE))


def test_rolling_highs_scale_window_partitions(run_in_waves, awkward_dir, tasks):
    rows, plans = run_in_waves(inspection.high_history)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert_same_rows(rows, run_sql(awkward_dir, inspection_sql.HIGH_HISTORY))


def test_rolling_lows_scale_window_partitions(run_in_waves, awkward_dir, tasks):
    rows, plans = run_in_waves(inspection.low_history)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert_same_rows(rows, run_sql(awkward_dir, inspection_sql.LOW_HISTORY))


def test_uptrend_periods_scale_window_partitions(run_in_waves, awkward_dir, tasks):
    rows, plans = run_in_waves(signals.uptrend_spells)
    assert get_shuffle_task_counts(plans, "code") == [tasks]
    assert_same_rows(rows, run_sql(awkward_dir, signals_sql.UPTREND_PERIODS))


def test_bar_import_scales_write_partitions(run_in_waves, awkward_dir, tasks):
    rows, plans = run_in_waves(loading.write_bars)
    assert max(get_shuffle_task_counts(plans, "dt")) == tasks
    assert_same_rows(rows, run_sql(awkward_dir, loading_sql.IMPORTED_TABLES))


def test_feed_health_splits_skewed_half_hour_window(run_in_waves, tmp_path, tasks):
    hot_key_rows = [
        update(seq, june(3), "A", seq % 3 or None) for seq in range(50 * tasks)
    ]
    other_rows = [update(-1, june(3), "B", 1), update(-2, june(3), None, 1)]
    data_dir = write_tables(
        tmp_path / "data", bar_updates=[*hot_key_rows, *hot_key_rows[::7], *other_rows]
    )
    rows, plans = run_in_waves(updates.stream_feed_health, "bar_updates", data_dir)
    assert get_shuffle_task_counts(plans, "half_hour, CASE .* END") == [tasks]
    assert get_shuffle_task_counts(plans, "day, window_start, code, piece") == [tasks]
    assert get_shuffle_task_counts(plans, "day, window_start, code") == [tasks]
    assert_same_rows(rows, run_sql(data_dir, updates_sql.FEED_HEALTH))
