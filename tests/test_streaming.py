"""Streams end with the same tables however their input is cut, ordered and interrupted."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barsieve import UptrendScreen
from barsieve.schemas import INPUT_TABLES
from barsieve.sources.partitioned import PartitionedTable
from barsieve.streaming import responses, responses_sql, updates, updates_sql
from barsieve.streaming.runner import Pace
from tests.support import (
    assert_same_rows,
    make_bar,
    date_range,
    index_record,
    make_index_response,
    june,
    append_input_file,
    collect_sorted_rows,
    run_sql,
    make_stock_record,
    make_stock_response,
    update,
    write_tables,
)

STREAMING_INPUT_TABLES = ("bar_updates", "stock_responses", "index_responses")
REFERENCE_QUERIES = {
    updates.stream_upsert_bars: updates_sql.UPDATED_STOCK_TABLE,
    updates.stream_price_factor: updates_sql.PRICE_BOARD,
    updates.stream_new_high_alerts: updates_sql.NEW_HIGH_ALERTS,
    updates.stream_feed_health: updates_sql.FEED_HEALTH,
    responses.stream_load_responses: responses_sql.STREAMED_TABLES,
    responses.stream_relative_strength: responses_sql.STREAMED_RELATIVE_STRENGTH,
    responses.stream_trend_screen: responses_sql.STREAMED_PICKS,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_stop_change_nothing(
    spark, awkward_dir, tmp_path, store_dir, monkeypatch, job
):
    data_dir = tmp_path / "data"
    for name in INPUT_TABLES.keys() - set(STREAMING_INPUT_TABLES):
        shutil.copytree(
            Path(awkward_dir, f"{name}.parquet"), data_dir / f"{name}.parquet"
        )

    def land_third(number):
        for name in STREAMING_INPUT_TABLES:
            rows = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
            append_input_file(data_dir, name, rows.to_pylist()[number::3])

    def run():
        return job(
            spark, str(data_dir), store_dir=store_dir, pace=Pace(files_per_batch=1)
        )

    commit = PartitionedTable._commit

    def write_and_stop(table, *arguments):
        commit(table, *arguments)
        raise InterruptedError

    land_third(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "_commit", write_and_stop)
        run()
    land_third(1)
    land_third(2)
    assert_same_rows(run().toArrow(), run_sql(awkward_dir, REFERENCE_QUERIES[job]))
    assert len(list(Path(store_dir).glob("progress/*/commits/[0-9]"))) == 3


def test_strength_waits_for_the_index_and_follows_corrections_on_both_sides(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        stock_bars=[make_bar(june(3), "A", 100)],
        index_bars=[make_bar(june(3), "kospi", 100)],
    )

    def after(name, landed):
        append_input_file(data_dir, name, [landed])
        strength = responses.stream_relative_strength(
            spark, data_dir, store_dir=store_dir
        )
        return {row.dt.day: row.rs for row in strength.collect()}

    assert (
        after(
            "stock_responses",
            make_stock_response(1, june(5), make_stock_record("A", "200")),
        )
        == {}
    )
    assert after(
        "index_responses", make_index_response(1, june(5), index_record("150"))
    ) == {5: 2}
    assert after(
        "index_responses", make_index_response(2, june(4), index_record("75"))
    ) == {5: 1}
    correction = make_stock_response(2, june(4), make_stock_record("A", "50"))
    assert after("stock_responses", correction) == {4: 2, 5: 3}


def test_a_correction_of_an_old_session_drops_the_last_pick(spark, tmp_path, store_dir):
    days = date_range(june(3), 5)
    data_dir = write_tables(
        tmp_path / "data",
        stock_bars=[make_bar(day, "A", 10 * day.day) for day in days],
        index_bars=[make_bar(day, "kospi", day.day) for day in days],
    )

    def picks():
        settings = UptrendScreen(2, 3, 4, momentum_period=1)
        result = responses.stream_trend_screen(
            spark, data_dir, store_dir=store_dir, settings=settings
        )
        return collect_sorted_rows(result, "code")

    assert picks() == picks() == [("A",)]
    append_input_file(data_dir, "bar_updates", [update(1, june(4), "A", 500)])
    assert picks() == []


def test_small_batches_leave_the_board_alone_until_it_is_compacted(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(updates, "_BOARD_SLOTS", 2)
    data_dir = write_tables(tmp_path / "data", bar_updates=[update(1, june(3), "A", 1)])

    def after(*landed):
        if landed:
            append_input_file(data_dir, "bar_updates", landed)
        board = updates.stream_price_factor(spark, data_dir, store_dir=store_dir)
        whole_board = set(Path(store_dir, "price_board", "slot=0").iterdir())
        return dict(collect_sorted_rows(board, "code", "close")), whole_board

    _, first_files = after()
    assert after(update(2, june(3), "B", 2)) == ({"A": 1, "B": 2}, first_files)
    assert after(update(3, june(4), "A", 3))[1] != first_files
    assert after(update(4, june(3), "A", 4))[0] == {"A": 3, "B": 2}


def test_a_batch_reads_only_its_own_half_hours_of_the_ledger(
    spark, tmp_path, store_dir
):
    def fetched(seq, hour):
        return update(seq, june(3), "A", 1, fetched_at=datetime(2024, 6, 3, hour, 10))

    data_dir = write_tables(
        tmp_path / "data", bar_updates=[fetched(1, 9), fetched(2, 10)]
    )
    updates.stream_feed_health(spark, data_dir, store_dir=store_dir)
    [other_half_hour] = Path(store_dir).glob("feed_ledger/*T0900*/*.parquet")
    other_half_hour.write_text("Corrupted for the test: reading this would fail.")
    append_input_file(data_dir, "bar_updates", [fetched(3, 10)])
    health = updates.stream_feed_health(spark, data_dir, store_dir=store_dir)
    assert [row[1] for row in collect_sorted_rows(health)] == [1, 2]
