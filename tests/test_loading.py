from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barsieve import BarStore, UptrendScreen, read_stock_bars
from barsieve.plans import calendar, histories, histories_sql, ingest, loading
from barsieve.sources import tables as input_tables
from barsieve.sources.partitioned import PartitionedTable
from tests.support import (
    assert_same_rows,
    make_bar,
    date_range,
    make_holiday_response,
    index_record,
    make_index_response,
    june,
    append_input_file,
    make_response,
    collect_sorted_rows,
    run_sql,
    make_stock_record,
    make_stock_response,
    update,
    write_tables,
)

STORED_CLOSES = {
    ("index", 4, "kospi"): 100,
    ("stock", 4, "A"): None,
    ("stock", 5, "A"): 11,
    ("stock", 5, "B"): 20,
}
CLOSES_AFTER_CATCH_UP = {
    **STORED_CLOSES,
    **{("stock", day, "A"): 1000 + day for day in (5, 7, 10)},
    **{("index", day, "kospi"): day + 0.5 for day in (5, 7, 10)},
}


@pytest.fixture
def week(tmp_path):
    """Write bars through Wednesday, June 5, responses through June 11, and a June 6 holiday."""
    days = range(3, 12)
    # Deliberately invalid responses, newer than the valid ones for the same dates.
    invalid_responses = [
        make_stock_response(20, june(5), make_stock_record("A", "1"), status=500),
        make_response(21, june(7), "<html>"),
        make_stock_response(
            22, june(7), make_stock_record("A", "1"), make_stock_record("B", "-")
        ),
        make_response(23, june(8), None),
    ]
    return write_tables(
        tmp_path / "data",
        stock_bars=[
            make_bar(june(4), "A", None),
            make_bar(june(5), "A", 11),
            make_bar(june(5), "B", 20),
        ],
        index_bars=[make_bar(june(4), "kospi", 100)],
        stock_responses=[
            *(
                make_stock_response(
                    day, june(day), make_stock_record("A", f"1,{day:03d}")
                )
                for day in days
            ),
            *invalid_responses * 2,
        ],
        index_responses=[
            make_index_response(day, june(day), index_record(f"{day}.5"))
            for day in days
        ],
        holiday_responses=[
            make_holiday_response(1, "2024-06-06", "soon"),
            make_holiday_response(2, body="{"),
        ],
        load_requests=[(1, None, "2024-06-03"), (2, None, "2024-6-4"), (3, None, None)],
    )


def collect_closes(bars_df):
    return {(row.kind, row.dt.day, row.code): row.close for row in bars_df.collect()}


def test_catch_up_reloads_last_date_skips_non_trading_days_and_is_idempotent(
    spark, week, store_dir
):
    for _ in range(2):
        bars_df = loading.catch_up(spark, week, until=june(10), store_dir=store_dir)
        assert collect_closes(bars_df) == CLOSES_AFTER_CATCH_UP
        assert collect_sorted_rows(
            spark.read.parquet(f"{store_dir}/quarantine"), "seq", "reason"
        ) == [
            (20, "bad_status"),
            (21, "bad_body"),
            (22, "bad_record"),
        ]


def test_catch_up_matches_daily_loads(spark, week, store_dir):
    for day in date_range(june(5), 6):
        bars_df = loading.load_session(spark, week, day=day, store_dir=store_dir)
    assert collect_closes(bars_df) == CLOSES_AFTER_CATCH_UP


def test_no_sessions_are_due_before_latest_stored_date(spark, week):
    assert collect_closes(loading.catch_up(spark, week, until=june(3))) == STORED_CLOSES
    assert calendar.sessions_due(spark, week, until=june(3)).count() == 0


@pytest.mark.parametrize("stopped_at", ["stock_bars", "index_bars"])
def test_catch_up_resumes_after_interruption(
    spark, week, store_dir, monkeypatch, stopped_at
):
    original_upsert = PartitionedTable.upsert

    def interrupt_upsert(table, *args):
        if stopped_at in table.path:
            raise InterruptedError
        original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "upsert", interrupt_upsert)
        loading.catch_up(spark, week, until=june(10), store_dir=store_dir)
    # An intervening catch-up with an earlier end date must not mark the interrupted run complete.
    loading.catch_up(spark, week, until=june(5), store_dir=store_dir)
    assert (
        collect_closes(
            loading.catch_up(spark, week, until=june(10), store_dir=store_dir)
        )
        == CLOSES_AFTER_CATCH_UP
    )


@pytest.mark.parametrize("text", ["2024-6-5", "20240605", "2024-06-31", "yesterday"])
def test_load_session_rejects_invalid_date_before_writing(spark, week, store_dir, text):
    with pytest.raises(ValueError):
        loading.load_session(spark, week, day=text, store_dir=store_dir)
    assert not Path(store_dir).exists()


def test_reload_reports_invalid_requests_once(spark, week, store_dir):
    expected = {**STORED_CLOSES, ("stock", 3, "A"): 1003, ("index", 3, "kospi"): 3.5}
    for _ in range(2):
        assert (
            collect_closes(loading.reload_sessions(spark, week, store_dir=store_dir))
            == expected
        )
        report_df = spark.read.parquet(f"{store_dir}/invalid_requests")
        assert collect_sorted_rows(report_df, "request_id", "dt_text") == [
            (2, "2024-6-4")
        ]


def test_backfill_inserts_only_missing_bars_and_is_idempotent(spark, week, store_dir):
    inserted = {
        ("stock", 3, "A"): 1003,
        ("index", 3, "kospi"): 3.5,
        ("index", 5, "kospi"): 5.5,
    }
    assert (
        collect_closes(loading.backfill_missing_bars(spark, week, store_dir=store_dir))
        == inserted
    )
    assert (
        collect_closes(loading.backfill_missing_bars(spark, week, store_dir=store_dir))
        == {}
    )
    assert collect_closes(BarStore(spark, store_dir, copy_of=week).all_bars()) == {
        **STORED_CLOSES,
        **inserted,
    }


def test_invalid_holidays_are_reported(spark, week, store_dir):
    assert collect_sorted_rows(
        ingest.ingest_holidays(spark, week, store_dir=store_dir)
    ) == [(june(6),)]
    report_df = spark.read.parquet(f"{store_dir}/invalid_holidays")
    assert collect_sorted_rows(report_df) == [
        (1, 2, "soon", "bad_date"),
        (2, None, None, "bad_body"),
    ]


def test_imported_store_works_as_data_dir_and_updates_in_place(spark, week, store_dir):
    assert (
        collect_closes(loading.write_bars(spark, week, store_dir=store_dir))
        == STORED_CLOSES
    )
    append_input_file(
        store_dir,
        "stock_responses",
        [make_stock_response(1, june(7), make_stock_record("C", "3"))],
    )
    append_input_file(store_dir, "index_responses", [])
    append_input_file(store_dir, "holiday_responses", [])
    bars_df = loading.catch_up(
        spark, store_dir, until=june(7), store_dir=f"file://{store_dir}/"
    )
    assert collect_closes(bars_df) == {**STORED_CLOSES, ("stock", 7, "C"): 3}
    assert collect_sorted_rows(read_stock_bars(spark, store_dir), "dt", "code")[-1] == (
        june(7),
        "C",
    )


def test_refresh_rewrites_only_partitions_on_or_after_earliest_update(
    spark, tmp_path, store_dir, either_plan
):
    settings = UptrendScreen(2, 3, 4, weeks=1, momentum_period=1)
    bars = [
        make_bar(day, code, day.day) for day in date_range(june(1), 28) for code in "AB"
    ]
    data_dir = write_tables(tmp_path / "data", stock_bars=bars)

    def run_refresh():
        factors_df = histories.factor_refresh(
            spark, data_dir, store_dir=store_dir, settings=settings
        )
        return collect_sorted_rows(factors_df)

    def list_factor_files():
        return set(Path(store_dir, "price_factors").rglob("*.parquet"))

    run_refresh()
    files_before = list_factor_files()
    append_input_file(
        data_dir,
        "bar_updates",
        [update(1, june(26), "A", 99), update(2, june(29), "C", 5)],
    )
    refreshed = run_refresh()
    assert {path.parent.name[-2:] for path in list_factor_files() - files_before} == {
        "26",
        "27",
        "28",
        "29",
    }
    factors = settings.price_factors()
    recomputed_df = factors.history(
        BarStore(spark, store_dir, copy_of=data_dir).bars("stock")
    )
    assert refreshed == collect_sorted_rows(recomputed_df, "dt", "code", *factors.names)
    store_paths = set(Path(store_dir).rglob("*"))
    assert run_refresh() == refreshed
    assert set(Path(store_dir).rglob("*")) == store_paths


def test_refresh_does_not_rescan_inputs_for_row_counts(spark, tmp_path, monkeypatch):
    bars = [
        make_bar(june(3), "A", 10),
        make_bar(june(4), "A", None),
        make_bar(june(4), "B", 7),
    ]
    updates = [update(1, june(4), "A", 20), *[update(2, june(5), "C", None)] * 2]
    data_dir = write_tables(tmp_path / "data", stock_bars=bars, bar_updates=updates)
    rows_read = {
        name: spark.sparkContext.accumulator(0)
        for name in ("stock_bars", "bar_updates")
    }
    original_read_table = input_tables.read_table

    def read_and_count(spark, data_dir, name):
        counter = rows_read[name]
        count_udf = F.udf(
            lambda: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return original_read_table(spark, data_dir, name).filter(count_udf())

    monkeypatch.setattr(input_tables, "read_table", read_and_count)
    refreshed = histories.factor_refresh(spark, data_dir).toArrow()
    assert_same_rows(refreshed, run_sql(data_dir, histories_sql.REFRESHED_FACTORS))
    assert rows_read["bar_updates"].value == len(updates)
    allowed_scans = [
        "count",
        "build",
        "compare",
        "merge",
        "find the lead-in",
        "recompute",
    ]
    assert rows_read["stock_bars"].value <= len(allowed_scans) * len(bars)


def test_refresh_resumes_when_interrupted_after_merging_bars(
    spark, tmp_path, store_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        stock_bars=[make_bar(day, "A", 10) for day in date_range(june(3), 4)],
        bar_updates=[update(1, june(4), "A", 20)],
    )

    def run_refresh():
        settings = UptrendScreen(2, 3, 4)
        return histories.factor_refresh(
            spark, data_dir, store_dir=store_dir, settings=settings
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(histories, "with_lead_in", interrupt)
        run_refresh()
    assert [row[1] for row in collect_sorted_rows(run_refresh(), "dt", "sma2")] == [
        None,
        15,
        15,
        10,
    ]
