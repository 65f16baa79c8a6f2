from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from barsieve import materialize, scratch_scope
from barsieve.sources.files import OwnedDirectory
from barsieve.sources.partitioned import PartitionedTable
from barsieve.sources.reports import VersionedReport, append_new
from barsieve.sources.scratch import allocate_output_dir, get_checkpoint_dir, written
from tests.support import make_df, june, collect_sorted_rows

SCHEMA = "dt DATE, code STRING, close DOUBLE, seq BIGINT"
STORED_ROWS = [
    (june(4), "A", 10, None),
    (june(5), "A", 11, 7),
    (june(5), "B", 20, None),
]
BATCH_ROWS = [(june(5), "A", 13, 2), (june(5), "A", 12, 1), (june(7), "A", None, 3)]
MERGED_ROWS = [STORED_ROWS[0], BATCH_ROWS[0], STORED_ROWS[2], BATCH_ROWS[2]]


@pytest.fixture
def table(spark, store_dir):
    table = PartitionedTable(spark, store_dir, SCHEMA)
    table.replace(make_df(spark, SCHEMA, STORED_ROWS))
    return table


def list_parquet_files(directory):
    return sorted(path for path in Path(directory).rglob("*.parquet"))


def test_upsert_keeps_other_symbols_and_does_not_rewrite_other_dates(
    spark, table, either_plan
):
    original_files = list_parquet_files(f"{table.path}/dt=2024-06-04")
    for _ in range(2):
        table.upsert(make_df(spark, SCHEMA, BATCH_ROWS), ["seq"])
        assert collect_sorted_rows(table.read()) == MERGED_ROWS
    assert list_parquet_files(f"{table.path}/dt=2024-06-04") == original_files
    assert list_parquet_files(f"{table.path}/_staged") == []
    assert (
        collect_sorted_rows(spark.read.parquet(table.path), *table.schema.names)
        == MERGED_ROWS
    )


def test_late_arriving_older_version_does_not_overwrite_newer(spark, table):
    table.keep_newest(
        make_df(spark, SCHEMA, [*BATCH_ROWS, (june(5), "B", 21, 0)]), ["seq"]
    )
    assert collect_sorted_rows(table.read(["2024-06-05"])) == [
        STORED_ROWS[1],
        (june(5), "B", 21, 0),
    ]


def test_replace_overwrites_only_matching_partitions(spark, table):
    table.replace(make_df(spark, SCHEMA, [BATCH_ROWS[0]]))
    assert collect_sorted_rows(table.read()) == [STORED_ROWS[0], BATCH_ROWS[0]]


def test_copy_on_write_table_writes_only_changed_partitions(spark, store_dir):
    overlay = PartitionedTable(
        spark, store_dir, SCHEMA, base=make_df(spark, SCHEMA, STORED_ROWS)
    )
    assert collect_sorted_rows(overlay.read()) == STORED_ROWS
    overlay.upsert(make_df(spark, SCHEMA, BATCH_ROWS), ["seq"])
    assert collect_sorted_rows(overlay.read()) == MERGED_ROWS
    assert {path.parent.name for path in list_parquet_files(store_dir)} == {
        "dt=2024-06-05",
        "dt=2024-06-07",
    }


def test_interrupted_partition_swap_loses_no_rows(spark, table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnedDirectory, "move_out", raise_interrupted)
        table.upsert(make_df(spark, SCHEMA, BATCH_ROWS), ["seq"])
    assert spark.read.parquet(table.path).count() == 1

    reopened = PartitionedTable(spark, table.path, SCHEMA)
    assert collect_sorted_rows(reopened.read()) == MERGED_ROWS
    for close in (30, 31):
        reopened.upsert(make_df(spark, SCHEMA, [(june(7), "A", close, 4)]))
        on_disk = collect_sorted_rows(
            spark.read.parquet(table.path), *table.schema.names
        )
        assert (
            on_disk
            == collect_sorted_rows(reopened.read())
            == [*MERGED_ROWS[:3], (june(7), "A", close, 4)]
        )


def test_upsert_performs_single_write(spark, table, monkeypatch):
    writes = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(write_parquet(*args))
    )
    table.upsert(make_df(spark, SCHEMA, BATCH_ROWS), ["seq"])
    assert len(writes) == 1


def test_writer_deletes_only_its_own_partitions(spark, table):
    table.upsert(make_df(spark, SCHEMA, BATCH_ROWS[:1]))
    assert list_parquet_files(f"{table.path}/_replaced") == []
    for writer in (PartitionedTable(spark, table.path, SCHEMA), table):
        unowned_files = {
            path.name for path in list_parquet_files(f"{table.path}/dt=2024-06-05")
        }
        writer.upsert(make_df(spark, SCHEMA, BATCH_ROWS), ["seq"])
        assert unowned_files <= {
            path.name for path in list_parquet_files(f"{table.path}/_replaced")
        }
        assert (
            collect_sorted_rows(spark.read.parquet(table.path), *table.schema.names)
            == MERGED_ROWS
        )


def test_upsert_rejects_unpartitioned_table(spark, store_dir):
    make_df(spark, SCHEMA, STORED_ROWS).write.parquet(store_dir)
    with pytest.raises(ValueError, match="not divided"):
        PartitionedTable(spark, store_dir, SCHEMA).upsert(
            make_df(spark, SCHEMA, BATCH_ROWS), ["seq"]
        )
    assert collect_sorted_rows(spark.read.parquet(store_dir)) == STORED_ROWS


def test_append_new_deduplicates_by_key(spark, store_dir):
    for rows in (STORED_ROWS, STORED_ROWS + BATCH_ROWS):
        append_new(make_df(spark, SCHEMA, rows), store_dir, ["seq"])
    assert collect_sorted_rows(spark.read.parquet(store_dir), "seq") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (7,),
    ]


def test_report_reads_latest_complete_version(spark, store_dir):
    report = VersionedReport(spark, store_dir)
    assert report.read() is None
    report.publish(make_df(spark, SCHEMA, STORED_ROWS))
    make_df(spark, SCHEMA, BATCH_ROWS).write.parquet(
        f"{store_dir}/edition-9-unfinished"
    )
    assert collect_sorted_rows(report.read()) == STORED_ROWS
    report.publish(make_df(spark, SCHEMA, []))
    assert collect_sorted_rows(report.read()) == []


def test_publisher_deletes_only_its_own_old_versions(spark, store_dir):
    VersionedReport(spark, store_dir).publish(spark.range(1))
    report = VersionedReport(spark, store_dir)
    for _ in range(5):
        report.publish(spark.range(1))
    assert sorted(
        path.name.split("-")[1] for path in Path(store_dir).iterdir()
    ) == list("1456")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_scope_deletes_default_output_dirs(spark):
    with scratch_scope():
        output_dir = Path(urlparse(allocate_output_dir(spark, "store")).path)
        output_dir.mkdir()
    assert not output_dir.exists()


def test_intermediate_write_preserves_spark_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    assert written(spark.range(3).repartition(2)).count() == 3
    assert spark.conf.get(conf_key) == original_value


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
