"""Helpers for building small input tables and comparing results regardless of row order.

All bars, responses and rules built with these helpers are synthetic test data.
"""

import json
import uuid
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from barsieve.schemas import BAR_SCHEMA, FIGURES, INPUT_TABLES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

STOCK_FIELDS = (
    "TDD_OPNPRC",
    "TDD_HGPRC",
    "TDD_LWPRC",
    "TDD_CLSPRC",
    "ACC_TRDVOL",
    "ACC_TRDVAL",
)
INDEX_FIELDS = (
    "OPNPRC_IDX",
    "HGPRC_IDX",
    "LWPRC_IDX",
    "CLSPRC_IDX",
    "ACC_TRDVOL",
    "ACC_TRDVAL",
)


def june(day):
    """Return the given day of June 2024 as a date. June 3 is a Monday."""
    return date(2024, 6, day)


def date_range(start_date, num_days):
    return [start_date + timedelta(offset) for offset in range(num_days)]


def make_arrow_table(schema, rows):
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_bars_df(spark, bars):
    return make_df(spark, BAR_SCHEMA, bars)


def make_bar(day, code, close, **overrides):
    return {"dt": day, "code": code, **dict.fromkeys(FIGURES, close), **overrides}


def update(seq, day, code, close, **overrides):
    fetched_at = datetime.combine(day, time(15, 40))
    return {
        "seq": seq,
        "fetched_at": fetched_at,
        **make_bar(day, code, close),
        **overrides,
    }


def make_stock_record(code, figure, **fields):
    return {"ISU_SRT_CD": code, **dict.fromkeys(STOCK_FIELDS, figure), **fields}


def index_record(figure, name="코스피", **fields):
    return {"IDX_NM": name, **dict.fromkeys(INDEX_FIELDS, figure), **fields}


def make_response(seq, day, body, status=200):
    fetched_at = datetime.combine(day, time(18))
    return {
        "seq": seq,
        "dt": day,
        "fetched_at": fetched_at,
        "status": status,
        "body": body,
    }


def make_stock_response(seq, day, *records, status=200):
    return make_response(seq, day, json.dumps({"OutBlock_1": records}), status)


def make_index_response(seq, day, *records, status=200):
    return make_response(seq, day, json.dumps({"output": records}), status)


def make_holiday_response(seq, *date_strings, body=None):
    body = body or json.dumps(
        {"block1": [{"calnd_dd_dy": date_str} for date_str in date_strings]}
    )
    return {
        "seq": seq,
        "request_year": "2024",
        "fetched_at": datetime(2024, 1, 1),
        "body": body,
    }


def append_input_file(data_dir, name, rows):
    """Append rows to an input table as a new Parquet file."""
    if name.endswith("_bars"):
        rows = [{**row, "dt": datetime.combine(row["dt"], time())} for row in rows]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_TABLES[name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables to a data directory, leaving unspecified tables empty."""
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    fields_floats_last = sorted(
        schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=1e-9, atol=1e-12
    )
    for field in schema:
        # Recheck in Arrow: pandas treats null as NaN and casts integer columns with nulls to double.
        if pa.types.is_floating(field.type):
            assert (
                actual[field.name].null_count == expected[field.name].null_count
            ), field.name
        else:
            assert actual[field.name].equals(expected[field.name]), field.name
