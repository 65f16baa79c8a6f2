"""Parse and validate raw exchange responses into typed bars and holidays.

A raw response is a row ``(seq, dt, status, body)``. The body contains no date, so its bars use the
request date. Versions are ordered by ``seq``, then by record position within the body.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.functions.parsing import (
    any_malformed_number,
    cast_number,
    is_malformed_figure,
    parse_json_records,
    parse_figure,
    parse_iso_date,
)
from barsieve.functions.planning import prevent_inlining
from barsieve.limits import BROADCAST_ROWS, limit
from barsieve.schemas import BENCHMARK, FIGURES
from barsieve.sources.scratch import materialize

HTTP_OK = 200

# Sort columns that order the versions of a parsed bar from oldest to newest.
RECORD_ORDER = ("seq", "record_no")


@dataclass(frozen=True)
class ResponseFormat:
    """The JSON record array and field names for one kind of response.

    ``series`` selects records by name and maps each name to its stored code. If it is omitted, all
    records are kept and the name is used as the code.
    """

    array: str
    name_field: str
    figure_fields: Mapping[str, str]
    series: Mapping[str, str] | None = None


# The exchange's names for its record arrays, their fields and its main index.
FORMATS = {
    "stock": ResponseFormat(
        array="OutBlock_1",
        name_field="ISU_SRT_CD",
        figure_fields={
            "open": "TDD_OPNPRC",
            "high": "TDD_HGPRC",
            "low": "TDD_LWPRC",
            "close": "TDD_CLSPRC",
            "volume": "ACC_TRDVOL",
            "volume_valued": "ACC_TRDVAL",
        },
    ),
    "index": ResponseFormat(
        array="output",
        name_field="IDX_NM",
        figure_fields={
            "open": "OPNPRC_IDX",
            "high": "HGPRC_IDX",
            "low": "LWPRC_IDX",
            "close": "CLSPRC_IDX",
            "volume": "ACC_TRDVOL",
            "volume_valued": "ACC_TRDVAL",
        },
        series={"코스피": BENCHMARK},
    ),
}
MARKET_FIELD = "MKT_NM"
HOLIDAY_ARRAY = "block1"
HOLIDAY_FIELD = "calnd_dd_dy"

# Bar kinds, in table load order.
KINDS = tuple(FORMATS)


def union_by_kind(dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by name with a leading ``kind`` column. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in dfs_by_kind.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the rows of the given kind, without the ``kind`` column."""
    return df.filter(F.col("kind") == kind).drop("kind")


def parse_deduplicated(
    responses: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse`` to the responses, removing duplicate deliveries.

    Duplicates are detected by ``seq`` alone, so only their bodies are shuffled. If there are too
    many keys to broadcast, the much smaller parsed rows are deduplicated instead.
    """
    duplicate_seqs = materialize(
        responses.groupBy("seq").count().filter("count > 1").select("seq")
    )
    if duplicate_seqs.count() > limit(responses.sparkSession, BROADCAST_ROWS):
        return parse(responses).distinct()
    unique_responses = responses.join(F.broadcast(duplicate_seqs), "seq", "left_anti")
    duplicate_responses = responses.join(
        F.broadcast(duplicate_seqs), "seq", "left_semi"
    )
    return parse(unique_responses.union(duplicate_responses.distinct()))


def validate_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Add the selected ``records``, a ``bad_records`` count and a ``fault`` to each response.

    ``fault`` is the first of ``bad_status``, ``bad_body`` and ``bad_record`` that applies, or null
    for a valid response. Records from excluded series are not validated.
    """
    fmt = FORMATS[kind]

    def is_invalid_record(record: Column) -> Column:
        ohlcv_values = [record[field] for field in fmt.figure_fields.values()]
        return record[fmt.name_field].isNull() | any_malformed_number(ohlcv_values)

    parsed_df = responses.withColumn("records", prevent_inlining(_filter_records(fmt)))
    invalid_count = F.array_size(F.filter("records", is_invalid_record))
    counted_df = parsed_df.withColumn("bad_records", prevent_inlining(invalid_count))
    return counted_df.withColumn(
        "fault",
        F.when(~F.col("status").eqNullSafe(HTTP_OK), "bad_status")
        .when(F.col("records").isNull(), "bad_body")
        .when(F.col("bad_records") > 0, "bad_record"),
    )


def parse_strict(responses: DataFrame, kind: str) -> DataFrame:
    """Return one bar per record of each valid response, and one row per rejected response.

    Bars have a null ``fault``; rejected rows include the fault and the raw body. Both come from one
    pass over the JSON, so a caller that materializes the result can split it without reparsing.
    """
    fmt = FORMATS[kind]
    is_valid = F.col("fault").isNull()
    record = F.col("record")
    return (
        validate_responses(responses, kind)
        .select(
            "seq",
            "dt",
            "status",
            "fault",
            F.when(~is_valid, F.col("body")).alias("body"),
            F.when(is_valid, F.col("records")).alias("records"),
        )
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .filter(~is_valid | F.col("position").isNotNull())
        .select(
            *_record_key_columns(fmt),
            *(
                cast_number(record[fmt.figure_fields[name]]).alias(name)
                for name in FIGURES
            ),
            "status",
            "fault",
            "body",
        )
    )


def extract_raw_records(responses: DataFrame, kind: str) -> DataFrame:
    """Extract records with a code from parseable HTTP 200 responses, leaving OHLCV as strings."""
    fmt = FORMATS[kind]
    record = F.col("record")
    return (
        responses.filter(F.col("status") == HTTP_OK)
        .select(
            "seq", "dt", F.posexplode(_filter_records(fmt)).alias("position", "record")
        )
        .select(
            *_record_key_columns(fmt),
            *(record[fmt.figure_fields[name]].alias(name) for name in FIGURES),
        )
        .filter(F.col("code").isNotNull())
    )


def parse_lenient(responses: DataFrame, kind: str) -> DataFrame:
    """Parse readable records into bars; null out malformed values, counted in ``bad_figures``."""
    bad_count = reduce(
        add, (is_malformed_figure(F.col(name)).cast("int") for name in FIGURES)
    )
    ohlcv = {name: parse_figure(F.col(name)) for name in FIGURES}
    return extract_raw_records(responses, kind).withColumns(
        {**ohlcv, "bad_figures": bad_count}
    )


def extract_market_listings(stock_responses: DataFrame) -> DataFrame:
    """Extract the market of each record with a code from parseable HTTP 200 stock responses."""
    fmt = FORMATS["stock"]
    records = parse_json_records(
        F.col("body"), fmt.array, [fmt.name_field, MARKET_FIELD]
    )
    return (
        stock_responses.filter(F.col("status") == HTTP_OK)
        .select("seq", "dt", F.posexplode(records).alias("position", "record"))
        .select(
            *_record_key_columns(fmt), F.col("record")[MARKET_FIELD].alias("market")
        )
        .filter(F.col("code").isNotNull())
    )


def parse_holiday_entries(holiday_responses: DataFrame) -> DataFrame:
    """Return one row per holiday entry, with either its parsed date ``dt`` or a ``fault``.

    An unparseable body produces a single row with the fault ``bad_body``.
    """
    records = parse_json_records(F.col("body"), HOLIDAY_ARRAY, [HOLIDAY_FIELD])
    is_unparseable = F.col("records").isNull()
    raw_date = F.col("record")[HOLIDAY_FIELD]
    dt = parse_iso_date(raw_date)
    return (
        holiday_responses.withColumn("records", prevent_inlining(records))
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .filter(is_unparseable | F.col("position").isNotNull())
        .select(
            "seq",
            (F.col("position") + 1).alias("record_no"),
            raw_date.alias("text"),
            dt.alias("dt"),
            F.when(is_unparseable, "bad_body")
            .when(dt.isNull(), "bad_date")
            .alias("fault"),
        )
    )


def extract_holiday_dates(holiday_responses: DataFrame) -> DataFrame:
    """Return the distinct valid dates across all parseable holiday responses."""
    return parse_holiday_entries(holiday_responses).select("dt").dropna().distinct()


def _filter_records(fmt: ResponseFormat) -> Column:
    fields = [fmt.name_field, *fmt.figure_fields.values()]
    records = parse_json_records(F.col("body"), fmt.array, fields)
    if fmt.series is None:
        return records
    return F.filter(records, lambda record: record[fmt.name_field].isin(*fmt.series))


def _record_key_columns(fmt: ResponseFormat) -> list[Column]:
    code = F.col("record")[fmt.name_field]
    if fmt.series is not None:
        code = F.create_map(
            *(F.lit(text) for pair in fmt.series.items() for text in pair)
        )[code]
    record_no = F.col("position") + 1
    return [F.col("seq"), record_no.alias("record_no"), F.col("dt"), code.alias("code")]
