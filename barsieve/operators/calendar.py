"""Trading calendar utilities and date filters.

The calendar DataFrames here have at most one row per day, regardless of the number of symbols or
input rows, so they are safe to collect and broadcast.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.functions.dates import date_literal, explode_date_range, is_weekend


@dataclass(frozen=True)
class Sessions:
    """Distinct dates in ascending order. Using them as literals enables partition pruning."""

    dates: tuple[date, ...]
    table_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> Sessions:
        """Collect a table's distinct ``dt`` values and its total row count."""
        counts = dict(df.groupBy("dt").count().collect())
        return cls(tuple(sorted(counts)), sum(counts.values()))

    def __len__(self) -> int:
        return len(self.dates)

    @property
    def earliest(self) -> date | None:
        return self.dates[0] if self.dates else None

    @property
    def latest(self) -> date | None:
        return self.dates[-1] if self.dates else None

    def last(self, count: int) -> Sessions:
        """Return the latest ``count`` dates, or all dates if there are fewer."""
        return replace(self, dates=self.dates[max(len(self) - count, 0) :])

    def before(self, day: date) -> Sessions:
        """Return the dates strictly before ``day``."""
        return replace(self, dates=self.dates[: bisect_left(self.dates, day)])

    def through(self, day: date) -> Sessions:
        """Return the dates on or before ``day``."""
        return replace(self, dates=self.dates[: bisect_right(self.dates, day)])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per date with ``dt``, a zero-based ``session_no`` and ``next_dt``, if any."""
        columns = {
            "dt": pa.array(self.dates, pa.date32()),
            "session_no": pa.array(range(len(self)), pa.int32()),
            "next_dt": pa.array([*self.dates, None][1:], pa.date32()),
        }
        return spark.createDataFrame(pa.table(columns))


def latest_date(df: DataFrame) -> date | None:
    """Return the latest date in the table, or None if it is empty."""
    return df.agg(F.max("dt")).first()[0]


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Keep rows on the table's latest date. Symbols without a row on that date are excluded."""
    return df.filter(F.col("dt") == date_literal(latest_date(df)))


def filter_matching_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows whose date occurs in ``other``, to prefilter the input of a downstream join."""
    return df.join(F.broadcast(other.select("dt").distinct()), "dt", "left_semi")


def generate_date_spine(df: DataFrame) -> DataFrame:
    """Return every calendar day from the table's earliest date through its latest."""
    bounds = df.agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
    return bounds.select(explode_date_range(F.col("first"), F.col("last")).alias("dt"))


def with_closed_flags(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``is_closed``. The dates in ``holidays`` must be distinct."""
    holiday_flags = F.broadcast(holidays.select("dt", F.lit(True).alias("is_holiday")))
    is_holiday = F.col("is_holiday").isNotNull()
    return df.join(holiday_flags, "dt", "left").withColumns(
        {"is_holiday": is_holiday, "is_closed": is_holiday | is_weekend(F.col("dt"))}
    )


def filter_trading_days(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Drop rows that fall on a weekend or on one of the distinct dates in ``holidays``."""
    return df.filter(~is_weekend(F.col("dt"))).join(
        F.broadcast(holidays), "dt", "left_anti"
    )
