"""Readers for input tables, each a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsieve.schemas import FIGURES, INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files a week older than the newest, but late data must be processed.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory; a glob pattern also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored stock bars, one row per session date and symbol."""
    return _with_session_date(read_table(spark, data_dir, "stock_bars"))


def read_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored index bars, one row per session date and series."""
    return _with_session_date(read_table(spark, data_dir, "index_bars"))


def read_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bar update log, casting its OHLCV columns to the stored types."""
    return cast_ohlcv_to_double(read_table(spark, data_dir, "bar_updates"))


def cast_ohlcv_to_double(bars: DataFrame) -> DataFrame:
    """Cast the six price and volume columns to double, so bars from any source can be unioned."""
    return bars.withColumns({name: F.col(name).cast("double") for name in FIGURES})


def _with_session_date(bars: DataFrame) -> DataFrame:
    # The stored timestamp is timezone-naive, so the cast does not depend on the session time zone.
    return bars.withColumn("dt", F.col("dt").cast("date"))
