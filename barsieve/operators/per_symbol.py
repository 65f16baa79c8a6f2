"""Apply a user-defined Python function to each symbol's history."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def apply_per_symbol(
    bars: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` with each symbol's bars in date order. Its output must match ``schema``.

    Each call receives at most one row per day, so it fits in memory at any table size. Select only
    the columns that ``func`` needs first: the function is opaque to Spark's column pruning.
    """

    # Histories are short, so per-group transfer to Python would cost more than most calculations.
    # Instead, send sorted rows in large batches and split them at symbol boundaries.
    def split_by_symbol(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[list[pd.DataFrame]]:
        carryover = None
        for batch in batches:
            pdf = batch if carryover is None else pd.concat([carryover, batch])
            codes = pdf["code"].to_numpy()
            starts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1)]
            yield [pdf.iloc[start:end] for start, end in pairwise(starts)]
            carryover = pdf.iloc[starts[-1] :]
        if carryover is not None:
            yield [carryover]

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for histories in split_by_symbol(batches):
            results = (func(history.reset_index(drop=True)) for history in histories)
            if non_empty := [result for result in results if len(result)]:
                yield pd.concat(non_empty, ignore_index=True)

    sorted_bars = bars.repartition("code").sortWithinPartitions("code", "dt")
    return sorted_bars.mapInPandas(process_partition, schema)
