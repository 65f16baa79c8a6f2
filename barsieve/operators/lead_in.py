"""Limit the history an incremental job reads to the lookback it needs."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsieve.limits import is_small_table
from barsieve.operators.calendar import Sessions
from barsieve.operators.spreading import broadcast_or_shuffle_join
from barsieve.sources.scratch import materialize


def earliest_change_dates(changed_bars: DataFrame) -> DataFrame:
    """Return ``(code, since)`` with the date of each symbol's earliest changed bar."""
    return materialize(changed_bars.groupBy("code").agg(F.min("dt").alias("since")))


def with_lead_in(
    bars: DataFrame, starts: DataFrame, bars_back: int, days_back: int = 0
) -> DataFrame:
    """Return the bars of each symbol in ``starts`` from its ``since`` date on, plus lookback.

    The result includes the ``since`` column. Every bar from that date on retains at least the
    preceding ``bars_back`` bars and ``days_back`` days. With gaps, a fixed number of bars can span
    any date range, so symbols with too few recent bars fall back to their full history.
    """
    sessions = Sessions.of(bars)
    start_counts = dict(starts.groupBy("since").count().collect())
    num_symbols = sum(start_counts.values())

    def get_cutoff(since: date) -> date:
        bars_cutoff = sessions.before(since).last(bars_back).earliest or since
        return min(bars_cutoff, since - timedelta(days_back))

    # Finding symbols with too few bars costs a pass, which only pays off if most bars are pruned.
    prunable = sum(
        n * len(sessions.before(get_cutoff(since))) for since, n in start_counts.items()
    )
    if 2 * prunable <= num_symbols * len(sessions) or is_small_table(
        bars, sessions.table_rows
    ):
        return broadcast_or_shuffle_join(bars, starts, num_symbols, "code")

    cutoffs = {
        "since": list(start_counts),
        "cutoff": list(map(get_cutoff, start_counts)),
    }
    starts = starts.join(
        F.broadcast(bars.sparkSession.createDataFrame(pa.table(cutoffs))), "since"
    )
    is_recent = F.col("dt") >= F.col("cutoff")
    candidate_bars = bars.filter(F.col("dt") >= min(cutoffs["cutoff"]))
    recent = broadcast_or_shuffle_join(
        candidate_bars, starts, num_symbols, "code"
    ).filter(is_recent)
    lookback_count = F.count_if(F.col("dt") < F.col("since"))
    counts_by_symbol = recent.groupBy(*starts.columns).agg(
        lookback_count.alias("lead_in")
    )
    incomplete = materialize(
        counts_by_symbol.filter(F.col("lead_in") < bars_back).drop("lead_in")
    )
    older = broadcast_or_shuffle_join(
        bars, incomplete, incomplete.count(), "code"
    ).filter(~is_recent)
    return recent.unionByName(older).drop("cutoff")
