"""Size thresholds that determine a job's execution plan without affecting its results.

Each is a session config, so it can be tuned with ``--conf`` to match the executor size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of rows from one group to sort in a single task.
TASK_ROWS = "spark.barsieve.taskRows"

# Target average number of rows per task when shuffling a full table.
SHUFFLE_ROWS = "spark.barsieve.shuffleRows"

# Maximum number of rows or array elements to broadcast, based on an actual count.
BROADCAST_ROWS = "spark.barsieve.broadcastRows"

# Up to this row count, the overhead of an extra pass over a table outweighs its savings.
SMALL_TABLE_ROWS = "spark.barsieve.smallTableRows"

_DEFAULTS = {
    TASK_ROWS: 250_000,
    SHUFFLE_ROWS: 250_000,
    BROADCAST_ROWS: 1_000_000,
    SMALL_TABLE_ROWS: 2_000_000,
}


def limit(spark: SparkSession, key: str) -> int:
    """Return a threshold from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def is_small_table(df: DataFrame, num_rows: int) -> bool:
    """Return whether a DataFrame of ``num_rows`` rows is best processed in a single pass."""
    return num_rows <= limit(df.sparkSession, SMALL_TABLE_ROWS)


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if ``num_rows``, an upper bound on the row count, is within the limit."""
    return F.broadcast(df) if num_rows <= limit(df.sparkSession, BROADCAST_ROWS) else df
