import pytest

from barsieve import limits
from barsieve.operators.lookup import look_up
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("broadcast_rows", [2, 100])
def test_lookup_joins_skewed_key_with_or_without_broadcast(
    spark, large_plans, broadcast_rows
):
    skewed_rows = [("HOT", seq) for seq in range(200)] + [
        ("QUIET", 200),
        ("UNKNOWN", 201),
    ]
    levels = {"HOT": 1, "QUIET": 2, "IDLE": 3}
    spark.conf.set(limits.BROADCAST_ROWS, broadcast_rows)
    try:
        joined_df = look_up(
            make_df(spark, "code STRING, seq INT", skewed_rows),
            make_df(spark, "code STRING, level INT", levels.items()),
            "code",
        )
    finally:
        spark.conf.unset(limits.BROADCAST_ROWS)
    assert collect_sorted_rows(joined_df) == [
        (code, seq, levels[code]) for code, seq in skewed_rows[:-1]
    ]
