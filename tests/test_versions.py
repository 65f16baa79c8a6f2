import random

from barsieve.operators.versions import keep_first, keep_last, build_revision_history
from barsieve.schemas import BAR_SCHEMA
from tests.support import (
    make_bar,
    make_bars_df,
    make_df,
    june,
    collect_sorted_rows,
    update,
)


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "code STRING, seq BIGINT, position INT, close DOUBLE",
        [("A", 1, 9, 10.0), ("A", 2, 1, None), ("A", 2, 1, None)],
    )
    assert collect_sorted_rows(keep_last(df, ["code"], ["seq"])) == [("A", 2, 1, None)]
    assert collect_sorted_rows(keep_last(df, ["code"], ["seq", "position"])) == [
        ("A", 2, 1, None)
    ]
    assert collect_sorted_rows(keep_first(df, ["code"], ["seq", "position"])) == [
        ("A", 1, 9, 10.0)
    ]


def test_revision_history_of_hot_keys_matches_sequential_log_replay(spark, either_plan):
    rng = random.Random(3)
    closes_by_code = {
        "RESTLESS": [rng.choice([1, 2, None]) for _ in range(300)],
        "PLATEAUS": [
            close for close in (1, 2, 1, None, 3) for _ in range(rng.randrange(1, 80))
        ],
        "STUCK": [1] * 100,
        "QUIET": [2, 2, 1],
    }
    log, expected = [], []
    for code, closes in closes_by_code.items():
        versions = [(None, 1)]
        for close in closes:
            log.append(update(len(log) * 3, june(3), code, close))
            if close != versions[-1][1]:
                versions.append((log[-1]["seq"], close))
        end_seqs = [seq for seq, _ in versions[1:]] + [None]
        for version_no, ((seq, close), end_seq) in enumerate(
            zip(versions, end_seqs), 1
        ):
            expected.append((code, version_no, seq, end_seq, close))
    stored_df = make_bars_df(
        spark, [make_bar(june(3), code, 1) for code in (*closes_by_code, "UNTOUCHED")]
    )
    updates_df = make_df(
        spark, f"{BAR_SCHEMA}, seq BIGINT", log + log[::5] + log[7:8] * 200
    )
    result = build_revision_history(stored_df, updates_df)
    assert collect_sorted_rows(
        result, "code", "version_no", "from_seq", "to_seq", "close"
    ) == sorted(expected)
