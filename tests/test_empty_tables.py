"""Check that every job succeeds on empty input tables, as on a fresh installation."""

import pytest

from barsieve.catalog import JOBS
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"threshold_sweep"}))
def test_job_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_threshold_sweep_counts_zero_for_every_combination(spark, empty_dir):
    sweep_df = JOBS["threshold_sweep"](spark, empty_dir)
    assert collect_sorted_rows(sweep_df, "picks", "codes", "dates") == [(0, 0, 0)] * 27
