import pytest

from barsieve import limits
from barsieve.sources.scratch import scratch_scope


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def lowered(spark):
    """Yield a function that lowers the size limits so small inputs use large-scale code paths."""

    def set_limits(task_rows, broadcast_rows=1_000_000):
        spark.conf.set(limits.TASK_ROWS, task_rows)
        spark.conf.set(limits.BROADCAST_ROWS, broadcast_rows)

    yield set_limits
    spark.conf.unset(limits.TASK_ROWS)
    spark.conf.unset(limits.BROADCAST_ROWS)


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.001")
