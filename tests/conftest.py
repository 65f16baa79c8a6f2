import os
from pathlib import Path

import pytest

from barsieve import limits
from barsieve.session import create_local_session
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use a zone far from UTC, with daylight saving, to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = create_local_session(**settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def large_plans(spark):
    """Lower the size thresholds so that small tables use the query plans for large tables."""
    settings = {
        limits.TASK_ROWS: 8,
        limits.SMALL_TABLE_ROWS: 0,
        limits.BROADCAST_ROWS: 20,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small_plans", "large_plans"])
def either_plan(request):
    if request.param == "large_plans":
        request.getfixturevalue("large_plans")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample data with default plans, or the edge-case data with large-table plans."""
    if request.param == "awkward":
        request.getfixturevalue("large_plans")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")
