import os
from pathlib import Path

import pytest

from logtally.operators.joins import BROADCAST_SETTING
from logtally.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_tables

_TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    "spark.sql.shuffle.partitions": "8",
    # Cache generated code, since the tests run the same plans on several small tables.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # UTC+05:45 exposes any date or hour that is not computed in UTC.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark():
    return build_session(_TEST_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    config_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
