from __future__ import annotations

import os

import pytest

from growthmart.session import build_session
from tests.support import SCENARIO_FIXTURES
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled to mimic plans on large data."""
    session = spark.newSession()
    for key, value in NO_BROADCAST.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=SCENARIO_FIXTURES)
def setting(request):
    """Return the Spark session and input directory for each test scenario."""
    return tuple(map(request.getfixturevalue, SCENARIO_FIXTURES[request.param]))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
