import os
from pathlib import Path

import pytest

from tallyworks.plans.refresh import run_from_config
from tallyworks.session import build_session
from tallyworks.sources.store import TableStore
from tests.odd_tables import write_edge_case_tables
from tests.small_firm import write_export

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            # AQE would coalesce small partitions into one, hiding bugs at partition boundaries.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the folder that contains the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request) -> str:
    """Parametrize over realistic tables and edge-case tables (nulls, duplicates, extremes)."""
    if request.param == "odd":
        return request.getfixturevalue("odd_tables")
    return str(request.getfixturevalue("sample_tables") / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_firm(spark, tmp_path_factory) -> TableStore:
    """Build a store by running a refresh on the hand-written export. Tests must not modify it."""
    return run_from_config(
        spark, str(write_export(tmp_path_factory.mktemp("small_firm")))
    )
