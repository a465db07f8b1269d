"""Shared fixtures. The session time zone is deliberately not UTC, so every test also checks time zone independence."""

import os
from pathlib import Path

import pytest

from cupel.operators.skew import HOT_KEY_ROWS
from cupel.session import build_session, settings
from cupel.sources.landing import LandingFolder
from cupel.sources.location import Location
from cupel.sources.warehouse import Warehouse
from tests.odd_snapshot import make_edge_case_tables
from tests.support import write_snapshot

# Simulate large data: disable automatic broadcast joins and lower the hot key threshold.
LARGE_DATA_CONF = {HOT_KEY_ROWS: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    return build_session("cupel tests", options)


@pytest.fixture
def as_if_large(spark):
    with settings(
        spark,
        {
            **LARGE_DATA_CONF,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    ):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_snapshot(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def snapshot(request) -> str:
    """Return the sample snapshot with default settings, or the edge-case snapshot using the large-table code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return a fresh location whose name needs both URI and glob escaping."""
    return Location(spark, tmp_path / "store [1]")


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, folder)


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create the local folder that backs the `landing` fixture."""
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, inbox) -> LandingFolder:
    return LandingFolder(spark, inbox)
