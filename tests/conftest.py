"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from sluicebox.session import build_session, scoped_settings
from sluicebox.streaming.runner import Run
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    # The tests run thousands of tiny jobs, which do not benefit from the JVM's optimizing JIT compiler.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def far_time_zone(spark):
    """Use a session time zone far ahead of UTC, with a fractional-hour offset and daylight saving time."""
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        yield


@pytest.fixture(scope="session")
def recorded() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def recorded_large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "checkpoint"), state_partitions=2)
