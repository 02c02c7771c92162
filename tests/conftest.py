from __future__ import annotations

import os
from pathlib import Path

import pytest

from barscope.session import build_session
from barscope.warehouse import Warehouse
from tests import markets


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run many code paths only a few times, and Hadoop forks a process per file without
        # its native library. Use fast JIT compilation, a large code cache and cheap forks.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        # All tests share one session, which would otherwise retain 1,000 query plans.
        "spark.sql.ui.retainedExecutions": "20",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("barscope-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return markets.write_tables(
        tmp_path_factory.mktemp("awkward"), markets.generate_dirty_market_data()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return markets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
