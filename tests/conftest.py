"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from funnelkit.operators.hot_keys import HOT_KEY_ROWS_CONF
from funnelkit.session import build_session
from funnelkit.sources.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.inputs import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Return a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.getActiveSession() or build_session(
        "tests", "local[*]", settings
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic, moderately sized sample tables."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of realistic sample tables with enough history to evaluate forecasts."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and near misses."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables_with(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows for each table to a new input directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("input"), **rows)


@pytest.fixture
def store(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Store:
    """Return an empty output store."""
    return Store(spark, str(tmp_path_factory.mktemp("output")))


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Treat keys with more than two rows as hot, so that small tables exercise salting."""
    spark.conf.set(HOT_KEY_ROWS_CONF, "2")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)
