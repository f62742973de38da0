"""Shared fixtures for the Spark session and raw input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.failing import WriteFailureInjector
from tests.odd_rows import make_edge_case_tables, write_tables
from wattledger.session import build_session

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Simulate HDFS or an object store with a file system tasks can only access through Hadoop.
        "spark.hadoop.fs.viewfs.mounttable.cluster.link./remote": (
            tmp_path_factory.mktemp("remote").as_uri()
        ),
        # This zone skips midnight when DST starts, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler (C2).
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g "
            "-Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables().items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["mounted", "remote"])
def any_folder(request: pytest.FixtureRequest, tmp_path) -> str:
    """Return an unused directory path, parametrized over local and Hadoop file systems."""
    if request.param == "mounted":
        return str(tmp_path / "a folder")
    return f"viewfs://cluster/remote/{tmp_path.name}"


@pytest.fixture
def stops(monkeypatch: pytest.MonkeyPatch) -> WriteFailureInjector:
    return WriteFailureInjector(monkeypatch)


@pytest.fixture
def all_cases_at_once(request: pytest.FixtureRequest) -> Callable[[Callable], None]:
    """Run a check concurrently for all selected cases of a parametrized test.

    Queries on tables this small spend most of their time waiting. Each case is reported separately.
    """

    def run_concurrently(check: Callable) -> None:
        if _FUTURE_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_FUTURE_KEY] = pool.submit(
                            check, **item.callspec.params
                        )
        request.node.stash[_FUTURE_KEY].result()

    return run_concurrently


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session config for a test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
