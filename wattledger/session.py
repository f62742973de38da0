"""Spark session setup, the shared working folder, and helpers for running actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

# These settings do not affect query results.
SESSION_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when AQE finds every partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Landed files are only a few kilobytes, and a megabyte of Parquet holds 250,000 readings.
    OPEN_COST_SETTING: "256k",
    # By default, Spark launches one listing task per file in a micro-batch.
    LISTING_TASKS_SETTING: "64",
    # A few months of daily folders are faster to list on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.session.timeZone": "UTC",
    # These two settings let the streams and batches of a run share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; ``settings`` override them.

    Omit ``master`` when using ``spark-submit``. The defaults do not affect query results, so an
    externally created session also works.
    """
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def clone_session_with(
    spark: SparkSession, name: str, value: str | int
) -> SparkSession:
    """Copy the config of ``spark`` to a new session on the same cluster, overriding one setting."""
    session = spark.newSession()
    conf_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for setting in (conf_overrides | {name: value}).items():
        session.conf.set(*setting)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    On a cluster such a folder would be lost with its machine, so the setting is required there.
    """
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder := configured_folder or spark.sparkContext.getCheckpointDir():
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wattledger-", ignore_cleanup_errors=True)


def new_workspace_path(spark: SparkSession) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/wattledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage and lets Spark choose join strategies from the actual data size.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core, unless already configured.

    Spark defaults to one task per path, each sending kilobytes to the driver for one file name.
    """
    return _temporary_conf_default(
        spark, LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
    )


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost to pack more files per task, unless already configured.

    Spark's default open cost of 4 MB limits a task to 32 files, even if each is a few kilobytes.
    """
    return _temporary_conf_default(spark, OPEN_COST_SETTING, "32k")


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, raising the first failure after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
