"""Raw Parquet tables: ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wattledger.operators.frames import union_all
from wattledger.session import SCAN_TASKS_SETTING, clone_session_with
from wattledger.sources.filesystem import FileSystem

# A row's source file and its delivery time.
LINEAGE_COLUMNS = "file_path string, modification_date timestamp_ntz"

BYTES_PER_BATCH_SETTING = "spark.wattledger.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 16 << 30

# Buffering this many readings for a shuffle takes about 450 MB per task.
ROWS_PER_SCAN_TASK = 2_400_000

# Keeps the query plan small. Beyond this limit, each scan gets more tasks instead.
_MAX_SCANS = 64


@dataclass(frozen=True)
class Dataset:
    """A raw table and its DDL schema."""

    name: str
    columns: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.columns).parquet(self.path(data_dir))

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table in partitions of about ``ROWS_PER_SCAN_TASK`` rows, for a full shuffle.

        Spark splits files by size on disk, where a reading takes three bytes. With more than 200
        shuffle partitions, a task buffers its entire input at fifty times that size and spills
        what does not fit. Each scan is split across all cores, so a large table's files are
        assigned round-robin to several scans. A scan that still has too many rows, such as a
        single large file, is split further at row group boundaries.
        """
        df = self.read(spark, data_dir)
        path = self.path(data_dir)
        files = sorted(map(_escape_glob_path, df.inputFiles()))
        required_scans = ceil(
            df.count() / (ROWS_PER_SCAN_TASK * spark.sparkContext.defaultParallelism)
        )
        if required_scans < 2:
            return df
        num_scans = min(len(files), _MAX_SCANS, required_scans)
        if num_scans < 2:
            return self._scan(spark, [path])
        # Partition discovery through basePath works for a folder, but not for a glob pattern.
        options = {"basePath": path} if FileSystem(spark, path).exists(path) else {}
        return union_all(
            self._scan(spark, files[i::num_scans], **options) for i in range(num_scans)
        )

    def _scan(self, spark: SparkSession, paths: list[str], **options: str) -> DataFrame:
        """Read the paths in a single scan, scaling the number of tasks to the row count."""

        def read_parquet(session: SparkSession) -> DataFrame:
            return session.read.schema(self.columns).options(**options).parquet(*paths)

        df = read_parquet(spark)
        num_tasks = ceil(df.count() / ROWS_PER_SCAN_TASK)
        if num_tasks <= spark.sparkContext.defaultParallelism:
            return df
        # File splits follow the reading session's config, and a union inherits the session of its
        # left side. The empty left side therefore preserves the caller's session and config.
        return df.limit(0).unionByName(
            read_parquet(clone_session_with(spark, SCAN_TASKS_SETTING, num_tasks))
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that picks up new files added to its folder."""
        path = self.path(data_dir)
        if FileSystem(spark, path).is_file(path):
            # The file stream source rejects a single file path, but accepts a glob matching it.
            path = f"{data_dir}/{{{self.name}}}.parquet"
        return file_stream_reader(spark).schema(self.columns).parquet(path)


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def bounded_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in size-limited micro-batches."""
    max_bytes = spark.conf.get(BYTES_PER_BATCH_SETTING, str(DEFAULT_BYTES_PER_BATCH))
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxCachedFiles=0)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a ``bounded_stream_reader`` that also accepts files with old modification times.

    By default Spark ignores files more than a week older than the newest it has seen, which would
    drop late-arriving files.
    """
    return bounded_stream_reader(spark).option("maxFileAge", "3650000d")
