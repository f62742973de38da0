"""Repartition hourly rows into day blocks once, so downstream steps need no further shuffle.

Hourly rows are nearly unique by plant and hour, so map-side aggregation saves little and forces
each task to sort its entire input. Partitioning by hour separates rows that differ by only a few
bytes, which defeats compression.

A *block* holds all rows of one day for a subset of keys. DataFrames with ``BLOCK_COLUMN`` are
partitioned by it, so writes, and aggregations or windows that include it, need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, unix_date, when, xxhash64

from wattledger.functions import ColumnOrName
from wattledger.functions.times import calendar_date
from wattledger.operators.frames import union_all

BLOCK_COLUMN = "_day_block"

# Sorting this many readings takes about 300 MB per task.
ROWS_PER_TASK = 1_200_000

# Large enough to justify its own file, yet small enough that each task gets several blocks, which
# reduces skew.
ROWS_PER_BLOCK = 150_000

_MIN_ROWS_PER_TASK = 20_000


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the number of partitions for the given row count.

    Spark would use the shuffle size, which for readings is only a tenth of the in-memory size.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = ceil(rows / ROWS_PER_TASK)
    core_aligned_partitions = cores * ceil(min_partitions / cores)
    return max(
        2, min_partitions, min(core_aligned_partitions, ceil(rows / _MIN_ROWS_PER_TASK))
    )


@dataclass(frozen=True)
class DayBlockLayout:
    """Partition count (``tasks``) and block counts ``per_day`` and for null dates (``undated``)."""

    tasks: int
    per_day: int
    undated: int

    @classmethod
    def fitting(
        cls, dfs: Iterable[DataFrame], timestamp: str = "value_date"
    ) -> DayBlockLayout:
        """Compute a layout from the combined daily row counts of all DataFrames."""
        days = union_all(df.select(calendar_date(timestamp).alias("day")) for df in dfs)
        daily_counts = dict(days.groupBy(unix_date("day")).count().collect())
        num_partitions = estimate_num_partitions(
            days.sparkSession, sum(daily_counts.values())
        )
        null_date_count = daily_counts.pop(None, 1)
        max_daily_count = max(daily_counts.values(), default=1)
        return cls(
            num_partitions,
            ceil(max_daily_count / ROWS_PER_BLOCK),
            ceil(null_date_count / ROWS_PER_BLOCK),
        )

    def gather(
        self,
        rows: DataFrame,
        key: ColumnOrName = "plant_name",
        timestamp: str = "value_date",
    ) -> DataFrame:
        """Add ``BLOCK_COLUMN`` and repartition by it, unless the column already exists."""
        if BLOCK_COLUMN in rows.columns:
            return rows
        day = calendar_date(timestamp)
        num_blocks = when(day.isNull(), self.undated).otherwise(self.per_day)
        block_id = xxhash64(day, pmod(xxhash64(key), num_blocks))
        return rows.withColumn(BLOCK_COLUMN, block_id).repartition(
            self.tasks, BLOCK_COLUMN
        )


def in_day_blocks(
    rows: DataFrame, key: ColumnOrName = "plant_name", timestamp: str = "value_date"
) -> DataFrame:
    """Repartition into day blocks sized for the data, unless it is already partitioned that way.

    Sizing the blocks triggers a count, so the input should ideally be read from a table.
    """
    if BLOCK_COLUMN in rows.columns:
        return rows
    return DayBlockLayout.fitting([rows], timestamp).gather(rows, key, timestamp)


def get_block_columns(rows: DataFrame) -> list[str]:
    """Return ``[BLOCK_COLUMN]`` if present, else ``[]``, for use in ``select`` or ``groupBy``."""
    return [BLOCK_COLUMN] if BLOCK_COLUMN in rows.columns else []
