"""Window operations over ordered rows within each key.

A standard window sends all rows for a key to a single task. These operators split each key into
blocks of adjacent rows, process the blocks in parallel, and exchange only block boundary data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from wattledger.functions.times import HOURS_PER_WEEK, to_epoch_hours
from wattledger.operators.joins import null_safe_semi_join, null_safe_anti_join
from wattledger.session import materialize

# Maximum number of rows per key to sort in a single task.
MAX_ROWS_PER_KEY = 200_000

# Hourly series are split into twelve-week blocks.
BLOCK_HOURS = 12 * HOURS_PER_WEEK


def hour_block(timestamp_col: str, hours: int = BLOCK_HOURS) -> Column:
    """Return the index of the block containing the timestamp, for blocks of ``hours`` hours."""
    return floor(to_epoch_hours(timestamp_col) / hours)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    max_key_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Add a ``previous_<column>`` lag for each column, null in the first row of each key.

    Rows are sorted ascending, nulls first, with the remaining columns as tiebreakers. Rows are
    first counted per key, and hot keys exceeding ``max_key_rows`` are split into equal-sized ranges.
    This scans the input more than once, so prefer a stored table as input.
    """
    order = _get_sort_columns(df, keys, order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = key_counts.filter(col("_rows") > max_key_rows)
    if hot_keys.isEmpty():
        return df.withColumns(_build_lag_columns(columns, key_window))

    hot_keys = materialize(hot_keys)
    unskewed_df = null_safe_anti_join(df, hot_keys, keys).withColumns(
        _build_lag_columns(columns, key_window)
    )
    # The source partition ID lets identical rows be split across ranges. Range boundaries are
    # resampled on each evaluation, so materialize the result to give all consumers the same ranges.
    skewed_df = null_safe_semi_join(df, hot_keys, keys)
    repartitioned_df = skewed_df.repartitionByRange(*keys, *order, spark_partition_id())
    ranges_df = materialize(repartitioned_df.withColumn("_range", spark_partition_id()))
    lagged_df = with_lag_by_block(ranges_df, keys, order, columns, col("_range"))
    return unskewed_df.unionByName(lagged_df.drop("_range"))


def with_lag_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    block: Column,
    tasks: int | None = None,
) -> DataFrame:
    """Add lag columns like ``with_lag``, using ``block`` to split keys into bounded-size blocks.

    ``block`` must be non-decreasing in the sort order, e.g. the week of a timestamp. Only the first
    and last rows of each block enter the cross-block window. Blocks are distributed over ``tasks``
    partitions, or the session's shuffle partitions by default, regardless of partition size.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        *_get_sort_columns(df, keys, order)
    )
    boundary_window = Window.partitionBy(*keys).orderBy("_block", "_position")
    position_cols = {
        "_position": row_number().over(block_window),
        "_is_last": lead(lit(False), default=True).over(block_window),
    }
    blocks_df = df.withColumn("_block", block)
    if tasks:
        blocks_df = blocks_df.repartition(tasks, *keys, "_block")
    lagged_df = blocks_df.withColumns(
        position_cols | _build_lag_columns(columns, block_window)
    )
    boundary_df = lagged_df.filter("_position = 1 OR _is_last").withColumns(
        _build_lag_columns(columns, boundary_window)
    )
    result_df = lagged_df.filter("_position > 1").unionByName(
        boundary_df.filter("_position = 1")
    )
    return result_df.drop("_block", *position_cols)


def _get_sort_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [*order, *(name for name in df.columns if name not in (*keys, *order))]


def _build_lag_columns(columns: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {f"previous_{name}": lag(name).over(window) for name in columns}


def with_lag_differences(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    diff_cols: Mapping[str, str],
) -> DataFrame:
    """Add columns with the difference between each value and the previous value for its key.

    ``diff_cols`` maps each output column to its source column. The difference is null in the first
    row of each key and wherever either value is null. Rows are ordered as in ``with_lag``.
    """
    return with_lag(df, keys, order, list(diff_cols.values())).select(
        *df.columns,
        *(
            (col(source) - col(f"previous_{source}")).alias(target)
            for target, source in diff_cols.items()
        ),
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    min_hours: int = 1,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Group rows into maximal runs of consecutive hours (gaps and islands).

    Expects at most one row per key and hour. Returns the keys, ``first_hour``, ``last_hour`` and
    ``hour_count`` for each run of at least ``min_hours``. ``aggregations`` maps additional columns
    to aggregate functions that can be reapplied to partial results, such as ``sum`` or ``max``.
    """

    def merge_adjacent_runs(runs_df: DataFrame, scope: Column) -> DataFrame:
        # The epoch hour minus the cumulative hour count changes only at a gap, so it is the run ID.
        cumulative_window = (
            Window.partitionBy(*keys, "_scope")
            .orderBy("first_hour")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            runs_df.withColumn("_scope", scope)
            .withColumn(
                "_run",
                to_epoch_hours("last_hour")
                - F.sum("hour_count").over(cumulative_window),
            )
            .groupBy(*keys, "_scope", "_run")
            .agg(
                F.min("first_hour").alias("first_hour"),
                F.max("last_hour").alias("last_hour"),
                F.sum("hour_count").alias("hour_count"),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in (aggregations or {}).items()
                ),
            )
            .drop("_scope", "_run")
        )

    hourly_df = df.withColumns(
        {
            "first_hour": col(timestamp_col),
            "last_hour": col(timestamp_col),
            "hour_count": lit(1),
        }
    )
    at_boundary = (pmod(to_epoch_hours("first_hour"), block_hours) == 0) | (
        pmod(to_epoch_hours("last_hour") + 1, block_hours) == 0
    )
    meets_min_hours = col("hour_count") >= min_hours
    block_runs_df = merge_adjacent_runs(
        hourly_df, hour_block(timestamp_col, block_hours)
    ).filter(at_boundary | meets_min_hours)
    # Only runs at a block boundary (at most two per block) are merged again. The rest are complete.
    return merge_adjacent_runs(
        block_runs_df, when(~at_boundary, col("first_hour"))
    ).filter(meets_min_hours)


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_col: str,
    window_hours: int,
    periods_per_block: int = 12,
) -> DataFrame:
    """Add ``trailing_count``, ``trailing_sum`` and ``trailing_max`` of a non-null ``value_col``.

    Each window covers a key's rows in the ``window_hours`` clock hours ending with the current
    row's hour. Expects at most one row per key and hour.

    A sliding frame would process every row ``window_hours`` times. Instead, time is split into
    periods of that length, so each frame is a prefix of one period plus a suffix of the previous
    one, both computed as running aggregates (van Herk, 1992). No subtraction is involved, so a
    spike causes no floating-point error in later windows.
    """
    epoch_hour = to_epoch_hours(timestamp_col)
    current_value = when(~col("_past"), col(value_col))
    past_value = when(col("_past"), col(value_col))
    period_window = Window.partitionBy(*keys, "_block", "_period")
    prefix = period_window.orderBy("_offset").rowsBetween(Window.unboundedPreceding, 0)
    suffix = period_window.orderBy(desc("_offset"), "_past").rowsBetween(
        Window.unboundedPreceding, 0
    )
    current_block, next_block = (
        floor((col("_own") + step) / periods_per_block) for step in (0, 1)
    )
    return (
        df.withColumns(
            {
                "_own": floor(epoch_hour / window_hours),
                "_offset": pmod(epoch_hour, window_hours),
            }
        )
        # Each row contributes to two periods, but is shuffled twice only if their blocks differ.
        .withColumn("_block", explode(sequence(current_block, next_block)))
        .repartition(*keys, "_block")
        .withColumn("_period", explode(array("_own", col("_own") + 1)))
        .filter(floor(col("_period") / periods_per_block) == col("_block"))
        .withColumn("_past", col("_period") > col("_own"))
        .select(
            *df.columns,
            "_past",
            (count(current_value).over(prefix) + count(past_value).over(suffix)).alias(
                "trailing_count"
            ),
            (
                F.sum(current_value).over(prefix)
                + zeroifnull(F.sum(past_value).over(suffix))
            ).alias("trailing_sum"),
            greatest(
                F.max(current_value).over(prefix), F.max(past_value).over(suffix)
            ).alias("trailing_max"),
        )
        .filter("NOT _past")
        .drop("_past")
    )
