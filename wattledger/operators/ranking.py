"""Exact ranks and medians of finite numbers in groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, lit, log, signum

from wattledger.functions.numbers import EPSILON

# Each bucket has a relative width of about 0.4%. Fewer than 400,000 buckets cover all doubles.
_BUCKETS_PER_LOG_UNIT = 256


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with the value's position in the sorted group.

    ``copies`` counts the rows with this value, ``below`` the rows with a smaller value, and
    ``total`` all rows in the group. Keys and values must not be null.

    Duplicate values are counted before the shuffle, and each narrow value bucket is sorted
    independently. Only a group's bucket counts are processed in a single task.
    """
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    group_window = Window.partitionBy(*keys)
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("_band", _log_bucket(col(value_col)))
    )
    bucket_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("copies").alias("_size"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
                "_lower_bands"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    return (
        value_counts.withColumn(
            "_own_band", F.sum("copies").over(bucket_window) - col("copies")
        )
        .join(bucket_offsets, [*keys, "_band"])
        .withColumn("below", col("_lower_bands") + col("_own_band"))
        .select(*keys, value_col, "copies", "below", "total")
    )


def _log_bucket(value: Column) -> Column:
    log_magnitude = log(greatest(F.abs(value), lit(EPSILON))) - log(lit(EPSILON))
    return floor(signum(value) * log_magnitude * _BUCKETS_PER_LOG_UNIT)


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based descending rank within each group. Ties share a rank and leave gaps."""
    rank = col("total") - col("below") - col("copies") + 1
    ranks = compute_value_positions(df, keys, value_col).select(
        *keys, value_col, rank.alias(output_col)
    )
    return df.join(ranks, [*keys, value_col])


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median per group, averaging the two middle values for even-sized groups."""
    lower_index = floor((col("total") - 1) / 2)
    upper_index = floor(col("total") / 2)
    is_middle_value = (col("below") <= upper_index) & (
        col("below") + col("copies") > lower_index
    )
    middle_values = compute_value_positions(df, keys, value_col).filter(is_middle_value)
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
