"""Estimation of plant *yield*: the ratio of actual to planned output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, log, percentile, rint, when

from wattledger.functions.numbers import EPSILON

# Gives bins a relative width of about 0.5% at any magnitude.
_BINS_PER_LOG_UNIT = 200


def to_log_bin(value: Column) -> Column:
    """Round a value to the nearest log-scale bin, or to 0 if it is not positive."""
    bin_value = exp(rint(log(value) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT)
    return when(value > EPSILON, bin_value).otherwise(0.0)


def build_yield_histogram(
    plant_hours: DataFrame, keys: Sequence[str], actual: Column, expected: Column
) -> DataFrame:
    """Count hours per key and log bin of ``actual / expected``, where ``expected`` is positive.

    Histograms stay small regardless of row count and can be rolled up to coarser keys.
    """
    return (
        plant_hours.filter(actual.isNotNull() & (expected > EPSILON))
        .groupBy(*keys, to_log_bin(actual / expected).alias("step"))
        .agg(count("*").alias("hours"))
    )


def compute_median_yield(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``median_yield`` (robust to outliers) and its sample size, ``evidence``, per key."""
    return histogram.groupBy(*keys).agg(
        percentile("step", 0.5, col("hours")).alias("median_yield"),
        F.sum("hours").alias("evidence"),
    )


def apply_yield_shrinkage(
    df: DataFrame,
    column_name: str,
    median_yields: DataFrame,
    keys: Sequence[str],
    prior_hours: float,
) -> DataFrame:
    """Blend ``column_name`` with each key's ``median_yield``, weighted by sample size.

    The existing value is a prior worth ``prior_hours`` observations and is kept for unseen keys.
    """
    weight = col("evidence") / (col("evidence") + prior_hours)
    blended = col(column_name) + weight * (col("median_yield") - col(column_name))
    return (
        df.join(median_yields, list(keys), "left")
        .withColumn(column_name, coalesce(blended, col(column_name)))
        .drop("median_yield", "evidence")
    )
