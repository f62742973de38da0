"""Numeric helpers shared by the published tables."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, coalesce, lit, when

from wattledger.functions import ColumnOrName, as_column

# Tolerance for floating-point summation error. Smaller magnitudes are treated as zero.
EPSILON = 1e-9


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def to_hundredths(number: ColumnOrName) -> Column:
    """Round half-even to two decimals: 8.915 and 8.925 both give 8.92.

    Rounding to six decimals first removes floating-point error, which would otherwise make ties
    depend on summation order.
    """
    return bround(F.round(number, 6), 2)


def mean_or_zero(number: ColumnOrName) -> Column:
    """Aggregate to the mean of the non-null values, or 0 if there are none."""
    return coalesce(avg(number), lit(0.0))


def sum_or_zero(number: ColumnOrName) -> Column:
    """Aggregate to the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(number), lit(0))
