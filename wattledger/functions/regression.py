"""Least-squares linear regression as aggregate expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, try_divide, var_pop, when

from wattledger.functions import ColumnOrName


@dataclass(frozen=True)
class LinearFit:
    """A regression line through the point (``mean_x``, ``mean_y``), for use in ``agg``."""

    slope: Column
    mean_x: Column
    mean_y: Column
    r_squared: Column

    def at(self, x: float) -> Column:
        """Return the predicted value at ``x``."""
        return self.mean_y + self.slope * (x - self.mean_x)


def fit_line(x: ColumnOrName, y: ColumnOrName) -> LinearFit:
    """Fit an ordinary least-squares regression of non-null ``y`` on non-null ``x``.

    If x is constant, the slope, predictions and ``r_squared`` are null. If only y is constant, the
    slope is zero and ``r_squared`` is null. Both cases are detected by comparing min and max,
    because a floating-point variance is rarely exactly zero.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    slope = try_divide(covar_pop(x, y), var_pop(x))
    r_squared = try_divide(slope * covar_pop(x, y), var_pop(y))
    return LinearFit(
        slope=when(x_varies, when(y_varies, slope).otherwise(0.0)),
        mean_x=avg(x),
        mean_y=when(y_varies, avg(y)).otherwise(F.min(y)),
        r_squared=when(x_varies & y_varies, r_squared),
    )
