"""Reliability metrics: plant availability and solar-wind complementarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from wattledger.functions.numbers import EPSILON, sum_or_zero
from wattledger.functions.times import month_start
from wattledger.plans.landing.bronze import RESOURCES
from wattledger.plans.output.current import read_current_hours
from wattledger.plans.plants.readings import REAL


def compute_monthly_availability(hourly_df: DataFrame) -> DataFrame:
    """Compute downtime and lost energy per plant and month, over hours with a positive plan.

    A plant is down if it produced nothing and had no curtailment order. Hours without a reading
    are counted separately and excluded from ``availability``.
    """
    real = col("real_value")
    plan = col("coordinated_value")
    is_down = (real <= 0) & (coalesce("reduction_value", lit(0.0)) <= 0)
    planned_df = hourly_df.filter(plan > 0)
    return planned_df.groupBy(
        "plant_name", month_start("value_date").alias("month_start")
    ).agg(
        count("*").alias("planned_hours"),
        count_if(real.isNull()).alias("unmetered_hours"),
        count_if(is_down).alias("down_hours"),
        (1 - try_divide(count_if(is_down), count(real))).alias("availability"),
        sum_or_zero(when(is_down, plan)).alias("lost_mwh"),
    )


def compute_monthly_complementarity(metered_df: DataFrame) -> DataFrame:
    """Compute monthly solar-wind complementarity over the hours metered for both fleets.

    ``smoothing`` is 0 if solar and wind are perfectly correlated, 1 if their sum is constant, and
    null if both are constant.
    """
    solar, wind = map(col, RESOURCES)
    fleet_totals = metered_df.groupBy("value_date").agg(
        *(
            F.sum(when(col("resource") == name, col("real_value"))).alias(name)
            for name in RESOURCES
        )
    )
    stddev_sum = stddev_pop(solar) + stddev_pop(wind)
    return (
        fleet_totals.dropna().groupBy(month_start("value_date").alias("month_start"))
    ).agg(
        count("*").alias("hour_count"),
        avg(solar + wind).alias("mean_mwh"),
        F.min(solar + wind).alias("least_mwh"),
        when(stddev_sum > EPSILON, 1 - stddev_pop(solar + wind) / stddev_sum).alias(
            "smoothing"
        ),
    )


def plant_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's monthly availability in planned hours and its energy lost to downtime."""
    return compute_monthly_availability(read_current_hours(spark, data_dir))


def solar_wind_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly reduction in output variability from combining solar and wind."""
    return compute_monthly_complementarity(read_current_hours(spark, data_dir, REAL))
