"""Day-ahead plan accuracy metrics. Inputs are plant-hours with both planned and metered output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile_approx,
    row_number,
    sqrt,
    try_divide,
)

from wattledger.functions.regression import fit_line
from wattledger.functions.times import calendar_date, month_start
from wattledger.plans.output.current import read_planned_and_metered

DEVIATION_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _plan_error() -> Column:
    return col("real_value") - col("coordinated_value")


def compute_monthly_accuracy(plant_hours: DataFrame) -> DataFrame:
    """Compute the plan's bias, MAE, RMSE and weighted absolute percentage error per plant-month."""
    error = _plan_error()
    error_percentage = try_divide(100 * F.sum(F.abs(error)), F.sum(F.abs("real_value")))
    return plant_hours.groupBy(
        "plant_name", month_start("value_date").alias("month_start")
    ).agg(
        count("*").alias("hour_count"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        error_percentage.alias("error_percentage"),
    )


def find_largest_deviations(plant_hours: DataFrame, per_day: int) -> DataFrame:
    """Return the top ``per_day`` plant-hours by absolute plan deviation per resource and day.

    Ranks start at 1. Spark applies the limit in each task before the shuffle, so no task has to
    process a whole day.
    """
    rank_window = Window.partitionBy("resource", "record_day").orderBy(
        F.abs("deviation").desc(), "plant_name", "value_date"
    )
    detail_columns = [
        "plant_name",
        "value_date",
        "real_value",
        "coordinated_value",
        "deviation",
    ]
    return (
        plant_hours.withColumns(
            {
                "record_day": calendar_date("value_date"),
                "deviation": F.round(_plan_error(), 6),
            }
        )
        .withColumn("deviation_rank", row_number().over(rank_window))
        .filter(col("deviation_rank") <= per_day)
        .select("resource", "record_day", "deviation_rank", *detail_columns)
    )


def estimate_deviation_quantiles(plant_hours: DataFrame) -> DataFrame:
    """Compute approximate quantiles of metered minus planned output per resource and month."""
    quantiles = percentile_approx(
        _plan_error(), list(DEVIATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return plant_hours.groupBy(
        "resource", month_start("value_date").alias("month_start")
    ).agg(
        count("*").alias("hour_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(DEVIATION_QUANTILES)
        ),
    )


def fit_calibration_lines(plant_hours: DataFrame) -> DataFrame:
    """Return the least-squares fit of metered on planned output, with R-squared, per plant."""
    fit = fit_line("coordinated_value", "real_value")
    return plant_hours.groupBy("plant_name").agg(
        count("*").alias("hour_count"),
        fit.slope.alias("slope"),
        fit.at(0).alias("intercept"),
        fit.r_squared.alias("r_squared"),
    )


def plan_accuracy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each plant's day-ahead plan against its metered output by month."""
    return compute_monthly_accuracy(read_planned_and_metered(spark, data_dir))


def worst_plan_deviations(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """Return the plant-hours with the largest absolute plan deviation per resource and day."""
    return find_largest_deviations(read_planned_and_metered(spark, data_dir), per_day)


def approx_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of hourly plan deviation per resource and month."""
    return estimate_deviation_quantiles(read_planned_and_metered(spark, data_dir))


def plan_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress metered on planned output per plant to reveal systematic bias in its plans."""
    return fit_calibration_lines(read_planned_and_metered(spark, data_dir))
