"""Hourly time series analysis per plant: gaps, stuck meters, outliers and rolling averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    hour,
    lit,
    sequence,
    stddev_pop,
    when,
)

from wattledger.functions.numbers import EPSILON
from wattledger.functions.times import HOURS_PER_WEEK, add_hours, to_epoch_hours
from wattledger.operators.sequences import (
    find_consecutive_runs,
    hour_block,
    with_rolling_aggregates,
    with_lag_by_block,
)
from wattledger.plans.output.current import (
    estimate_metered_partitions,
    read_current_hours,
)
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import REAL, read_readings, filter_usable_readings


def _with_missing_hours(
    hourly_df: DataFrame, *value_columns: str, tasks: int | None
) -> DataFrame:
    """Add the previous row's hour and ``value_columns``, and the ``missing_hours`` in between."""
    lagged_df = with_lag_by_block(
        hourly_df.select(*PLANT_HOUR_KEY, *value_columns),
        keys=["plant_name"],
        order=["value_date"],
        columns=["value_date", *value_columns],
        block=hour_block("value_date"),
        tasks=tasks,
    )
    missing_hours = (
        to_epoch_hours("value_date") - to_epoch_hours("previous_value_date") - 1
    )
    return lagged_df.withColumn("missing_hours", missing_hours)


def find_gaps(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return each range of missing hours between two usable readings of a plant."""
    plant_hours = filter_usable_readings(readings).select(*PLANT_HOUR_KEY).distinct()
    return (
        _with_missing_hours(plant_hours, tasks=tasks)
        .filter(col("missing_hours") > 0)
        .select(
            "plant_name",
            add_hours("previous_value_date", 1).alias("gap_start"),
            add_hours("value_date", -1).alias("gap_end"),
            "missing_hours",
        )
    )


def interpolate_short_gaps(
    metered_df: DataFrame, max_gap_hours: int, tasks: int | None = None
) -> DataFrame:
    """Return the metered hours plus linearly interpolated ``estimated`` rows for short gaps."""
    missing_hours = col("missing_hours")
    hours_back = col("hours_back")
    hours_to_fill = when(missing_hours <= max_gap_hours, missing_hours).otherwise(0)
    start = col("previous_real_value")
    end = col("real_value")
    interpolated = start + (end - start) * (missing_hours + 1 - hours_back) / (
        missing_hours + 1
    )
    return (
        _with_missing_hours(metered_df, "real_value", tasks=tasks)
        .withColumn("hours_back", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "plant_name",
            add_hours("value_date", -hours_back).alias("value_date"),
            when(hours_back > 0, interpolated).otherwise(end).alias("real_value"),
            (hours_back > 0).alias("estimated"),
        )
    )


def find_stuck_runs(metered_df: DataFrame, min_hours: int) -> DataFrame:
    """Return each run of at least ``min_hours`` consecutive hours with the same positive value."""
    positive_df = metered_df.filter(col("real_value") > 0)
    runs = find_consecutive_runs(
        positive_df, ["plant_name", "real_value"], "value_date", None, min_hours
    )
    return runs.select(
        "plant_name",
        col("first_hour").alias("run_start"),
        col("last_hour").alias("run_end"),
        "hour_count",
        "real_value",
    )


def compute_rolling_output(metered_df: DataFrame, window_hours: int) -> DataFrame:
    """Compute each plant's rolling count, mean and peak over ``window_hours`` clock hours."""
    values_df = metered_df.select(*PLANT_HOUR_KEY, "real_value")
    return with_rolling_aggregates(
        values_df, ["plant_name"], "value_date", "real_value", window_hours
    ).select(
        *PLANT_HOUR_KEY,
        col("trailing_count").alias("hour_count"),
        (col("trailing_sum") / col("trailing_count")).alias("mean_value"),
        col("trailing_max").alias("peak_value"),
    )


def find_sigma_clipped_outliers(
    metered_df: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """Return the readings removed by iterative sigma clipping, per plant and hour of day.

    Each pass removes values more than ``deviations`` standard deviations from the mean of the
    remaining values. A group holds one value per day of history. All passes share one shuffle,
    and a group is excluded from later passes once a pass removes nothing from it.
    """
    window = Window.partitionBy("plant_name", "hour_of_day")
    removal_pass = col("removed_in_round")
    unclipped_value = when(removal_pass.isNull(), col("real_value"))
    mean = avg(unclipped_value).over(window)
    stddev = stddev_pop(unclipped_value).over(window)
    is_outlier = (stddev > 0) & (
        F.abs(unclipped_value - mean) > deviations * stddev + EPSILON
    )

    df = metered_df.select(*PLANT_HOUR_KEY, "real_value").withColumns(
        {"hour_of_day": hour("value_date"), "removed_in_round": lit(None).cast("int")}
    )
    for pass_num in range(1, max_passes + 1):
        df = (
            df.withColumn(
                "removed_in_round", when(is_outlier, pass_num).otherwise(removal_pass)
            )
            .withColumn("last_removal", F.max(removal_pass).over(window))
            .filter(removal_pass.isNotNull() | (col("last_removal") == pass_num))
        )
    return df.filter(removal_pass.isNotNull()).select(
        *PLANT_HOUR_KEY, "real_value", removal_pass
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every range of hours in which a plant has no usable metered reading."""
    return find_gaps(
        read_readings(spark, data_dir, REAL),
        estimate_metered_partitions(spark, data_dir),
    )


def short_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Interpolate short gaps in each plant's series and flag the estimated readings."""
    metered_df = read_current_hours(spark, data_dir, REAL)
    return interpolate_short_gaps(
        metered_df, max_gap_hours, estimate_metered_partitions(spark, data_dir)
    )


def stuck_meter_runs(
    spark: SparkSession, data_dir: str, min_hours: int = 4
) -> DataFrame:
    """Find runs of consecutive hours in which a plant's meter reports the same positive value."""
    return find_stuck_runs(read_current_hours(spark, data_dir, REAL), min_hours)


def rolling_week_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day mean and peak of each plant's output at every metered hour."""
    return compute_rolling_output(
        read_current_hours(spark, data_dir, REAL), HOURS_PER_WEEK
    )


def outlier_clipping(
    spark: SparkSession, data_dir: str, deviations: float = 4.0, max_passes: int = 10
) -> DataFrame:
    """Find readings that are outliers for their plant and hour of day."""
    return find_sigma_clipped_outliers(
        read_current_hours(spark, data_dir, REAL), deviations, max_passes
    )
