"""Averages and totals of the current plant-hours by day, week, hour of day and fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    extract,
    hour,
    lit,
    percentile,
    weekofyear,
    when,
)

from wattledger.functions.numbers import sum_or_zero
from wattledger.functions.times import add_hours, calendar_date
from wattledger.operators.blocks import BLOCK_COLUMN, get_block_columns
from wattledger.operators.sequences import hour_block, with_lag_by_block
from wattledger.plans.output.current import (
    estimate_metered_partitions,
    read_current_hours,
    read_current_hours_in_blocks,
)
from wattledger.plans.plants.averages import build_average_columns
from wattledger.plans.plants.readings import REAL

PROFILE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_daily_averages(plant_hours: DataFrame) -> DataFrame:
    """Compute average output per plant and calendar day, with the hour count for each average."""
    day = calendar_date("value_date").alias("record_day")
    grouped = plant_hours.groupBy("plant_name", day, *get_block_columns(plant_hours))
    return grouped.agg(
        *build_average_columns("real_value"), *_hour_count_columns()
    ).drop(BLOCK_COLUMN)


def compute_iso_week_averages(plant_hours: DataFrame) -> DataFrame:
    """Compute average output per plant and ISO week (Monday to Sunday), rounded to two decimals."""
    return plant_hours.groupBy(
        "plant_name",
        extract(lit("YEAROFWEEK"), calendar_date("value_date")).alias("iso_year"),
        weekofyear("value_date").alias("iso_week"),
    ).agg(*build_average_columns("real_value", rounded=True), *_hour_count_columns())


def _hour_count_columns() -> list[Column]:
    measures = ("real", "reduction", "coordinated")
    return [count(f"{measure}_value").alias(f"{measure}_hours") for measure in measures]


def compute_hourly_profiles(
    metered: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the mean and exact quantiles of metered output per plant and hour of day.

    Each group has one value per day of history, regardless of duplicate deliveries. Exact quantiles
    need every value, so if ``num_partitions`` is set, rows are first repartitioned by plant.
    """
    readings = metered.select(
        "plant_name", hour("value_date").alias("hour_of_day"), "real_value"
    )
    if num_partitions:
        readings = readings.repartition(num_partitions, "plant_name")
    quantiles = percentile("real_value", list(PROFILE_QUANTILES.values()))
    return readings.groupBy("plant_name", "hour_of_day").agg(
        count("real_value").alias("day_count"),
        avg("real_value").alias("mean_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(PROFILE_QUANTILES)),
    )


def compute_fleet_balance(plant_hours: DataFrame) -> DataFrame:
    """Compute hourly totals per resource, with imbalance against plan and hour-over-hour ramp."""
    totals = plant_hours.groupBy("resource", "value_date").agg(
        count("*").alias("plant_count"),
        sum_or_zero("real_value").alias("real_mwh"),
        sum_or_zero("coordinated_value").alias("planned_mwh"),
        sum_or_zero("reduction_value").alias("reduced_mwh"),
        sum_or_zero(col("real_value") - col("coordinated_value")).alias(
            "imbalance_mwh"
        ),
    )
    lagged = with_lag_by_block(
        totals,
        ["resource"],
        ["value_date"],
        ["value_date", "real_mwh"],
        hour_block("value_date"),
    )
    is_consecutive = col("previous_value_date") == add_hours("value_date", -1)
    ramp = when(is_consecutive, col("real_mwh") - col("previous_real_mwh"))
    return lagged.select(*totals.columns, ramp.alias("ramp_mwh"))


def calendar_day_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar-day averages of each plant's metered, curtailed and planned output."""
    return compute_daily_averages(read_current_hours_in_blocks(spark, data_dir))


def iso_week_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return averages per plant and ISO week, without splitting weeks at year boundaries."""
    return compute_iso_week_averages(read_current_hours(spark, data_dir))


def plant_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's output profile: the mean, median, p10 and p90 by hour of day."""
    return compute_hourly_profiles(
        read_current_hours(spark, data_dir, REAL),
        estimate_metered_partitions(spark, data_dir),
    )


def fleet_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metered, planned and curtailed totals for the solar and wind fleets."""
    return compute_fleet_balance(read_current_hours(spark, data_dir))
