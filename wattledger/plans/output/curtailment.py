"""Energy lost to grid-ordered curtailment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, when

from wattledger.functions.numbers import EPSILON, sum_or_zero
from wattledger.functions.times import month_start
from wattledger.operators.sequences import find_consecutive_runs
from wattledger.plans.output.current import read_current_hours
from wattledger.plans.plants.readings import REDUCTIONS


def compute_curtailment_totals(plant_hours: DataFrame) -> DataFrame:
    """Sum produced and curtailed energy per plant-month, with subtotals identified by ``grain``.

    Subtotals are rolled up from the plant-month aggregates, so hourly rows are processed once.
    """
    rollup_keys = ["resource", "month_start", "plant_name"]
    plant_months = (
        plant_hours.withColumn("month_start", month_start("value_date"))
        .groupBy(*rollup_keys)
        .agg(
            sum_or_zero("real_value").alias("real"),
            sum_or_zero("reduction_value").alias("cut"),
        )
    )
    grain = (
        when(grouping("resource") == 1, "total")
        .when(grouping("month_start") == 1, "resource")
        .when(grouping("plant_name") == 1, "month")
        .otherwise("plant")
    )
    available_mwh = col("real_mwh") + col("reduced_mwh")
    curtailed_percentage = when(
        available_mwh > EPSILON, 100 * col("reduced_mwh") / available_mwh
    )
    return (
        plant_months.rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            F.sum("real").alias("real_mwh"),
            F.sum("cut").alias("reduced_mwh"),
        )
        .select(
            "grain",
            *rollup_keys,
            "real_mwh",
            "reduced_mwh",
            curtailed_percentage.alias("curtailed_percentage"),
        )
    )


def find_curtailment_episodes(plant_hours: DataFrame) -> DataFrame:
    """Find each plant's runs of consecutive curtailed hours, with total and peak curtailment."""
    reduction = col("reduction_value")
    curtailed_hours = plant_hours.filter(reduction > 0).withColumns(
        {"reduced_mwh": reduction, "peak_mwh": reduction}
    )
    aggregations = {"reduced_mwh": F.sum, "peak_mwh": F.max}
    return find_consecutive_runs(
        curtailed_hours, ["plant_name"], "value_date", aggregations
    ).withColumnsRenamed({"first_hour": "episode_start", "last_hour": "episode_end"})


def curtailment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up produced and curtailed energy by resource, month and plant, with a grand total."""
    return compute_curtailment_totals(read_current_hours(spark, data_dir))


def curtailment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each plant's curtailed hours into episodes with start, duration, energy and peak."""
    return find_curtailment_episodes(read_current_hours(spark, data_dir, REDUCTIONS))
