"""Hourly output forecasts that scale the day-ahead plan by historical yield."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hour, lit

from wattledger.functions.numbers import finite_or_null
from wattledger.functions.times import timestamp_literal
from wattledger.plans.models.yields import (
    apply_yield_shrinkage,
    compute_median_yield,
    build_yield_histogram,
)
from wattledger.plans.output.current import read_current_hours
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import COORDINATED, REAL
from wattledger.session import materialize

DEFAULT_SPLIT_TIME = datetime(2025, 1, 14)

# (grouping keys, prior hours), from coarse to fine. With that many observed hours, a level has
# the same weight as the estimate from the coarser levels.
_SHRINKAGE_LEVELS = (
    (("resource", "hour_of_day"), 5),
    (("plant_name",), 10),
    (("plant_name", "hour_of_day"), 100),
)


def forecast_output(history: DataFrame, planned: DataFrame) -> DataFrame:
    """Add ``predicted_value`` to the ``planned`` plant-hours, training on ``history`` only.

    The prediction is planned output times the plant's median yield for that hour of day. When
    history is sparse, the yield shrinks towards the plant's overall median, then the fleet's.
    """
    plan = col("coordinated_value")
    hour_of_day = hour("value_date")
    keys = ["resource", "plant_name", "hour_of_day"]
    training = history.withColumn("hour_of_day", hour_of_day)
    histogram = build_yield_histogram(training, keys, col("real_value"), plan)

    estimates = planned.withColumns({"hour_of_day": hour_of_day, "share": lit(1.0)})
    for level_keys, prior_hours in _SHRINKAGE_LEVELS:
        estimates = apply_yield_shrinkage(
            estimates,
            "share",
            compute_median_yield(histogram, level_keys),
            level_keys,
            prior_hours,
        )
    predicted = coalesce(finite_or_null(plan * col("share")), plan)
    return estimates.select(*planned.columns, predicted.alias("predicted_value"))


def output_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Train on the hours before ``split`` and predict every planned hour at or after it."""
    # List the plan feed first so that ``resource`` cannot leak from the readings being predicted.
    current_hours = read_current_hours(spark, data_dir, COORDINATED, REAL)
    plant_hours = materialize(current_hours.dropna(subset="coordinated_value"))
    is_training = col("value_date") < timestamp_literal(split)
    predictions = forecast_output(
        plant_hours.filter(is_training), plant_hours.filter(~is_training)
    )
    return predictions.select(
        *PLANT_HOUR_KEY, "coordinated_value", "real_value", "predicted_value"
    )
