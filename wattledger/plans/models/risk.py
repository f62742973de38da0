"""Curtailment risk: the probability that the grid curtails a plant in a planned hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, hour, lit, weekday

from wattledger.functions.times import timestamp_literal
from wattledger.plans.models.forecast import DEFAULT_SPLIT_TIME
from wattledger.plans.output.current import read_current_hours
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import COORDINATED, REDUCTIONS
from wattledger.session import materialize

_SEGMENT_COLUMNS = ["resource", "hour_of_day", "weekend", "producing"]

# A segment's prior curtailment rate is one in this many hours.
_PRIOR_HOURS = 20


def predict_curtailment_risk(history: DataFrame, planned: DataFrame) -> DataFrame:
    """Add ``risk`` to the ``planned`` plant-hours, training on ``curtailed`` in ``history``.

    Curtailment occurs when supply exceeds demand and where the grid is constrained. The odds are
    therefore the fleet's odds for the segment times the plant's exposure: its smoothed ratio of
    observed curtailments to those expected at fleet rates. Unseen plants get the fleet's odds.
    """
    counts = (
        _with_segment_features(history)
        .groupBy("plant_name", *_SEGMENT_COLUMNS)
        .agg(count_if("curtailed").alias("cuts"), count("*").alias("hours"))
    )
    smoothed_rate = (F.sum("cuts") + 1 / _PRIOR_HOURS) / (F.sum("hours") + 1)
    segment_rates = counts.groupBy(*_SEGMENT_COLUMNS).agg(smoothed_rate.alias("rate"))
    # Decimal sums are order-independent, which keeps the scores deterministic.
    expected_count = F.sum((col("rate") * col("hours")).cast("decimal(24,9)")).cast(
        "double"
    )
    plant_exposures = (
        counts.join(segment_rates, _SEGMENT_COLUMNS)
        .groupBy("plant_name")
        .agg(((F.sum("cuts") + 1) / (expected_count + 1)).alias("exposure"))
    )
    odds = col("exposure") * col("rate") / (1 - col("rate"))
    return (
        _with_segment_features(planned)
        .join(segment_rates, _SEGMENT_COLUMNS, "left")
        .join(plant_exposures, "plant_name", "left")
        .fillna({"rate": 1 / _PRIOR_HOURS, "exposure": 1.0})
        .select(*planned.columns, (odds / (1 + odds)).alias("risk"))
    )


def _with_segment_features(plant_hours: DataFrame) -> DataFrame:
    return plant_hours.withColumns(
        {
            "hour_of_day": hour("value_date"),
            "weekend": weekday("value_date") >= 5,
            "producing": col("coordinated_value") > 0,
        }
    )


def curtailment_risk(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Train on the hours before ``split`` and score every planned hour at or after it."""
    is_curtailed = coalesce(col("reduction_value") > 0, lit(False)).alias("curtailed")
    plant_hours = materialize(
        read_current_hours(spark, data_dir, COORDINATED, REDUCTIONS)
        .dropna(subset="coordinated_value")
        .select(*PLANT_HOUR_KEY, "resource", "coordinated_value", is_curtailed)
    )
    is_training = col("value_date") < timestamp_literal(split)
    return predict_curtailment_risk(
        plant_hours.filter(is_training), plant_hours.filter(~is_training)
    ).select(*PLANT_HOUR_KEY, "curtailed", "risk")
