"""Detection of outages and meter faults: output not explained by plan, weather or curtailment.

Expected output is planned output times the plant's baseline yield times a weather factor, which
measures how plants of the same resource performed against their own baselines in that hour.
Curtailed energy is added back to the reading before comparing it with expected output.

Baseline yield and full output are estimated only from valid hours (plant producing, meter not
stuck), so a prolonged fault cannot skew them. For a plant with no valid hours, they fall back to
the resource's baseline yield and the peak planned output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    percentile,
    sequence,
    when,
    zeroifnull,
)

from wattledger.functions.times import HOURS_PER_DAY, add_hours, calendar_date
from wattledger.operators.blocks import BLOCK_COLUMN, get_block_columns
from wattledger.plans.models.yields import (
    apply_yield_shrinkage,
    to_log_bin,
    compute_median_yield,
    build_yield_histogram,
)
from wattledger.plans.output.current import read_current_hours_in_blocks
from wattledger.plans.output.series import find_stuck_runs
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.session import materialize

# Shrinkage priors: sample sizes (hours, or plants per hour) that give observed yield 50% weight.
_PROFILE_PRIOR_HOURS = 10
_WEATHER_PRIOR_PLANTS = 3


@dataclass(frozen=True)
class FaultThresholds:
    """Fault detection thresholds. *Full output* is a plant's 99th percentile over valid hours.

    Attributes:
        outage_share: Maximum fraction of expected output that counts as an outage.
        outage_floor: Minimum expected output for an outage, as a fraction of full output.
            Below this, low output may just be a lull.
        spike_factor: Factor by which a spike must exceed both full and expected output.
        stuck_hours: Minimum consecutive hours with the same value for a meter to count as stuck.
        ceiling_share: Fraction of full output at or above which repeated values indicate a plant
            running at rated power.
        ceiling_support: Minimum expected output, as a fraction of the repeated value, for the
            rated power exemption to apply.
    """

    outage_share: float = 0.02
    outage_floor: float = 0.2
    spike_factor: float = 2.0
    stuck_hours: int = 4
    ceiling_share: float = 0.98
    ceiling_support: float = 0.6


def flag_possible_repeats(metered: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Add ``may_repeat``, which is false when adjacent same-day readings rule out a stuck meter."""
    day_window = Window.partitionBy(
        "plant_name", calendar_date("value_date"), *get_block_columns(metered)
    )
    real = col("real_value")
    ordered_window = day_window.orderBy("value_date")
    matches_adjacent = real.isin(
        lag(real).over(ordered_window), lead(real).over(ordered_window)
    ).eqNullSafe(True)
    at_day_boundary = hour("value_date").isin(0, HOURS_PER_DAY - 1)
    may_repeat = matches_adjacent | at_day_boundary | lit(thresholds.stuck_hours < 2)
    return metered.withColumn("may_repeat", may_repeat).drop(BLOCK_COLUMN)


def with_validity_flags(metered: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Add ``available_value`` (reading plus curtailment), ``is_repeat`` and ``is_sound``.

    Expects the output of ``flag_possible_repeats``. Stuck hours are joined in as one bitmask per
    plant and day, with a bit for each hour.
    """
    day = calendar_date("value_date").alias("day")
    repeat_masks = (
        find_stuck_runs(metered.filter("may_repeat"), thresholds.stuck_hours)
        .withColumn("repeat", explode(sequence(lit(0), col("hour_count") - 1)))
        .select("plant_name", add_hours("run_start", col("repeat")).alias("value_date"))
        .groupBy("plant_name", day)
        .agg(bit_or(expr("shiftleft(1, hour(value_date))")).alias("repeats"))
    )
    available = col("real_value") + greatest("reduction_value", lit(0.0))
    is_producing = available > thresholds.outage_share * greatest(
        "coordinated_value", lit(0.0)
    )
    is_repeat = getbit(zeroifnull("repeats"), hour("value_date")) == 1
    is_valid = is_producing & ~is_repeat
    new_columns = {
        "available_value": available,
        "is_repeat": is_repeat,
        "is_sound": is_valid,
    }
    joined = metered.select("*", day).join(
        materialize(repeat_masks), ["plant_name", "day"], "left"
    )
    return joined.withColumns(new_columns).drop("day", "repeats", "may_repeat")


def with_expected_output(plant_hours: DataFrame) -> DataFrame:
    """Add ``expected_value`` (null without a plan) to the output of ``with_validity_flags``."""
    available = col("available_value")
    plan = col("coordinated_value")
    valid_hours = plant_hours.filter("is_sound")
    histogram = materialize(
        build_yield_histogram(valid_hours, ["resource", "plant_name"], available, plan)
    )
    plant_hours = plant_hours.withColumns({"habit": lit(1.0), "weather": lit(1.0)})
    for keys in (["resource"], ["plant_name"]):
        baseline_yields = materialize(compute_median_yield(histogram, keys))
        plant_hours = apply_yield_shrinkage(
            plant_hours, "habit", baseline_yields, keys, _PROFILE_PRIOR_HOURS
        )

    baseline_output = plan * col("habit")
    keys = ["resource", "value_date"]
    weather_factors = materialize(
        compute_median_yield(
            build_yield_histogram(plant_hours, keys, available, baseline_output), keys
        )
    )
    plant_hours = apply_yield_shrinkage(
        plant_hours, "weather", weather_factors, keys, _WEATHER_PRIOR_PLANTS
    )
    return plant_hours.withColumn(
        "expected_value", baseline_output * col("weather")
    ).drop("habit", "weather")


def estimate_full_output(plant_hours: DataFrame) -> DataFrame:
    """Estimate ``full_output`` per plant from a histogram of valid hours, or else its peak plan."""
    valid_reading = when(col("is_sound"), col("available_value"))
    histogram = plant_hours.groupBy("plant_name", to_log_bin(valid_reading)).agg(
        F.max(valid_reading).alias("top"),
        count(valid_reading).alias("hours"),
        F.max("coordinated_value").alias("plan"),
    )
    full_output = coalesce(percentile("top", 0.99, col("hours")), F.max("plan"))
    return histogram.groupBy("plant_name").agg(full_output.alias("full_output"))


def detect_faults(
    plant_hours: DataFrame, thresholds: FaultThresholds = FaultThresholds()
) -> DataFrame:
    """Return the current plant-hours with a ``fault``: 'outage', 'spike' or 'stuck_meter'."""
    metered = materialize(
        flag_possible_repeats(plant_hours.dropna(subset="real_value"), thresholds)
    )
    metered = materialize(with_validity_flags(metered, thresholds))

    real = col("real_value")
    expected = col("expected_value")
    full_output = col("full_output")
    at_rated_power = (real >= thresholds.ceiling_share * full_output) & (
        coalesce(expected, real) >= thresholds.ceiling_support * real
    )
    is_stuck = col("is_repeat") & ~coalesce(at_rated_power, lit(False))
    is_spike = full_output.isNotNull() & (
        real > thresholds.spike_factor * greatest(full_output, expected)
    )
    is_outage = (expected >= thresholds.outage_floor * full_output) & (
        col("available_value") <= thresholds.outage_share * least(expected, full_output)
    )
    fault = (
        when(is_stuck, "stuck_meter").when(is_spike, "spike").when(is_outage, "outage")
    )
    return (
        with_expected_output(metered)
        .join(
            materialize(estimate_full_output(metered).filter(full_output > 0)),
            "plant_name",
            "left",
        )
        .select(*PLANT_HOUR_KEY, "resource", fault.alias("fault"), real, expected)
        .dropna(subset="fault")
    )


def plant_fault_detection(
    spark: SparkSession, data_dir: str, thresholds: FaultThresholds = FaultThresholds()
) -> DataFrame:
    """Flag hours with an outage or meter fault that weather and curtailment do not explain."""
    return detect_faults(read_current_hours_in_blocks(spark, data_dir), thresholds)
