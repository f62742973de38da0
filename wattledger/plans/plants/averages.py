"""Gold plant tables: period averages of the satellite and deviation from the plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    month,
    try_divide,
    weekofyear,
    when,
)

from wattledger.functions.numbers import EPSILON, mean_or_zero, to_hundredths
from wattledger.functions.times import calendar_date
from wattledger.operators.blocks import BLOCK_COLUMN, get_block_columns, in_day_blocks
from wattledger.plans.plants.hubs import FILE_HOUR_KEY
from wattledger.plans.plants.measures import read_satellite
from wattledger.sources.specs import UNDATED_PARTITION, TableSpec, day_partition_expr
from wattledger.sources.tables import publish

_AVERAGE_COLUMNS_DDL = """
    avg_real double, avg_reductions double, avg_coordinated double, diff_real_coordinated double
"""
# Extract the period and year from a label such as '12/2024'.
_LABEL_PERIOD_SQL = "try_cast(split_part(date_, '/', 1) AS int)"
_LABEL_YEAR_SQL = "try_cast(split_part(date_, '/', 2) AS int)"

MONTHLY_AVERAGES = TableSpec(
    name="gold_monthly_measure",
    layer="gold",
    comment="Average real, reduced and planned output per measure key and month.",
    columns=f"hash_measure_key string, date_ string, {_AVERAGE_COLUMNS_DDL}",
    partition_by=f"coalesce({_LABEL_YEAR_SQL} * 100 + {_LABEL_PERIOD_SQL}, {UNDATED_PARTITION})",
    primary_key=("hash_measure_key", "date_"),
)

WEEKLY_AVERAGES = TableSpec(
    name="gold_weekly_measure",
    layer="gold",
    comment="Rounded average output per measure key, ISO week number and calendar year.",
    columns=MONTHLY_AVERAGES.columns,
    partition_by=MONTHLY_AVERAGES.partition_by,
    primary_key=MONTHLY_AVERAGES.primary_key,
)

_VALUE_COLUMNS = ("plant_value", "reduction_value", "coordinated_value")

DAILY_TOTALS = TableSpec(
    name="_day_totals",
    layer="gold",
    comment="Sums and counts per measure key and day, from which weeks and months are rolled up.",
    columns="hash_measure_key string, day date, "
    + ", ".join(f"{name}_sum double, {name}_count bigint" for name in _VALUE_COLUMNS),
    partition_by=day_partition_expr("day"),
)

DAILY_AVERAGES = TableSpec(
    name="gold_daily_measure",
    layer="gold",
    comment="Average real, reduced and planned output per measure key and hourly record date.",
    columns=f"hash_measure_key string, record_date timestamp_ntz, {_AVERAGE_COLUMNS_DDL}",
    partition_by=day_partition_expr("record_date"),
    primary_key=("hash_measure_key", "record_date"),
)

DEVIATION = TableSpec(
    name="gold_different_real_coordinated",
    layer="gold",
    comment="Real minus planned output per measure key and hour, also in percent of real output.",
    columns="""
        hash_link_key string, record_date timestamp_ntz, value_ double, value_percentage double
    """,
    partition_by=day_partition_expr("record_date"),
    primary_key=("hash_link_key", "record_date"),
)

HOURLY_PLAN_DEVIATION = replace(DEVIATION, name="hourly_plan_deviation")


def build_average_columns(real_column: str, rounded: bool = False) -> list[Column]:
    """Build aggregates: mean real, reduced and planned output (0 if none), and real minus plan."""
    return _alias_averages(
        [mean_or_zero(name) for name in (real_column, *_VALUE_COLUMNS[1:])], rounded
    )


def _alias_averages(means: Sequence[Column], rounded: bool) -> list[Column]:
    real, reductions, coordinated = map(to_hundredths, means) if rounded else means
    return [
        real.alias("avg_real"),
        reductions.alias("avg_reductions"),
        coordinated.alias("avg_coordinated"),
        (real - coordinated).alias("diff_real_coordinated"),
    ]


def compute_daily_totals(satellite: DataFrame) -> DataFrame:
    """Compute the sum and count of each value column per measure key and day."""
    day = calendar_date("record_date").alias("day")
    daily_totals = satellite.groupBy(
        "hash_measure_key", day, *get_block_columns(satellite)
    ).agg(
        *(F.sum(name).alias(f"{name}_sum") for name in _VALUE_COLUMNS),
        *(count(name).alias(f"{name}_count") for name in _VALUE_COLUMNS),
    )
    return daily_totals.drop(BLOCK_COLUMN)


def compute_monthly_averages(daily_totals: DataFrame) -> DataFrame:
    """Roll up daily totals to averages per measure key and month, with labels such as '1/2025'."""
    return _compute_period_averages(daily_totals, month("day"), rounded=False)


def compute_weekly_averages(daily_totals: DataFrame) -> DataFrame:
    """Roll up daily totals to rounded averages per measure key, ISO week number and calendar year.

    The year is not the ISO year, so 2024-12-30 shares the label '1/2024' with 2024-01-02. For whole
    ISO weeks see ``iso_week_measure``.
    """
    return _compute_period_averages(daily_totals, weekofyear("day"), rounded=True)


def day_to_week_partition(day_partition: int) -> int:
    """Map a ``day_partition_expr`` value to the matching partition of the weekly table."""
    if day_partition == UNDATED_PARTITION:
        return UNDATED_PARTITION
    year, month_and_day = divmod(day_partition, 10_000)
    # Spark supports years outside Python's range, so use the equivalent year in the 400-year cycle.
    return (
        year * 100
        + date(2000 + year % 400, *divmod(month_and_day, 100)).isocalendar().week
    )


def _compute_period_averages(
    daily_totals: DataFrame, period: Column, rounded: bool
) -> DataFrame:
    """Compute averages per measure key and period. Rows with a null day get an empty label."""
    means = (
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        for name in _VALUE_COLUMNS
    )
    label = concat_ws("/", period, F.year("day")).alias("date_")
    averages = _alias_averages([coalesce(mean, lit(0.0)) for mean in means], rounded)
    return daily_totals.groupBy("hash_measure_key", label).agg(*averages)


def compute_record_date_averages(satellite: DataFrame) -> DataFrame:
    """Compute averages per measure key and hourly record date, partitioned by day block."""
    key = ("hash_measure_key", "record_date")
    return (
        in_day_blocks(satellite, *key)
        .groupBy(*key, BLOCK_COLUMN)
        .agg(*build_average_columns("plant_value"))
    )


def compute_plan_deviation(averages: DataFrame) -> DataFrame:
    """Compute real minus planned output, both as a value and as a percentage of real output.

    Expects the output of ``compute_record_date_averages``.
    """
    difference = col("diff_real_coordinated")
    real = col("avg_real")
    percentage = when(F.abs(real) >= EPSILON, 100 * difference / real).otherwise(0.0)
    return averages.select(
        col("hash_measure_key").alias("hash_link_key"),
        "record_date",
        to_hundredths(difference).alias("value_"),
        to_hundredths(percentage).alias("value_percentage"),
        *get_block_columns(averages),
    )


def gold_monthly_measure(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish monthly average real, reduced and planned output per measure key."""
    daily_totals = compute_daily_totals(read_satellite(spark, data_dir))
    return publish(compute_monthly_averages(daily_totals), MONTHLY_AVERAGES, location)


def gold_weekly_measure(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish weekly average real, reduced and planned output per measure key, to two decimals."""
    daily_totals = compute_daily_totals(read_satellite(spark, data_dir))
    return publish(compute_weekly_averages(daily_totals), WEEKLY_AVERAGES, location)


def gold_daily_measure(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish average real, reduced and planned output per measure key and hour.

    The grain is hourly despite the legacy table name. For daily grain see ``calendar_day_measure``.
    """
    return publish(
        compute_record_date_averages(read_satellite(spark, data_dir)),
        DAILY_AVERAGES,
        location,
    )


def gold_different_real_coordinated(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the deviation of real output from the plan, per measure key and hour.

    The coordinated hub keeps only one hour per raw plant name, so most hours have no plan and show
    100 percent. ``hourly_plan_deviation`` compares against every planned hour.
    """
    averages = compute_record_date_averages(read_satellite(spark, data_dir))
    return publish(compute_plan_deviation(averages), DEVIATION, location)


def hourly_plan_deviation(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    coordinated_key: Sequence[str] = FILE_HOUR_KEY,
) -> DataFrame:
    """Publish the deviation from the plan using a coordinated hub that keeps every planned hour."""
    averages = compute_record_date_averages(
        read_satellite(spark, data_dir, coordinated_key)
    )
    return publish(compute_plan_deviation(averages), HOURLY_PLAN_DEVIATION, location)
