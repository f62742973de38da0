"""Revision history and restatements of metered values caused by later deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, row_number, struct, when

from wattledger.functions.numbers import sum_or_zero
from wattledger.functions.times import timestamp_literal, month_start
from wattledger.operators.blocks import BLOCK_COLUMN, DayBlockLayout
from wattledger.operators.latest import get_latest_per_key
from wattledger.plans.output.current import PRECEDENCE_ORDER
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import (
    REAL,
    clean_readings,
    read_raw,
    read_readings,
    filter_usable_readings,
)
from wattledger.sources.specs import TableSpec, month_partition_expr
from wattledger.sources.tables import publish

DEFAULT_CLOSING_TIME = datetime(2025, 1, 2)

REVISION_HISTORY = TableSpec(
    name="reading_revision_history",
    layer="silver",
    comment="Every metered value that a plant-hour has had, and from when to when it was valid.",
    columns="""
        plant_name string, value_date timestamp_ntz, version int, value double,
        record_source string, valid_from timestamp_ntz, valid_to timestamp_ntz
    """,
    partition_by=month_partition_expr("value_date"),
    primary_key=(*PLANT_HOUR_KEY, "version"),
)


def build_revision_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a row for each plant-hour's first value and every change.

    Readings are deduplicated first, so the window holds one row per delivery time. Both steps run
    within day blocks, and the result keeps that partitioning.
    """
    delivery_key = [*PLANT_HOUR_KEY, "modification_date"]
    tiebreakers = ["record_source", "value"]
    partitioned_df = DayBlockLayout.fitting([readings]).gather(
        filter_usable_readings(readings).select(*delivery_key, *tiebreakers)
    )
    window = Window.partitionBy(*PLANT_HOUR_KEY, BLOCK_COLUMN).orderBy(
        "modification_date"
    )
    return (
        get_latest_per_key(
            partitioned_df,
            [*PLANT_HOUR_KEY, BLOCK_COLUMN, "modification_date"],
            tiebreakers,
        )
        .withColumn("unchanged", col("value").eqNullSafe(lag("value").over(window)))
        .filter(~col("unchanged"))
        .select(
            *PLANT_HOUR_KEY,
            row_number().over(window).alias("version"),
            "value",
            "record_source",
            col("modification_date").alias("valid_from"),
            lead("modification_date").over(window).alias("valid_to"),
            BLOCK_COLUMN,
        )
    )


def compute_restatements(raw_df: DataFrame, closing_time: datetime) -> DataFrame:
    """Compute as-closed and current energy for each closed plant-month from raw metered rows."""
    closed_months_df = raw_df.filter(col("fecha") < closing_time.date().replace(day=1))
    reading = struct(*PRECEDENCE_ORDER)
    is_before_close = col("modification_date") < timestamp_literal(closing_time)
    hourly_df = (
        filter_usable_readings(clean_readings(closed_months_df, REAL))
        .groupBy(*PLANT_HOUR_KEY)
        .agg(
            F.max(when(is_before_close, reading))["value"].alias("closed"),
            F.max(reading)["value"].alias("current"),
        )
    )
    return hourly_df.groupBy(
        "plant_name", month_start("value_date").alias("month_start")
    ).agg(
        sum_or_zero("closed").alias("closed_mwh"),
        sum_or_zero("current").alias("current_mwh"),
        count_if(col("closed").isNull()).alias("added_hours"),
        count_if(col("closed") != col("current")).alias("revised_hours"),
    )


def reading_revision_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish every value of a plant-hour with its validity period, as the hub keeps no history."""
    return publish(
        build_revision_history(read_readings(spark, data_dir, REAL)),
        REVISION_HISTORY,
        location,
    )


def monthly_restatement(
    spark: SparkSession, data_dir: str, closing_time: datetime = DEFAULT_CLOSING_TIME
) -> DataFrame:
    """Report how late and corrected deliveries changed monthly energy after ``closing_time``."""
    return compute_restatements(read_raw(spark, data_dir, REAL), closing_time)
