"""Feed health and plant status monitors.

Both are streaming aggregations without a watermark, so no late row is dropped. Their state grows
with the number of days and plants, not with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from wattledger.functions.times import add_hours, calendar_date
from wattledger.operators.frames import union_with_label
from wattledger.plans.output.current import PRECEDENCE_ORDER
from wattledger.plans.plants.readings import (
    FEEDS,
    REAL,
    stream_readings,
    filter_usable_readings,
)
from wattledger.session import cached
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import run_stream_to_table
from wattledger.streaming.sinks import upsert_aggregate_stream

FEED_HEALTH = TableSpec(
    name="stream_daily_feed_health",
    layer="gold",
    comment="Counts of the readings that arrived per feed, resource and day of measurement.",
    columns="""
        feed string, resource string, record_day date, readings bigint, null_values bigint,
        negative_values bigint, peak_value double, last_arrival timestamp_ntz
    """,
    primary_key=("feed", "resource", "record_day"),
)

PLANT_STATUS = TableSpec(
    name="stream_plant_status",
    layer="gold",
    comment="Each plant's newest metered reading, and whether it has fallen silent.",
    columns="""
        plant_name string, readings bigint, first_hour timestamp_ntz, last_hour timestamp_ntz,
        latest_value double, silent boolean
    """,
    primary_key=("plant_name",),
)


def compute_feed_health(readings: DataFrame) -> DataFrame:
    """Compute reading counts and data quality metrics per ``feed``, resource and day."""
    value = col("value")
    return readings.groupBy(
        "feed", "resource", calendar_date("value_date").alias("record_day")
    ).agg(
        count("*").alias("readings"),
        count_if(value.isNull()).alias("null_values"),
        count_if(value < 0).alias("negative_values"),
        F.max(value).alias("peak_value"),
        F.max("modification_date").alias("last_arrival"),
    )


def summarize_plant_activity(readings: DataFrame) -> DataFrame:
    """Return the count, time range and latest value of each plant's usable readings."""
    return (
        filter_usable_readings(readings)
        .groupBy("plant_name")
        .agg(
            count("*").alias("readings"),
            F.min("value_date").alias("first_hour"),
            F.max("value_date").alias("last_hour"),
            F.max(struct("value_date", *PRECEDENCE_ORDER))["value"].alias(
                "latest_value"
            ),
        )
    )


def track_plant_status(
    readings: DataFrame, table: StoredTable, silent_after_hours: int
) -> None:
    """Stream plant activity summaries to a table, flagging stale plants as ``silent``.

    Staleness is relative to the latest reading of any plant, so every batch overwrites all rows.
    """

    def write_batch(activity: DataFrame, progress: Progress) -> None:
        with cached(activity):
            latest_hour = activity.agg(F.max("last_hour")).scalar()
            is_silent = add_hours("last_hour", silent_after_hours) < latest_hour
            table.replace(activity.withColumn("silent", is_silent), progress)

    run_stream_to_table(
        summarize_plant_activity(readings), table, write_batch, "complete"
    )


def stream_daily_feed_health(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain running counts of total, null and negative readings per feed, resource and day."""
    streams_by_feed = {
        feed: filter_usable_readings(stream_readings(spark, data_dir, feed), needed=[])
        for feed in FEEDS
    }
    table = StoredTable(spark, FEED_HEALTH, location)
    upsert_aggregate_stream(
        compute_feed_health(union_with_label(streams_by_feed, "feed")), table
    )
    return table.read()


def stream_plant_status(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    silent_after_hours: int = 24,
) -> DataFrame:
    """Track each plant's latest metered reading and whether it has stopped reporting."""
    table = StoredTable(spark, PLANT_STATUS, location)
    track_plant_status(
        stream_readings(spark, data_dir, REAL), table, silent_after_hours
    )
    return table.read()
