"""One row per plant and hour, with the latest valid value from each feed.

Unlike the satellite, this table deduplicates across plant name spellings and files, so a plant
reported by multiple senders is counted once. It is the basis of all output analyses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from wattledger.operators.blocks import (
    BLOCK_COLUMN,
    DayBlockLayout,
    estimate_num_partitions,
)
from wattledger.operators.latest import join_latest_per_key
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import (
    COORDINATED,
    FEEDS,
    RAW_TABLES,
    REAL,
    REDUCTIONS,
    clean_readings,
    read_raw,
    filter_usable_readings,
)
from wattledger.sources.specs import TableSpec, month_partition_expr
from wattledger.sources.tables import publish

VALUE_COLUMNS = {
    REAL: "real_value",
    COORDINATED: "coordinated_value",
    REDUCTIONS: "reduction_value",
}

# For each feed and plant-hour, the reading that sorts highest by these columns is the current one.
PRECEDENCE_ORDER = ["modification_date", "record_source", "value", "resource"]

CURRENT_HOURS = TableSpec(
    name="plant_hour_current",
    layer="gold",
    comment="The latest delivered real, planned and reduced output of each plant and hour.",
    columns="""
        plant_name string NOT NULL, value_date timestamp_ntz NOT NULL, resource string,
        real_value double, coordinated_value double, reduction_value double
    """,
    partition_by=month_partition_expr("value_date"),
    primary_key=tuple(PLANT_HOUR_KEY),
)


def build_current_hours(readings_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Merge cleaned readings into one row per plant-hour, with its resource and each feed's value.

    A correction from any file supersedes the earlier value unless it is invalid. The resource
    comes from the first feed that has the plant-hour. The result is partitioned by day block.
    """
    feeds = list(readings_by_feed)
    sources = {
        feed: filter_usable_readings(readings_by_feed[feed]).select(
            *PLANT_HOUR_KEY, *PRECEDENCE_ORDER
        )
        for feed in feeds
    }
    layout = DayBlockLayout.fitting(readings_by_feed.values())
    return join_latest_per_key(
        sources, PLANT_HOUR_KEY, PRECEDENCE_ORDER, layout.gather
    ).select(
        *PLANT_HOUR_KEY,
        coalesce(*(col(feed)["resource"] for feed in feeds)).alias("resource"),
        *(col(feed)["value"].alias(VALUE_COLUMNS[feed]) for feed in feeds),
        BLOCK_COLUMN,
    )


def read_current_hours_in_blocks(
    spark: SparkSession, data_dir: str, *feeds: str
) -> DataFrame:
    """Read and clean the given raw feeds (default: all three) and apply ``build_current_hours``."""
    raw_by_feed = {
        feed: RAW_TABLES[feed].read_spread(spark, data_dir) for feed in feeds or FEEDS
    }
    return build_current_hours(
        {feed: clean_readings(df, feed) for feed, df in raw_by_feed.items()}
    )


def read_current_hours(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Return the result of ``read_current_hours_in_blocks`` without the block column."""
    return read_current_hours_in_blocks(spark, data_dir, *feeds).drop(BLOCK_COLUMN)


def estimate_metered_partitions(spark: SparkSession, data_dir: str) -> int:
    """Estimate the partition count for metered hours, using the raw row count as an upper bound."""
    return estimate_num_partitions(spark, read_raw(spark, data_dir, REAL).count())


def read_planned_and_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current plant-hours that have both a planned and a metered value."""
    plant_hours = read_current_hours(spark, data_dir, REAL, COORDINATED)
    return plant_hours.dropna(subset=["real_value", "coordinated_value"])


def plant_hour_current(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the latest metered, planned and curtailed output for each plant-hour."""
    return publish(
        read_current_hours_in_blocks(spark, data_dir), CURRENT_HOURS, location
    )
