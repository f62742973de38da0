"""Quarantine invalid raw plant rows and profile the raw values to find parsing failures."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest

from wattledger.functions.parsing import parse_decimal_comma, is_decimal_comma_number
from wattledger.operators.frames import prevent_filter_pushdown, union_with_label
from wattledger.plans.plants.readings import (
    FEEDS,
    RAW_TABLES,
    read_raw,
    parse_reading_hour,
)
from wattledger.session import run_concurrently, new_workspace_path
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import publish

DEFECT_FLAGS = ("no_name", "no_time", "no_value")

USABLE_ROWS = TableSpec(
    name="plant_usable_rows",
    layer="silver",
    comment="Raw plant rows that have a name, an hour and a number.",
    columns="""
        feed string, nombre string, fecha timestamp_ntz, hora int, valor string, file_path string,
        modification_date timestamp_ntz
    """,
)

QUARANTINE = TableSpec(
    name="plant_quarantine",
    layer="silver",
    comment="Raw plant rows that lack a name, an hour or a number, with the reasons.",
    columns=", ".join(
        [USABLE_ROWS.columns, *(f"{name} boolean NOT NULL" for name in DEFECT_FLAGS)]
    ),
)


def with_defect_flags(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw plant feeds, adding a ``feed`` column and one flag per defect type."""

    def flag_defects(feed: str) -> DataFrame:
        flags = {
            "no_name": col("nombre").isNull(),
            "no_time": parse_reading_hour(feed).isNull(),
            "no_value": ~is_decimal_comma_number("valor"),
        }
        return feeds[feed].withColumns(
            flags | {"fecha": col("fecha").cast("timestamp_ntz")}
        )

    return prevent_filter_pushdown(
        union_with_label({feed: flag_defects(feed) for feed in feeds}, "feed"),
        DEFECT_FLAGS,
    )


def profile_raw_values(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the parsed number and row count for each feed and distinct non-null ``valor``."""
    raw_values_df = union_with_label(
        {feed: raw_df.select("valor") for feed, raw_df in feeds.items()}, "feed"
    )
    return (
        raw_values_df.filter(col("valor").isNotNull())
        .groupBy("feed", "valor")
        .agg(parse_decimal_comma("valor").alias("value"), count("*").alias("row_count"))
    )


def plant_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each raw plant row to the usable or quarantine table and return quarantined rows."""
    location = location or new_workspace_path(spark)
    flagged_df = with_defect_flags(
        {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}
    )
    has_defect = greatest(*DEFECT_FLAGS)
    quarantined_df, _ = run_concurrently(
        spark,
        partial(publish, flagged_df.filter(has_defect), QUARANTINE, location),
        partial(publish, flagged_df.filter(~has_defect), USABLE_ROWS, location),
    )
    return quarantined_df


def decimal_comma_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value in the plant feeds as a number, showing which ones fail."""
    return profile_raw_values(
        {feed: RAW_TABLES[feed].read(spark, data_dir) for feed in FEEDS}
    )
