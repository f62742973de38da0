"""Clean the three plant feeds into readings: a plant name, hour and numeric value per raw row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from wattledger.functions.names import plant_name
from wattledger.functions.parsing import parse_decimal_comma
from wattledger.functions.times import (
    at_hour,
    hour_start,
    parse_leading_hour,
    timestamp_literal,
)
from wattledger.operators.expectations import filter_valid_rows, evaluate_rules
from wattledger.operators.frames import prevent_filter_pushdown, union_with_label
from wattledger.sources.datasets import LINEAGE_COLUMNS, Dataset
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import run_stream_to_table
from wattledger.streaming.sinks import add_rule_metrics

# Metered output, the day-ahead plan, and grid-ordered curtailment.
REAL, COORDINATED, REDUCTIONS = FEEDS = ("real", "coordinated", "reductions")

_COMMON_COLUMNS_DDL = f"valor string, resource string, {LINEAGE_COLUMNS}"
RAW_TABLES = {
    REAL: Dataset(
        "plant_real", f"nombre string, fecha date, hora int, {_COMMON_COLUMNS_DDL}"
    ),
    COORDINATED: Dataset(
        "plant_coordinated",
        f"nombre string, fecha timestamp_ntz, {_COMMON_COLUMNS_DDL}",
    ),
    REDUCTIONS: Dataset(
        "plant_reductions", f"nombre string, fecha timestamp_ntz, {_COMMON_COLUMNS_DDL}"
    ),
}

# The default run time is fixed so that query results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 3, 1)

# Data quality rules that a reading must pass to be loaded into a hub.
READING_RULES = {
    "valid_planta_name": "plant_name IS NOT NULL",
    "valid_hash_key": "length(hash_key) = 64",
    "recent_load_date": "load_date > '2024-01-01'",
}

READING_SCHEMA = """
    hash_key string, plant_name string, value_date timestamp_ntz, value double,
    load_date timestamp_ntz, record_source string, resource string, modification_date timestamp_ntz
"""

READINGS = TableSpec(
    name="plant_readings",
    layer="silver",
    comment="Every named row of the three plant feeds, cleaned.",
    columns=f"feed string, {READING_SCHEMA}",
    rules=READING_RULES,
)


def parse_reading_hour(feed: str) -> Column:
    """Parse a raw row's hour. The metered feed has an hour column; the others use a timestamp."""
    return (
        at_hour("fecha", parse_leading_hour("hora"))
        if feed == REAL
        else hour_start("fecha")
    )


def parse_rows(raw_df: DataFrame, feed: str) -> DataFrame:
    """Parse the hour and numeric value of each raw row in a feed. Malformed values become null."""
    return raw_df.select(
        "nombre",
        parse_reading_hour(feed).alias("value_date"),
        parse_decimal_comma("valor").alias("value"),
        col("file_path").alias("record_source"),
        "resource",
        "modification_date",
    )


def with_hub_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Replace the raw name ``nombre`` with the hub columns that the quality rules check."""
    hub_columns = {
        "hash_key": sha2("nombre", 256),
        "plant_name": plant_name("nombre"),
        "load_date": timestamp_literal(run_time),
    }
    return df.withColumns(hub_columns).drop("nombre")


def clean_readings(
    raw_df: DataFrame, feed: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Convert each raw row of a batch or stream to a reading, without applying quality rules."""
    return with_hub_columns(parse_rows(raw_df, feed), run_time)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that pass the quality rules."""
    return filter_valid_rows(
        prevent_filter_pushdown(readings, ["hash_key", "plant_name"]), READING_RULES
    )


def evaluate_reading_rules(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Evaluate the quality rules once per distinct raw name, weighted by its row count."""
    name_counts = with_hub_columns(raw_df.groupBy("nombre").count(), run_time)
    return evaluate_rules(name_counts, READING_RULES, weight=col("count"))


def filter_usable_readings(
    readings: DataFrame, needed: Sequence[str] = ("value_date", "value")
) -> DataFrame:
    """Return the readings whose plant name and ``needed`` columns are not null."""
    required_columns = ["plant_name", *needed]
    return prevent_filter_pushdown(readings, required_columns).dropna(
        subset=required_columns
    )


def read_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw rows of a feed."""
    return RAW_TABLES[feed].read(spark, data_dir)


def read_readings(
    spark: SparkSession, data_dir: str, feed: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Read and clean a feed, without applying quality rules."""
    return clean_readings(read_raw(spark, data_dir, feed), feed, run_time)


def stream_readings(
    spark: SparkSession, data_dir: str, feed: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Read and clean a feed as a stream, without applying quality rules."""
    return clean_readings(RAW_TABLES[feed].stream(spark, data_dir), feed, run_time)


def plant_readings(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stream the solar and wind rows of all three feeds into one table of cleaned readings.

    Rows that fail a rule are dropped and counted. Malformed hours and values are kept as nulls.
    """
    table = StoredTable(spark, READINGS, location)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        updated_progress = add_rule_metrics(
            progress, evaluate_reading_rules(batch_df, run_time)
        )
        table.append(
            filter_valid_readings(with_hub_columns(batch_df, run_time)),
            updated_progress,
        )

    streams = {
        feed: parse_rows(RAW_TABLES[feed].stream(spark, data_dir), feed)
        for feed in FEEDS
    }
    run_stream_to_table(union_with_label(streams, "feed"), table, write_batch)
    return table.read()
