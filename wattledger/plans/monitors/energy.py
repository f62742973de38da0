"""Streaming deduplication of metered readings, and monthly energy totals that track corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from wattledger.functions.times import month_start
from wattledger.operators.blocks import BLOCK_COLUMN, in_day_blocks
from wattledger.operators.latest import get_latest_per_key
from wattledger.plans.output.current import PRECEDENCE_ORDER
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import (
    REAL,
    stream_readings,
    filter_usable_readings,
)
from wattledger.session import cached
from wattledger.sources.specs import (
    TableSpec,
    day_partition_expr,
    month_partition_expr,
    month_of_day,
)
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import is_batch_committed, run_stream_to_table
from wattledger.streaming.sinks import append_distinct_stream, upsert

_PLANT_MONTH_KEY = ["plant_name", "month_start"]

DISTINCT_READINGS = TableSpec(
    name="stream_distinct_readings",
    layer="silver",
    comment="Each metered value of each plant-hour once, however often it was delivered.",
    columns="plant_name string, value_date timestamp_ntz, value double",
    partition_by=month_partition_expr("value_date"),
    primary_key=(*PLANT_HOUR_KEY, "value"),
)

MONTHLY_ENERGY = TableSpec(
    name="stream_monthly_energy",
    layer="gold",
    comment="Each plant's metered energy per month, from the current value of each hour.",
    columns="""
        plant_name string, month_start date, hour_count bigint, real_mwh double, avg_real double
    """,
    partition_by=month_partition_expr("month_start"),
    primary_key=tuple(_PLANT_MONTH_KEY),
)

_METERED_HOURS = TableSpec(
    name="hours",
    layer="silver",
    comment="The current reading of each plant-hour, which a correction has to beat.",
    columns="""
        plant_name string, value_date timestamp_ntz, modification_date timestamp_ntz,
        record_source string, value double, resource string
    """,
    partition_by=day_partition_expr("value_date"),
    primary_key=tuple(PLANT_HOUR_KEY),
)


def aggregate_monthly_energy(plant_hours: DataFrame) -> DataFrame:
    """Aggregate one ``value`` per plant-hour into an hour count, total and mean per plant-month."""
    return plant_hours.groupBy(*_plant_month_columns()).agg(
        count("*").alias("hour_count"),
        F.sum("value").alias("real_mwh"),
        avg("value").alias("avg_real"),
    )


def _plant_month_columns() -> list[Column]:
    return [col("plant_name"), month_start("value_date").alias("month_start")]


def track_monthly_energy(readings: DataFrame, table: StoredTable) -> None:
    """Maintain monthly energy per plant, upserting only the plant-months affected by each batch.

    Totals are recomputed from the current hourly values, so corrections cause no cumulative error.
    """
    hourly_table = StoredTable(table.spark, _METERED_HOURS, table.path)

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        if not is_batch_committed(hourly_table, progress):
            latest = get_latest_per_key(
                in_day_blocks(batch), [*PLANT_HOUR_KEY, BLOCK_COLUMN], PRECEDENCE_ORDER
            )
            upsert(hourly_table, latest, progress, PRECEDENCE_ORDER, in_day_blocks)
        if not table.has_files():
            table.replace(aggregate_monthly_energy(hourly_table.read()), progress)
            return
        with cached(batch.select(*_plant_month_columns()).distinct()) as affected_keys:
            day_partitions = hourly_table.partitions_within(
                table.partitions_of(affected_keys), month_of_day
            )
            totals = aggregate_monthly_energy(hourly_table.read(day_partitions))
            upsert(table, totals.join(affected_keys, _PLANT_MONTH_KEY), progress)

    run_stream_to_table(
        filter_usable_readings(readings).select(*PLANT_HOUR_KEY, *PRECEDENCE_ORDER),
        table,
        write_batch,
    )


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream metered readings into a table, deduplicating across files and senders."""
    readings = filter_usable_readings(stream_readings(spark, data_dir, REAL))
    table = StoredTable(spark, DISTINCT_READINGS, location)
    append_distinct_stream(readings.select(*DISTINCT_READINGS.primary_key), table)
    return table.read()


def stream_monthly_energy(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update each plant's monthly energy as readings and corrections arrive."""
    table = StoredTable(spark, MONTHLY_ENERGY, location)
    track_monthly_energy(stream_readings(spark, data_dir, REAL), table)
    return table.read()
