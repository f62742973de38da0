"""A plant hub in which a redelivered file replaces all rows from its earlier versions.

A delivery is the set of raw rows with the same ``file_path`` and ``modification_date``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattledger.functions.times import calendar_date
from wattledger.operators.blocks import DayBlockLayout
from wattledger.plans.plants.hubs import PLANT_HUB
from wattledger.plans.plants.readings import (
    DEFAULT_RUN_TIME,
    REAL,
    read_raw,
    parse_reading_hour,
)
from wattledger.session import materialize
from wattledger.sources.datasets import LINEAGE_COLUMNS
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import StoredTable
from wattledger.streaming.sinks import upsert

_DELIVERY_KEY = ["file_path", "modification_date"]

FILE_HUB = replace(
    PLANT_HUB.table,
    name="redelivered_file_replace",
    comment="The metered readings of each file's latest delivery.",
)

_LATEST_DELIVERIES = TableSpec(
    name="deliveries",
    layer="silver",
    comment="The latest delivery of each file, also where it left no row in the hub.",
    columns=LINEAGE_COLUMNS,
    primary_key=("file_path",),
)

_FILE_DAYS = TableSpec(
    name="file_days",
    layer="silver",
    comment="The days of the hub in which any delivery of each file has had rows.",
    columns="record_source string, value_date date",
)


def apply_deliveries(
    hub: StoredTable,
    raw_df: DataFrame,
    run_time: datetime,
    deliveries: DataFrame | None = None,
) -> None:
    """Merge complete deliveries into the hub, inserting, updating and deleting their files' rows.

    Applies all deliveries in ``raw_df``, or only those in ``deliveries`` if given. The merge is
    order-independent and idempotent, so an interrupted call is safe to retry. Only the day
    partitions affected by these files are rewritten.
    """
    dated_df = raw_df.select(
        *_DELIVERY_KEY, calendar_date(parse_reading_hour(REAL)).alias("value_date")
    )
    delivery_days = materialize(dated_df.distinct())
    delivery_table = StoredTable(hub.spark, _LATEST_DELIVERIES, hub.path)
    max_modification_date = F.max("modification_date").alias("modification_date")
    deliveries = delivery_days if deliveries is None else deliveries
    candidates_df = materialize(
        deliveries.groupBy("file_path").agg(max_modification_date)
    )
    upsert(delivery_table, candidates_df, order=["modification_date"])
    accepted_df = materialize(
        candidates_df.join(delivery_table.read(), _DELIVERY_KEY, "left_semi")
    )

    file_days_table = StoredTable(hub.spark, _FILE_DAYS, hub.path)
    record_source = col("file_path").alias("record_source")
    incoming_days = delivery_days.join(accepted_df, _DELIVERY_KEY, "left_semi").select(
        record_source, "value_date"
    )
    file_days_table.append(incoming_days.subtract(file_days_table.read()))
    affected_files = accepted_df.select(record_source)
    affected_partitions = hub.partitions_of(
        file_days_table.read().join(affected_files, "record_source", "left_semi")
    )

    existing_df = hub.read(affected_partitions)
    blocks = DayBlockLayout.fitting([existing_df, dated_df])
    incoming_df = PLANT_HUB.of(
        _filter_by_deliveries(raw_df, accepted_df, delivery_days), run_time, blocks
    )
    unchanged_df = blocks.gather(
        existing_df.join(affected_files, "record_source", "left_anti")
    )
    hub.replace(unchanged_df.unionByName(incoming_df), partitions=affected_partitions)


def _filter_by_deliveries(
    raw_df: DataFrame, included_df: DataFrame, all_deliveries: DataFrame
) -> DataFrame:
    """Filter raw rows to the deliveries in ``included_df``, a subset of ``all_deliveries``.

    Usually either a few deliveries or nearly all are included. Joining against the smaller of the
    included and excluded sets lets Spark broadcast it.
    """
    excluded_df = materialize(
        all_deliveries.select(*_DELIVERY_KEY).subtract(included_df)
    )
    if excluded_df.count() < included_df.count():
        return raw_df.dropna(subset=_DELIVERY_KEY).join(
            excluded_df, _DELIVERY_KEY, "left_anti"
        )
    return raw_df.join(included_df, _DELIVERY_KEY, "left_semi")


def redelivered_file_replace(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load each file's first delivery into a hub, then merge later ones as full replacements."""
    raw_df = read_raw(spark, data_dir, REAL)
    min_modification_date = F.min("modification_date").alias("modification_date")
    deliveries = materialize(raw_df.select(*_DELIVERY_KEY).distinct())
    first_deliveries = deliveries.groupBy("file_path").agg(min_modification_date)
    hub = StoredTable(spark, FILE_HUB, location)
    apply_deliveries(hub, raw_df, run_time, first_deliveries)
    apply_deliveries(hub, raw_df, run_time, deliveries.subtract(first_deliveries))
    return hub.read().drop("modification_date")
