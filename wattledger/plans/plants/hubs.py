"""Hub tables: the latest delivered reading per key for each feed, without history.

A stored hub also keeps each row's ``modification_date``, so that a late-arriving older delivery
cannot overwrite a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.names import plant_name, shortest_repeating_unit
from wattledger.operators.blocks import BLOCK_COLUMN, DayBlockLayout, in_day_blocks
from wattledger.operators.latest import get_latest_per_key
from wattledger.operators.sequences import with_lag_differences
from wattledger.plans.plants.readings import (
    COORDINATED,
    DEFAULT_RUN_TIME,
    RAW_TABLES,
    READING_SCHEMA,
    READING_RULES,
    REAL,
    REDUCTIONS,
    filter_valid_readings,
    with_hub_columns,
    parse_rows,
    read_raw,
    evaluate_reading_rules,
)
from wattledger.session import materialize
from wattledger.sources.specs import TableSpec, day_partition_expr
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import run_stream_to_table
from wattledger.streaming.sinks import upsert, add_rule_metrics

FILE_HOUR_KEY = ("hash_key", "plant_name", "record_source", "value_date")
SPELLING_KEY = ("hash_key",)

# Deduplication order: for each key, the reading that sorts highest on these columns is the latest.
DELIVERY_ORDER = (
    "modification_date",
    "value_date",
    "record_source",
    "value",
    "resource",
)


@dataclass(frozen=True)
class Hub:
    """Definition of a hub table that keeps the latest ``feed`` reading per ``key``."""

    name: str
    feed: str
    key: Sequence[str]

    def __post_init__(self) -> None:
        if "hash_key" not in self.key:
            raise ValueError(f"The key of {self.name} must include hash_key.")

    @property
    def order(self) -> list[str]:
        return [column for column in DELIVERY_ORDER if column not in self.key]

    @property
    def table(self) -> TableSpec:
        return TableSpec(
            name=self.name,
            layer="silver",
            comment=f"The last delivered {self.feed} reading per {', '.join(self.key)}.",
            columns=READING_SCHEMA,
            partition_by=(
                day_partition_expr("value_date") if "value_date" in self.key else None
            ),
            primary_key=tuple(self.key),
            rules=READING_RULES,
            bookkeeping=("modification_date",),
        )

    def of(
        self,
        raw_df: DataFrame,
        run_time: datetime = DEFAULT_RUN_TIME,
        blocks: DayBlockLayout | None = None,
    ) -> DataFrame:
        """Compute the hub from raw rows in a single batch, without writing it.

        The hash key and normalized name derive from the raw name, so only the raw name is shuffled.
        With ``blocks``, rows are deduplicated per block, and an hourly hub keeps that partitioning.
        Otherwise each task sorts its entire input, which suits small or heavily duplicated data.
        """
        dedup_key = [
            "nombre",
            *(name for name in self.key if name not in ("hash_key", "plant_name")),
        ]
        df = parse_rows(raw_df, self.feed)
        if blocks:
            partitioned_df = blocks.gather(
                df, shortest_repeating_unit(plant_name("nombre"))
            )
            df = get_latest_per_key(
                partitioned_df, [*dedup_key, BLOCK_COLUMN], self.order
            )
        if not blocks or "value_date" not in dedup_key:
            df = get_latest_per_key(df.drop(BLOCK_COLUMN), dedup_key, self.order)
        return filter_valid_readings(with_hub_columns(df, run_time))

    def in_blocks(
        self, raw_df: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
    ) -> DataFrame:
        """Compute the hub with ``of``, using a day block layout sized for ``raw_df``."""
        return self.of(
            raw_df, run_time, DayBlockLayout.fitting([parse_rows(raw_df, self.feed)])
        )

    def update(
        self, raw_stream: DataFrame, location: str | None, run_time: datetime
    ) -> StoredTable:
        """Incrementally upsert a stream of raw rows into the stored hub."""
        table = StoredTable(raw_stream.sparkSession, self.table, location)
        repartition_fn = in_day_blocks if "value_date" in self.key else None

        def write_batch(batch_df: DataFrame, progress: Progress) -> None:
            updated_progress = add_rule_metrics(
                progress, evaluate_reading_rules(batch_df, run_time)
            )
            upsert(
                table,
                self.in_blocks(batch_df, run_time),
                updated_progress,
                self.order,
                repartition_fn,
            )

        run_stream_to_table(raw_stream, table, write_batch)
        return table

    def rebuild(
        self,
        table: StoredTable,
        raw_df: DataFrame,
        progress: Progress,
        run_time: datetime,
    ) -> None:
        """Fully refresh the stored hub from ``raw_df``, overwriting its existing rows."""
        updated_progress = add_rule_metrics(
            progress, evaluate_reading_rules(raw_df, run_time)
        )
        table.replace(self.in_blocks(raw_df, run_time), updated_progress)


PLANT_HUB = Hub("silver_hub_plant", REAL, FILE_HOUR_KEY)
REDUCTIONS_HUB = Hub("silver_hub_reductions", REDUCTIONS, FILE_HOUR_KEY)
COORDINATED_HUB = Hub("silver_hub_coordinated", COORDINATED, SPELLING_KEY)
HUBS = (PLANT_HUB, REDUCTIONS_HUB, COORDINATED_HUB)


def silver_hub_plant(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stream metered readings into their hub, keeping the latest per raw name, file and hour."""
    return _update_and_read_hub(PLANT_HUB, spark, data_dir, location, run_time)


def silver_hub_reductions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stream curtailments into their hub, keeping the latest per raw name, file and hour."""
    return _update_and_read_hub(REDUCTIONS_HUB, spark, data_dir, location, run_time)


def silver_hub_coordinated(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stream planned output into its hub, keeping one row per raw name rather than per hour."""
    return _update_and_read_hub(COORDINATED_HUB, spark, data_dir, location, run_time)


def _update_and_read_hub(
    hub: Hub,
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    run_time: datetime,
) -> DataFrame:
    table = hub.update(RAW_TABLES[hub.feed].stream(spark, data_dir), location, run_time)
    return table.read().drop("modification_date")


def reading_row_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant hub reading with its difference from the plant's previous reading."""
    order_columns = ["value_date", "record_source", "hash_key"]
    hub_df = PLANT_HUB.in_blocks(read_raw(spark, data_dir, REAL)).select(
        "plant_name", *order_columns, "value"
    )
    return with_lag_differences(
        materialize(hub_df), ["plant_name"], order_columns, {"distance": "value"}
    )
