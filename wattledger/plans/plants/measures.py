"""Link and satellite tables, which combine the three hubs per plant and per plant-hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode_outer,
    lit,
    struct,
    when,
)

from wattledger.functions.keys import sha256_key
from wattledger.functions.names import plant_name, shortest_repeating_unit
from wattledger.operators.blocks import BLOCK_COLUMN, DayBlockLayout, get_block_columns
from wattledger.operators.frames import union_all
from wattledger.plans.plants.hubs import (
    COORDINATED_HUB,
    SPELLING_KEY,
    PLANT_HUB,
    REDUCTIONS_HUB,
)
from wattledger.plans.plants.readings import (
    COORDINATED,
    DEFAULT_RUN_TIME,
    RAW_TABLES,
    REAL,
    REDUCTIONS,
    parse_rows,
)
from wattledger.sources.specs import TableSpec, day_partition_expr
from wattledger.sources.tables import publish

PLANT_HOUR_KEY = ["plant_name", "value_date"]

LINK = TableSpec(
    name="silver_link_measure",
    layer="silver",
    comment="One row per plant name, showing which of the three hubs know it.",
    columns="""
        plant_key string, reductions_key string, coordinated_key string, record_date date,
        hash_key string
    """,
    primary_key=("plant_key", "reductions_key", "coordinated_key"),
)

SATELLITE = TableSpec(
    name="silver_sat_measure",
    layer="silver",
    comment="Every combination of real, reduced and planned output per plant and hour.",
    columns="""
        hash_measure_key string, diff_key string, real_name string, reduction_name string,
        coordinated_name string, record_date timestamp_ntz, plant_value double,
        reduction_value double, coordinated_value double
    """,
    partition_by=day_partition_expr("record_date"),
)


def build_link(
    real_df: DataFrame,
    reductions_df: DataFrame,
    coordinated_df: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build one row per plant name, with the name in the key column of each hub that contains it.

    A union and group-by replaces two full outer joins with one small shuffle.
    """
    hubs = {
        "plant_key": real_df,
        "reductions_key": reductions_df,
        "coordinated_key": coordinated_df,
    }
    name_dfs = (
        hub.select("plant_name", lit(True).alias(key)) for key, hub in hubs.items()
    )
    hash_key = sha256_key(
        "coordinated_key", "plant_key", "reductions_key", separator="||"
    )
    return (
        union_all(name_dfs)
        .groupBy("plant_name")
        .agg(*(when(bool_or(key), col("plant_name")).alias(key) for key in hubs))
        .withColumn("record_date", lit(run_date))
        .withColumn("hash_key", hash_key)
        .drop("plant_name")
    )


def build_satellite(
    real_df: DataFrame,
    reductions_df: DataFrame,
    coordinated_df: DataFrame,
    blocks: DayBlockLayout | None = None,
) -> DataFrame:
    """Build every distinct combination of hub values per plant-hour, partitioned by day block.

    A hub with no row for the hour contributes nulls, and rows with a null hour are not matched
    across hubs. The measure key hashes the plant name from each hub present, so one plant has up to
    three keys. The key of plant "A" in two hubs collides with that of plant "AA" in one, so such
    plants are co-located in the same blocks.

    Each hub's values are deduplicated per plant-hour, so a plant reported by every sender causes no
    fan-out and the result has no duplicates. Hubs already partitioned by ``blocks`` are not
    shuffled again.
    """
    hubs = (real_df, reductions_df, coordinated_df)
    name_columns = ["real_name", "reduction_name", "coordinated_name"]
    value_columns = ["plant_value", "reduction_value", "coordinated_value"]
    blocks = blocks or DayBlockLayout.fitting(hubs)

    def partition_and_tag(index: int, df: DataFrame) -> DataFrame:
        df = df.select(*PLANT_HOUR_KEY, "value", *get_block_columns(df))
        return blocks.gather(df, shortest_repeating_unit("plant_name")).withColumn(
            "hub", lit(index)
        )

    # Adding zero normalizes -0.0 to 0.0. collect_set drops nulls unless they are inside a struct.
    hub_index = col("hub")
    hour = col("value_date")
    value = col("value") + 0.0
    reading = struct(value.alias("value"))
    value_sets = (
        collect_set(when(hub_index == i, reading)).alias(column)
        for i, column in enumerate(value_columns)
    )
    null_hour_keys = (when(hour.isNull(), column) for column in (hub_index, value))
    unioned_df = union_all(
        partition_and_tag(index, df) for index, df in enumerate(hubs)
    )
    combined_df = unioned_df.groupBy(
        *PLANT_HOUR_KEY, *null_hour_keys, BLOCK_COLUMN
    ).agg(*value_sets)
    for name_column, value_column in zip(name_columns, value_columns, strict=True):
        name_if_present = when(col(value_column).isNotNull(), col("plant_name"))
        combined_df = combined_df.withColumn(value_column, explode_outer(value_column))
        combined_df = combined_df.withColumns(
            {name_column: name_if_present, value_column: col(value_column)["value"]}
        )
    return combined_df.select(
        sha256_key(*name_columns).alias("hash_measure_key"),
        when(hour.isNotNull(), sha256_key(*name_columns, hour)).alias("diff_key"),
        *name_columns,
        hour.alias("record_date"),
        "plant_value",
        "reduction_value",
        "coordinated_value",
        BLOCK_COLUMN,
    )


def read_satellite(
    spark: SparkSession, data_dir: str, coordinated_key: Sequence[str] = SPELLING_KEY
) -> DataFrame:
    """Build the satellite from raw tables, keying the coordinated hub on ``coordinated_key``."""
    hubs = (PLANT_HUB, REDUCTIONS_HUB, replace(COORDINATED_HUB, key=coordinated_key))
    raw_by_feed = {
        hub.feed: RAW_TABLES[hub.feed].read_spread(spark, data_dir) for hub in hubs
    }
    blocks = DayBlockLayout.fitting(
        parse_rows(df, feed) for feed, df in raw_by_feed.items()
    )
    return build_satellite(
        *(hub.of(raw_by_feed[hub.feed], blocks=blocks) for hub in hubs), blocks
    )


def silver_link_measure(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_date: date = DEFAULT_RUN_TIME.date(),
) -> DataFrame:
    """Publish the link table, showing which of the three hubs contain each plant name."""

    # A hub keeps a row for every raw name in its feed, so reading the raw names is sufficient.
    def read_plant_names(feed: str) -> DataFrame:
        raw_names = RAW_TABLES[feed].read(spark, data_dir).select("nombre").dropna()
        return raw_names.distinct().select(plant_name("nombre").alias("plant_name"))

    link_df = build_link(
        read_plant_names(REAL),
        read_plant_names(REDUCTIONS),
        read_plant_names(COORDINATED),
        run_date,
    )
    return publish(link_df, LINK, location)


def silver_sat_measure(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the satellite table of real, reduced and planned output per plant and hour."""
    return publish(read_satellite(spark, data_dir), SATELLITE, location)
