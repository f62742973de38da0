"""Delivery audits: file lineage, arrival latency and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    lead,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from wattledger.functions.times import calendar_date, hours_between, month_start
from wattledger.operators.blocks import estimate_num_partitions
from wattledger.operators.frames import union_with_label
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import (
    FEEDS,
    RAW_TABLES,
    read_readings,
    filter_usable_readings,
)
from wattledger.plans.yearly.feeds import YEARLY_FEEDS, raw_table

# A sketch retains 2**14 hashes. Counts are exact below that and have a 0.8% standard error above.
SKETCH_SIZE_LOG2 = 14


def summarize_deliveries(df: DataFrame) -> DataFrame:
    """Return row count, duplicate count and version per file and delivery time in a bronze table.

    Duplicates are rare, so rows are compared only after the shuffle. The shuffle colocates each
    file's rows for the same plant or entity (the first column), so they compress well.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, df.count())
    version_window = Window.partitionBy("file_path").orderBy("modification_date")
    return (
        df.repartition(num_partitions, "file_path", "modification_date", df.columns[0])
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy("file_path", "modification_date")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.sum(col("_copies") - 1).alias("repeated_rows"),
        )
        .withColumn("delivery_number", row_number().over(version_window))
        .withColumn(
            "is_latest", lead("modification_date").over(version_window).isNull()
        )
    )


def compute_arrival_latency(
    readings_df: DataFrame, late_after_hours: float
) -> DataFrame:
    """Summarize the arrival latency of timestamped readings by feed, resource and arrival date."""
    group_cols = ["feed", "resource", "arrival_date"]
    file_stats_df = (
        readings_df.withColumn("arrival_date", calendar_date("modification_date"))
        .withColumn("delay", hours_between("value_date", "modification_date"))
        .groupBy(*group_cols, "record_source")
        .agg(
            count("*").alias("rows"),
            count_if(col("delay") > late_after_hours).alias("late_rows"),
            F.sum("delay").alias("total_delay"),
            F.max("delay").alias("max_delay"),
            F.min("value_date").alias("first_hour"),
        )
    )
    return file_stats_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("readings"),
        F.sum("late_rows").alias("late_readings"),
        count_if(col("late_rows") > 0).alias("late_files"),
        (F.sum("total_delay") / F.sum("rows")).alias("mean_delay_hours"),
        F.max("max_delay").alias("max_delay_hours"),
        F.min("first_hour").alias("oldest_hour"),
    )


def estimate_coverage(readings_df: DataFrame) -> DataFrame:
    """Count timestamped readings and estimate distinct plants and plant-hours per feed and month.

    Each feed also gets an 'all' row covering every month. Distinct counts use theta sketches,
    which retain the smallest hashes, so duplicates and row order do not affect the estimates.
    The monthly sketches are merged to produce the overall estimate.
    """
    key_hashes = {
        "plants": xxhash64("plant_name"),
        "plant_hours": xxhash64(*PLANT_HOUR_KEY),
    }
    monthly_df = readings_df.groupBy(
        "feed", month_start("value_date").alias("month")
    ).agg(
        count("*").alias("readings"),
        *(
            theta_sketch_agg(key, SKETCH_SIZE_LOG2).alias(name)
            for name, key in key_hashes.items()
        ),
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(sketch_col, SKETCH_SIZE_LOG2)
        ).alias(sketch_col)

    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("feed", "period")
        .agg(F.sum("readings").alias("readings"), *map(estimate_distinct, key_hashes))
    )


def _read_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = {
        feed: filter_usable_readings(
            read_readings(spark, data_dir, feed), ["value_date"]
        )
        for feed in FEEDS
    }
    return union_with_label(feeds, "feed")


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file delivery in the raw tables and whether a later one superseded it."""
    summaries = {
        table.name: summarize_deliveries(table.read(spark, data_dir))
        for table in (*RAW_TABLES.values(), *map(raw_table, YEARLY_FEEDS))
    }
    return union_with_label(summaries, "table_name")


def late_delivery_report(
    spark: SparkSession, data_dir: str, late_after_hours: float = 48
) -> DataFrame:
    """Report the arrival latency and oldest reading hour for each day's deliveries."""
    return compute_arrival_latency(
        _read_dated_readings(spark, data_dir), late_after_hours
    )


def approx_distinct_plant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plants and plant-hours per feed as a cheap measure of duplication."""
    return estimate_coverage(_read_dated_readings(spark, data_dir))
