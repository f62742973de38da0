"""Schema evolution history of the bronze tables, derived from the ingestion column log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, struct

from wattledger.plans.landing.bronze import PLANT_FILES, YEARLY_FILES, load_archive
from wattledger.sources.datasets import LINEAGE_COLUMNS
from wattledger.sources.specs import TYPE_WIDENING_ORDER
from wattledger.streaming.ingest import FeedGroup, type_widening_rank

_ARRIVAL_ORDER = ("modification_date", "file_path")


def build_column_history(column_log: DataFrame) -> DataFrame:
    """Return the first file, file count, and filled and null row counts per folder and column."""
    files = column_log.select("folder", "file_path", "data_lines").distinct()
    folder_totals = files.groupBy("folder").agg(F.sum("data_lines").alias("all_rows"))
    column_stats = column_log.groupBy("folder", "column_name").agg(
        F.min(struct(*_ARRIVAL_ORDER)).alias("first"),
        count("*").alias("file_count"),
        F.sum("filled_fields").alias("filled_rows"),
    )
    return column_stats.join(folder_totals, "folder").select(
        "folder",
        "column_name",
        col("first.file_path").alias("first_file"),
        col("first.modification_date").alias("first_seen"),
        "file_count",
        "filled_rows",
        (col("all_rows") - col("filled_rows")).alias("null_rows"),
    )


def find_type_changes(column_log: DataFrame) -> DataFrame:
    """Return a row for each column's initial type and each widening, based on file arrival order.

    Only the first file with each type can cause a change, so the window sorts at most four rows
    per column.
    """
    preceding_window = (
        Window.partitionBy("folder", "column_name")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        column_log.dropna(subset="needed_type")
        .groupBy("folder", "column_name", col("needed_type").alias("new_type"))
        .agg(F.min(struct(*_ARRIVAL_ORDER)).alias("first"))
        .withColumn("width", type_widening_rank("new_type"))
        .withColumn(
            "old_width", coalesce(F.max("width").over(preceding_window), lit(0))
        )
        .filter(col("width") > col("old_width"))
        .select(
            col("folder").alias("feed"),
            "column_name",
            get(lit(list(TYPE_WIDENING_ORDER)), col("old_width") - 1).alias("old_type"),
            "new_type",
            "first.file_path",
            "first.modification_date",
        )
    )


def with_inferred_schema(group: FeedGroup) -> FeedGroup:
    """Return a copy of the feed group that infers and widens the type of every CSV column."""
    feeds = tuple(
        replace(feed, table=replace(feed.table, columns=LINEAGE_COLUMNS))
        for feed in group.feeds
    )
    return replace(group, csv=replace(group.csv, infer_all=True), feeds=feeds)


def plant_schema_evolution(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the plant files and report each column's first appearance and completeness."""
    bronze = load_archive(spark, data_dir, PLANT_FILES, location)
    return build_column_history(PLANT_FILES.column_log(spark, bronze).read())


def yearly_type_widening(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the yearly files with type widening and report every type change."""
    group = with_inferred_schema(YEARLY_FILES)
    bronze = load_archive(spark, data_dir, group, location, layer="bronze_inferred")
    return find_type_changes(group.column_log(spark, bronze).read())
