"""The eleven landing folders and their bronze tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.operators.frames import union_all
from wattledger.plans.plants.readings import COORDINATED, REAL, REDUCTIONS
from wattledger.plans.yearly.feeds import MEASURES, YEARLY_FEEDS, raw_table
from wattledger.session import new_workspace_path
from wattledger.sources.csv_records import CsvFormat
from wattledger.sources.datasets import LINEAGE_COLUMNS, Dataset
from wattledger.sources.landing import land_files
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import StoredTable
from wattledger.streaming.ingest import Feed, FeedGroup, ingest

# Plant files land in <resource>/<subfolder>/. "eolic" means wind.
RESOURCES = ("solar", "eolic")
SUBFOLDERS = {REAL: "real", COORDINATED: "coor", REDUCTIONS: "reducciones"}


def build_plant_feed(feed: str, resource: str) -> Feed:
    """Define the landing folder and bronze table for a plant feed and resource."""
    hour_ddl = "hora int," if feed == REAL else ""
    table_spec = TableSpec(
        name=f"bronze_{feed}_{resource}",
        layer="bronze",
        comment=f"Every line of the {resource} plants' {feed} files, as delivered.",
        columns=f"""
            nombre string, fecha timestamp_ntz, {hour_ddl} valor string, resource string,
            {LINEAGE_COLUMNS}
        """,
        open_schema=True,
    )
    return Feed(f"{resource}/{SUBFOLDERS[feed]}", table_spec, {"resource": resource})


def build_yearly_bronze_spec(feed: str) -> TableSpec:
    """Build the bronze table spec for a yearly feed, whose landing folder has the feed's name."""
    return TableSpec(
        name=f"bronze_{feed}",
        layer="bronze",
        comment=f"Every line of the {feed} files, as delivered.",
        columns=raw_table(feed).columns,
        open_schema=True,
        cluster_by=("entity", "year"),
    )


PLANT_FILES = FeedGroup(
    name="plant_files",
    csv=CsvFormat(
        ";",
        {
            "nombre": "string",
            "fecha": "timestamp_ntz",
            "hora": "int",
            "valor": "string",
        },
    ),
    feeds=tuple(
        build_plant_feed(feed, resource)
        for feed in SUBFOLDERS
        for resource in RESOURCES
    ),
)

YEARLY_FILES = FeedGroup(
    name="yearly_files",
    csv=CsvFormat(
        ",",
        {"entity": "string", "year": "int"}
        | {measure: "double" for feed in YEARLY_FEEDS for measure in MEASURES[feed]},
    ),
    feeds=tuple(Feed(feed, build_yearly_bronze_spec(feed)) for feed in YEARLY_FEEDS),
)


def read_archive(spark: SparkSession, data_dir: str, group: FeedGroup) -> DataFrame:
    """Read the raw table containing the group's CSV files, one file per row."""
    return Dataset(group.name, f"{LINEAGE_COLUMNS}, csv_text string").read(
        spark, data_dir
    )


def load_archive(
    spark: SparkSession,
    data_dir: str,
    group: FeedGroup,
    location: str | None,
    layer: str = "bronze",
) -> str:
    """Land and ingest the group's archived files under ``location``; return the table root path."""
    location = location or new_workspace_path(spark)
    landing_root = f"{location}/landing"
    table_root = f"{location}/{layer}"
    land_files(read_archive(spark, data_dir, group), landing_root, group.folders)
    ingest(spark, group, landing_root, table_root)
    return table_root


def bronze_plant_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the semicolon-separated plant files into six bronze tables and return all rows."""
    tables = PLANT_FILES.tables(
        spark, load_archive(spark, data_dir, PLANT_FILES, location)
    )
    feed_by_folder = {
        build_plant_feed(feed, resource).folder: feed
        for feed in SUBFOLDERS
        for resource in RESOURCES
    }
    return _stacked(tables, feed_by_folder, ["resource", *PLANT_FILES.csv.known_types])


def bronze_yearly_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the comma-separated yearly files into five bronze tables and return all rows."""
    tables = YEARLY_FILES.tables(
        spark, load_archive(spark, data_dir, YEARLY_FILES, location)
    )
    return _stacked(
        tables, {feed: feed for feed in tables}, list(YEARLY_FILES.csv.known_types)
    )


def _stacked(
    tables: Mapping[str, StoredTable],
    feed_by_folder: Mapping[str, str],
    columns: list[str],
) -> DataFrame:
    output_cols = ["feed", *columns, "file_path", "modification_date"]
    labeled_dfs = [
        tables[folder].read().withColumn("feed", lit(feed_by_folder[folder]))
        for folder in feed_by_folder
    ]
    projected_dfs = (
        df.select([name for name in output_cols if name in df.columns])
        for df in labeled_dfs
    )
    return union_all(projected_dfs).select(*output_cols)
