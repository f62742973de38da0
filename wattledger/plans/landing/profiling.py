"""Profiling of landed CSV files: column type inference and malformed line detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wattledger.operators.frames import prevent_filter_pushdown, union_all
from wattledger.plans.landing.bronze import PLANT_FILES, YEARLY_FILES, read_archive
from wattledger.sources.csv_records import (
    CsvFormat,
    parse_archived_records,
    profile_columns,
    with_typed_values,
)
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import publish
from wattledger.streaming.ingest import FeedGroup

MALFORMED_LINES = TableSpec(
    name="csv_malformed_lines",
    layer="bronze",
    comment="Landed lines that do not fit their header or the types of their columns.",
    columns="file_path string, line_number bigint, problem string, raw_line string",
    primary_key=("file_path", "line_number"),
)


def read_records(spark: SparkSession, data_dir: str, group: FeedGroup) -> DataFrame:
    """Parse the feed group's archived files into CSV records."""
    return parse_archived_records(
        read_archive(spark, data_dir, group), group.csv.separator
    )


def infer_file_column_types(records: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all values, and the value count, per file and column."""
    inferred_type = coalesce("inferred_type", lit("string")).alias("inferred_type")
    return profile_columns(records).select(
        "file_path", "column_position", "column_name", inferred_type, "filled_fields"
    )


def find_malformed_lines(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return data lines with a wrong field count or an unparseable value, along with the reason."""
    typed_records = with_typed_values(
        records.filter(~col("is_header")), csv_format.known_types
    )
    lines = typed_records.select("file_path", "line_number", "problem", "raw_line")
    return prevent_filter_pushdown(lines, ["problem"]).dropna(subset="problem")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of every CSV file from all of its values."""
    groups = (PLANT_FILES, YEARLY_FILES)
    return infer_file_column_types(
        union_all(read_records(spark, data_dir, group) for group in groups)
    )


def csv_malformed_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish CSV lines that do not match their header or types, with file and line number."""
    malformed_lines = union_all(
        find_malformed_lines(read_records(spark, data_dir, group), group.csv)
        for group in (PLANT_FILES, YEARLY_FILES)
    )
    return publish(malformed_lines, MALFORMED_LINES, location)
