"""Exactly-once ingestion of landed CSV files into append-only bronze tables.

Columns with a known type never change type, so downstream streaming reads do not break. A value
that cannot be cast becomes null, and its raw line is preserved in ``rescued_line``.

All other fields are stored as raw text in the ``other_fields`` map. They are also added as columns
with inferred types, and are re-parsed from the raw text if later values widen the type. Only a
header containing a known column can add columns, so headerless files never evolve the schema.

Metadata tables stored alongside the bronze tables hold a *file ledger*, a *column log* profiling
each file's columns, and the withdrawn delivery periods.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    map_from_entries,
    max_by,
    regexp_replace,
    rtrim,
    size,
    struct,
    transform,
    when,
)

from wattledger.functions import quoted, sql_string_literal
from wattledger.functions.times import timestamp_literal
from wattledger.operators.frames import union_all
from wattledger.session import cached, run_concurrently, small_file_packing
from wattledger.sources.csv_records import (
    CsvFormat,
    profile_columns,
    landed_records,
    with_typed_values,
)
from wattledger.sources.datasets import LINEAGE_COLUMNS
from wattledger.sources.landing import files_of_batch, folder_of, stream_landed_lines
from wattledger.sources.specs import (
    RAW_FIELDS_COLUMN,
    TYPE_WIDENING_ORDER,
    TableSpec,
    widen_schema,
)
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import (
    get_checkpoint_path,
    is_batch_committed,
    run_stream,
)

_METADATA_COLUMNS = (
    "file_path",
    "modification_date",
    "line_number",
    "rescued_line",
    RAW_FIELDS_COLUMN,
)


@dataclass(frozen=True)
class Feed:
    """A landing folder, its bronze table, and the constant columns added to every row."""

    folder: str
    table: TableSpec
    constants: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FeedGroup:
    """Feeds that share a CSV format and are ingested by a single stream."""

    name: str
    csv: CsvFormat
    feeds: tuple[Feed, ...]

    @property
    def folders(self) -> list[str]:
        return [feed.folder for feed in self.feeds]

    def tables(self, spark: SparkSession, location: str) -> dict[str, StoredTable]:
        """Return the bronze tables, keyed by landing folder."""
        return {
            feed.folder: StoredTable(spark, feed.table, location) for feed in self.feeds
        }

    def column_log(self, spark: SparkSession, location: str) -> StoredTable:
        """Return the column log table. ``needed_type`` is null for known and empty columns."""
        schema_ddl = f"""
            folder string, {LINEAGE_COLUMNS}, column_name string, data_lines bigint,
            filled_fields bigint, needed_type string
        """
        comment = "Each column of each loaded file: how full it is, and the type that it needs."
        return StoredTable(
            spark, self._side_table("columns", comment, schema_ddl), location
        )

    def file_ledger(self, spark: SparkSession, location: str) -> StoredTable:
        schema_ddl = f"{LINEAGE_COLUMNS}, file_bytes bigint, loaded_rows bigint, header_line string"
        comment = "Each file as it was when it was loaded, also if it gave no rows."
        return StoredTable(
            spark, self._side_table("ledger", comment, schema_ddl), location
        )

    def withdrawals(self, spark: SparkSession, location: str) -> StoredTable:
        schema_ddl = "start timestamp_ntz, end timestamp_ntz"
        comment = (
            "The periods whose deliveries are not to be loaded, each without its end."
        )
        return StoredTable(
            spark, self._side_table("withdrawals", comment, schema_ddl), location
        )

    def _side_table(self, name: str, comment: str, schema_ddl: str) -> TableSpec:
        return TableSpec(f"_{self.name}_{name}", "bronze", comment, schema_ddl)


def ingest(
    spark: SparkSession, group: FeedGroup, landing_root: str, location: str
) -> None:
    """Append the files that landed since the last run to the group's tables in ``location``."""
    tables = group.tables(spark, location)
    column_log = group.column_log(spark, location)
    ledger = group.file_ledger(spark, location)
    checkpoint_path = get_checkpoint_path(column_log)
    is_withdrawn = _is_delivered_in(
        *_read_withdrawal_periods(group.withdrawals(spark, location))
    )

    def write_batch(lines_df: DataFrame, progress: Progress) -> None:
        (batch_id,) = progress.batches.values()
        files_df = files_of_batch(spark, landing_root, checkpoint_path, batch_id)
        with (
            landed_records(lines_df, landing_root, group.csv.separator) as (
                landed_df,
                splits_df,
            ),
            cached(
                _build_schema_log_entries(
                    records := landed_df.filter(~is_withdrawn), group
                )
            ) as log_df,
        ):
            schemas = _infer_folder_schemas(log_df, group)
            writes = {
                column_log: partial(column_log.append, log_df),
                ledger: partial(
                    ledger.append,
                    _build_ledger_entries(files_df, splits_df, is_withdrawn),
                ),
            }
            for feed, table in zip(group.feeds, tables.values(), strict=True):
                if feed.folder in schemas:
                    inferred_schema = schemas[feed.folder]
                    writes[table] = partial(
                        _append_feed_records,
                        table,
                        records,
                        group,
                        feed,
                        inferred_schema,
                    )
            pending_writes = (
                write
                for table, write in writes.items()
                if not is_batch_committed(table, progress)
            )
            run_concurrently(
                spark, *(partial(write, progress) for write in pending_writes)
            )

    with small_file_packing(spark):
        run_stream(
            stream_landed_lines(spark, landing_root, group.folders),
            checkpoint_path,
            write_batch,
        )
    for table in tables.values():
        table.create()


def withdraw_deliveries(
    spark: SparkSession, group: FeedGroup, location: str, start: datetime, end: datetime
) -> None:
    """Permanently exclude the files delivered in ``[start, end)`` from the group's tables.

    Columns added by those files are retained, as are their file ledger and column log entries.
    """
    withdrawals = group.withdrawals(spark, location)
    if (start, end) not in _read_withdrawal_periods(withdrawals):
        period_df = spark.range(1, numPartitions=1).select(
            timestamp_literal(start), timestamp_literal(end)
        )
        withdrawals.append(period_df.toDF("start", "end"))
    tables = group.tables(spark, location).values()
    run_concurrently(
        spark,
        *(partial(table.remove, _is_delivered_in((start, end))) for table in tables),
    )


def _read_withdrawal_periods(
    withdrawals: StoredTable,
) -> list[tuple[datetime, datetime]]:
    return withdrawals.read().collect() if withdrawals.has_files() else []


def _is_delivered_in(*periods: tuple[datetime, datetime]) -> Column:
    delivered_at = col("modification_date")
    in_period = lit(False)
    for start, end in periods:
        in_period |= (delivered_at >= timestamp_literal(start)) & (
            delivered_at < timestamp_literal(end)
        )
    return in_period


def _build_ledger_entries(
    files_df: DataFrame, splits_df: DataFrame, is_withdrawn: Column
) -> DataFrame:
    """Build one entry per file from its splits. Empty files have none, so use the file listing."""
    grouped_by_file = union_all([files_df, splits_df]).groupBy("file_path")
    record_count = F.sum(when(~is_withdrawn, col("records")))
    return grouped_by_file.agg(
        max_by("modification_date", col("records").isNotNull()).alias(
            "modification_date"
        ),
        coalesce(F.max("file_bytes"), lit(0)).alias("file_bytes"),
        greatest(record_count - 1, lit(0)).alias("loaded_rows"),
        F.max("header_line").alias("header_line"),
    )


def type_widening_rank(type_col: str) -> Column:
    """Return the 1-based position in the widening order of the type named in ``type_col``."""
    return array_position(lit(list(TYPE_WIDENING_ORDER)), col(type_col)).cast("int")


def _build_schema_log_entries(records: DataFrame, group: FeedGroup) -> DataFrame:
    """Profile each file's columns for the column log.

    Dates and timestamps are stored as strings, since no numeric type widens to them.
    """
    inferred_type = col("inferred_type")
    storage_type = when(~inferred_type.isin(*TYPE_WIDENING_ORDER), "string").otherwise(
        inferred_type
    )
    return (
        profile_columns(records, uninferred=list(group.csv.fixed_types))
        .filter(~col("repeated"))
        .withColumns(
            {
                "folder": folder_of("file_path", group.folders),
                "needed_type": storage_type,
            }
        )
    )


def _infer_folder_schemas(
    log_df: DataFrame, group: FeedGroup
) -> dict[str, dict[str, str]]:
    """Infer the additional columns and their types for each folder that has files.

    A column with no values defaults to the narrowest type so that it can be widened later.
    """
    name = col("column_name")
    has_header = bool_or(name.isin(*group.csv.known_types)).over(
        Window.partitionBy("file_path")
    )
    added_name = when(
        has_header & ~name.isin(*group.csv.fixed_types),
        _sanitize_column_name(name, group),
    )
    max_rank = coalesce(F.max(type_widening_rank("needed_type")), lit(1))
    ranks_df = (
        log_df.withColumn("added", added_name).groupBy("folder", "added").agg(max_rank)
    )
    schemas = defaultdict(dict)
    for folder, column, rank in ranks_df.collect():
        schemas[folder] |= {column: TYPE_WIDENING_ORDER[rank - 1]} if column else {}
    return dict(schemas)


def _append_feed_records(
    table: StoredTable,
    records: DataFrame,
    group: FeedGroup,
    feed: Feed,
    needed: Mapping[str, str],
    progress: Progress,
) -> None:
    """Append the feed's data records. ``needed`` maps additional columns to inferred types."""
    fixed_types = group.csv.fixed_types
    feed_df = records.filter(
        col("file_path").startswith(f"{feed.folder}/") & ~col("is_header")
    )
    is_valid = col("problem").isNull() & group.csv.has_header()
    is_valid &= size(array_distinct("header")) == size("header")
    typed_df = with_typed_values(feed_df, fixed_types).withColumns(
        {
            "rescued_line": when(~is_valid, col("raw_line")),
            RAW_FIELDS_COLUMN: _extract_undeclared_fields(group, feed),
        }
    )

    schema = widen_schema(table.snapshot().types, needed)
    column_exprs = {
        **{
            name: f"value_{index}"
            for index, name in enumerate(fixed_types)
            if name in schema
        },
        **{name: sql_string_literal(value) for name, value in feed.constants.items()},
        **{name: name for name in _METADATA_COLUMNS},
    }
    for name in sorted(needed):
        column_exprs[name] = (
            f"try_cast({RAW_FIELDS_COLUMN}[{sql_string_literal(name)}] AS {schema[name]})"
        )
    select_exprs = (f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    table.append(typed_df.selectExpr(*select_exprs), progress)


def _extract_undeclared_fields(group: FeedGroup, feed: Feed) -> Column:
    """Build a map of column name to raw text for fields that the feed's table does not declare."""

    def to_map_entry(name: Column) -> Column:
        raw_value = get("fields", array_position("header", name).cast("int") - 1)
        return struct(
            _sanitize_column_name(name, group), when(raw_value != "", raw_value)
        )

    declared_cols = [name for name in group.csv.fixed_types if name in feed.table.types]
    undeclared_cols = array_except("header", lit(declared_cols).cast("array<string>"))
    return map_from_entries(transform(undeclared_cols, to_map_entry))


def _sanitize_column_name(header_field: Column, group: FeedGroup) -> Column:
    """Add an underscore to names that are empty, reserved or trigger SQL variable substitution."""
    reserved_names = {"", *_METADATA_COLUMNS}.union(
        *(feed.constants for feed in group.feeds)
    )
    escaped_name = regexp_replace(header_field, r"(\$_*)\{", "$1_{")
    is_reserved = rtrim(header_field, lit("_")).isin(*sorted(reserved_names))
    return concat(escaped_name, when(is_reserved, "_").otherwise(""))
