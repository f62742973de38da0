"""Parse CSV files whose headers differ from file to file.

Spark's CSV reader applies one schema to all files by position, which misaligns values when a
producer reorders or adds a column. This module parses each line against its own file's header.

A *record* is a non-blank line of a file: ``file_path``, ``modification_date``, ``line_number``
(1-based, counting blank lines), ``raw_line``, its ``fields``, the file's lowercased ``header``
fields, and ``is_header``, which is true for the first record of a file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from wattledger.functions import sql_string_literal
from wattledger.functions.fields import common_type, field_at, split_fields, type_rank
from wattledger.functions.parsing import parse_as
from wattledger.operators.frames import prevent_filter_pushdown
from wattledger.session import cached
from wattledger.sources.landing import delivered_bytes, lineage_columns

LINES_PER_SLICE = 10_000

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvFormat:
    """Format shared by a group of CSV feeds: the separator and the column types that jobs rely on.

    With ``infer_all``, the types of these known columns are also inferred from the data.
    """

    separator: str
    known_types: Mapping[str, str]
    infer_all: bool = False

    @property
    def fixed_types(self) -> Mapping[str, str]:
        return {} if self.infer_all else self.known_types

    def has_header(self) -> Column:
        """Check whether the header contains a known column. If not, the first line may be data."""
        return arrays_overlap("header", lit(list(self.known_types)))


def with_typed_values(
    records_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse the given fields into typed columns ``value_0``, ``value_1``, ... and add ``problem``.

    A value is null if its field is empty, missing or unparseable. For duplicate header names, the
    first occurrence is used. ``problem`` is the reason a record is malformed, or null if valid.
    """
    text_exprs = {}
    value_exprs = {}
    parse_error_conditions = ["false"]
    for index, (name, type_name) in enumerate(column_types.items()):
        text_col = f"_text_{index}"
        value_col = f"value_{index}"
        text_exprs[text_col] = field_at(
            "fields", f"array_position(header, {sql_string_literal(name)})"
        )
        value_exprs[value_col] = parse_as(text_col, type_name)
        parse_error_conditions.append(
            f"({text_col} IS NOT NULL AND {value_col} IS NULL)"
        )
    problem_expr = f"""
        CASE
            WHEN size(fields) < size(header) THEN 'too_few_fields'
            WHEN size(fields) > size(header) THEN 'too_many_fields'
            WHEN {" OR ".join(parse_error_conditions)} THEN 'bad_type'
        END
    """
    parsed_df = records_df.withColumns(text_exprs).withColumns(value_exprs)
    return parsed_df.withColumn("problem", expr(problem_expr)).drop(*text_exprs)


def profile_columns(records_df: DataFrame, uninferred: Sequence[str] = ()) -> DataFrame:
    """Return one profile row per file and header field, including header-only files.

    Each row has the file lineage, the 1-based ``column_position``, ``column_name``, whether that
    name is ``repeated`` from an earlier field, the file's ``data_lines`` count, the column's
    non-empty count (``filled_fields``) and its ``inferred_type``. The type is null for empty
    columns and for those listed in ``uninferred``.
    """
    is_header = col("is_header")
    name = col("column_name")
    position = col("column_position")
    field_value = when(~is_header, field_at("fields", "column_position"))
    return (
        records_df.select("*", posexplode("header").alias("_index", "column_name"))
        .withColumn("column_position", col("_index") + 1)
        .withColumn("field", field_value)
        .withColumn("rank", when(~name.isin(*uninferred), type_rank("field")))
        .groupBy("file_path", "modification_date", position, name)
        .agg(
            bool_or(is_header & (array_position("header", name) < position)).alias(
                "repeated"
            ),
            count_if(~is_header).alias("data_lines"),
            count("field").alias("filled_fields"),
            common_type("rank").alias("inferred_type"),
        )
    )


def parse_archived_records(archive_df: DataFrame, separator: str) -> DataFrame:
    """Parse records from files stored as rows of ``file_path``, ``modification_date``, ``csv_text``.

    Files are split into slices of lines and repartitioned, so large files are parsed in parallel.
    """
    slices_df = _split_into_slices(archive_df, separator).repartition(
        "file_path", "first_line"
    )
    lines = slices_df.select("*", posexplode("lines").alias("index", "raw_line"))
    line_number = col("first_line") + col("index")
    return _parse_records(lines.withColumn("line_number", line_number), separator)


def _split_into_slices(archive_df: DataFrame, separator: str) -> DataFrame:
    """Return one row per file slice, with the file lineage, header, ``lines`` and ``first_line``."""
    text = concat("csv_text", lit("\n"))
    text = substr(
        text, when(col("csv_text").startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
    )
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    header_line_number = array_position(
        transform("lines", lambda line: line != ""), True
    )
    slices = transform(
        sequence(lit(1), size("lines"), lit(LINES_PER_SLICE)),
        lambda start: struct(start, F.slice("lines", start, LINES_PER_SLICE)),
    )
    return (
        archive_df.withColumn("lines", lines)
        .withColumn("header_number", header_line_number)
        .select(
            "file_path",
            "modification_date",
            "header_number",
            _parse_header(field_at("lines", "header_number"), separator).alias(
                "header"
            ),
            # Keep this expression inline: as a separate column it would re-split the text per slice.
            inline(slices).alias("first_line", "lines"),
        )
    )


@contextmanager
def landed_records(
    lines: DataFrame, root: str, separator: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the records and file split metadata for one micro-batch of ``stream_landed_lines``.

    Both are cached until the context exits, so each line is parsed once. Each split has its
    ``records`` count and its file's lineage, ``file_bytes`` and ``header_line``.

    A file can span multiple tasks. Each split is aggregated to one row, window functions derive
    the header and line offsets from those rows, and the result is joined back to the lines. The
    metadata is materialized first so that Spark can broadcast it if it is small enough.
    """
    stripped_line = when(col("line").endswith("\r"), left("line", length("line") - 1))
    # A task reads its splits sequentially, including on retry, so these positions are
    # consecutive and deterministic across attempts.
    lines = lines.withColumns(
        {
            "raw_line": stripped_line.otherwise(col("line")),
            "position": monotonically_increasing_id(),
        }
    ).drop("line")
    with cached(lines), cached(
        _build_split_metadata(lines, root, separator)
    ) as splits_df:
        splits_df.count()
        joined_df = lines.join(splits_df, ["file_uri", "block_start"])
        line_number = col("position") + col("offset")
        records_df = _parse_records(
            joined_df.withColumn("line_number", line_number), separator
        )
        with cached(records_df):
            yield records_df, splits_df


def _build_split_metadata(lines: DataFrame, root: str, separator: str) -> DataFrame:
    """Return one row per file split, with the file lineage, header and line number ``offset``."""
    first_non_blank = F.min(when(col("raw_line") != "", struct("position", "raw_line")))
    splits_df = lines.groupBy("file_uri", "modified_micros", "block_start").agg(
        F.min("position").alias("start"),
        count("*").alias("size"),
        count_if(col("raw_line") != "").alias("records"),
        F.max("file_size").alias("file_size"),
        first_non_blank.alias("first"),
    )
    file_window = Window.partitionBy("file_uri")
    preceding_line_count = F.sum("size").over(file_window.orderBy("block_start")) - col(
        "size"
    )
    first_line_number = (col("first.position") + col("offset")).alias("number")
    header_record = F.min(
        when(col("first").isNotNull(), struct(first_line_number, "first.raw_line"))
    )
    return (
        splits_df.withColumn("offset", preceding_line_count + 1 - col("start"))
        .withColumn("top", header_record.over(file_window))
        .withColumns(lineage_columns(lines.sparkSession, root))
        .select(
            "file_uri",
            "block_start",
            "offset",
            "file_path",
            "modification_date",
            "records",
            delivered_bytes().alias("file_bytes"),
            col("top.raw_line").alias("header_line"),
            col("top.number").alias("header_number"),
            _parse_header(col("top.raw_line"), separator).alias("header"),
        )
    )


def _parse_header(line: Column, separator: str) -> Column:
    return split_fields(lower(line), separator)


def _parse_records(lines: DataFrame, separator: str) -> DataFrame:
    records_df = lines.filter(col("raw_line") != "").select(
        "file_path",
        "modification_date",
        col("line_number").cast("bigint"),
        "raw_line",
        split_fields("raw_line", separator).alias("fields"),
        "header",
        (col("line_number") == col("header_number")).alias("is_header"),
    )
    return prevent_filter_pushdown(records_df, ["fields"])
