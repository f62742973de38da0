"""Stored table specifications: schema, layout, keys and data quality rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from wattledger.functions import quoted, sql_string_literal
from wattledger.operators.expectations import Rules

# Supported types for undeclared columns, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

# Partition value for rows with a null date.
UNDATED_PARTITION = 0

PARTITION_COLUMN = "part"

# Map column with the raw text of a row's undeclared columns, re-parsed when a type is widened.
RAW_FIELDS_COLUMN = "other_fields"


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and physical layout of a stored table.

    Attributes:
        name: The table's folder within its layer's location.
        layer: ``bronze``, ``silver`` or ``gold``.
        comment: Description of what each row represents.
        columns: The declared columns as DDL. Types and ``NOT NULL`` are enforced on every write.
        open_schema: Whether to allow schema evolution: adding columns and widening their types.
        partition_by: An integer SQL expression for the partition value. Partitions can be read and
            overwritten independently.
        cluster_by: Columns used to range-partition rows into files.
        primary_key: The key that upserts match on. Other writes do not enforce it.
        foreign_keys: Maps each column to the name of the table whose primary key it references.
        rules: Data quality rules. Streaming writes drop and count the rows that fail them.
        bookkeeping: Internal columns needed only by later writes. Hidden when the table is read
            by name.
    """

    name: str
    layer: str
    comment: str
    columns: str
    open_schema: bool = False
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    rules: Rules = field(default_factory=dict)
    bookkeeping: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def types(self) -> dict[str, str]:
        """Mapping of declared column names to type names."""
        return {column.name: column.dataType.simpleString() for column in self.schema}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in order, followed by any extras if ``open_schema``.

        A null in a ``NOT NULL`` column raises an error when the result is evaluated.
        """
        select_exprs = []
        for column in self.schema:
            expr = f"CAST({quoted(column.name)} AS {column.dataType.simpleString()})"
            if not column.nullable:
                message = sql_string_literal(f"{self.name}.{column.name} is null")
                expr = f"coalesce({expr}, raise_error({message}))"
            select_exprs.append(f"{expr} AS {quoted(column.name)}")
        if self.open_schema:
            select_exprs += [
                quoted(name) for name in df.columns if name.lower() not in self.types
            ]
        return df.selectExpr(*select_exprs)

    def arrange(self, df: DataFrame, is_prepartitioned: bool = False) -> DataFrame:
        """Repartition and sort for writing, adding ``PARTITION_COLUMN`` for partitioned tables.

        ``is_prepartitioned`` skips the rebalance, since input already partitioned by day produces
        few files. Clustering still applies.
        """
        partition_cols = [PARTITION_COLUMN] if self.partition_by else []
        if partition_cols:
            df = df.withColumn(PARTITION_COLUMN, F.expr(self.partition_by))
        if cluster_cols := [name for name in self.cluster_by if name in df.columns]:
            sort_cols = [*partition_cols, *cluster_cols]
            # Using the source partition ID as the last range key spreads a skewed key across files.
            repartitioned_df = df.repartitionByRange(*sort_cols, spark_partition_id())
            return repartitioned_df.sortWithinPartitions(*sort_cols)
        if partition_cols and not is_prepartitioned:
            return df.hint("rebalance", PARTITION_COLUMN)
        return df


def month_partition_expr(column: str) -> str:
    """Build a ``partition_by`` expression that maps a date or timestamp to a yyyymm integer."""
    return f"coalesce(year({column}) * 100 + month({column}), {UNDATED_PARTITION})"


def day_partition_expr(column: str) -> str:
    """Build a ``partition_by`` expression that maps a date or timestamp to a yyyymmdd integer."""
    return f"coalesce(year({column}) * 10000L + month({column}) * 100 + day({column}), {UNDATED_PARTITION})"


def month_of_day(day: int) -> int:
    """Convert a day partition value (yyyymmdd) to its month partition value (yyyymm)."""
    return day // 100


def widen_schema(
    current_types: Mapping[str, str], incoming_types: Mapping[str, str]
) -> dict[str, str]:
    """Merge the incoming columns into the current schema, using the wider type on conflict."""
    merged_types = dict(current_types)
    for name, new_type in incoming_types.items():
        old_type = merged_types.setdefault(name, new_type)
        if old_type == new_type:
            continue
        if not {old_type, new_type} <= set(TYPE_WIDENING_ORDER):
            raise TypeError(
                f"Column {name} cannot change from {old_type} to {new_type}"
            )
        merged_types[name] = max(old_type, new_type, key=TYPE_WIDENING_ORDER.index)
    return merged_types
