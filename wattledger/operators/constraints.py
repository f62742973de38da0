"""Checks for primary and foreign key constraints, which Parquet tables can declare but not enforce.

For pre-aggregated input, ``weight`` is the number of source rows that each row represents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from wattledger.functions.numbers import sum_or_zero
from wattledger.operators.frames import union_all, union_with_label


def find_key_violations(
    df: DataFrame, *keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Find the values of each candidate key that are duplicated or contain a null.

    Returns ``key_name`` (the key's comma-separated column names), the columns of all keys (null
    where not part of the violated key) and ``row_count``.
    """
    key_cols = list(dict.fromkeys(col_name for key in keys for col_name in key))
    key_counts = df.groupBy(*key_cols).agg(_count(weight))

    def find_violations(key: Sequence[str]) -> DataFrame:
        is_violation = col("row_count") > 1
        for col_name in key:
            is_violation |= col(col_name).isNull()
        return (
            key_counts.groupBy(*key)
            .agg(F.sum("count").alias("row_count"))
            .filter(is_violation)
        )

    violations = union_with_label(
        {",".join(key): find_violations(key) for key in keys}, "key_name"
    )
    return violations.select("key_name", *key_cols, "row_count")


def count_duplicate_keys(df: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """Summarise primary key violations in a single row, treating nulls as equal.

    Returns ``row_count``, ``null_key_rows``, ``repeated_keys`` and ``repeated_rows``. An empty
    ``primary_key`` produces no violations.
    """
    has_null = lit(False)
    for col_name in primary_key:
        has_null |= col(col_name).isNull()
    count = col("count")
    is_duplicate = (count > 1) & lit(bool(primary_key))
    return (df.groupBy(*primary_key).count()).agg(
        sum_or_zero(count).alias("row_count"),
        sum_or_zero(when(has_null, count)).alias("null_key_rows"),
        count_if(is_duplicate).alias("repeated_keys"),
        sum_or_zero(when(is_duplicate, count)).alias("repeated_rows"),
    )


def count_orphans(
    children: Mapping[str, DataFrame],
    parent: DataFrame,
    key: str,
    weight: Column | None = None,
) -> DataFrame:
    """Count the rows in each child table whose ``key`` is null or missing from ``parent``.

    Returns one row per child with ``table_name``, ``row_count``, ``null_key_rows``, ``orphan_rows``
    and the number of distinct ``orphan_keys``. Children are pre-aggregated by key to avoid a
    skewed join.
    """
    grouped_children = union_with_label(children, "table_name").groupBy(
        "table_name", key
    )
    parent_keys = parent.select(key, lit(True).alias("known")).distinct()
    key_counts = grouped_children.agg(_count(weight)).join(parent_keys, key, "left")
    # Placeholder rows keep empty child tables in the report without affecting the counts.
    placeholders = parent.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(children))).alias("table_name")
    )
    is_orphan = col(key).isNotNull() & col("known").isNull()
    return (
        union_all([key_counts, placeholders])
        .groupBy("table_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(col(key).isNull(), col("count"))).alias("null_key_rows"),
            sum_or_zero(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _count(weight: Column | None) -> Column:
    return (F.count("*") if weight is None else F.sum(weight)).alias("count")
