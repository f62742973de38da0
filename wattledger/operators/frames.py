"""Helpers for combining and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wattledger.functions import quoted, sql_struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(sources: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in sources.items()
    )


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, blocking pushdown of downstream filters on ``columns``.

    Spark pushes a filter below a projection by inlining the projected expression. For a column
    parsed from text, this saves no I/O and parses every row twice. Filters are not pushed through
    a generator, so one that emits each row exactly once acts as a barrier.
    """
    other_cols = [
        quoted(col_name) for col_name in df.columns if col_name not in columns
    ]
    generated = df.selectExpr(*other_cols, f"inline(array({sql_struct(columns)}))")
    return generated.selectExpr(*map(quoted, df.columns))


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per ``key`` as ``output_col``, dropping rows with a null key.

    Aggregates and joins back, since a window would move each entire group into a single task.
    """
    df = prevent_filter_pushdown(df, [key])
    group_sizes = df.groupBy(key).agg(count("*").alias(output_col))
    return df.join(group_sizes, key).select(*df.columns, output_col)
