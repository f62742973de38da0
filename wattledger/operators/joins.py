"""Multi-way, incremental and null-safe equi-joins.

None of these joins force a broadcast. Spark only broadcasts inputs below its size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattledger.functions import quoted
from wattledger.operators.frames import union_all


def join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join all DataFrames from left to right on the same keys."""
    return reduce(lambda left, right: left.join(right, list(keys), how), dfs)


def incremental_inner_join(
    existing_dfs: Sequence[DataFrame], new_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the additional inner join rows produced by appending ``new_dfs`` to ``existing_dfs``.

    Each match is attributed to the first input that contributes a new row, so it is emitted exactly
    once. Matches among existing rows are never recomputed.
    """
    combined_dfs = [
        existing_df.unionByName(new_df)
        for existing_df, new_df in zip(existing_dfs, new_dfs, strict=True)
    ]
    return union_all(
        join_all([new_df, *existing_dfs[:i], *combined_dfs[i + 1 :]], keys)
        for i, new_df in enumerate(new_dfs)
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = " AND ".join(
        f"own.{key} <=> other.{key}" for key in map(quoted, keys)
    )
    return left.alias("own").join(right.alias("other"), expr(join_condition), how)
