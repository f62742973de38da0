"""Deduplication and upserts that keep the latest row per key.

The latest row is computed as the maximum of a struct, which allows map-side aggregation, so a hot
key shuffles only one row per task. This aggregation requires a sort, so hourly rows, which are
numerous and rarely duplicated, are repartitioned into day blocks first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wattledger.functions import quoted, sql_struct
from wattledger.operators.blocks import get_block_columns
from wattledger.operators.frames import union_all
from wattledger.operators.joins import null_safe_semi_join, null_safe_anti_join

# Repartitions a DataFrame into day blocks, co-locating rows with the same key.
Partitioner = Callable[[DataFrame], DataFrame]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, with nulls sorting lowest.

    Null keys are treated as equal. The remaining columns break ties from left to right, so the
    result does not depend on input order.
    """
    latest = df.groupBy(*keys).agg(
        F.max(_build_ordering_struct(df, keys, order_by)).alias("_winner")
    )
    return latest.selectExpr("*", "_winner.*").selectExpr(*map(quoted, df.columns))


def join_latest_per_key(
    sources: Mapping[str, DataFrame],
    keys: Sequence[str],
    order_by: Sequence[str],
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Return one row per key, with each source's latest row in a struct named after that source.

    The struct is null if the source lacks the key. This is equivalent to a full outer join of the
    ``get_latest_per_key`` results but needs only one shuffle, done by ``partitioner`` if provided.
    """
    combined = union_all(
        df.select(*keys, _build_ordering_struct(df, keys, order_by).alias(name))
        for name, df in sources.items()
    )
    if partitioner:
        combined = partitioner(combined)
    latest_exprs = (F.max(name).alias(name) for name in sources)
    return combined.groupBy(*keys, *get_block_columns(combined)).agg(*latest_exprs)


def merge_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``target``. Both must be unique by key.

    For matching keys, keep the row with the higher ``order_by`` values, or the update if no
    ordering is given. If Spark knows ``updates`` is small, unaffected target rows are not shuffled.
    With both ``order_by`` and ``partitioner``, all rows are instead repartitioned into day blocks,
    ready to be written.
    """
    if order_by and partitioner:
        combined = partitioner(target.unionByName(updates))
        return get_latest_per_key(
            combined, [*keys, *get_block_columns(combined)], order_by
        )
    latest = updates
    if order_by:
        candidates = null_safe_semi_join(target, updates, keys).unionByName(updates)
        latest = get_latest_per_key(candidates, keys, order_by)
    return null_safe_anti_join(target, updates, keys).unionByName(latest)


def _build_ordering_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    tiebreaker_cols = [
        col_name for col_name in df.columns if col_name not in (*keys, *order_by)
    ]
    return expr(sql_struct([*order_by, *tiebreaker_cols]))
