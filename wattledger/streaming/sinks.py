"""Streaming sinks that upsert, deduplicate, aggregate and join micro-batches into stored tables.

Data can arrive weeks late and must still be processed, so no watermark could safely evict state.
State that grows with the row count is therefore kept in Parquet rather than in a state store. Each
batch then reads only the affected partitions, and adaptive query execution can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.operators.blocks import BLOCK_COLUMN
from wattledger.operators.expectations import filter_valid_rows, evaluate_rules
from wattledger.operators.frames import union_with_label
from wattledger.operators.joins import (
    join_all,
    incremental_inner_join,
    null_safe_anti_join,
)
from wattledger.operators.latest import Partitioner, merge_by_key
from wattledger.session import cached
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import (
    WriteBatch,
    is_batch_committed,
    run_stream_to_table,
)


def add_rule_metrics(progress: Progress, metrics_df: DataFrame) -> Progress:
    """Add the pass/fail counts from ``evaluate_rules``, one row per rule, to a batch's progress.

    The counts come from a separate aggregation because observed metrics double-count rows when a
    stage is retried after an executor is lost.
    """
    metrics = metrics_df.collect()
    passed = {row.rule_name: row.passed for row in metrics}
    failed = {row.rule_name: row.failed for row in metrics}
    return progress.then(Progress(passed=passed, failed=failed))


def upsert(
    table: StoredTable,
    updates_df: DataFrame,
    progress: Progress | None = None,
    order: Sequence[str] = (),
    partitioner: Partitioner | None = None,
) -> None:
    """Upsert rows into the table using ``merge_by_key``. They must be unique by primary key.

    Only the affected partitions are rewritten, so the primary key must determine the partition.
    """
    if not table.has_files():
        table.replace(updates_df, progress)
        return
    with cached(updates_df.drop(BLOCK_COLUMN)) as updates_df:
        affected_partitions = table.partitions_of(updates_df)
        merged_df = merge_by_key(
            table.read(affected_partitions),
            updates_df,
            table.spec.primary_key,
            order,
            partitioner,
        )
        table.replace(merged_df, progress, affected_partitions)


def append_distinct_stream(stream_df: DataFrame, table: StoredTable) -> None:
    """Append the stream to the table, deduplicating rows within and across batches."""

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.append(
            _deduplicate_against(batch_df, _read_matching_partitions(table, batch_df)),
            progress,
        )

    run_stream_to_table(stream_df, table, write_batch)


def upsert_aggregate_stream(aggregates_df: DataFrame, table: StoredTable) -> None:
    """Upsert the results of a streaming aggregation grouped by the table's primary key."""

    def write_batch(updates_df: DataFrame, progress: Progress) -> None:
        upsert(table, updates_df, progress)

    run_stream_to_table(aggregates_df, table, write_batch, "update")


@dataclass(frozen=True)
class StreamJoin:
    """A stream-stream inner join that appends each match exactly once, however late rows arrive.

    Join sides are passed by name and must have no columns in common except the join keys.

    Attributes:
        keys: The join key columns.
        table: The target table. Output rows that fail its quality rules are dropped and counted.
        finish: A row-wise transformation from joined rows to rows of the target table.
        partition_by: An integer SQL expression over the join keys. It partitions the state table
            that buffers rows for future matches, so each batch reads only the affected partitions.
        distinct: Whether to deduplicate the rows of each side, including across batches.
    """

    keys: Sequence[str]
    table: StoredTable
    finish: Callable[[DataFrame], DataFrame]
    partition_by: str
    distinct: bool = False

    def update(self, sides: Mapping[str, DataFrame]) -> None:
        """Incrementally join the input streams and append the new matches."""
        stream_df, state_table = self._stacked(sides)

        def write_batch(batch_df: DataFrame, progress: Progress) -> None:
            new_df = append_to_state(state_table, batch_df, progress, self.distinct)
            prev_version = state_table.version() - 1
            existing_df = state_table.read(
                state_table.partitions_changed_since(prev_version), prev_version
            )
            joined_df = incremental_inner_join(
                _split_by_side(existing_df, sides),
                _split_by_side(new_df, sides),
                self.keys,
            )
            self._write(self.table.append, joined_df, progress)

        run_stream_to_table(stream_df, self.table, write_batch)

    def rebuild(self, sides: Mapping[str, DataFrame], progress: Progress) -> None:
        """Fully refresh the join state and the target table from the given batch DataFrames."""
        combined_df, state_table = self._stacked(sides)
        state_table.replace(
            combined_df.distinct() if self.distinct else combined_df, progress
        )
        joined_df = join_all(_split_by_side(state_table.read(), sides), self.keys)
        self._write(self.table.replace, joined_df, progress)

    def _stacked(self, sides: Mapping[str, DataFrame]) -> tuple[DataFrame, StoredTable]:
        combined_df = union_with_label(sides, "side").dropna(subset=list(self.keys))
        state_spec = TableSpec(
            name="partners",
            layer=self.table.spec.layer,
            comment=f"Rows that later arrivals to {self.table.spec.name} can still match.",
            columns=combined_df.schema.toNullable().toDDL(),
            partition_by=self.partition_by,
        )
        return combined_df, StoredTable(self.table.spark, state_spec, self.table.path)

    def _write(
        self, write_batch: WriteBatch, joined_df: DataFrame, progress: Progress
    ) -> None:
        if not (rules := self.table.spec.rules):
            write_batch(self.finish(joined_df), progress)
            return
        with cached(self.finish(joined_df)) as df:
            write_batch(
                filter_valid_rows(df, rules),
                add_rule_metrics(progress, evaluate_rules(df, rules)),
            )


def append_to_state(
    state_table: StoredTable, batch_df: DataFrame, progress: Progress, distinct: bool
) -> DataFrame:
    """Append the batch to the state table, deduplicating if ``distinct``, and return the new rows.

    This is idempotent: a batch replayed after a restart returns the same rows.
    """
    if not is_batch_committed(state_table, progress):
        state_table.append(
            (
                _deduplicate_against(
                    batch_df, _read_matching_partitions(state_table, batch_df)
                )
                if distinct
                else batch_df
            ),
            progress,
        )
    return state_table.read_added_since(state_table.version() - 1)


def _split_by_side(df: DataFrame, sides: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [
        df.filter(col("side") == name).select(sides[name].columns) for name in sides
    ]


def _read_matching_partitions(table: StoredTable, df: DataFrame) -> DataFrame:
    """Read the table partitions that occur in ``df``, skipping the lookup for an empty table."""
    return table.read(table.partitions_of(df) if table.has_files() else None)


def _deduplicate_against(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return null_safe_anti_join(df.distinct(), existing_df, df.columns)
