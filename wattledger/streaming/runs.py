"""Helpers for running streaming queries to completion with the ``availableNow`` trigger."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.sources.filesystem import FileSystem
from wattledger.sources.tables import Progress, StoredTable

# Callback that receives a micro-batch and the progress to commit with each write of that batch.
WriteBatch = Callable[[DataFrame, Progress], None]


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: WriteBatch,
    output_mode: str = "append",
) -> None:
    """Process all data that arrived since the last run with ``write_batch``, then stop.

    After a failure, the next run replays the incomplete batch with the same progress.
    """
    fs = FileSystem(stream_df.sparkSession, checkpoint_path)

    def write_with_progress(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(fs.read_text(f"{checkpoint_path}/metadata"))["id"]
        write_batch(batch_df, Progress(batches={stream_id: batch_id}))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_with_progress)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream_to_table(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: WriteBatch,
    output_mode: str = "append",
) -> None:
    """Call ``run_stream`` for a single target table, storing the checkpoint under its path.

    ``write_batch`` is skipped for batches already committed to the table.
    """

    def write_if_uncommitted(batch_df: DataFrame, progress: Progress) -> None:
        if not is_batch_committed(table, progress):
            write_batch(batch_df, progress)
        elif output_mode != "append":
            # A streaming aggregation commits its state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    run_stream(stream_df, get_checkpoint_path(table), write_if_uncommitted, output_mode)
    table.create()


def get_checkpoint_path(table: StoredTable) -> str:
    """Return the checkpoint path of the stream writing to ``table``, unique to each generation."""
    generation = table.snapshot().progress.generation
    return f"{table.path}/checkpoint{generation or ''}"


def is_batch_committed(table: StoredTable, progress: Progress) -> bool:
    """Return whether the batch identified by ``progress`` is already committed to the table."""
    committed = table.snapshot().progress.batches
    if any(
        batch_id > progress.batches.get(stream_id, -1)
        for stream_id, batch_id in committed.items()
    ):
        raise RuntimeError(
            f"{table.path} holds batches that its stream does not know of: the checkpoint was "
            "lost or replaced, and going on would load rows twice."
        )
    return committed == progress.batches
