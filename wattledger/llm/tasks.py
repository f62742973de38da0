"""The two ways in which operators run numpy code in tasks: beside rows, and over sorted groups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.arrays import group_start_mask, chunk_by_size

# How much text a task works on at once. A longer text is worked on alone, and whole.
SLICE_BYTES = 1 << 20


def with_computed_columns(
    rows: DataFrame, compute: Callable[..., Iterable], columns: str, *inputs: Column
) -> DataFrame:
    """Add ``columns`` (DDL) to the rows, in place of any columns of the same names.

    ``compute`` gets a slice of each of ``inputs`` as an Arrow array, and returns one sequence per
    result column. The first input holds non-null bytes or lists, whose lengths bound the slices.
    Other columns stay in the JVM, and nothing is shuffled.
    """
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first = batch.field(0)
            length = (
                pc.list_value_length
                if pa.types.is_nested(first.type)
                else pc.binary_length
            )
            for part in chunk_by_size(length(first).to_numpy(), SLICE_BYTES):
                yield _to_record_batch(
                    compute(*batch[part].flatten()), arrow_schema
                ).to_struct_array()

    name = f"results_{uuid.uuid4().hex}"
    computed = rows.withColumn(name, results(struct(*inputs)))
    return computed.drop(*schema.names).select("*", f"{name}.*").drop(name)


def per_row(function: Callable[..., tuple]) -> Callable[..., Iterable]:
    """Adapt a function of one row's Python values for ``with_results``."""
    return lambda *inputs: zip(
        *map(function, *(values.to_pylist() for values in inputs))
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable],
    columns: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields one sequence per column of ``columns`` (DDL)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(columns))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in compute(batches):
            yield _to_record_batch(result, arrow_schema)

    return rows.mapInArrow(results, columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable],
    columns: str,
) -> DataFrame:
    """Shuffle the rows by non-null numeric ``keys`` and hand over many whole groups at a time.

    ``compute`` gets a batch and which of its rows start a group, and yields as in ``map_batches``.
    Unlike ``applyInArrow`` this costs nothing per group. The caller bounds the size of a group.
    """

    def group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return group_start_mask(*(batch[key].to_numpy() for key in keys))

    def over_groups(batches: Iterator[pa.RecordBatch]) -> Iterator:
        unfinished: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*unfinished, batch])
            is_first = group_starts(batch)
            if last := int(np.flatnonzero(is_first)[-1]):
                yield from compute(batch.slice(0, last), is_first[:last])
            unfinished = [batch.slice(last)]
        for batch in unfinished:
            yield from compute(batch, group_starts(batch))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), over_groups, columns
    )


def replicate_to_tiles(
    rows: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Copy each row to a tile for its own block and each of the blocks below ``partner_blocks``.

    A bucket too large for one task is dealt into blocks, and every two blocks meet in the tile
    (``low_block``, ``high_block``).
    """
    partner = explode(sequence(lit(0), partner_blocks.cast("int") - 1))
    copies = rows.select(
        "*", block.cast("int").alias("block"), partner.alias("partner")
    )
    tile = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return copies.withColumns(tile).drop("partner")


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
