"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory leaves a partial table if the job fails. Instead, each write goes
to a new directory and then commits a small JSON manifest listing the table's current directories::

    silver_hub_plant/
        data/1-5f0c/part=202412/   data/1-5f0c/part=202501/   versions/00000001.json
                                   data/2-a81e/part=202501/   versions/00000002.json

Readers use the latest manifest. Data files are never moved, overwritten or deleted, so this is safe
on object stores and for concurrent readers. A table must have only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_extract

from wattledger.functions import quoted, sql_string_literal
from wattledger.operators.blocks import BLOCK_COLUMN
from wattledger.operators.frames import union_all
from wattledger.session import new_workspace_path
from wattledger.sources.datasets import bounded_stream_reader
from wattledger.sources.filesystem import FileSystem
from wattledger.sources.specs import (
    PARTITION_COLUMN,
    RAW_FIELDS_COLUMN,
    TableSpec,
    widen_schema,
)


@dataclass(frozen=True)
class Progress:
    """The inputs consumed by a write, committed atomically with its data to keep them consistent.

    Attributes:
        batches: The last committed batch ID, keyed by stream ID.
        sources: The source version that the data was built from, keyed by source name.
        passed: The number of rows that passed each quality rule.
        failed: The number of rows that failed each quality rule.
        generation: Increases when rows are deleted from an append-only table or from a table's
            inputs. A higher generation invalidates all earlier progress.
    """

    batches: dict[str, int] = field(default_factory=dict)
    sources: dict[str, int] = field(default_factory=dict)
    passed: dict[str, int] = field(default_factory=dict)
    failed: dict[str, int] = field(default_factory=dict)
    generation: int = 0

    def then(self, newer: Progress) -> Progress:
        """Return this progress merged with that of a subsequent write."""

        def sum_counts(left: dict[str, int], right: dict[str, int]) -> dict[str, int]:
            return {
                rule: left.get(rule, 0) + right.get(rule, 0) for rule in left | right
            }

        if newer.generation > self.generation:
            return newer
        return Progress(
            self.batches | newer.batches,
            self.sources | newer.sources,
            sum_counts(self.passed, newer.passed),
            sum_counts(self.failed, newer.failed),
            self.generation,
        )


@dataclass(frozen=True)
class PartitionFiles:
    """The files that a single write added to one partition, along with their schema."""

    write: str
    partition: int | None
    types: dict[str, str] = field(compare=False)

    @property
    def folder(self) -> str:
        if self.partition is None:
            return self.write
        return f"{self.write}/{PARTITION_COLUMN}={self.partition}"


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version. Version 0 is the empty table before its first commit."""

    version: int
    types: dict[str, str]
    parts: list[PartitionFiles]
    progress: Progress


def group_folders_by_schema(
    parts: Iterable[PartitionFiles],
) -> list[tuple[dict[str, str], list[str]]]:
    """Group partition directories by schema so that each group can be read in one scan."""
    folders_by_schema = defaultdict(list)
    for part in parts:
        folders_by_schema[tuple(part.types.items())].append(part.folder)
    return [(dict(schema), folders) for schema, folders in folders_by_schema.items()]


class StoredTable:
    """A versioned Parquet table named ``spec.name``, stored under ``location``."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, location: str | None = None
    ) -> None:
        """Open the table. If ``location`` is omitted, start empty in a new workspace directory."""
        self.spark = spark
        self.spec = spec
        self.path = f"{(location or new_workspace_path(spark)).rstrip('/')}/{spec.name}"
        self.data_path = f"{self.path}/data"
        self._files = FileSystem(spark, self.path)
        self._known_version = 0

    def version(self) -> int:
        """Return the latest version, using exponential search to avoid a directory listing."""
        version, step = self._known_version, 1
        while step:
            if self._files.exists(self._note_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        if version == 0:
            return Snapshot(0, self.spec.types, [], Progress())
        manifest = json.loads(self._files.read_text(self._note_path(version)))
        parts = [PartitionFiles(**part) for part in manifest["parts"]]
        return Snapshot(
            version, manifest["types"], parts, Progress(**manifest["progress"])
        )

    def has_files(self) -> bool:
        """Return whether the table has any data files, without running a Spark job."""
        return bool(self.snapshot().parts)

    def read(
        self, partitions: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions, using the snapshot's schema."""
        snapshot = self.snapshot(version)
        parts = (
            p for p in snapshot.parts if partitions is None or p.partition in partitions
        )
        return self._read(parts, snapshot.types)

    def read_added_since(self, version: int) -> DataFrame:
        """Read the rows written after ``version``."""
        snapshot = self.snapshot()
        old_parts = set(self.snapshot(version).parts)
        return self._read(
            (p for p in snapshot.parts if p not in old_parts), snapshot.types
        )

    def read_stream(self, since_version: int = 0) -> DataFrame:
        """Stream the declared columns of an append-only table's writes after ``since_version``.

        A query resuming from its checkpoint receives only newly appended rows. Passing a version
        that it has fully processed avoids listing the older writes.
        """
        processed = set(self.snapshot(since_version).parts)
        write_ids = ",".join(
            part.write for part in self.snapshot().parts if part not in processed
        )
        reader = bounded_stream_reader(self.spark).schema(self.spec.schema)
        return reader.parquet(
            f"{self.data_path}/{{{write_ids or 'none'}}}", recursiveFileLookup=True
        )

    def partitions_of(self, rows: DataFrame) -> set[int] | None:
        """Return the partition values in ``rows``, or ``None`` (all) for an unpartitioned table."""
        if self.spec.partition_by is None:
            return None
        return {
            row[0]
            for row in rows.selectExpr(self.spec.partition_by).distinct().collect()
        }

    def partitions_within(
        self, units: Collection[int], to_unit: Callable[[int], int]
    ) -> set[int]:
        """Return the stored partitions within coarser ``units``, such as the days of months."""
        stored_partitions = {part.partition for part in self.snapshot().parts}
        return {
            partition for partition in stored_partitions if to_unit(partition) in units
        }

    def partitions_changed_since(self, version: int) -> set[int]:
        """Return the partitions that were written or emptied after ``version``."""
        changed_parts = set(self.snapshot().parts) ^ set(self.snapshot(version).parts)
        return {part.partition for part in changed_parts}

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, for retention cleanup."""
        parts = self.snapshot().parts
        folders = set(self._files.names(self.data_path)) - {
            part.write for part in parts
        }
        for write_id in {part.write for part in parts if part.partition is not None}:
            folders |= {
                PartitionFiles(write_id, partition, {}).folder
                for partition in self._partitions_in(write_id)
            }
        unreferenced = folders - {part.folder for part in parts}
        return [f"{self.data_path}/{folder}" for folder in sorted(unreferenced)]

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if self.version() == 0:
            self._publish(Snapshot(1, self.spec.types, [], Progress()))

    def record(self, progress: Progress) -> None:
        """Record progress in a metadata-only commit."""
        base = self.snapshot()
        progress = base.progress.then(progress)
        self._publish(Snapshot(base.version + 1, base.types, base.parts, progress))

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows to the table."""
        base = self.snapshot()
        self._write(rows, base, base.parts, progress)

    def replace(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, ignoring input rows outside them."""
        base = self.snapshot()
        retained_parts = []
        if partitions is not None:
            retained_parts = [
                part for part in base.parts if part.partition not in partitions
            ]
            rows = rows.filter(expr(self.spec.partition_by).isin(*partitions))
        self._write(rows, base, retained_parts, progress)

    def remove(self, condition: Column) -> None:
        """Delete matching rows from an append-only table, rewriting only the affected writes.

        If any rows match, the generation is incremented so that consumers can detect the deletion.
        """
        base, affected_writes = self.snapshot(), set()
        write_id = regexp_extract("_metadata.file_path", r".*/data/(\d+-\w+)/", 1)
        for df in self._scans(base.parts):
            affected_writes |= {
                row[0]
                for row in df.filter(condition).select(write_id).distinct().collect()
            }
        if affected_writes:
            df = self._read(
                (p for p in base.parts if p.write in affected_writes), base.types
            )
            retained_parts = [p for p in base.parts if p.write not in affected_writes]
            progress = Progress(
                base.progress.batches, generation=base.progress.generation + 1
            )
            self._write(
                df.filter(~condition.eqNullSafe(True)), base, retained_parts, progress
            )

    def _scans(self, parts: Iterable[PartitionFiles]) -> Iterator[DataFrame]:
        for file_schema, folders in group_folders_by_schema(parts):
            paths = (f"{self.data_path}/{folder}" for folder in folders)
            yield self.spark.read.schema(_to_ddl(file_schema)).parquet(*paths)

    def _read(
        self, parts: Iterable[PartitionFiles], schema: dict[str, str]
    ) -> DataFrame:
        dfs = list(self._scans(parts)) or [
            self.spark.range(0).filter(lit(False)).select()
        ]
        return union_all(_align_to_schema(df, schema) for df in dfs)

    def _write(
        self,
        rows: DataFrame,
        base: Snapshot,
        retained_parts: list[PartitionFiles],
        progress: Progress | None,
    ) -> None:
        is_block_partitioned = BLOCK_COLUMN in rows.columns
        rows = self.spec.conform(rows)
        schema = self.spec.types | dict(
            sorted(widen_schema(base.types, dict(rows.dtypes)).items())
        )
        write_id = f"{base.version + 1}-{uuid.uuid4().hex}"
        partition_cols = [PARTITION_COLUMN] if self.spec.partition_by else []
        writer = self.spec.arrange(rows, is_block_partitioned).write.partitionBy(
            partition_cols
        )
        # Hex keys can dominate table size. Snappy does not compress them; zstd halves their size.
        writer.parquet(f"{self.data_path}/{write_id}", compression="zstd")
        written_partitions = self._partitions_in(write_id) if partition_cols else [None]
        new_parts = [
            PartitionFiles(write_id, partition, dict(rows.dtypes))
            for partition in written_partitions
        ]
        progress = base.progress.then(progress or Progress())
        self._publish(
            Snapshot(base.version + 1, schema, retained_parts + new_parts, progress)
        )

    def _partitions_in(self, write_id: str) -> list[int]:
        names = (
            name.partition("=")
            for name in self._files.names(f"{self.data_path}/{write_id}")
        )
        return sorted(
            int(value) for column, _, value in names if column == PARTITION_COLUMN
        )

    def _note_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def _publish(self, snapshot: Snapshot) -> None:
        manifest = {"table": asdict(self.spec), **asdict(snapshot)}
        self._files.create_text(self._note_path(snapshot.version), json.dumps(manifest))


def publish(rows: DataFrame, spec: TableSpec, location: str | None = None) -> DataFrame:
    """Overwrite a stored table with ``rows`` and read back the result."""
    table = StoredTable(rows.sparkSession, spec, location)
    table.replace(rows)
    return table.read()


def cast_column_sql(name: str, target_type: str, file_schema: dict[str, str]) -> str:
    """Build the SQL expression that casts a column from ``file_schema`` to ``target_type``.

    Widened columns are parsed from the raw text when available, so "007" does not become "7".
    """
    source_expr = quoted(name) if name in file_schema else "NULL"
    if file_schema.get(name) != target_type and RAW_FIELDS_COLUMN in file_schema:
        source_expr = f"{RAW_FIELDS_COLUMN}[{sql_string_literal(name)}]"
    return f"try_cast({source_expr} AS {target_type}) AS {quoted(name)}"


def _to_ddl(schema: dict[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in schema.items()
    )


def _align_to_schema(rows: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Align rows written before a schema change with the target schema."""
    file_schema = dict(rows.dtypes)
    if list(file_schema.items()) == list(schema.items()):
        return rows
    return rows.selectExpr(
        *(cast_column_sql(name, schema[name], file_schema) for name in schema)
    )
