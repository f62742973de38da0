"""Test stored tables: atomic writes, partitioning, schema evolution, layout and the catalog."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, when

from tests.comparing import assert_same_rows, collect_rows
from wattledger.sources.filesystem import FileSystem
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import run_stream

BASE_SPEC = TableSpec(
    "numbers", "silver", "It's a test.", "k string NOT NULL, v smallint"
)
PARTITIONED_SPEC = replace(BASE_SPEC, partition_by="v div 10")
OPEN_SCHEMA_SPEC = replace(BASE_SPEC, open_schema=True)


def make_dataframe(spark, *rows, more=""):
    return spark.createDataFrame(rows, f"k string, v int{more}")


def list_data_files(table):
    return sorted(Path(table.data_path).rglob("*.parquet"))


def test_new_table_is_empty_with_declared_schema(spark):
    df = StoredTable(spark, BASE_SPEC).read()
    assert df.dtypes == [("k", "string"), ("v", "smallint")]
    assert df.isEmpty()


def test_writes_leave_earlier_versions_readable(spark, any_folder):
    table = StoredTable(spark, BASE_SPEC, any_folder)
    table.append(make_dataframe(spark, ("a", 1)), Progress(failed={"rule": 2}))
    table.append(
        make_dataframe(spark, ("b", 2, "ignored"), more=", x string"),
        Progress(failed={"rule": 3}),
    )
    snapshot_df = table.read()
    table.replace(make_dataframe(spark, ("c", 3)))

    assert_same_rows(StoredTable(spark, BASE_SPEC, any_folder).read(), [("c", 3)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2)])
    assert_same_rows(table.read(version=1), [("a", 1)])
    assert table.snapshot().progress.failed == {"rule": 5}


def test_null_key_fails_write_and_leaves_table_unchanged(spark):
    table = StoredTable(spark, BASE_SPEC)
    table.replace(make_dataframe(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="numbers.k is null"):
        table.replace(make_dataframe(spark, ("b", 2), (None, 3)))
    assert_same_rows(table.read(), [("a", 1)])


def test_partition_overwrite_preserves_other_partitions(spark):
    table = StoredTable(spark, PARTITIONED_SPEC)
    table.replace(make_dataframe(spark, ("kept", 1), ("old", 11), ("emptied", 21)))
    table.replace(make_dataframe(spark, ("new", 12)), partitions={1, 2})

    assert_same_rows(table.read(), [("kept", 1), ("new", 12)])
    assert_same_rows(table.read({0}), [("kept", 1)])
    assert_same_rows(table.read_added_since(1), [("new", 12)])
    assert table.partitions_changed_since(1) == {1, 2}
    assert_same_rows(
        spark.read.parquet(*table.unused_folders()), [("old", 11), ("emptied", 21)]
    )


def test_stream_reads_only_committed_rows_exactly_once(spark, any_folder, stops):
    table = StoredTable(spark, BASE_SPEC, any_folder)
    seen = []

    def consume():
        checkpoint = f"{any_folder}/checkpoint"
        run_stream(
            table.read_stream(),
            checkpoint,
            lambda batch, _: seen.extend(collect_rows(batch)),
        )

    consume()
    table.append(make_dataframe(spark, ("a", 1)))
    with stops.at(table.path, published=False):
        table.append(make_dataframe(spark, ("unfinished", 2)))
    consume()
    table.append(make_dataframe(spark, ("b", 3)))
    consume()
    assert seen == [("a", 1), ("b", 3)]
    assert len(table.unused_folders()) == 1


def test_schema_evolution_adds_columns_and_widens_types(spark):
    table = StoredTable(spark, OPEN_SCHEMA_SPEC)
    table.append(make_dataframe(spark, ("a", 1)))
    table.append(make_dataframe(spark, ("b", 2, 7), more=", x int"))
    table.append(make_dataframe(spark, ("c", 3, 0.5), more=", x double"))
    table.append(make_dataframe(spark, ("d", 4, 8), more=", x int"))

    assert table.read().dtypes[-1] == ("x", "double")
    assert_same_rows(
        table.read(), [("a", 1, None), ("b", 2, 7), ("c", 3, 0.5), ("d", 4, 8)]
    )
    with pytest.raises(TypeError, match="cannot change from double to boolean"):
        table.append(make_dataframe(spark, ("e", 5, True), more=", x boolean"))


def test_clustering_range_partitions_files_and_splits_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = when(col("id") % 4 > 0, "hot").otherwise(md5(col("id").cast("string")))
    table = StoredTable(spark, replace(BASE_SPEC, cluster_by=("k",)))
    table.replace(
        spark.range(4000, numPartitions=16).select(key.alias("k"), lit(1).alias("v"))
    )

    keys_per_file = [
        pq.read_table(path)["k"].to_pylist() for path in list_data_files(table)
    ]
    all_keys = [key for keys in keys_per_file for key in keys]
    assert len(all_keys) == 4000 and all_keys == sorted(all_keys)
    assert max(map(len, keys_per_file)) < 1500


def test_writes_one_file_per_partition(spark):
    table = StoredTable(spark, PARTITIONED_SPEC)
    table.replace(
        spark.range(300, numPartitions=10).selectExpr("'a' AS k", "id % 30 AS v")
    )
    assert len(list_data_files(table)) == 3


def test_create_text_does_not_overwrite_existing_file(spark, any_folder):
    fs = FileSystem(spark, any_folder)
    path = f"{any_folder}/note.json"
    fs.create_text(path, "año")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "other")
    assert fs.read_text(path) == "año"


def test_stream_reads_only_commits_after_given_version(spark, tmp_path):
    table, seen = StoredTable(spark, BASE_SPEC), []
    table.append(make_dataframe(spark, ("old", 1)))
    table.append(make_dataframe(spark, ("new", 2)))
    run_stream(
        table.read_stream(1),
        str(tmp_path),
        lambda batch, _: seen.extend(collect_rows(batch)),
    )
    assert seen == [("new", 2)]


def test_version_returns_latest_after_many_commits(spark, tmp_path):
    table = StoredTable(spark, BASE_SPEC, str(tmp_path))
    for version in range(1, 20):
        table.record(Progress(sources={"input": version}))
        assert StoredTable(spark, BASE_SPEC, str(tmp_path)).version() == version


def test_remove_rewrites_only_commits_with_matching_rows(spark):
    table = StoredTable(spark, BASE_SPEC)
    table.append(make_dataframe(spark, ("untouched", 1)))
    table.append(
        make_dataframe(spark, ("bad", 2), ("unknown", None)),
        Progress(batches={"stream": 1}),
    )
    for _ in range(2):
        table.remove(col("v") == 2)

    assert_same_rows(table.read(), [("untouched", 1), ("unknown", None)])
    assert_same_rows(table.read_added_since(2), [("unknown", None)])
    assert table.snapshot().progress == Progress(batches={"stream": 1}, generation=1)
