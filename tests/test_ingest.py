"""Test CSV ingestion from the landing zone into bronze tables. All files are synthetic."""

import os
from dataclasses import replace
from datetime import datetime
from threading import Lock

import pytest

from tests.comparing import assert_matches_definition, assert_same_rows
from wattledger.plans.landing.bronze import bronze_plant_ingest
from wattledger.session import OPEN_COST_SETTING
from wattledger.sources.csv_records import (
    LINES_PER_SLICE,
    CsvFormat,
    parse_archived_records,
)
from wattledger.sources.datasets import BYTES_PER_BATCH_SETTING, LINEAGE_COLUMNS
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import StoredTable
from wattledger.streaming.ingest import Feed, FeedGroup, ingest

METERS = TableSpec(
    "meters", "bronze", "", f"name string, n int, {LINEAGE_COLUMNS}", True
)
GROUP = FeedGroup(
    "meters", CsvFormat(";", {"name": "string", "n": "int"}), (Feed("in", METERS),)
)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes landing files, ingests them and returns the bronze table."""

    def ingest_files(group=GROUP, **files):
        landing_dir = tmp_path / "landing" / "in"
        landing_dir.mkdir(parents=True, exist_ok=True)
        for name, text in files.items():
            (landing_dir / name).write_bytes(text.encode())
        ingest(spark, group, str(tmp_path / "landing"), str(tmp_path))
        return group.tables(spark, str(tmp_path))["in"]

    return ingest_files


def test_ingest_is_idempotent_and_preserves_lineage(spark, odd_dir, any_folder):
    bronze_plant_ingest(spark, odd_dir, any_folder)
    rerun_df = bronze_plant_ingest(spark, odd_dir, any_folder)
    assert_matches_definition(rerun_df, "bronze_plant_ingest", odd_dir)


def test_schema_evolution_adds_columns_and_widens_types(load):
    load(first="name\na\n")
    assert load(second="Code;N;NAME\n7;2;b\n").snapshot().types["code"] == "int"
    assert load(third="name;code\nc;3000000000\n").snapshot().types["code"] == "bigint"
    table = load(fourth="code;name\nX-1;d\n")
    assert_same_rows(
        table.read().select("name", "n", "code"),
        [
            ("a", None, None),
            ("b", 2, "7"),
            ("c", None, "3000000000"),
            ("d", None, "X-1"),
        ],
    )


def test_each_header_field_maps_to_a_unique_column(load):
    row = (
        load(file="file_path;file_path_;;a.b`;${system:user.dir};n\n1;2;3;4;5")
        .read()
        .first()
    )
    names = [
        "file_path",
        "file_path_",
        "file_path__",
        "_",
        "a.b`",
        "$_{system:user.dir}",
    ]
    assert [row[name] for name in names] == ["in/file", 1, 2, 3, 4, 5]


def test_malformed_lines_are_preserved_in_rescued_line(load):
    table = load(file="name;n\r\na;1\r\n\r\nb;7h\r\nc\r\nd;4;more")
    assert_same_rows(
        table.read().select("line_number", "name", "n", "rescued_line"),
        [
            (2, "a", 1, None),
            (4, "b", None, "b;7h"),
            (5, "c", None, "c"),
            (6, "d", 4, "d;4;more"),
        ],
    )


def test_file_split_across_tasks_has_one_header_and_correct_line_numbers(
    load, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [""] * 400 + [
        "n;name",
        *(f"{number};x" for number in range(402, 700)),
        "n;name",
    ]
    df = load(large="\n".join(lines)).read().select("line_number", "n", "name")
    assert_same_rows(df, [*((n, n, "x") for n in range(402, 700)), (700, None, "name")])


def test_large_archived_file_preserves_header_and_line_numbers_across_slices(spark):
    line_numbers = range(3, 2 * LINES_PER_SLICE + 2)
    texts = {"large": "\r\nN\n" + "\n".join(map(str, line_numbers)), "small": "N\n2"}
    files = [(path, datetime(2025, 1, 1), text) for path, text in texts.items()]
    archive = spark.createDataFrame(files, f"{LINEAGE_COLUMNS}, csv_text string")
    records = parse_archived_records(archive, ";").filter("NOT is_header")
    assert_same_rows(
        records.select("line_number", "header", "fields"),
        [(number, ["n"], [str(number)]) for number in (2, *line_numbers)],
    )


def test_ingest_recovers_from_simulated_executor_cache_loss(spark, load, monkeypatch):
    original_append = StoredTable.append
    jsc = spark.sparkContext._jsc
    existing_rdd_ids = set(jsc.getPersistentRDDs())
    eviction_lock = Lock()

    def evict_lines_and_append(*args):
        with eviction_lock:
            lines_rdd_id = min(set(jsc.getPersistentRDDs()) - existing_rdd_ids)
            jsc.env().blockManager().master().removeRdd(lines_rdd_id, True)
        original_append(*args)

    monkeypatch.setattr(StoredTable, "append", evict_lines_and_append)
    df = load(first="n;name\n1;a\n\n2;b", second="\nname;n\nc;3").read()
    expected = [(2, "a", 1), (4, "b", 2), (3, "c", 3)]
    assert_same_rows(df.select("line_number", "name", "n"), expected)


def test_small_files_are_packed_into_one_task_per_core(spark, load, configure):
    configure({OPEN_COST_SETTING: "1"})
    spark.conf.unset(OPEN_COST_SETTING)
    cores = spark.sparkContext.defaultParallelism
    df = load(
        **{f"file{number}": f"n\n{number}" for number in range(64 * cores)}
    ).read()
    assert_same_rows(df.select("n"), [(number,) for number in range(64 * cores)])
    assert len(df.inputFiles()) <= cores + 1
    assert spark.conf.get(OPEN_COST_SETTING, None) is None


def test_backlog_is_ingested_in_batches(load, configure):
    configure({BYTES_PER_BATCH_SETTING: "6"})
    table = load(**{f"file{number}": f"n\n{number}" for number in range(3)})
    assert table.version() == 2
    assert_same_rows(table.read().select("n"), [(0,), (1,), (2,)])


@pytest.mark.parametrize("published", [False, True])
def test_files_are_ingested_exactly_once_after_crash(
    spark, load, stops, tmp_path, published
):
    with stops.at(f"{tmp_path}/meters", published):
        load(first="n\n1")
    assert_same_rows(load(second="n\n2").read().select("n"), [(1,), (2,)])
    log = GROUP.column_log(spark, str(tmp_path)).read()
    assert_same_rows(log.select("file_path"), [("in/first",), ("in/second",)])


def test_missing_checkpoint_raises_instead_of_reingesting(load):
    load(first="n\n1")
    with pytest.raises(Exception, match="checkpoint was lost or replaced"):
        load(replace(GROUP, name="renamed"), second="n\n2")


def test_type_widening_is_lossless_regardless_of_batching(spark, load, tmp_path):
    texts = [
        "name;z;code\na;1;007",
        "code;name\n9007199254740993;b",
        "name;code\nc;12345678.50",
    ]
    for number, text in enumerate([*texts, "name;code;a\nd;CHL;2"]):
        incremental_df = load(**{f"file{number}": text}).read()
    ingest(spark, GROUP, f"{tmp_path}/landing", f"{tmp_path}/together")
    single_batch_df = GROUP.tables(spark, f"{tmp_path}/together")["in"].read()

    codes = ["007", "9007199254740993", "12345678.50", "CHL"]
    assert_same_rows(incremental_df.select("name", "code"), zip("abcd", codes))
    assert incremental_df.dtypes == single_batch_df.dtypes
    assert (
        incremental_df.sort("name").collect() == single_batch_df.sort("name").collect()
    )


def test_headerless_files_preserve_values_without_adding_columns(spark, load, tmp_path):
    columns = load(usual="name;n\na;1").read().columns
    df = (
        load(**{f"file{i}": f"A{i};{i}\nB{i};7" for i in range(1000)})
        .read()
        .filter("n IS NULL")
    )
    first_lines = (
        GROUP.file_ledger(spark, str(tmp_path))
        .read_added_since(1)
        .select("header_line")
    )

    assert df.columns == columns
    assert_same_rows(df.select("rescued_line"), [(f"B{i};7",) for i in range(1000)])
    assert_same_rows(first_lines, [(f"A{i};{i}",) for i in range(1000)])
