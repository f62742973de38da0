"""Test that task count scales with input size while task size stays bounded, on synthetic data."""

import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from wattledger import queries
from wattledger.operators import blocks
from wattledger.plans.models import clusters
from wattledger.plans.plants.readings import RAW_TABLES, REAL
from wattledger.session import OPEN_COST_SETTING, materialize
from wattledger.sources import datasets
from wattledger.sources.specs import TableSpec

FILES, PLANTS, HOURS = 3, 5, 40
START = datetime(2024, 12, 29)


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    """Write each feed as several Parquet files, with one hour missing per file."""
    data_dir = tmp_path_factory.mktemp("feeds")

    def make_reading(feed, plant, hour):
        time = START + timedelta(hours=hour)
        return {
            "nombre": f"Plant {plant}",
            **(
                {"fecha": time.date(), "hora": time.hour}
                if feed == REAL
                else {"fecha": time}
            ),
            "valor": f"{(hour * (plant + 1) + len(feed)) % 17},5",
            "resource": ("solar", "eolic")[plant % 2],
            "file_path": f"{time.date()}.csv",
            "modification_date": START,
        }

    for feed, dataset in RAW_TABLES.items():
        (path := data_dir / f"{dataset.name}.parquet").mkdir()
        for file_index in range(FILES):
            hours = range(file_index * HOURS + 1, (file_index + 1) * HOURS)
            rows = [
                make_reading(feed, plant, hour)
                for plant in range(PLANTS)
                for hour in hours
            ]
            table = pa.Table.from_pylist(rows)
            if feed == REAL:
                table = table.set_column(2, "hora", table["hora"].cast(pa.int32()))
            pq.write_table(table, path / f"{file_index}.parquet")
    return str(data_dir)


@pytest.fixture
def run(spark, feeds_dir, capsys, monkeypatch):
    """Provide a query runner that returns the result and the plans of its writes and result."""
    original_arrange = TableSpec.arrange

    def arrange_spy(spec, df, *args):
        df.explain()
        return original_arrange(spec, df, *args)

    def run_query(name):
        df = getattr(queries, name)(spark, feeds_dir)
        df.explain()
        return df, capsys.readouterr().out

    monkeypatch.setattr(TableSpec, "arrange", arrange_spy)
    monkeypatch.setattr(
        clusters, "materialize", lambda df: df.explain() or materialize(df)
    )
    return run_query


def max_partition_rows(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_read_spread_preserves_rows_and_bounds_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "ROWS_PER_SCAN_TASK", 10)
    num_files = 3 * spark.sparkContext.defaultParallelism
    for index in range(num_files):
        folder = tmp_path / "numbers.parquet" / f"side={index % 2}"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"n": [index] * 10}), folder / f"[{index}] {{ñ}}+%20*.parquet"
        )
    df = datasets.Dataset("numbers", "n bigint, side int").read_spread(
        spark, str(tmp_path)
    )

    assert_same_rows(df, [(index, index % 2) for index in range(num_files)] * 10)
    assert {size for _, size in df.groupBy(spark_partition_id()).count().collect()} == {
        10
    }


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("gold_daily_measure", 3),
        ("gold_different_real_coordinated", 3),
        ("iso_week_measure", 3),
        ("calendar_day_measure", 3),
        ("solar_wind_complement", 1),
        ("gold_monthly_measure", 3),
    ],
)
def test_large_feeds_are_split_into_multiple_scans(run, monkeypatch, name, feeds):
    expected = [tuple(row) for row in run(name)[0].collect()]
    monkeypatch.setattr(datasets, "ROWS_PER_SCAN_TASK", 1)
    df, plans = run(name)
    assert len(re.findall(r"FileScan parquet \[nombre", plans)) == feeds * FILES
    assert expected
    assert_same_rows(df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "short_gap_fill",
        "reading_gaps",
        "plant_hourly_profile",
        "plant_profile_clusters",
    ],
)
def test_plant_partition_count_scales_with_row_count(run, monkeypatch, name):
    expected = [tuple(row) for row in run(name)[0].collect()]
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", HOURS - 1)
    df, plans = run(name)
    assert re.search(rf"hashpartitioning\(plant_name[^)]*, {FILES * PLANTS}\)", plans)
    assert expected
    assert_same_rows(df, expected)


def test_large_file_is_split_without_modifying_session_config(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(datasets, "ROWS_PER_SCAN_TASK", 1000)
    configure({OPEN_COST_SETTING: "1k"})
    numbers = range(4000 * spark.sparkContext.defaultParallelism)
    pq.write_table(
        pa.table({"n": numbers}), tmp_path / "numbers.parquet", row_group_size=250
    )
    original_conf = spark.conf.getAll
    df = datasets.Dataset("numbers", "n bigint").read_spread(spark, str(tmp_path))

    assert sorted(row.n for row in df.collect()) == list(numbers)
    assert max_partition_rows(df) <= 1500
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("solar_wind_complement", 1),
        ("gold_monthly_measure", 3),
        ("gold_different_real_coordinated", 3),
    ],
)
def test_single_file_feed_scan_has_bounded_partition_size(
    spark, feeds_dir, tmp_path, monkeypatch, configure, name, feeds
):
    for dataset in RAW_TABLES.values():
        copies = [
            pq.read_table(dataset.path(feeds_dir))
        ] * spark.sparkContext.defaultParallelism
        pq.write_table(
            pa.concat_tables(copies * 4), dataset.path(tmp_path), row_group_size=200
        )
    query = getattr(queries, name)
    original_read_spread = datasets.Dataset.read_spread
    sizes = []
    expected = [tuple(row) for row in query(spark, feeds_dir).collect()]

    def read_spread_spy(*args):
        df = original_read_spread(*args)
        sizes.append(max_partition_rows(df))
        return df

    monkeypatch.setattr(datasets.Dataset, "read_spread", read_spread_spy)
    monkeypatch.setattr(datasets, "ROWS_PER_SCAN_TASK", 500)
    configure({OPEN_COST_SETTING: "1k"})

    assert expected
    assert_same_rows(query(spark, str(tmp_path)), expected)
    # Spark splits files by byte size, and the Parquet footer can be up to half of a file this small.
    assert len(sizes) == feeds and max(sizes) <= 1200
