"""Test that hourly rows are shuffled once into bounded day blocks without affecting results."""

import re
from datetime import datetime, timedelta
from threading import Lock

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.comparing import assert_same_rows
from wattledger import queries
from wattledger.operators import blocks
from wattledger.operators.blocks import BLOCK_COLUMN, DayBlockLayout, in_day_blocks
from wattledger.plans.audits.deliveries import summarize_deliveries
from wattledger.plans.models.clusters import build_normalized_profiles
from wattledger.plans.models.faults import (
    FaultThresholds,
    flag_possible_repeats,
    with_validity_flags,
)
from wattledger.plans.output.current import read_current_hours
from wattledger.plans.plants.averages import compute_record_date_averages
from wattledger.plans.plants.measures import build_satellite
from wattledger.plans.plants.readings import REAL, read_raw
from wattledger.sources.specs import TableSpec

NOON = datetime(2025, 1, 5, 12)
HUB_COLUMNS = "plant_name string, value_date timestamp_ntz, value double"

# One shuffle per feed, plus two to regroup the selected plan rows (one per raw plant name and day)
# by name and repartition them back into their blocks.
SATELLITE_SHUFFLES = [BLOCK_COLUMN, BLOCK_COLUMN, BLOCK_COLUMN, "nombre", BLOCK_COLUMN]


@pytest.fixture
def shuffles_of(capsys, configure):
    """Disable auto-broadcast joins and return a function listing each shuffle's first key."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stdout_lock = Lock()

    def get_shuffle_keys(df):
        with stdout_lock:
            df.explain()
            return re.findall(r"Exchange \w+\((\w+)", capsys.readouterr().out)

    return get_shuffle_keys


@pytest.fixture
def shuffles_by_table(shuffles_of, monkeypatch):
    """Record the shuffle keys of the latest write to each stored table."""
    shuffle_keys = {}
    original_arrange = TableSpec.arrange

    def arrange_spy(spec, *args):
        df = original_arrange(spec, *args)
        shuffle_keys[spec.name] = shuffles_of(df)
        return df

    monkeypatch.setattr(TableSpec, "arrange", arrange_spy)
    return shuffle_keys


def get_pre_shuffle_operators(df, capsys):
    """Return the sort and aggregate operators that run on scanned rows before any shuffle."""
    df.explain()
    stages = capsys.readouterr().out.split("Exchange")
    scan_stages = "".join(
        stage.split("FileScan")[0] for stage in stages if "FileScan" in stage
    )
    assert scan_stages
    return re.findall("Sort|Aggregate", scan_stages)


def test_oversized_days_and_null_dates_are_split_into_blocks_by_plant(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 400)
    hour = when(col("id") < 3000, expr("TIMESTAMP_NTZ '2025-01-05 12:00:00'"))
    df = spark.range(4000).withColumns(
        {"plant_name": col("id") % 500, "value_date": hour}
    )
    partitioned = in_day_blocks(df)

    assert partitioned.rdd.getNumPartitions() == 10
    assert (
        max(size for _, size in partitioned.groupBy(BLOCK_COLUMN).count().collect())
        < 200
    )
    assert (
        partitioned.select("plant_name", "value_date", BLOCK_COLUMN).distinct().count()
        == 1000
    )


def test_hourly_deviation_shuffles_each_feed_once(spark, small_dir, shuffles_by_table):
    queries.hourly_plan_deviation(spark, small_dir)
    assert shuffles_by_table["hourly_plan_deviation"] == [BLOCK_COLUMN] * 3


def test_plants_that_share_a_measure_key_are_averaged_together(spark):
    empty_name_rows = [("", NOON, value) for value in (0.0, -0.0, 8.0)]
    hubs = [
        [("AÑ", NOON, 1.0), ("AÑAÑ", NOON, 3.0), *empty_name_rows],
        [("AÑ", NOON, 5.0)],
        [],
    ]
    hub_dfs = (spark.createDataFrame(rows, HUB_COLUMNS) for rows in hubs)
    averages = compute_record_date_averages(
        build_satellite(*hub_dfs, DayBlockLayout(4, 1000, 1000))
    )
    assert_same_rows(
        averages.select("avg_real", "avg_reductions"), [(2.0, 5.0), (4.0, 0.0)]
    )


def test_file_replacement_write_reuses_block_partitioning(
    spark, odd_dir, shuffles_by_table
):
    queries.redelivered_file_replace(spark, odd_dir)
    shuffles = shuffles_by_table["redelivered_file_replace"]
    assert [key for key in shuffles if key not in ("file_path", "record_source")] == [
        BLOCK_COLUMN
    ] * 2


def test_satellite_size_on_disk_is_below_uncompressed_key_size(
    spark, medium_dir, shuffles_by_table, tmp_path
):
    df = queries.silver_sat_measure(spark, medium_dir, str(tmp_path))
    assert shuffles_by_table["silver_sat_measure"] == SATELLITE_SHUFFLES
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 64 * df.count()
    )


@pytest.mark.parametrize(
    "name", ["gold_daily_measure", "gold_different_real_coordinated"]
)
def test_hourly_gold_table_adds_no_shuffle(spark, small_dir, shuffles_by_table, name):
    getattr(queries, name)(spark, small_dir)
    assert shuffles_by_table[name] == SATELLITE_SHUFFLES


@pytest.mark.parametrize("name", ["gold_weekly_measure", "gold_monthly_measure"])
def test_daily_totals_are_aggregated_within_blocks(
    spark, small_dir, shuffles_by_table, name
):
    getattr(queries, name)(spark, small_dir)
    assert shuffles_by_table[name] == ["part", "hash_measure_key", *SATELLITE_SHUFFLES]


@pytest.mark.parametrize(
    "name", ["silver_hub_plant", "reading_revision_history", "plant_hour_current"]
)
def test_readings_are_written_with_one_shuffle(
    spark, small_dir, shuffles_by_table, name
):
    getattr(queries, name)(spark, small_dir)
    assert shuffles_by_table[name] == [BLOCK_COLUMN]


def test_repeat_detection_prunes_candidates_and_finds_run_across_midnight(spark):
    stuck_hours = range(11, 15)
    rows = [
        (n, NOON + timedelta(hours=n), 0.5 if n in stuck_hours else n + 1.0)
        for n in range(30)
    ]
    hourly_df = spark.createDataFrame(
        rows, "n int, value_date timestamp_ntz, real_value double"
    )
    hourly_df = hourly_df.withColumns(
        {
            "plant_name": lit("A"),
            "coordinated_value": lit(1.0),
            "reduction_value": lit(0.0),
        }
    )
    flagged = flag_possible_repeats(hourly_df, FaultThresholds())
    expected = [(n,) for n in stuck_hours]
    assert_same_rows(flagged.filter("may_repeat").select("n"), expected)
    assert_same_rows(
        with_validity_flags(flagged, FaultThresholds()).filter("is_repeat").select("n"),
        expected,
    )


def test_duplicate_rows_are_counted_after_shuffle(spark, small_dir, capsys):
    assert (
        get_pre_shuffle_operators(
            summarize_deliveries(read_raw(spark, small_dir, REAL)), capsys
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "iso_week_measure",
        "calendar_day_measure",
        "short_gap_fill",
        "plant_hourly_profile",
        "solar_wind_complement",
    ],
)
def test_queries_do_not_sort_before_shuffle(spark, small_dir, capsys, name):
    assert (
        get_pre_shuffle_operators(getattr(queries, name)(spark, small_dir), capsys)
        == []
    )


def test_normalized_profiles_do_not_sort_before_shuffle(spark, small_dir, capsys):
    assert (
        get_pre_shuffle_operators(
            build_normalized_profiles(read_current_hours(spark, small_dir, REAL)),
            capsys,
        )
        == []
    )


def test_micro_batch_updates_metered_hours_with_one_shuffle(
    spark, small_dir, shuffles_by_table
):
    queries.stream_monthly_energy(spark, small_dir)
    assert shuffles_by_table["hours"] == [BLOCK_COLUMN]


def test_calendar_days_are_averaged_within_blocks(spark, odd_dir, shuffles_of):
    assert shuffles_of(queries.calendar_day_measure(spark, odd_dir)) == [BLOCK_COLUMN]
