"""Test physical plan properties that matter at scale: shuffles, pushdown and column pruning."""

import re

import pytest

from wattledger import queries
from wattledger.plans.output.current import read_current_hours
from wattledger.plans.plants.hubs import PLANT_HUB
from wattledger.plans.plants.measures import build_link, read_satellite
from wattledger.plans.plants.readings import (
    DEFAULT_RUN_TIME,
    REAL,
    read_raw,
    read_readings,
)
from wattledger.plans.yearly.facts import PRODUCTION_FACT
from wattledger.plans.yearly.feeds import YEARLY_FEEDS, read_feeds
from wattledger.session import materialize


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df):
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan
        )
        return plan

    return explain


def test_current_hours_shuffles_once_and_parses_each_feed_once(
    spark, small_dir, plan_of
):
    plan = plan_of(read_current_hours(spark, small_dir))
    assert plan.count("Exchange") == 1 and "partial_max" in plan
    assert plan.count("upper(") == 3 and "sha2" not in plan


def test_hub_deduplicates_before_single_shuffle_and_hashes_after(
    spark, small_dir, plan_of
):
    after, before = plan_of(PLANT_HUB.of(read_raw(spark, small_dir, REAL))).split(
        "Exchange"
    )
    assert "partial_max" in before and "sha2" not in before and after.count("sha2") == 1


def test_satellite_scans_feeds_once_and_never_partitions_by_plant_alone(
    spark, small_dir, plan_of
):
    plan = plan_of(read_satellite(spark, small_dir))
    assert plan.count("FileScan") == 3 and plan.count("Exchange") <= 7
    assert not re.search(r"hashpartitioning\(plant_name#\d+, \d+\)", plan)


def test_build_link_requires_no_join(spark, small_dir, plan_of):
    hub_df = read_readings(spark, small_dir, REAL)
    plan = plan_of(build_link(hub_df, hub_df, hub_df, DEFAULT_RUN_TIME.date()))
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<nombre:string>"}


def test_fact_shuffles_each_feed_once_and_pushes_down_year_filter(
    spark, small_dir, plan_of
):
    plan = plan_of(PRODUCTION_FACT.of(read_feeds(spark, small_dir)))
    assert plan.count("Exchange") == 3 and plan.count("LessThan(year,2100)") == 3


def test_worst_plan_deviations_applies_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(queries.worst_plan_deviations(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("clustered_entity_lookup", "EqualTo(entity,Chile)"),
        ("monthly_restatement", "LessThan(fecha,2025-01-01)"),
        ("renewable_share_trend", "GreaterThanOrEqual(year,2010)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, plan_of, name, pushed):
    assert pushed in plan_of(getattr(queries, name)(spark, small_dir))


@pytest.mark.parametrize(
    "name", ["expectation_metrics", "foreign_key_orphans", "primary_key_violations"]
)
def test_audit_scans_each_feed_once(
    spark, small_dir, configure, capsys, monkeypatch, name
):
    configure({"spark.sql.maxMetadataStringLength": "999"})
    query = getattr(queries, name)
    monkeypatch.setattr(
        f"{query.__module__}.materialize", lambda df: df.explain() or materialize(df)
    )
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert [plans.count(f"/{feed}.parquet") for feed in YEARLY_FEEDS] == [1] * len(
        YEARLY_FEEDS
    )
