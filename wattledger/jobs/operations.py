"""Maintenance jobs for the daily run's tables, run on archived deliveries as in ``replay``."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.jobs.daily import withdraw_deliveries
from wattledger.jobs.publishing import Names
from wattledger.jobs.replay import Replay
from wattledger.jobs.reports import (
    column_report,
    control_totals,
    key_report,
    row_counts,
    rule_counts,
)
from wattledger.operators.frames import union_with_label
from wattledger.plans.plants.hubs import HUBS
from wattledger.plans.plants.readings import DEFAULT_RUN_TIME, RAW_TABLES, READING_RULES
from wattledger.plans.yearly.dimension import ENTITY_RULES
from wattledger.plans.yearly.facts import YEAR_RULES
from wattledger.session import batched_listing, run_concurrently, new_workspace_path
from wattledger.sources.specs import TableSpec

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def job_rule_counts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    num_runs: int = 2,
) -> DataFrame:
    """Return the passed and failed row counts per quality rule recorded over several daily runs.

    A hub's counts are reported under its source feed.
    """
    replay = Replay(spark, data_dir, location)
    replay.daily_runs(num_runs, run_time)
    feed_by_hub = {hub.name: RAW_TABLES[hub.feed].name for hub in HUBS}
    tables = {
        feed_by_hub.get(name, name): table for name, table in replay.tables().items()
    }
    is_quality_rule = col("rule_name").isin(*READING_RULES, *ENTITY_RULES, *YEAR_RULES)
    return rule_counts(spark, tables).filter(is_quality_rule)


def stored_key_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run both jobs and count the violations of each key constraint in the stored tables."""
    replay = Replay(spark, data_dir, location)
    replay.daily_runs(1, run_time)
    return key_report(replay.tables())


def delivery_withdrawal_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: datetime = datetime(2025, 1, 23),
    end: datetime = datetime(2025, 1, 24),
) -> DataFrame:
    """Run both jobs, withdraw a period's deliveries, and report the impact on each table."""
    replay = Replay(spark, data_dir, location)
    replay.daily_runs(1, run_time)
    tables = replay.tables()
    # A DataFrame is pinned to the table version it was created from.
    before_df = row_counts(tables).withColumnRenamed("row_count", "rows_before")
    withdraw_deliveries(spark, replay.yearly, replay.plants, start, end, run_time)
    after_df = row_counts(tables).select(
        "dataset", col("row_count").alias("rows_after")
    )
    return before_df.join(after_df, "dataset").join(
        control_totals(tables), "dataset", "left"
    )


def published_table_catalog(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    names: Names = Names(),
    num_runs: int = 2,
) -> DataFrame:
    """Publish the tables over several runs and describe their columns from a separate session."""
    replay = Replay(spark, data_dir, location)
    replay.daily_runs(num_runs, run_time, names)
    reader_session = spark.newSession()
    reader_session.conf.set(_PARTITIONS_SETTING, spark.conf.get(_PARTITIONS_SETTING))

    def describe_table(spec: TableSpec) -> DataFrame:
        df = reader_session.table(names.of(spec))
        df = df.select([name for name in df.columns if name in spec.types])
        return column_report(df).select(lit(spec.layer).alias("layer"), "*")

    tables = replay.tables()
    tasks = (partial(describe_table, table.spec) for table in tables.values())
    with batched_listing(reader_session):
        reports = run_concurrently(reader_session, *tasks)
    path = new_workspace_path(spark)
    union_with_label(dict(zip(tables, reports, strict=True)), "dataset").write.parquet(
        path
    )
    return spark.read.parquet(path)
