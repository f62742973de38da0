"""Exact pass and fail counts for each data quality rule in the plant and yearly jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.operators.expectations import evaluate_rules
from wattledger.operators.frames import union_with_label
from wattledger.plans.plants.readings import (
    DEFAULT_RUN_TIME,
    RAW_TABLES,
    evaluate_reading_rules,
)
from wattledger.plans.yearly.dimension import DIMENSION, build_entity_keys
from wattledger.plans.yearly.facts import FACTS, YEAR_RULES, count_rows_by_feed
from wattledger.plans.yearly.feeds import read_feeds
from wattledger.session import materialize


def evaluate_yearly_rules(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Evaluate the dimension and fact table rules and return the results keyed by table name."""
    counts_df = materialize(count_rows_by_feed(feeds))
    entity_keys_df = build_entity_keys(counts_df.select("entity"))
    results = {DIMENSION.name: evaluate_rules(entity_keys_df, DIMENSION.rules)}
    for fact in FACTS:
        matched_df = fact.match_counts(counts_df)
        results[fact.table.name] = evaluate_rules(
            matched_df, YEAR_RULES, weight=col("matches")
        )
    return results


def expectation_metrics(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the rows that pass and fail each data quality rule in the plant and yearly jobs."""
    plant_results = {
        table.name: evaluate_reading_rules(table.read(spark, data_dir), run_time)
        for table in RAW_TABLES.values()
    }
    return union_with_label(
        plant_results | evaluate_yearly_rules(read_feeds(spark, data_dir)), "dataset"
    )
