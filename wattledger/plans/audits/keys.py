"""Primary and foreign key checks for the yearly tables, based on one count aggregation per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wattledger.functions.keys import sha1_key
from wattledger.operators.constraints import find_key_violations, count_orphans
from wattledger.operators.expectations import filter_valid_rows
from wattledger.operators.frames import union_with_label
from wattledger.plans.yearly.dimension import DIMENSION, build_entity_keys
from wattledger.plans.yearly.facts import FACTS, Fact, count_rows_by_feed
from wattledger.plans.yearly.feeds import YEARLY_FEEDS, read_feeds
from wattledger.plans.yearly.increases import increase_table
from wattledger.session import materialize

# Fact tables declare only hash_key as their key, but the intended grain is entity and year.
FACT_GRAIN = ("hash_key", "year")


def _count_fact_keys(fact: Fact, counts_df: DataFrame) -> DataFrame:
    """Return each entity-year in the fact table, with its row count in ``rows``."""
    valid_df = filter_valid_rows(fact.match_counts(counts_df), fact.table.rules)
    return valid_df.select(
        "hash_key", col("year").cast("smallint"), col("matches").alias("rows")
    )


def _count_feed_keys(feed: str, counts_df: DataFrame) -> DataFrame:
    """Return the hash key of each entity-year in a feed, with its row count in ``rows``."""
    hash_key = when(col("entity").isNotNull(), sha1_key("entity"))
    return counts_df.filter(col(feed) > 0).select(
        hash_key.alias("hash_key"), col(feed).alias("rows")
    )


def _build_dimension(counts_df: DataFrame) -> DataFrame:
    return filter_valid_rows(
        build_entity_keys(counts_df.select("entity")), DIMENSION.rules
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the dimension and fact tables, by declared key and intended grain."""
    counts_df = materialize(count_rows_by_feed(read_feeds(spark, data_dir)))
    violations = {
        DIMENSION.name: find_key_violations(
            _build_dimension(counts_df), DIMENSION.primary_key
        )
    }
    for fact in FACTS:
        violations[fact.table.name] = find_key_violations(
            _count_fact_keys(fact, counts_df),
            fact.table.primary_key,
            FACT_GRAIN,
            weight=col("rows"),
        )
    return union_with_label(violations, "table_name").select(
        "table_name", "key_name", *FACT_GRAIN, "row_count"
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the yearly feeds and increase tables whose entity is not in the dimension."""
    counts_df = materialize(count_rows_by_feed(read_feeds(spark, data_dir)))
    child_tables = {feed: _count_feed_keys(feed, counts_df) for feed in YEARLY_FEEDS}
    # An increase table has one row per row of its fact table, with the same key.
    child_tables |= {
        increase_table(fact).name: _count_fact_keys(fact, counts_df) for fact in FACTS
    }
    return count_orphans(
        child_tables, _build_dimension(counts_df), "hash_key", weight=col("rows")
    )
