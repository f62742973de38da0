"""Look up one entity's history in a table clustered by entity and year."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.plans.landing.bronze import build_yearly_bronze_spec
from wattledger.plans.yearly.feeds import RENEWABLE_PRODUCTION, raw_table
from wattledger.sources.tables import publish


def clustered_entity_lookup(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    entity: str = "Chile",
    feed: str = RENEWABLE_PRODUCTION,
) -> DataFrame:
    """Write a yearly feed clustered by entity and year, and return exact matches for ``entity``.

    Each file covers a narrow range of entities, so Parquet min/max statistics let the lookup skip
    files that cannot match.
    """
    spec = replace(build_yearly_bronze_spec(feed), name=f"clustered_{feed}")
    clustered_df = publish(raw_table(feed).read(spark, data_dir), spec, location)
    return clustered_df.filter(col("entity") == entity)
