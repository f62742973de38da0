"""Rankings and comparisons across entities within each year. Regions are treated as entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, when

from wattledger.operators.ranking import compute_medians, with_descending_rank
from wattledger.plans.countries.current import read_current_years
from wattledger.plans.yearly.feeds import (
    INSTALLED_SOLAR,
    RENEWABLE_PRODUCTION,
    RENEWABLE_SHARE,
)
from wattledger.session import materialize

# Energy in TWh produced by 1 GW over a year of 8,760 hours.
TWH_PER_GW_YEAR = 8.76


def rank_by_renewable_share(
    yearly_df: DataFrame, world_entity: str = "world"
) -> DataFrame:
    """Rank entities by renewable share, with the gap to the world share and yearly rank change."""
    shares_df = materialize(yearly_df.select("entity", "year", "renewables").dropna())
    is_world = col("entity") == world_entity
    world_shares_df = shares_df.filter(is_world).select(
        "year", col("renewables").alias("world_share")
    )
    ranked_df = with_descending_rank(
        shares_df.filter(~is_world), ["year"], "renewables", "share_rank"
    )
    entity_window = Window.partitionBy("entity").orderBy("year")
    has_prior_year = lag("year").over(entity_window) + 1 == col("year")
    rank_gain = when(
        has_prior_year, lag("share_rank").over(entity_window) - col("share_rank")
    )
    return ranked_df.join(world_shares_df, "year", "left").select(
        "entity",
        "year",
        "renewables",
        (col("renewables") - col("world_share")).alias("vs_world"),
        "share_rank",
        rank_gain.alias("places_gained"),
    )


def compute_capacity_factors(yearly_df: DataFrame) -> DataFrame:
    """Compute solar capacity factors (actual / maximum output) and their median for each year."""
    capacity = col("solar_capacity")
    production = col("electricity_from_solar")
    capacity_factor = (production / (TWH_PER_GW_YEAR * capacity)).alias(
        "capacity_factor"
    )
    valid_df = yearly_df.filter((capacity > 0) & (production >= 0))
    factors_df = materialize(valid_df.select("entity", "year", capacity_factor))
    medians_df = compute_medians(factors_df, ["year"], "capacity_factor", "year_median")
    return factors_df.join(medians_df, "year").select(
        "entity", "year", "capacity_factor", "year_median"
    )


def share_vs_world_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entities by renewable share each year and compare each with the world share."""
    return rank_by_renewable_share(read_current_years(spark, data_dir, RENEWABLE_SHARE))


def solar_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity's yearly solar capacity factor alongside that year's median."""
    feeds = (INSTALLED_SOLAR, RENEWABLE_PRODUCTION)
    return compute_capacity_factors(read_current_years(spark, data_dir, *feeds))
