"""The five yearly feeds. Each has ``entity``, ``year``, measure and file lineage columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.datasets import LINEAGE_COLUMNS, Dataset

HYDROPOWER = "hydropower_consumption"
RENEWABLE_CONSUMPTION = "renewable_energy_consumption"
INSTALLED_SOLAR = "installed_solar"
RENEWABLE_PRODUCTION = "modern_renewable_prod"
RENEWABLE_SHARE = "share_electricity_renewable"

# Measures per feed, in column order. Units: GW for solar capacity, percent for share, else TWh.
MEASURES = {
    HYDROPOWER: ("electricity_from_hydro",),
    RENEWABLE_CONSUMPTION: (
        "geo_biomass_other",
        "solar_generation",
        "wind_generation",
        "hydro_generation",
    ),
    INSTALLED_SOLAR: ("solar_capacity",),
    RENEWABLE_PRODUCTION: (
        "electricity_from_wind",
        "electricity_from_hydro",
        "electricity_from_solar",
        "other_renewables_including_bioenergy",
    ),
    RENEWABLE_SHARE: ("renewables",),
}
YEARLY_FEEDS = tuple(MEASURES)

# Years at or above this limit are placeholders.
YEAR_LIMIT = 2100


def double_columns_ddl(column_names: Iterable[str]) -> str:
    """Build a DDL string that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in column_names)


def raw_table(feed: str) -> Dataset:
    """Return the raw table definition for a feed."""
    measures_ddl = double_columns_ddl(MEASURES[feed])
    return Dataset(feed, f"entity string, year int, {measures_ddl}, {LINEAGE_COLUMNS}")


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = YEARLY_FEEDS
) -> dict[str, DataFrame]:
    """Read the raw tables as batch DataFrames, keyed by feed name."""
    return {feed: raw_table(feed).read(spark, data_dir) for feed in feeds}


def stream_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = YEARLY_FEEDS
) -> dict[str, DataFrame]:
    """Read the raw tables as streaming DataFrames, keyed by feed name."""
    return {feed: raw_table(feed).stream(spark, data_dir) for feed in feeds}
