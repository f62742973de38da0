"""One row per entity and year, with the latest release of each yearly feed.

Unlike the fact tables, this table keeps only the latest revision and retains years that are
missing from some feeds. It is the input to all country analyses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.functions.numbers import finite_or_null
from wattledger.operators.expectations import filter_valid_rows
from wattledger.operators.latest import join_latest_per_key
from wattledger.plans.yearly.dimension import filter_valid_entities
from wattledger.plans.yearly.facts import ENTITY_YEAR_KEY, YEAR_RULES
from wattledger.plans.yearly.feeds import (
    HYDROPOWER,
    MEASURES,
    YEARLY_FEEDS,
    double_columns_ddl,
    read_feeds,
)
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import publish

_RELEASE_ORDER = ["modification_date", "file_path"]

# Two feeds have an electricity_from_hydro column, so the consumption measure is renamed.
_COLUMN_NAMES = {
    (feed, measure): "hydro_consumption" if feed == HYDROPOWER else measure
    for feed in YEARLY_FEEDS
    for measure in MEASURES[feed]
}

CURRENT_YEARS = TableSpec(
    name="entity_year_current",
    layer="gold",
    comment="The latest release of all yearly measures of each entity and year.",
    columns=f"entity string NOT NULL, year int NOT NULL, {double_columns_ddl(_COLUMN_NAMES.values())}",
    primary_key=tuple(ENTITY_YEAR_KEY),
)


def build_current_years(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per valid entity-year with the measures from each raw feed's latest release.

    The latest release is used in full, including nulls. NaN and infinite measures become null.
    """

    def get_valid_releases(feed: str) -> DataFrame:
        measures = (finite_or_null(name).alias(name) for name in MEASURES[feed])
        valid_df = filter_valid_entities(filter_valid_rows(feeds[feed], YEAR_RULES))
        return valid_df.select(*ENTITY_YEAR_KEY, *_RELEASE_ORDER, *measures)

    latest_df = join_latest_per_key(
        {feed: get_valid_releases(feed) for feed in feeds},
        ENTITY_YEAR_KEY,
        _RELEASE_ORDER,
    )
    measures = (
        col(feed)[measure].alias(name)
        for (feed, measure), name in _COLUMN_NAMES.items()
        if feed in feeds
    )
    return latest_df.select(*ENTITY_YEAR_KEY, *measures)


def read_current_years(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the given raw feeds (all five by default) and apply ``build_current_years``."""
    return build_current_years(read_feeds(spark, data_dir, feeds or YEARLY_FEEDS))


def entity_year_current(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the latest release of all eleven measures for each entity and year."""
    return publish(read_current_years(spark, data_dir), CURRENT_YEARS, location)
