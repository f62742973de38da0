"""Join audits: fan-out, unmatched rows and conflicting values across feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from wattledger.functions.numbers import sum_or_zero
from wattledger.operators.expectations import filter_valid_rows
from wattledger.operators.frames import union_with_label
from wattledger.plans.countries.current import read_current_years
from wattledger.plans.plants.hubs import HUBS
from wattledger.plans.plants.measures import PLANT_HOUR_KEY
from wattledger.plans.plants.readings import read_raw
from wattledger.plans.yearly.facts import (
    ENTITY_YEAR_KEY,
    FACTS,
    YEAR_RULES,
    count_rows_by_feed,
    filter_joinable_keys,
)
from wattledger.plans.yearly.feeds import (
    HYDROPOWER,
    RENEWABLE_CONSUMPTION,
    RENEWABLE_PRODUCTION,
    read_feeds,
)

HYDRO_MEASURES = ("hydro_consumption", "hydro_generation", "electricity_from_hydro")


def compute_satellite_fanout(
    real_df: DataFrame, reductions_df: DataFrame, coordinated_df: DataFrame
) -> DataFrame:
    """Compute row counts for plant-hours that fan out in the hub join, without running the join.

    ``combinations`` is the number of joined rows, and ``satellite_rows`` is the distinct count.
    """
    hubs = {
        "real_rows": real_df,
        "reduction_rows": reductions_df,
        "coordinated_rows": coordinated_df,
    }
    hub_filters = {name: col("hub") == name for name in hubs}
    row_counts = {
        name: sum_or_zero(when(hub_filters[name], col("count"))) for name in hubs
    }
    return (
        union_with_label(hubs, "hub")
        .dropna(subset="value_date")
        .groupBy(*PLANT_HOUR_KEY, "hub", "value")
        .count()
        .groupBy(*PLANT_HOUR_KEY)
        .agg(
            *(count.alias(name) for name, count in row_counts.items()),
            _count_combinations(row_counts.values()).alias("combinations"),
            _count_combinations(map(count_if, hub_filters.values())).alias(
                "satellite_rows"
            ),
        )
        .filter(col("combinations") > 1)
    )


def _count_combinations(counts: Iterable[Column]) -> Column:
    return reduce(mul, (greatest(count, lit(1)) for count in counts))


def find_unmatched_entity_years(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per valid entity-year and missing feed, with the other feeds' row count."""
    return (
        filter_valid_rows(filter_joinable_keys(count_rows_by_feed(feeds)), YEAR_RULES)
        .withColumn("stranded_rows", reduce(add, map(col, feeds)))
        .unpivot(
            [*ENTITY_YEAR_KEY, "stranded_rows"], list(feeds), "missing_feed", "own_rows"
        )
        .filter(col("own_rows") == 0)
        .select(*ENTITY_YEAR_KEY, "missing_feed", "stranded_rows")
    )


def find_hydro_mismatches(yearly_df: DataFrame) -> DataFrame:
    """Return the current entity-years whose non-null hydropower values differ, with the spread."""
    spread = greatest(*HYDRO_MEASURES) - least(*HYDRO_MEASURES)
    spread_pct = 100 * spread / greatest(*map(F.abs, HYDRO_MEASURES))
    return yearly_df.filter(spread > 0).select(
        *ENTITY_YEAR_KEY,
        *HYDRO_MEASURES,
        spread.alias("spread"),
        spread_pct.alias("spread_percentage"),
    )


def satellite_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant-hours that fan out in the satellite and so are overweighted in its averages."""
    return compute_satellite_fanout(
        *(hub.in_blocks(read_raw(spark, data_dir, hub.feed)) for hub in HUBS)
    )


def fact_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entity-years dropped from a fact table because they are missing from a source feed."""
    unmatched_by_fact = {
        fact.subject: find_unmatched_entity_years(
            read_feeds(spark, data_dir, fact.feeds)
        )
        for fact in FACTS
    }
    return union_with_label(unmatched_by_fact, "fact")


def hydro_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity-years with mismatched values across the three feeds that report hydropower."""
    feeds = (HYDROPOWER, RENEWABLE_CONSUMPTION, RENEWABLE_PRODUCTION)
    return find_hydro_mismatches(read_current_years(spark, data_dir, *feeds))
