"""Consumption and production fact tables: yearly feeds joined on entity and year.

Rows are not deduplicated, so a revised release is appended alongside the rows it revises. An
entity-year missing from any of a fact's feeds produces no row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wattledger.functions.keys import sha1_key
from wattledger.functions.names import normalize_name
from wattledger.operators.expectations import filter_valid_rows
from wattledger.operators.frames import prevent_filter_pushdown, union_with_label
from wattledger.operators.joins import join_all
from wattledger.plans.yearly.dimension import ENTITY_RULES, filter_valid_entities
from wattledger.plans.yearly.feeds import (
    HYDROPOWER,
    INSTALLED_SOLAR,
    MEASURES,
    RENEWABLE_CONSUMPTION,
    RENEWABLE_PRODUCTION,
    RENEWABLE_SHARE,
    YEAR_LIMIT,
    double_columns_ddl,
    stream_feeds,
)
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.sinks import StreamJoin

ENTITY_YEAR_KEY = ["entity", "year"]

# Data quality rule for joined rows.
YEAR_RULES = {"valid_year": f"year < {YEAR_LIMIT}"}


def count_rows_by_feed(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by normalized entity and year, including null keys, with one column per feed."""
    keys_df = union_with_label(
        {feed: df.select(*ENTITY_YEAR_KEY) for feed, df in feeds.items()}, "feed"
    )
    return (
        prevent_filter_pushdown(
            keys_df.withColumn("entity", normalize_name("entity")), ["entity"]
        )
        .groupBy(*ENTITY_YEAR_KEY)
        .agg(*(count_if(col("feed") == feed).alias(feed) for feed in feeds))
    )


def filter_joinable_keys(counts_df: DataFrame) -> DataFrame:
    """Filter ``count_rows_by_feed`` output to keys with a valid entity and a non-null year."""
    return filter_valid_rows(counts_df, ENTITY_RULES).filter(col("year").isNotNull())


@dataclass(frozen=True)
class Fact:
    """A fact table for ``subject``, built by inner joining ``feeds`` on entity and year."""

    subject: str
    feeds: tuple[str, ...]

    @property
    def measures(self) -> list[str]:
        return [measure for feed in self.feeds for measure in MEASURES[feed]]

    @property
    def table(self) -> TableSpec:
        keys_ddl = "hash_key string NOT NULL, year smallint, diff_hash string"
        return TableSpec(
            name=f"silver_fact_energy_{self.subject}",
            layer="silver",
            comment=f"Renewable {self.subject} per entity, year and combination of releases.",
            columns=f"{keys_ddl}, {double_columns_ddl(self.measures)}",
            cluster_by=("hash_key",),
            primary_key=("hash_key",),
            rules={**YEAR_RULES, "storable_year": "year >= -32768"},
        )

    def of(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the fact rows from the given feeds in one batch, without writing them."""
        # Use a sort-merge join: every feed grows with the number of entities, however small its
        # compressed files make it look.
        join_inputs = [df.hint("merge") for df in self._sides(feeds).values()]
        joined_df = self._keyed(join_all(join_inputs, ENTITY_YEAR_KEY))
        return self.table.conform(filter_valid_rows(joined_df, self.table.rules))

    def match_counts(self, counts_df: DataFrame) -> DataFrame:
        """Return each matched entity-year with its hash keys and join cardinality (``matches``).

        Multiplies the per-feed counts from ``count_rows_by_feed`` instead of running the join.
        The fact table's quality rules are not applied.
        """
        counts_df = filter_joinable_keys(counts_df).withColumn(
            "matches", reduce(mul, map(col, self.feeds))
        )
        return self._keyed(counts_df.filter(col("matches") > 0))

    def update(
        self, streams: Mapping[str, DataFrame], location: str | None
    ) -> StoredTable:
        """Incrementally join the streams and append new matches to the stored fact table."""
        table = StoredTable(streams[self.feeds[0]].sparkSession, self.table, location)
        self._join(table).update(self._sides(streams))
        return table

    def rebuild(
        self, table: StoredTable, feeds: Mapping[str, DataFrame], progress: Progress
    ) -> None:
        """Fully refresh the stored fact table from the given feeds."""
        self._join(table).rebuild(self._sides(feeds), progress)

    def _join(self, table: StoredTable) -> StreamJoin:
        # Clamp placeholder and outlier years to the boundary decades to limit the partition count.
        decade_expr = f"least(greatest(year, 1800), {YEAR_LIMIT}) div 10"
        return StreamJoin(ENTITY_YEAR_KEY, table, self._keyed, decade_expr)

    def _sides(self, feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            feed: filter_valid_entities(
                feeds[feed].select(*ENTITY_YEAR_KEY, *MEASURES[feed])
            )
            for feed in self.feeds
        }

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"hash_key": sha1_key("entity"), "diff_hash": sha1_key(*ENTITY_YEAR_KEY)}
        )


CONSUMPTION_FACT = Fact("consumption", (HYDROPOWER, RENEWABLE_CONSUMPTION))
PRODUCTION_FACT = Fact(
    "production", (INSTALLED_SOLAR, RENEWABLE_PRODUCTION, RENEWABLE_SHARE)
)
FACTS = (CONSUMPTION_FACT, PRODUCTION_FACT)


def silver_fact_energy_consumption(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join the hydropower and renewable consumption streams into a fact table by entity and year."""
    return CONSUMPTION_FACT.update(
        stream_feeds(spark, data_dir, CONSUMPTION_FACT.feeds), location
    ).read()


def silver_fact_energy_production(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join the solar capacity, production and share streams into a fact table by entity and year."""
    return PRODUCTION_FACT.update(
        stream_feeds(spark, data_dir, PRODUCTION_FACT.feeds), location
    ).read()
