"""Country dimension: one row per normalized entity name in the yearly feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.keys import sha1_key
from wattledger.functions.names import normalize_name
from wattledger.operators.expectations import filter_valid_rows, evaluate_rules
from wattledger.operators.frames import prevent_filter_pushdown, union_all
from wattledger.plans.yearly.feeds import stream_feeds
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import Progress, StoredTable
from wattledger.streaming.runs import run_stream_to_table
from wattledger.streaming.sinks import append_to_state, upsert, add_rule_metrics

# Data quality rule for normalized names. Null names also fail it.
ENTITY_RULES = {"valid_values": "NOT entity RLIKE '[0-9]'"}

DIMENSION = TableSpec(
    name="silver_dim_country",
    layer="silver",
    comment="Every country, region or group of the yearly feeds, under its reduced name.",
    columns="hash_key string NOT NULL, entity string",
    cluster_by=("hash_key",),
    primary_key=("hash_key",),
    rules=ENTITY_RULES,
)

_VALIDATED_NAMES = TableSpec(
    name="names",
    layer="silver",
    comment="Every reduced name that the rule has counted, also those that failed it.",
    columns="hash_key string, entity string",
)


def select_raw_entities(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``entity`` column of all feeds, keeping duplicates."""
    return union_all(df.select("entity") for df in feeds.values())


def build_entity_keys(entities_df: DataFrame) -> DataFrame:
    """Return the distinct normalized names and their hash keys, without validating them."""
    names_df = (
        entities_df.distinct()
        .select(normalize_name("entity").alias("entity"))
        .distinct()
    )
    return prevent_filter_pushdown(names_df, ["entity"]).select(
        sha1_key("entity").alias("hash_key"), "entity"
    )


def filter_valid_entities(df: DataFrame) -> DataFrame:
    """Normalize ``entity`` and keep the rows whose entity belongs in the dimension.

    The dimension is built from the same rows with the same rule, so no join is needed.
    """
    normalized_df = df.withColumn("entity", normalize_name("entity"))
    return filter_valid_rows(
        prevent_filter_pushdown(normalized_df, ["entity"]), ENTITY_RULES
    )


def update_dimension(
    streams: Mapping[str, DataFrame], location: str | None
) -> StoredTable:
    """Upsert new entities from the streams. Rule metrics count each name only once."""
    entities_df = select_raw_entities(streams)
    table = StoredTable(entities_df.sparkSession, DIMENSION, location)
    state_table = StoredTable(table.spark, _VALIDATED_NAMES, table.path)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        names_df = append_to_state(
            state_table, build_entity_keys(batch_df), progress, distinct=True
        )
        upsert(
            table,
            filter_valid_rows(names_df, ENTITY_RULES),
            _add_entity_rule_metrics(names_df, progress),
        )

    run_stream_to_table(entities_df, table, write_batch)
    return table


def rebuild_dimension(
    table: StoredTable, feeds: Mapping[str, DataFrame], progress: Progress
) -> None:
    """Fully refresh the stored dimension from the given feeds."""
    state_table = StoredTable(table.spark, _VALIDATED_NAMES, table.path)
    state_table.replace(build_entity_keys(select_raw_entities(feeds)), progress)
    table.replace(
        filter_valid_rows(state_table.read(), ENTITY_RULES),
        _add_entity_rule_metrics(state_table.read(), progress),
    )


def _add_entity_rule_metrics(names_df: DataFrame, progress: Progress) -> Progress:
    return add_rule_metrics(progress, evaluate_rules(names_df, ENTITY_RULES))


def silver_dim_country(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the five yearly feeds into the country dimension, dropping names with digits."""
    return update_dimension(stream_feeds(spark, data_dir), location).read()
