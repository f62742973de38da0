"""Pseudonymized export of the metered readings, without plant names or file paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.keys import sha1_key
from wattledger.plans.plants.readings import REAL, read_raw
from wattledger.sources.specs import TableSpec
from wattledger.sources.tables import publish

PSEUDONYMIZED_READINGS = TableSpec(
    name="pseudonymized_readings",
    layer="gold",
    comment="Raw metered rows with hash keys in place of plant names.",
    columns="plant_token string, reading_token string, fecha date, hora int, valor string",
)


def pseudonymize(raw_df: DataFrame) -> DataFrame:
    """Replace plant names in raw metered rows with deterministic tokens.

    The hashes are unkeyed, so plant names can be recovered by a dictionary attack.
    """
    return raw_df.select(
        sha1_key("resource", "nombre").alias("plant_token"),
        sha1_key("nombre", "fecha", "hora").alias("reading_token"),
        "fecha",
        "hora",
        "valor",
    )


def pseudonymized_readings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish every metered row with plant and reading tokens in place of the plant name."""
    return publish(
        pseudonymize(read_raw(spark, data_dir, REAL)), PSEUDONYMIZED_READINGS, location
    )
