"""Audits of raw plant and entity name spellings and their normalized forms.

Rows are counted per spelling first, so each name is normalized and hashed only once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, struct

from wattledger.functions.keys import sha1_key, sha256_key
from wattledger.functions.names import plant_name, normalize_name, normalize_upper_name
from wattledger.operators.components import find_connected_components
from wattledger.operators.expectations import passes_all_rules
from wattledger.operators.frames import union_all, with_group_size
from wattledger.plans.plants.readings import RAW_TABLES
from wattledger.plans.yearly.dimension import ENTITY_RULES
from wattledger.plans.yearly.feeds import read_feeds
from wattledger.session import materialize


def count_spellings(dfs: Iterable[DataFrame], name_col: str) -> DataFrame:
    """Return each distinct non-null value of ``name_col`` with its ``row_count`` across ``dfs``."""
    names_df = union_all(df.select(name_col) for df in dfs).filter(
        col(name_col).isNotNull()
    )
    return names_df.groupBy(name_col).agg(count("*").alias("row_count"))


def audit_entity_keys(spellings_df: DataFrame) -> DataFrame:
    """Return each entity spelling's normalized name and key, and how many spellings share them."""
    normalized_df = spellings_df.select(
        col("entity").alias("raw_entity"),
        normalize_name("entity").alias("entity"),
        "row_count",
    )
    return with_group_size(normalized_df, "entity", "spellings").select(
        "raw_entity",
        col("entity").alias("reduced_name"),
        sha1_key("entity").alias("hash_key"),
        passes_all_rules(ENTITY_RULES).alias("in_dimension"),
        "row_count",
        "spellings",
    )


def audit_plant_names(spellings_df: DataFrame) -> DataFrame:
    """Return each plant spelling's hash, normalized forms and spelling count per ``plant_name``."""
    normalized_df = spellings_df.select(
        "nombre",
        sha256_key("nombre").alias("hash_key"),
        plant_name("nombre").alias("plant_name"),
        normalize_upper_name("nombre").alias("upper_first_name"),
        "row_count",
    )
    return with_group_size(normalized_df, "plant_name", "spellings")


def build_alias_groups(spellings_df: DataFrame) -> DataFrame:
    """Return the canonical name and alias group size for each plant spelling.

    Two spellings are linked if any of the three normalizers maps them to the same non-empty form.
    Each connected component is an alias group, and its most frequent spelling is canonical.
    """
    spellings_df = materialize(spellings_df)
    normalized_names = array(
        plant_name("nombre"), normalize_upper_name("nombre"), normalize_name("nombre")
    )
    edges_df = spellings_df.select(
        "nombre", posexplode(normalized_names).alias("normalizer", "form")
    )
    components_df = find_connected_components(
        edges_df.filter(col("form") != ""), "nombre", ["normalizer", "form"]
    )
    members_df = spellings_df.join(components_df, "nombre", "left").withColumn(
        "root", coalesce("root", "nombre")
    )
    most_frequent_name = F.min(struct(-col("row_count"), "nombre"))["nombre"]
    groups_df = members_df.groupBy("root").agg(
        most_frequent_name.alias("canonical_name"), count("*").alias("group_size")
    )
    return members_df.join(groups_df, "root").select(
        "nombre", "canonical_name", "group_size"
    )


def _read_plant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    dfs = (table.read(spark, data_dir) for table in RAW_TABLES.values())
    return count_spellings(dfs, "nombre")


def entity_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entity spelling to its key, showing collisions and names the dimension drops."""
    return audit_entity_keys(
        count_spellings(read_feeds(spark, data_dir).values(), "entity")
    )


def plant_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map plant spellings to hashes and normalized forms, showing which stay distinct in hubs."""
    return audit_plant_names(_read_plant_spellings(spark, data_dir))


def plant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plant spellings transitively by normalized form and assign canonical names."""
    return build_alias_groups(_read_plant_spellings(spark, data_dir))
