"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the directory containing the
corpus tables. Every stage except the last returns the same columns as its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, row_number, size, struct, when

from wattledger.functions import quoted
from wattledger.llm.corpus import read_table
from wattledger.llm.credentials import redact
from wattledger.llm.decontamination import with_contamination
from wattledger.llm.quality import fit_quality, is_held_out, with_quality
from wattledger.llm.simhash import find_near_duplicate_groups
from wattledger.llm.training import DEFAULT_THRESHOLD
from wattledger.llm.unigram import load_model, with_round_trip
from wattledger.session import materialize

_OPERATOR_INPUTS = ("doc_id", "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that meet the quality score threshold, or all rows if none is labelled.

    Null text is scored as an empty string. Duplicate rows get the same score.
    """
    model = fit_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored_df = with_quality(_packed(docs), model)
    return _unpack_columns(scored_df.filter(col("score") >= DEFAULT_THRESHOLD), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group.

    Texts that are null or contain no words form a single group. Ties on ``doc_id`` are broken by
    ``text`` in ascending order. Rows with a null ID are always kept.
    """
    groups_df = find_near_duplicate_groups(docs)
    canonical_ids_df = materialize(
        groups_df.filter(col("doc_id") == col("component_id")).select("doc_id")
    )
    row_number_col = f"place_{uuid.uuid4().hex}"
    deduped_df = docs.join(canonical_ids_df, "doc_id", "semi")
    deduped_df = deduped_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    deduped_df = deduped_df.filter(col(row_number_col) == 1).select(
        *map(quoted, docs.columns)
    )
    return deduped_df.union(docs.filter(col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    flagged_df = with_contamination(
        _packed(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter(~col("contaminated")), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and update ``n_chars``, if present. No rows are dropped.

    Rows without secrets, including those with null or empty text, are unchanged.
    """
    redacted_df = redact(_packed(docs))
    if "n_chars" in docs.columns:
        n_chars = when(size("findings") > 0, length("text")).otherwise(
            col("others.n_chars")
        )
        redacted_df = redacted_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(redacted_df, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    Every row is encoded. Null and empty texts produce no tokens.
    """
    encoded_df = with_round_trip(_packed(docs), load_model())
    token_columns = ("token_ids", "n_tokens", "round_trip")
    return _unpack_columns(encoded_df, docs.drop(*token_columns), *token_columns)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into a struct so operator output columns cannot overwrite them."""
    passthrough_columns = (
        quoted(name) for name in docs.columns if name not in _OPERATOR_INPUTS
    )
    return docs.select(
        *_OPERATOR_INPUTS, struct("doc_id", *passthrough_columns).alias("others")
    )


def _unpack_columns(
    packed_df: DataFrame, original_df: DataFrame, *extra_columns: str
) -> DataFrame:
    columns = (
        col(name) if name in _OPERATOR_INPUTS else col("others")[name].alias(name)
        for name in original_df.columns
    )
    return packed_df.select(*columns, *extra_columns)
