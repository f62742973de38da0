"""Helpers for reading the raw corpus tables at ``<data_dir>/<name>.parquet``.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality, toxic (0 or 1, for a subset of the documents)
benchmark    item_id, text
pages        page_id, url, html
embeddings   vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bytes_of(column: str) -> Column:
    """Encode the column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(column).cast("binary")
