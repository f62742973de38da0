"""Document quality scoring with attention over passages, trained on document-level labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.llm.attention import GatedAttention
from wattledger.llm.corpus import read_table
from wattledger.llm.tasks import with_computed_columns
from wattledger.llm.training import (
    DEFAULT_THRESHOLD,
    SampleLimit,
    in_fold,
    get_valid_labels,
    sample_labelled_texts,
    model_input,
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 20% holdout and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return with_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def is_held_out() -> Column:
    """Return whether a document's quality label is held out for model evaluation."""
    return in_fold(5, 0)


def fit_quality(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> GatedAttention:
    """Fit a model to ``labels.quality`` on a sample of labelled documents capped by ``limit``.

    Null labels and labels with no matching document are dropped. If none remain, all scores are 0.5.
    """
    return GatedAttention().fit(
        *sample_labelled_texts(documents, get_valid_labels(labels, "quality"), limit)
    )


def with_quality(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``passage_weights``.

    Both depend only on the row's full ``text``. The weights give the attention paid to each of its
    equal-length passages. A null or empty text is treated as one empty passage.
    """
    schema = "score double, passage_weights array<float>"
    return with_computed_columns(documents, model.scores, schema, model_input())
