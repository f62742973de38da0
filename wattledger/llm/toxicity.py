"""Toxicity scoring with a CNN classifier and per-language threshold calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    try_divide,
)

from wattledger.llm.corpus import read_table
from wattledger.llm.tasks import with_computed_columns
from wattledger.llm.text_cnn import TextCnn
from wattledger.llm.training import (
    DEFAULT_THRESHOLD,
    SampleLimit,
    in_fold,
    get_valid_labels,
    sample_labelled_texts,
    model_input,
)
from wattledger.session import materialize

_THRESHOLD_STEPS = 100


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training.

    ``predicted`` uses the default threshold, and ``flagged`` uses the per-language threshold.
    """
    held_out = in_fold(4, 2)
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = with_toxicity(documents, fit_toxicity(documents, labels))
    scored = materialize(scored.select("doc_id", "lang", "score"))
    return with_language_flags(scored, tune_language_thresholds(scored, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "language_threshold",
        "flagged",
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> TextCnn:
    """Train a classifier for ``labels.toxic`` on a sample of documents capped by ``limit``.

    Null labels and labels with no matching document are ignored. If none remain, all scores are 0.
    """
    return TextCnn().fit(
        *sample_labelled_texts(documents, get_valid_labels(labels, "toxic"), limit)
    )


def with_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace the ``score`` column with a toxicity score between 0 and 1.

    The score depends only on the row's full ``text``. Null text is scored as an empty string.
    """
    return with_computed_columns(
        documents, lambda texts: [model.scores(texts)], "score double", model_input()
    )


def tune_language_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 10
) -> DataFrame:
    """Find the ``language_threshold`` that maximises F1 over all labels of each ``lang``.

    Thresholds are searched in steps of 0.01. Ties go to the threshold closest to the default, then
    to the lower one. Null is treated as its own language. Languages with fewer than ``min_toxic``
    toxic documents are omitted.
    """
    valid_labels = get_valid_labels(labels, "toxic")
    labelled = scored.select("doc_id", "lang", "score").join(valid_labels, "doc_id")
    score_bucket = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = labelled.groupBy("lang", score_bucket).agg(
        F.sum("label").alias("toxic"), count("*").alias("documents")
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_flagged = (col("step") >= col("cut")).cast("int")
    f1 = try_divide(
        2 * F.sum(col("toxic") * is_flagged),
        F.sum("toxic") + F.sum(col("documents") * is_flagged),
    )
    metrics = candidates.groupBy("lang", "cut").agg(
        f1.alias("f1"), F.sum("toxic").alias("toxic")
    )

    distance_from_default = F.abs(
        col("cut") - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    )
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), distance_from_default, "cut"
    )
    return (
        metrics.filter(col("toxic") >= min_toxic)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .select("lang", (col("cut") / _THRESHOLD_STEPS).alias("language_threshold"))
    )


def with_language_flags(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``language_threshold`` and ``flagged``, using the default for unmatched languages."""
    thresholds = materialize(thresholds)
    scored = scored.drop("language_threshold")
    joined = scored.join(
        thresholds, scored["lang"].eqNullSafe(thresholds["lang"]), "left"
    )
    filled = joined.drop(thresholds["lang"]).fillna(
        {"language_threshold": DEFAULT_THRESHOLD}
    )
    return filled.withColumn("flagged", col("score") >= col("language_threshold"))
