"""Test the quality and toxicity classifiers: gradients, held-out accuracy and data leakage."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_sentence,
    read_rows,
)
from wattledger.llm.attention import GatedAttention
from wattledger.llm.passages import cut_passages, extract_features
from wattledger.llm.quality import quality_scores, with_quality
from wattledger.llm.text_cnn import TextCnn, hash_words_to_buckets
from wattledger.llm.toxicity import (
    tune_language_thresholds,
    toxicity_scores,
    with_language_flags,
    with_toxicity,
)
from wattledger.llm.training import SampleLimit, get_valid_labels, sample_labelled_texts

CASES = [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 4, 2)]
LABELS = np.array([1.0, 0.0, 1.0])


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def assert_gradients_match_loss(params, gradients, predict):
    """Assert that the finite-difference slope of the loss along each gradient matches its norm."""

    def compute_loss():
        return -np.log(np.where(LABELS == 1, predict(), 1 - predict())).mean()

    for name, gradient in gradients.items():
        norm = np.linalg.norm(gradient)
        initial_loss = compute_loss()
        params[name] += 1e-6 * gradient / norm
        assert (compute_loss() - initial_loss) / 1e-6 == pytest.approx(
            norm, rel=0.01
        ), name


def randomize_weights(model):
    for name, values in model.weights.items():
        model.weights[name] = model.random.normal(0, 0.3, values.shape)
    return model


def test_attention_gradients_match_finite_differences():
    model = randomize_weights(GatedAttention())
    texts = to_binary_array(
        [generate_sentence(Random(1), 200) + "#" * 400, "", "A! " * 300]
    )
    data, offsets, counts = cut_passages(texts)
    gradients = model.gradients(
        np.split(extract_features(data, offsets), counts.cumsum()[:-1]), LABELS
    )
    assert_gradients_match_loss(
        model.weights, gradients, lambda: model.scores(texts)[0]
    )


def test_cnn_gradients_match_finite_differences():
    model = randomize_weights(TextCnn())
    texts = to_binary_array([generate_sentence(Random(1), 30), "", "one"])
    model.embeddings = model.random.normal(0, 0.1, model.embeddings.shape)
    gradients, buckets, bucket_gradients = model.gradients(
        hash_words_to_buckets(texts), LABELS
    )
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], buckets, bucket_gradients)
    params = {**model.weights, "embeddings": model.embeddings}
    assert_gradients_match_loss(params, gradients, lambda: model.scores(texts))


@pytest.mark.parametrize(("query", "label", "folds", "remainder"), CASES)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, corpus, all_cases_at_once, query, label, folds, remainder
):
    def check(query, label, folds, remainder):
        def is_held_out(doc_id):
            return crc32(str(doc_id).encode()) % folds == remainder

        def collect_predictions(data_dir):
            return [row[:4] for row in collect_rows(query(spark, data_dir))]

        labels = dict(read_rows(medium_dir, "labels", "doc_id", label))
        rows = collect_predictions(medium_dir)
        assert all(
            held_out == is_held_out(i) and (score >= 0.3) == pred
            for i, held_out, score, pred in rows
        )
        outcomes = np.array(
            [
                (labels[i], pred)
                for i, held_out, _, pred in rows
                if held_out and i in labels
            ]
        )
        recalls = [
            (outcomes[outcomes[:, 0] == true_label, 1] == true_label).mean()
            for true_label in (0, 1)
        ]
        assert np.mean(recalls) >= 0.85

        flipped_labels = [
            (i, *[value ^ is_held_out(i)] * 2) for i, value in labels.items()
        ]
        docs_without_metadata = reversed(
            read_rows(medium_dir, "documents", "doc_id", "text")
        )
        retrained_rows = collect_predictions(
            corpus(documents=docs_without_metadata, labels=flipped_labels)
        )
        assert_same_rows(
            [(i, round(score, 2)) for i, _, score, _ in retrained_rows],
            [(i, round(score, 2)) for i, _, score, _ in rows],
        )

    all_cases_at_once(check)


@pytest.mark.parametrize(
    ("model", "score"), [(GatedAttention, with_quality), (TextCnn, with_toxicity)]
)
def test_scores_long_texts_without_truncation_and_handles_edge_cases(
    spark, model, score
):
    rng = Random(2)
    positive_marker = " ZORK!!" * 200
    training_texts = [
        generate_sentence(rng, 100) + positive_marker * (i % 2) for i in range(100)
    ]
    fitted_model = model().fit([to_binary_array(training_texts)], np.arange(100.0) % 2)
    long_text = generate_sentence(rng, 200_000)
    texts = [long_text, long_text + positive_marker * 1000, *EDGE_CASE_TEXTS]
    documents_df = make_dataframe(
        spark, "documents", [(None, text) for text in texts * 2], "score"
    )
    rows = collect_rows(score(documents_df, fitted_model).select("text", "score"))

    scores = dict(rows)
    assert len(rows) == 2 * len(texts) and all(0 <= value <= 1 for _, value in rows)
    assert scores[texts[0]] < 0.3 <= scores[texts[1]]
    assert scores[None] == pytest.approx(scores[""], abs=1e-6)


def test_defaults_to_neutral_quality_and_zero_toxicity_without_labels(spark, corpus):
    data_dir = corpus(
        documents=[(1, "text"), (None, None)], labels=[(1, None, None), (8, 0, 1)]
    )
    assert_same_rows(quality_scores(spark, data_dir).select("score"), [(0.5,)] * 2)
    assert_same_rows(
        toxicity_scores(spark, data_dir).select("score", "flagged"), [(0, False)] * 2
    )


def test_sampling_respects_limits_and_deduplicates_ids(spark):
    documents_df = make_dataframe(
        spark, "documents", [(i % 20, "ten bytes.") for i in range(40)]
    )
    conflicting_labels_df = make_dataframe(
        spark, "labels", [(i // 3, i % 3) for i in range(90)]
    )
    labels_df = get_valid_labels(conflicting_labels_df, "quality")
    for limit, expected_size in [
        (SampleLimit(), 20),
        (SampleLimit(7), 7),
        (SampleLimit(7, 35), 3),
    ]:
        assert (
            sample_labelled_texts(documents_df, labels_df, limit)[1].tolist()
            == [1] * expected_size
        )


def test_tunes_threshold_per_language(spark):
    groups = [
        ("de", 0.555, 0),
        ("de", 0.9, 1),
        (None, 0.01, 0),
        (None, 0.125, 1),
        ("fr", 0.4, 0),
    ]
    rows = [(i, *groups[i % 5]) for i in range(50)]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    flagged_df = with_language_flags(
        scored_df, tune_language_thresholds(scored_df, scored_df)
    )
    assert_same_rows(
        flagged_df.select("lang", "language_threshold", "flagged").distinct(),
        [
            ("de", 0.56, False),
            ("de", 0.56, True),
            (None, 0.12, False),
            (None, 0.12, True),
        ]
        + [("fr", 0.3, True)],
    )
