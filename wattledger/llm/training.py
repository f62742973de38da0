"""Shared classifier training utilities: holdout folds, size-limited sampling and the optimiser."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    make_valid_utf8,
    xxhash64,
)

from wattledger.llm.arrays import chunk_by_size
from wattledger.llm.corpus import text_or_empty
from wattledger.llm.tasks import SLICE_BYTES
from wattledger.session import materialize

# Scores at or above this threshold predict label 1.
DEFAULT_THRESHOLD = 0.3

Weights = dict[str, np.ndarray]


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string (empty if null)."""
    return crc32(text_or_empty("doc_id")) % num_folds == fold_index


def model_input() -> Column:
    """Return the document text as valid UTF-8 bytes, which is a classifier's only input."""
    return make_valid_utf8(text_or_empty("text")).cast("binary")


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    label = col(label_col).try_cast("double")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size, in bytes, of a training sample."""

    rows: int = 10_000
    text_bytes: int = 32 << 20


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[list[pa.Array], np.ndarray]:
    """Sample documents by id hash up to ``limit``, returning chunks of full texts and their labels.

    ``labels`` must match the output of ``get_valid_labels``. The sample is independent of
    partitioning. Duplicate ids count once, keeping the text that sorts first.
    """
    matched_labels = materialize(
        labels.join(documents.select("doc_id"), "doc_id", "semi")
    )
    # Hashes are uniform, so only this fraction of the range needs sorting to find the smallest.
    fraction = (2 * limit.rows + 100) / max(matched_labels.count(), 1)
    sampled_labels = matched_labels.withColumn("draw", xxhash64("doc_id"))
    sampled_labels = (
        sampled_labels.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(limit.rows)
    )
    texts = documents.select("doc_id", model_input().alias("text"))
    sample = texts.join(broadcast(sampled_labels), "doc_id").groupBy("draw", "label")
    sample = materialize(sample.agg(F.min("text").alias("text")))
    sample = sample.filter(length("text") <= limit.text_bytes)

    sizes = (
        sample.select("draw", length("text").alias("size")).toArrow().sort_by("draw")
    )
    selected_hashes = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= limit.text_bytes
    ]
    if not len(selected_hashes):
        return [], np.empty(0, np.float32)
    sample_table = (
        sample.filter(col("draw") <= int(selected_hashes[-1])).toArrow().sort_by("draw")
    )
    chunks = chunk_by_size(
        pc.binary_length(sample_table["text"]).to_numpy(), SLICE_BYTES
    )
    text_chunks = [sample_table["text"][chunk].combine_chunks() for chunk in chunks]
    return text_chunks, sample_table["label"].to_numpy().astype(np.float32)


def minibatches(
    num_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of example indices, reshuffling every epoch."""
    pending_indices = np.empty(0, np.int64)
    for _ in range(steps if num_examples else 0):
        if len(pending_indices) < batch_size:
            pending_indices = np.concatenate(
                (pending_indices, rng.permutation(num_examples))
            )
        yield pending_indices[:batch_size]
        pending_indices = pending_indices[batch_size:]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to 0."""

    def __init__(
        self, weights: Weights, rate: float, steps: int, weight_decay: float = 0.0
    ) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.decay = weight_decay
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.step = 0

    def update(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.step / self.steps)
        self.step += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            mean = self.means[name] / (1 - 0.9**self.step)
            rms = np.sqrt(self.squares[name] / (1 - 0.99**self.step)) + 1e-8
            self.weights[name] -= learning_rate * (
                mean / rms + self.decay * self.weights[name]
            )
