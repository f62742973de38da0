"""A convolutional text classifier in numpy, following Kim (2014).

A word's vector is the sum of hashed embeddings of the word and its stems. Filters of several widths
are convolved over the whole text, and k-max pooling keeps each filter's top two activations, to
distinguish a single occurrence from repeated use. A logistic layer maps these to a score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import flatten_bytes
from wattledger.llm.training import Adam, Weights, minibatches, sigmoid
from wattledger.llm.words import TokenizedTexts

NUM_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
STEM_BYTES = (4, 5, 6, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLING_TOP_K = 2

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_BUCKET = 0
_POSITIONS_PER_CHUNK = 1 << 15

_TRAINING_STEPS = 300
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
_EMBEDDING_LEARNING_RATE = 0.01

# By chance alone, about one bucket in 2,000 has a G statistic above this.
_ASSOCIATION_NOISE_FLOOR = 12.0


class TextCnn:
    """Binary CNN text classifier. Scores every text 0 until fitted on at least one text."""

    def __init__(self, seed: int = 0) -> None:
        self.random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self.taps = (np.arange(_MAX_FILTER_WIDTH) < widths[:, None])[:, :, None]
        filters = (
            self.random.normal(0, 0.3, (len(widths), _MAX_FILTER_WIDTH, EMBEDDING_DIM))
            * self.taps
        )
        self.embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
        self.weights: Weights = {
            "filters": filters.astype(np.float32),
            "filter_bias": np.full(len(widths), 0.1, np.float32),
            "output": np.zeros((POOLING_TOP_K, len(widths)), np.float32),
            "output_bias": np.full(1, -np.inf, np.float32),
        }

    def scores(self, texts: pa.Array) -> np.ndarray:
        pooled = np.array(
            [self._pool(buckets)[0] for buckets in hash_words_to_buckets(texts)]
        )
        return sigmoid(self._logits(pooled).astype(np.float64))

    def fit(self, text_chunks: Sequence[pa.Array], labels: np.ndarray) -> TextCnn:
        hashed_texts = [
            buckets for chunk in text_chunks for buckets in hash_words_to_buckets(chunk)
        ]
        if not hashed_texts:
            return self
        self.embeddings[:, 0] = _label_association(hashed_texts, labels)
        self.weights["output_bias"][:] = np.log(
            (labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)
        )
        optimiser = Adam(self.weights, _LEARNING_RATE, _TRAINING_STEPS, _WEIGHT_DECAY)
        for batch in minibatches(
            len(hashed_texts), _BATCH_SIZE, _TRAINING_STEPS, self.random
        ):
            dense_grads, buckets, embedding_grads = self.gradients(
                [hashed_texts[i] for i in batch], labels[batch]
            )
            optimiser.update(dense_grads)
            np.subtract.at(
                self.embeddings, buckets, _EMBEDDING_LEARNING_RATE * embedding_grads
            )
        return self

    def gradients(
        self, hashed_texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense weight gradients, the bucket ids in the pooled windows (one per
        occurrence), and the embedding gradient for each occurrence.
        """
        pooled, windows = map(np.array, zip(*map(self._pool, hashed_texts)))
        logit_grads = (sigmoid(self._logits(pooled)) - labels) / len(labels)
        activation_grads = (
            logit_grads[:, None, None] * self.weights["output"] * (pooled > 0)
        )
        vectors = self._vectors(np.moveaxis(windows, 1, 0))
        dense_grads = {
            "filters": np.einsum("tpf,tpfsd->fsd", activation_grads, vectors)
            * self.taps,
            "filter_bias": activation_grads.sum(axis=(0, 1)),
            "output": np.tensordot(logit_grads, pooled, 1),
            "output_bias": logit_grads.sum(keepdims=True),
        }
        word_grads = (
            activation_grads[:, None, :, :, None, None] * self.weights["filters"]
        )
        has_grad = (windows != _PADDING_BUCKET) & word_grads.any(axis=-1)
        return (
            dense_grads,
            windows[has_grad],
            np.broadcast_to(word_grads, (*has_grad.shape, EMBEDDING_DIM))[has_grad],
        )

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return (pooled * self.weights["output"]).sum(axis=(1, 2)) + self.weights[
            "output_bias"
        ]

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        return self.embeddings.take(buckets, axis=0).sum(axis=0)

    def _pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations on a text and the buckets in their windows."""
        filters = self.weights["filters"]
        filter_indices = np.arange(len(filters))
        top_values, top_positions = [], []
        for chunk_start in range(
            0, buckets.shape[1] - _MAX_FILTER_WIDTH + 1, _POSITIONS_PER_CHUNK
        ):
            vectors = self._vectors(
                buckets[
                    :,
                    chunk_start : chunk_start
                    + _POSITIONS_PER_CHUNK
                    + _MAX_FILTER_WIDTH
                    - 1,
                ]
            )
            num_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
            activations = sum(
                filters[:, offset] @ vectors[offset : offset + num_windows].T
                for offset in range(_MAX_FILTER_WIDTH)
            )
            for _ in range(POOLING_TOP_K):
                max_positions = activations.argmax(axis=1)
                top_values.append(activations[filter_indices, max_positions])
                top_positions.append(chunk_start + max_positions)
                activations[filter_indices, max_positions] = -np.inf
        top_k = (
            np.argsort(np.negative(top_values), axis=0, kind="stable")[:POOLING_TOP_K],
            filter_indices,
        )
        pooled = np.maximum(
            np.array(top_values)[top_k] + self.weights["filter_bias"], 0
        )
        return (
            pooled,
            buckets[
                :,
                np.array(top_positions)[top_k][..., None]
                + np.arange(_MAX_FILTER_WIDTH),
            ],
        )


def hash_words_to_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of hash buckets for each text, one column per word, padded on both sides."""
    words = TokenizedTexts.of(
        *flatten_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    )
    hashes = [words.hashes(), *map(words.stem_hashes, STEM_BYTES)]
    pad_width = _MAX_FILTER_WIDTH - 1
    text_indices = np.arange(len(texts)).repeat(np.diff(words.offsets))
    positions = np.arange(len(words.starts)) + pad_width * (text_indices + 1)
    bounds = words.offsets + pad_width * np.arange(len(texts) + 1)
    padded = np.full((len(hashes), bounds[-1] + pad_width), _PADDING_BUCKET, np.int32)
    for row, values in zip(padded, hashes):
        row[positions] = np.maximum(values & (NUM_BUCKETS - 1), _PADDING_BUCKET + 1)
    return [
        padded[:, start : end + pad_width] for start, end in zip(bounds, bounds[1:])
    ]


def _label_association(
    hashed_texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each bucket's association with label 1, shrunk to 0 where it is not significant.

    Max pooling only passes gradients to words in the selected windows. With random initialization
    those words are arbitrary, and the model overfits small training sets. Initializing from these
    scores selects the predictive words instead.
    """
    doc_counts = np.zeros((2, NUM_BUCKETS), np.float32)
    for buckets, label in zip(hashed_texts, labels):
        doc_counts[int(label), buckets.ravel()] += 1
    class_counts = np.bincount(labels.astype(int), minlength=2).astype(np.float32)[
        :, None
    ]
    priors = class_counts / class_counts.sum()

    def deviance(counts: np.ndarray) -> np.ndarray:
        expected = priors * counts.sum(axis=0)
        return 2 * (counts * np.log((counts + 1e-6) / (expected + 1e-6))).sum(axis=0)

    g_statistic = np.maximum(
        deviance(doc_counts) + deviance(class_counts - doc_counts),
        _ASSOCIATION_NOISE_FLOOR,
    )
    excess_positive_rate = np.maximum(
        doc_counts[1] / (doc_counts.sum(axis=0) + 1) - priors[1], 0
    )
    return excess_positive_rate * np.sqrt(1 - _ASSOCIATION_NOISE_FLOOR / g_statistic)
