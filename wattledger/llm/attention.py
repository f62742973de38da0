"""Multiple-instance learning with gated attention in NumPy, based on Ilse et al. (2018).

A text is a bag of passages, and only the bag has a label. Every passage is encoded, a gated
attention layer weights the encodings, and a logistic layer scores their weighted mean.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import sizes_to_offsets
from wattledger.llm.passages import (
    NUM_FEATURES,
    WORD_BUCKETS,
    cut_passages,
    extract_features,
)
from wattledger.llm.training import Adam, Weights, minibatches, sigmoid

ENCODING_DIM = 32
ATTENTION_DIM = 16

_PASSAGES_PER_CHUNK = 1024

_TRAINING_STEPS = 1500
_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
_WORD_NOISE = 0.15


class GatedAttention:
    """Gated-attention text classifier. An untrained model scores every text 0.5."""

    def __init__(self, seed: int = 0) -> None:
        self.random = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return self.random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.weights: Weights = {
            "encoder": init_weights(NUM_FEATURES, ENCODING_DIM),
            "encoder_bias": np.zeros(ENCODING_DIM, np.float32),
            "content": init_weights(ENCODING_DIM, ATTENTION_DIM),
            "gate": init_weights(ENCODING_DIM, ATTENTION_DIM),
            "attention": init_weights(ATTENTION_DIM),
            "output": np.zeros(ENCODING_DIM, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's score and the attention weights of its passages."""
        data, offsets, counts = cut_passages(texts)
        chunk_starts = range(0, len(offsets) - 1, _PASSAGES_PER_CHUNK)
        chunks = (
            extract_features(data, offsets[start : start + _PASSAGES_PER_CHUNK + 1])
            for start in chunk_starts
        )
        encoded = np.concatenate([self._encode(features) for features in chunks])
        _, _, attn, pooled = self._attend(encoded, counts)
        scores = sigmoid(self._logits(pooled).astype(np.float64))
        return scores, pa.ListArray.from_arrays(
            sizes_to_offsets(counts), attn.astype(np.float32)
        )

    def fit(
        self, text_chunks: Sequence[pa.Array], labels: np.ndarray
    ) -> GatedAttention:
        bags = []
        for data, offsets, counts in map(cut_passages, text_chunks):
            bags += np.split(
                extract_features(data, offsets).astype(np.float16), counts.cumsum()[:-1]
            )
        optimizer = Adam(self.weights, _LEARNING_RATE, _TRAINING_STEPS, _WEIGHT_DECAY)
        for batch in minibatches(len(bags), _BATCH_SIZE, _TRAINING_STEPS, self.random):
            optimizer.update(
                self.gradients([self._blurred(bags[i]) for i in batch], labels[batch])
            )
        return self

    def gradients(self, bags: Sequence[np.ndarray], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss over bags of passage features."""
        weights = self.weights
        features = np.concatenate(bags, dtype=np.float32)
        counts = np.array(list(map(len, bags)))
        encoded = self._encode(features)
        content, gate, attn, pooled = self._attend(encoded, counts)
        grad_logits = (sigmoid(self._logits(pooled)) - labels) / len(labels)

        scaled_grad = grad_logits.repeat(counts) * attn
        grad_energy = scaled_grad * (
            (encoded - pooled.repeat(counts, axis=0)) @ weights["output"]
        )
        grad_gated = np.outer(grad_energy, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(scaled_grad, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encoder": features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_energy @ (content * gate),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _blurred(self, bag: np.ndarray) -> np.ndarray:
        """Add Gaussian noise to the word features to reduce overfitting.

        Words identify a text, so without noise the model would memorize a small labeled set.
        """
        noisy_bag = bag.astype(np.float32)
        noisy_bag[:, :WORD_BUCKETS] += self.random.normal(0, _WORD_NOISE, WORD_BUCKETS)
        return noisy_bag

    def _encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(
            features @ self.weights["encoder"] + self.weights["encoder_bias"]
        )

    def _attend(
        self, encoded: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the content and gate activations, attention weights and pooled bag encodings."""
        starts = sizes_to_offsets(counts)[:-1]
        content = np.tanh(encoded @ self.weights["content"])
        gate = sigmoid(encoded @ self.weights["gate"])
        energy = (content * gate) @ self.weights["attention"]
        attn = np.exp(energy - np.maximum.reduceat(energy, starts).repeat(counts))
        attn /= np.add.reduceat(attn, starts).repeat(counts)
        return content, gate, attn, np.add.reduceat(attn[:, None] * encoded, starts)

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.weights["output"] + self.weights["output_bias"]
