"""Split texts into passages and extract byte-level and word-level features for each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import flatten_bytes, sizes_to_offsets, concat_ranges
from wattledger.llm.words import TokenizedTexts

PASSAGE_BYTES = 384

# Byte classes, numbered from 1. Unlisted bytes map to class 0.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
WORD_BUCKETS = 256

NUM_FEATURES = WORD_BUCKETS + _NUM_BYTE_CLASSES**2 + _WORD_LENGTH_BINS + 4


def cut_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened text bytes, the passage offsets, and the passage count per text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``. An empty text yields one
    empty passage.
    """
    data, text_offsets = flatten_bytes(texts)
    sizes = np.diff(text_offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    indices = concat_ranges(np.zeros_like(counts), counts)
    return (
        data,
        sizes_to_offsets((sizes.repeat(counts) + indices) // counts.repeat(counts)),
        counts,
    )


def extract_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` values for each passage delimited by ``offsets``.

    All values are square roots of proportions. They cover hashed words, byte-class bigrams, word
    lengths, repetition, and passage length.
    """
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    next_classes = np.roll(classes, -1)
    next_classes[offsets[offsets > 0] - 1] = _BYTE_TO_CLASS[ord(" ")]

    words = TokenizedTexts.of(data, offsets)
    hashes = (words.hashes() >> 33).astype(np.int64)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[words.offsets < len(hashes)]] = 0
    features = (
        _normalized_histograms(hashes % WORD_BUCKETS, words.offsets, WORD_BUCKETS),
        _normalized_histograms(
            classes * _NUM_BYTE_CLASSES + next_classes, offsets, _NUM_BYTE_CLASSES**2
        ),
        _normalized_histograms(
            np.minimum(words.sizes, _WORD_LENGTH_BINS) - 1,
            words.offsets,
            _WORD_LENGTH_BINS,
        ),
        _normalized_histograms(hashes == prev_hashes, words.offsets, 2)[:, 1:],
        _duplicate_ratio(hashes, words.offsets),
        _duplicate_ratio(hashes ^ (prev_hashes >> 1), words.offsets),
        np.diff(offsets)[:, None] / PASSAGE_BYTES,
    )
    return np.sqrt(np.concatenate(features, axis=1, dtype=np.float32))


def _normalized_histograms(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the fraction of each passage's values that fall into each bin."""
    sizes = np.diff(offsets)
    flat_indices = (np.arange(len(sizes)) * num_bins).repeat(sizes) + values
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(
        -1, num_bins
    )
    return np.divide(counts, np.maximum(sizes, 1)[:, None], dtype=np.float32)


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each passage's 31-bit hashes that duplicate an earlier one."""
    passage_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    is_duplicate = np.diff(np.sort(passage_ids << 31 | hashes), prepend=-1) == 0
    return _normalized_histograms(is_duplicate, offsets, 2)[:, 1:]
