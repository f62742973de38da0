"""Word tokenization for UTF-8 text.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wattledger.llm.arrays import splitmix64_hash

SPACE = ord(" ")

# Byte translation table that lowercases A-Z and maps word separators to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else SPACE for b in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def find_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in the original text, in code points."""
    normalized = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
    boundaries = np.flatnonzero(
        np.diff(normalized != SPACE, prepend=False, append=False)
    )
    boundaries -= np.searchsorted(
        np.flatnonzero(is_continuation_byte(normalized)), boundaries
    )
    return boundaries[::2], boundaries[1::2]


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


class TokenizedTexts(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    folded: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE) + b" " * 8, np.uint8
        )
        in_word = normalized != SPACE
        continues_word = np.concatenate(([False], in_word[1:] & in_word[:-1]))
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        return cls(
            normalized, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        suffix_sizes = np.minimum(self.sizes, 8)
        suffixes = self._packed(self.starts + self.sizes - suffix_sizes, suffix_sizes)
        return splitmix64_hash(
            (self.stem_hashes(8) + self.sizes.astype(np.uint64)) ^ suffixes
        )

    def stem_hashes(self, prefix_size: int) -> np.ndarray:
        """Hash each word's first ``prefix_size`` bytes (at most 8) and whether it was truncated."""
        prefixes = self._packed(self.starts, np.minimum(self.sizes, prefix_size))
        return splitmix64_hash(prefixes + 2 * prefix_size + (self.sizes > prefix_size))

    def _packed(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return uint64_view[starts] << (64 - 8 * sizes).astype(np.uint64)
