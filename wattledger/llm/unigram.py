"""SentencePiece encoding and decoding with the Unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. A double-array trie finds all
candidate pieces, and the Viterbi algorithm selects the best path through them. The
``sentencepiece`` package is only used to read the vocabulary file.
"""

from __future__ import annotations

import math
import operator
import os
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from wattledger.llm.arrays import (
    to_binary_array,
    group_start_mask,
    chunk_by_size,
    flatten_bytes,
    sizes_to_offsets,
    runs,
)
from wattledger.llm.corpus import read_table, text_or_empty
from wattledger.llm.double_array import DoubleArrayTrie
from wattledger.llm.tasks import with_computed_columns
from wattledger.llm.words import SPACE, is_continuation_byte

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece conventions: the whitespace marker, the byte piece format, the surface form of an
# unknown piece, and the penalty subtracted from the lowest piece score for an unknown character.
MARKER = "▁"
BYTE_PIECE = "<0x{:02X}>"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, n_byte_tokens long"

# Cap the input per lattice, since a lattice can use a few hundred bytes per byte of text.
_LATTICE_BYTES = 1 << 16
_SHORT_WORD_BYTES = 1 << 11
_CHARACTER_BYTES = 4


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether decoding reproduces its text."""
    tokenized = with_round_trip(
        read_table(spark, data_dir, "documents"), load_model(model_path)
    )
    return tokenized.select(
        "doc_id", "token_ids", "n_tokens", "n_byte_tokens", "round_trip"
    )


def with_round_trip(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add the ``encode`` columns plus ``round_trip``, true if decoding reproduces the text.

    Encoding and decoding run in the same Python worker, so tokens are sent to the JVM only once.
    """

    def encode_and_verify(texts: pa.Array) -> tuple:
        token_ids, *counts = model.encode(texts)
        (decoded,) = model.decode(token_ids)
        originals = (
            text.decode().removeprefix(model.prefix) for text in texts.to_pylist()
        )
        return token_ids, *counts, list(map(operator.eq, decoded, originals))

    return with_computed_columns(
        documents,
        encode_and_verify,
        f"{_ENCODED_SCHEMA}, round_trip boolean",
        _prefixed_text(model),
    )


def encode(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace the ``token_ids``, ``n_tokens`` and ``n_byte_tokens`` columns.

    Each row's full ``text`` is encoded without normalisation; null and empty texts produce no
    tokens. Out-of-vocabulary characters fall back to their UTF-8 bytes, as does a literal
    whitespace marker so that decoding preserves it. Invalid UTF-8 is replaced with U+FFFD. Ties
    between paths go to the one with the longer last piece.
    """
    return with_computed_columns(
        documents, model.encode, _ENCODED_SCHEMA, _prefixed_text(model)
    )


def decode(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace the ``decoded_text`` column by decoding ``token_ids``.

    A null array decodes to an empty string, and control pieces are dropped. Null or unknown ids
    decode to U+2047 surrounded by spaces, and invalid byte sequences decode to U+FFFD.
    """
    ids = coalesce(col("token_ids"), F.array().cast("array<int>"))
    return with_computed_columns(df, model.decode, "decoded_text string", ids)


def load_model(path: str | None = None) -> UnigramModel:
    """Load a SentencePiece model with byte fallback, by default from ``TOKENIZER_DIR``.

    Its scores are treated as log scores, regardless of the algorithm it was trained for.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    ignored_ids = {i for i in ids if processor.is_control(i) or processor.is_unused(i)}
    return UnigramModel(
        pieces=["" if i in ignored_ids else processor.id_to_piece(i) for i in ids],
        scores=[processor.get_score(i) for i in ids],
        unknown_id=processor.unk_id(),
        prefix=" " if processor.normalize("a").startswith(MARKER) else "",
    )


def _prefixed_text(model: UnigramModel) -> Column:
    text = make_valid_utf8(text_or_empty("text"))
    return (
        when(text == "", text).otherwise(concat(lit(model.prefix), text)).cast("binary")
    )


class UnigramModel:
    """Unigram tokenizer built from pieces and log scores indexed by token id.

    Control pieces are passed as empty strings. ``prefix`` is prepended to each text so that its
    first word is segmented like any other.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        unknown_id: int,
        prefix: str = " ",
    ) -> None:
        piece_to_id = {
            piece: i for i, piece in enumerate(pieces) if piece and i != unknown_id
        }
        byte_ids = [
            piece_to_id.pop(BYTE_PIECE.format(byte), None) for byte in range(256)
        ]
        if None in byte_ids:
            raise ValueError(
                "The vocabulary needs a fallback piece for each of the 256 bytes."
            )
        surfaces = [piece.replace(MARKER, " ").encode() for piece in pieces]
        surfaces[unknown_id] = UNKNOWN_SURFACE.encode()
        for byte, i in enumerate(byte_ids):
            surfaces[i] = bytes([byte])

        self.prefix = prefix
        self.unknown_id = unknown_id
        self.byte_ids = np.array(byte_ids, np.int32)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.sizes = list(map(len, surfaces))
        self.reach = max(*self.sizes, _CHARACTER_BYTES)
        self.scores = np.array(scores, np.float64)
        self.unknown_score = (
            self.scores[list(piece_to_id.values())].min(initial=0) - UNKNOWN_PENALTY
        )
        self.trie = DoubleArrayTrie({surfaces[i]: i for i in piece_to_id.values()})
        self.spans_words = any(
            re.search(rb"[^ ] ", surfaces[i]) for i in piece_to_id.values()
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token ids, token count and byte fallback count of each text.

        Each distinct word is segmented only once, unless pieces can span word boundaries.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        tokens = self._best_paths(words.dictionary).take(words.indices)
        offsets = tokens.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        fallback_positions = np.flatnonzero(
            np.isin(tokens.values.to_numpy(), self.byte_ids)
        )
        return (
            pa.ListArray.from_arrays(offsets, tokens.values),
            np.diff(offsets),
            np.diff(np.searchsorted(fallback_positions, offsets)),
        )

    def decode(self, token_ids: pa.Array) -> tuple[list[str]]:
        ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, token_offsets = flatten_bytes(self.surfaces.take(ids))
        texts = to_binary_array(
            data, token_offsets[sizes_to_offsets(token_ids.value_lengths().to_numpy())]
        )
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return ([text.removeprefix(self.prefix) for text in decoded],)

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        """Segment short words in batches, at one NumPy step per byte, and long words one by one."""
        sizes = pc.binary_length(words).to_numpy()
        is_short = sizes <= _SHORT_WORD_BYTES
        short_indices = np.flatnonzero(is_short)
        long_indices = np.flatnonzero(~is_short)
        chunks = chunk_by_size(sizes[short_indices], _LATTICE_BYTES)
        paths = [
            self._short_paths(words.take(short_indices[chunk])) for chunk in chunks
        ]
        long_paths = [
            self._long_path(word) for word in words.take(long_indices).to_pylist()
        ]
        paths.append(pa.array(long_paths, pa.list_(pa.int32())))
        return pa.concat_arrays(paths).take(
            np.concatenate((short_indices, long_indices)).argsort(kind="stable")
        )

    def _short_paths(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        starts, ends, ids, scores = self._lattice(data, offsets)
        path = _viterbi(starts, ends, scores, len(data))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[path], offsets), ids[path]
        )

    def _long_path(self, word: bytes) -> np.ndarray:
        last_pieces = self._last_pieces(word)
        path = array("i")
        end = len(word)
        while end:
            path.append(last_pieces[end])
            end -= self.sizes[path[-1]]
        return np.array(path, np.int32)[::-1]

    def _last_pieces(self, word: bytes) -> array:
        """Return the Viterbi backpointers: the last piece on the best path to each position.

        The word is processed in overlapping chunks, carrying over the path scores of the overlap
        so that pieces can span chunk boundaries.
        """
        last_pieces, path_scores = array("i", [0]), [0.0]
        for chunk_start in range(0, len(word), _LATTICE_BYTES):
            overlap = min(chunk_start, self.reach)
            chunk_size = min(len(word) - chunk_start, _LATTICE_BYTES)
            data = np.frombuffer(
                word[
                    chunk_start - overlap : chunk_start + chunk_size + _CHARACTER_BYTES
                ],
                np.uint8,
            )
            _, ends, _, _ = lattice = self._lattice(data, np.array([0, len(data)]))
            edges = np.flatnonzero((ends > overlap) & (ends <= overlap + chunk_size))
            edges = edges[ends[edges].argsort(kind="stable")]

            path_scores = path_scores[-overlap - 1 :] + [-math.inf] * chunk_size
            pieces = [0] * len(path_scores)
            for start, end, piece, score in zip(
                *(column[edges].tolist() for column in lattice)
            ):
                if (path_score := path_scores[start] + score) >= path_scores[end]:
                    path_scores[end], pieces[end] = path_score, piece
            last_pieces.extend(pieces[-chunk_size:])
        return last_pieces

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end, id and score of every lattice edge.

        Edges are the matching pieces, plus byte fallbacks for characters without their own piece.
        """
        starts, ends, ids = self.trie.occurrences(
            data, offsets[1:].repeat(np.diff(offsets))
        )
        is_lead_byte = ~is_continuation_byte(data)
        char_index = is_lead_byte.cumsum(dtype=np.int32)
        is_piece = np.zeros(len(data) + 1, bool)
        is_piece[char_index[starts[char_index[starts] == char_index[ends - 1]]]] = True
        fallback_positions = np.flatnonzero(~is_piece[char_index]).astype(np.int32)
        return (
            np.concatenate((fallback_positions, starts)),
            np.concatenate((fallback_positions + 1, ends)),
            np.concatenate((self.byte_ids[data[fallback_positions]], ids)),
            np.concatenate(
                (
                    self.unknown_score * is_lead_byte[fallback_positions],
                    self.scores[ids],
                )
            ),
        )


def _viterbi(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edges of the best path from position 0 to ``size``. Ties go to the later edge.

    Every path passes through the cut points (positions that no edge spans), so the segments between
    them are independent and are solved together, one position per vectorised step.
    """
    span_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    is_cut_point = span_deltas.cumsum() == 0
    last_cut_point = np.maximum.accumulate(
        np.arange(size + 1, dtype=np.int32) * is_cut_point
    )
    depths = ends - last_cut_point[starts]
    depth_order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )

    best_score = np.full(size + 1, -np.inf)
    best_edge = np.zeros(size + 1, np.int64)
    for run_start, run_length in zip(*runs(group_start_mask(depths[depth_order]))):
        edges = depth_order[run_start : run_start + run_length]
        start, end = starts[edges], ends[edges]
        path_scores = (
            np.where(is_cut_point[start], 0, best_score[start]) + scores[edges]
        )
        np.maximum.at(best_score, end, path_scores)
        np.maximum.at(best_edge, end, edges * (path_scores == best_score[end]))

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_cut_point)[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[best_edge[positions]]
        positions = positions[~is_cut_point[positions]]
    return best_edge[on_path]
