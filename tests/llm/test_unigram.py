"""Test the trie and Viterbi encoding against reference implementations, plus round trips."""

import os
import struct
import tracemalloc
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_words,
    generate_sentence,
)
from wattledger.llm import unigram
from wattledger.llm.double_array import DoubleArrayTrie
from wattledger.llm.unigram import (
    BYTE_PIECE,
    DEFAULT_MODEL_FILE,
    UnigramModel,
    decode,
    encode,
    load_model,
)

FIRST_PIECE_ID = 257
hypothesis_settings = settings(database=None, deadline=None)


@pytest.fixture(scope="module")
def model():
    return load_model()


def encode_texts(model, *texts):
    return model.encode(pa.array([text.encode() for text in texts], pa.binary()))[
        0
    ].to_pylist()


def reference_viterbi(text, scores):
    pieces = {piece.replace("▁", " "): i for i, piece in enumerate(scores)}
    values, best = list(scores.values()), [(0, [])]
    for end in range(1, len(text) + 1):
        paths = [
            (total + values[pieces[piece]], [*ids, FIRST_PIECE_ID + pieces[piece]])
            for start, (total, ids) in enumerate(best)
            if (piece := text[start:end]) in pieces
        ]
        if text[end - 1] not in pieces:
            paths.append(
                (
                    best[-1][0] + min(values) - 10,
                    [*best[-1][1], *text[end - 1].encode()],
                )
            )
        best.append(max(paths, key=lambda path: path[0]))
    return best[-1][1]


@hypothesis_settings
@given(st.sets(st.text("a\0ÿ", min_size=1, max_size=4)), st.text("a\0ÿb", max_size=30))
def test_trie_finds_all_key_occurrences(keys, text):
    key_ids = {key.encode("latin-1"): i for i, key in enumerate(keys)}
    data = text.encode("latin-1")
    matches = DoubleArrayTrie(key_ids).occurrences(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    expected = [
        [start, start + len(key), key_id]
        for key, key_id in key_ids.items()
        for start in range(len(data))
        if data.startswith(key, start)
    ]
    assert sorted(matches.T.tolist()) == sorted(expected)


@hypothesis_settings
@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("aé ▁🙂", max_size=12), min_size=1, max_size=5),
)
def test_encoding_matches_reference_viterbi_including_ties(scores, texts):
    pieces = [*map(BYTE_PIECE.format, range(256)), "<unk>", *scores]
    small_model = UnigramModel(
        pieces, [0] * FIRST_PIECE_ID + list(scores.values()), unknown_id=256
    )
    assert encode_texts(small_model, *texts) == [
        reference_viterbi(text, scores) for text in texts
    ]


@hypothesis_settings
@given(
    st.dictionaries(
        st.text("aé風▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("aé風 🙂", max_size=40), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_long_word_encoding_is_independent_of_block_size(scores, texts, block_bytes):
    pieces = [*map(BYTE_PIECE.format, range(256)), "<unk>", *scores]
    small_model = UnigramModel(
        pieces, [0] * FIRST_PIECE_ID + list(scores.values()), unknown_id=256
    )
    with patch.multiple(unigram, _SHORT_WORD_BYTES=3, _LATTICE_BYTES=block_bytes):
        assert encode_texts(small_model, *texts) == [
            reference_viterbi(text, scores) for text in texts
        ]


def test_long_word_encoding_has_bounded_peak_memory(model, monkeypatch):
    monkeypatch.setattr(unigram, "_LATTICE_BYTES", 4096)
    word = pa.array([bytes(Random(8).choices(b"0123456789", k=100_000))])
    tracemalloc.start()
    try:
        model.encode(word)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 40 * word.nbytes


def test_tokenization_matches_sentencepiece_unigram_mode(tmp_path):
    proto = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
    # SentencePiece sums scores in float32, where adding -1e9 would round away all other scores.
    proto = proto.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    # The last value of a protobuf field wins, so append one that sets the model type to Unigram.
    (path := tmp_path / "unigram.model").write_bytes(proto + b"\x12\x02\x18\x01")

    words = [*generate_words(Random(6), 2000), "Straße", "tokenization,", "a\nb", "x𓀀"]
    expected = SentencePieceProcessor(model_file=str(path)).encode(words)
    assert (
        encode_texts(load_model(str(path)), *(f" {word}" for word in words)) == expected
    )


def test_encode_decode_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  ",
        "▁literal▁",
        "<s><0x41>",
        generate_sentence(Random(7), 250_000),
        "q" * 5000,
    ]
    documents = make_dataframe(
        spark, "documents", [(None, text) for text in texts * 2], "token_ids"
    )
    decoded = decode(encode(documents, model), model).selectExpr(
        "decoded_text", "n_tokens > 0"
    )
    assert_same_rows(decoded, [(text or "", bool(text)) for text in texts * 2])


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    (hello_ids,), lead_byte_id = encode_texts(model, " Hello"), int(
        model.byte_ids[0xC3]
    )
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "Hello"),
        ([*hello_ids, lead_byte_id], "Hello�"),
    ]
    cases += [
        ([*hello_ids, unknown_id], "Hello ⁇ ") for unknown_id in (None, -1, 0, 10**6)
    ]
    df = spark.createDataFrame(cases, "token_ids array<int>, expected string")
    assert all(row.decoded_text == row.expected for row in decode(df, model).collect())
