"""Test suffix arrays and substring deduplication against brute-force reference implementations."""

from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_sentence,
    read_rows,
)
from wattledger.llm.arrays import sizes_to_offsets
from wattledger.llm.repeats import repeated_passages, remove_repeated_substrings
from wattledger.llm.suffix_array import build_suffix_arrays

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=50).map(bytes)


def reference_remove_repeats(rows, window):
    """Yield (ID, original bytes, removed span count, remaining bytes) per row, ordered by ID."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, data, sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), kept_bytes


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=50), max_size=8))
def test_suffix_arrays_equal_sorted_suffixes(texts):
    offsets = sizes_to_offsets(np.array(list(map(len, texts)), int))
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_matches_reference_on_realistic_edge_case_and_long_texts(
    spark, small_dir, corpus
):
    rng = Random(2)
    passage = generate_sentence(rng, 60)
    long_text = generate_sentence(rng, 60_000)
    texts = [
        *(text for (text,) in read_rows(small_dir, "documents", "text")),
        *EDGE_CASE_TEXTS,
        *(f"[{passage[:size]}]" for size in (400, 98, 99, 100)),
        *(
            f"{generate_sentence(rng, 20)}{passage[:80]}{generate_sentence(rng, 20)}"
            for _ in range(60)
        ),
        long_text + long_text[262_000:263_000],
        "é" * 60 + "è",
        "é" * 60 + "ê",
    ]
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, n_spans, kept_bytes in reference_remove_repeats(
            enumerate(texts), 100
        )
    ]
    shuffled_rows = rng.sample(list(enumerate(texts)), len(texts))
    assert_same_rows(
        repeated_passages(spark, corpus(documents=shuffled_rows)), expected
    )


@pytest.mark.parametrize(
    ("window", "max_rivals"), [(1, 24), (14, 2), (14, 1000), (25, 3)]
)
def test_high_frequency_anchors_do_not_affect_results(
    spark, all_cases_at_once, window, max_rivals
):
    def check(window, max_rivals):
        rng = Random(window)
        rows = [
            (i, "".join(rng.choices(["a", "b", "abab"], k=150))) for i in range(-20, 20)
        ]
        deduped_df = remove_repeated_substrings(
            make_dataframe(spark, "documents", rows), window, max_rivals
        )
        assert_same_rows(
            deduped_df.selectExpr("doc_id", "size(removed_spans)", "kept_bytes"),
            [
                (doc_id, n_spans, kept_bytes)
                for doc_id, _, n_spans, kept_bytes in reference_remove_repeats(
                    rows, window
                )
            ],
        )

    all_cases_at_once(check)


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (None, "xabcdey"),
        (2, "uvwxyz"),
        (2, "bcdef!"),
    ]
    expected_bytes = b"abcdef abcdef xy uvwxyz !".split()
    documents_df = make_dataframe(
        spark, "documents", rows, "kept_bytes", "data", "start"
    )
    assert_same_rows(
        remove_repeated_substrings(documents_df, window=4).select(
            "doc_id", "kept_bytes", "data"
        ),
        [(doc_id, data, "own") for (doc_id, _), data in zip(rows, expected_bytes)],
    )
