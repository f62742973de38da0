"""Test SimHash clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_words,
    generate_sentence,
)
from tests.llm.graphs import reference_connected_components
from wattledger.llm.simhash import (
    cluster_fingerprints,
    find_near_duplicate_groups,
    simhash_near_duplicates,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_fingerprint_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_matches_reference_on_edge_case_texts_and_near_duplicates(spark, corpus):
    rng = Random(1)
    words = generate_words(rng, 400)
    near_duplicates = [
        " ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(0, 400, 20)
    ]
    short_texts = ["a b c d", "A\tB  c\nd", "a b", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *short_texts,
        *near_duplicates,
        generate_sentence(rng, 20_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = reference_fingerprint_groups(fingerprints, 3)

    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    assert_same_rows(
        simhash_near_duplicates(spark, corpus(documents=enumerate(texts))),
        [(i, f"{fingerprints[i]:016x}", component_ids[i]) for i in fingerprints],
    )


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(1, 4096), (3, 4096), (3, 4), (6, 50)]
)
def test_clustering_matches_brute_force(spark, all_cases_at_once, distance, block_rows):
    def check(distance, block_rows):
        rng = Random(distance)
        fingerprints = [0, 2**64 - 1]
        while len(fingerprints) < 400:
            bits = rng.sample(range(64), rng.randint(0, distance + 1))
            flip_mask = sum(1 << bit for bit in bits)
            fingerprints.append(
                rng.choice([*fingerprints[-9:], rng.getrandbits(64)]) ^ flip_mask
            )
        signed_rows = [
            (i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
        ]
        fingerprints_df = spark.createDataFrame(
            signed_rows, "doc_id long, fingerprint long"
        )
        result_df = cluster_fingerprints(fingerprints_df, distance, block_rows).drop(
            "fingerprint"
        )
        assert_same_rows(
            result_df,
            reference_fingerprint_groups(
                dict(enumerate(fingerprints)), distance
            ).items(),
        )

    all_cases_at_once(check)


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (5, "one"),
        (5, "one"),
        (5, "two"),
        (3, "two"),
        (None, "one"),
        (None, "three"),
    ]
    documents_df = make_dataframe(
        spark, "documents", rows, "fingerprint", "component_id", "anchor"
    )
    result_df = find_near_duplicate_groups(documents_df).drop("fingerprint")
    assert_same_rows(
        result_df, [(5, 3), (5, 3), (5, 3), (3, 3), (None, 3), (None, None)]
    )
