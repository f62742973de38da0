"""Test spherical cap filters and embedding deduplication against brute-force search."""

import math
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_dataframe
from tests.llm.graphs import reference_connected_components
from wattledger.llm.cap_filters import CapFilters
from wattledger.llm.embedding_dedup import (
    embedding_near_duplicates,
    find_near_duplicate_vectors,
)


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_brute_force():
    filters = CapFilters(64, 1e-3, 0.9, 0.5)
    code = filters.codes[0]
    unit_vectors = normalize(np.random.default_rng(1).normal(size=(50, 64)))
    blocks = code.T.reshape(filters.blocks, filters.words, -1)
    directions = np.array([sum(codewords) for codewords in product(*blocks)])

    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    expected = np.nonzero(unit_vectors @ directions.T > filters.height)
    assert len(expected[0]) and np.array_equal(
        filters.list_decode(unit_vectors, code), expected
    )


def test_matches_only_pairs_above_similarity_threshold(spark, corpus):
    rng = np.random.default_rng(2)
    above = normalize(rng.normal(size=(1000, 64)))
    below = normalize(rng.normal(size=(200, 64)))
    vectors = [
        *above,
        *random_vectors_at_cosine(rng, above, 0.900001),
        *below,
        *random_vectors_at_cosine(rng, below, 0.899999),
    ]
    result_df = embedding_near_duplicates(spark, corpus(embeddings=enumerate(vectors)))
    link_counts = [
        count
        for _, count in sorted(collect_rows(result_df.select("vec_id", "n_links")))
    ]
    assert (
        max(link_counts) == 1
        and np.mean(link_counts[:2000]) >= 0.98
        and not any(link_counts[2000:])
    )


@pytest.mark.parametrize("block_rows", [1024, 25])
def test_cliques_sparse_clusters_and_chains_match_brute_force(
    spark, all_cases_at_once, block_rows
):
    rng = np.random.default_rng(3)
    centre = normalize(rng.normal(size=(1, 64)))
    chain = [normalize(rng.normal(size=(1, 64)))]
    while len(chain) < 12:
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.93))
    clusters = [
        random_vectors_at_cosine(rng, centre.repeat(40, axis=0), cosine)
        for cosine in (1, 0.99, 0.95, 0.91)
    ]
    vectors = rng.permutation(
        np.vstack([*clusters, *chain, normalize(rng.normal(size=(100, 64)))])
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in component_ids.items()
    ]

    def check(block_rows):
        embeddings_df = make_dataframe(spark, "embeddings", enumerate(3 * vectors))
        result_df = find_near_duplicate_vectors(
            embeddings_df, recall=0.9999, block_rows=block_rows
        )
        assert_same_rows(result_df, expected)

    all_cases_at_once(check)


def test_handles_edge_case_vectors_and_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e200, 2e200]),
        (21, [1e-200, 2e-200]),
        (21, None),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [(None, [1.0, 2.0]), *enumerate(invalid_vectors)]
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, "embeddings", rows, "unit", "kept", "root")
    )
    expected = [(20, 1, 20, True), *[(21, 1, 20, False)] * 2, (None, 0, None, True)]
    assert_same_rows(result_df, expected + [(i, 0, i, True) for i in (*range(12), 22)])
