"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold
(``height``). Similar vectors tend to pass the same filters. A product code splits a randomly
rotated space into blocks with a few hundred random codewords each, and every combination of one
codeword per block is a direction. This yields millions of filters, but those that a vector passes
can be enumerated without scanning the rest.
"""

from __future__ import annotations

import math

import numpy as np

from wattledger.llm.arrays import sizes_to_offsets

_MIN_DIMENSIONS = 48
_MAX_WORDS = 256
_TRIAL_PAIRS = 2000


class CapFilters:
    """Locality-sensitive filters calibrated to a target recall.

    Codes are added until a fraction ``recall`` of random pairs with similarity exactly ``cosine``
    share a filter. The random rotations make this hold for any pair, and more similar pairs are
    missed far less often. Each filter's cap covers a fraction ``cap_fraction`` of the sphere.
    """

    def __init__(
        self,
        dimensions: int,
        cap_fraction: float,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        # A vector passes one filter per code on average. More would be too correlated to help.
        num_directions = 1 / cap_fraction
        self.dimensions = max(dimensions, _MIN_DIMENSIONS)
        self.blocks = max(math.ceil(math.log(num_directions, _MAX_WORDS)), 2)
        self.words = math.ceil(num_directions ** (1 / self.blocks))
        self.height = _cap_height(self.dimensions, cap_fraction)
        self.codes: list[np.ndarray] = []

        left, right = _random_pairs(rng, self.dimensions, cosine)
        while len(left) > (1 - recall) * _TRIAL_PAIRS:
            self.codes.append(code := self._random_code(rng))
            decoded = (self.list_decode(vectors, code) for vectors in (left, right))
            matched = np.intersect1d(
                *(ids * len(left) + rows for rows, ids in decoded)
            ) % len(left)
            left, right = np.delete(left, matched, axis=0), np.delete(
                right, matched, axis=0
            )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters each unit vector passes, as a flat array and offsets."""
        rows, directions = zip(
            *(self.list_decode(vectors, code) for code in self.codes)
        )
        filters = np.concatenate(
            [ids * len(directions) + i for i, ids in enumerate(directions)]
        )
        rows = np.concatenate(rows)
        return filters[rows.argsort()], sizes_to_offsets(
            np.bincount(rows, minlength=len(vectors))
        )

    def list_decode(
        self, vectors: np.ndarray, code: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, direction) pairs for ``code`` whose inner product exceeds ``height``.

        Codewords are chosen block by block, and a branch is pruned if even the best codewords of
        the remaining blocks cannot take it over the threshold. Inputs are unit vectors, and those
        with fewer dimensions are zero-padded.
        """
        products = vectors.astype(np.float32) @ code[: vectors.shape[1]]
        products = products.reshape(len(vectors), self.blocks, self.words)
        block_max = products.max(axis=2)
        slack = block_max.sum(axis=1) - self.height
        rows = np.flatnonzero(slack > 0)
        slack = slack[rows]
        directions = np.zeros(len(rows), np.int64)
        for block in range(self.blocks):
            candidate_slack = (slack - block_max[rows, block])[:, None] + products[
                rows, block
            ]
            parents, codewords = np.nonzero(candidate_slack > 0)
            rows = rows[parents]
            slack = candidate_slack[parents, codewords]
            directions = directions[parents] * self.words + codewords
        return rows, directions

    def _random_code(self, rng: np.random.Generator) -> np.ndarray:
        """Generate a randomly rotated code with one column per codeword of each block.

        Summing one codeword per block gives a unit vector.
        """
        rotation, _ = np.linalg.qr(rng.normal(size=(self.dimensions, self.dimensions)))
        codewords = [
            basis @ _normalize(rng.normal(size=(self.words, basis.shape[1]))).T
            for basis in np.array_split(rotation, self.blocks, axis=1)
        ]
        return (np.hstack(codewords) / math.sqrt(self.blocks)).astype(np.float32)


def _cap_height(dimensions: int, cap_fraction: float) -> float:
    """Return the inner-product threshold of a cap covering ``cap_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_mass = ((1 - heights**2) ** ((dimensions - 3) / 2)).cumsum()
    return float(
        heights[np.searchsorted(cumulative_mass, cap_fraction * cumulative_mass[-1])]
    )


def _random_pairs(
    rng: np.random.Generator, dimensions: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    anchors, noise = (
        _normalize(rng.normal(size=(_TRIAL_PAIRS, dimensions))) for _ in range(2)
    )
    orthogonal = _normalize(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
