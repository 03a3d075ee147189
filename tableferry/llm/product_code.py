"""Spherical-cap filters whose directions form random product codes (Becker, Ducas, Gama and Laarhoven, 2016)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil, log, sqrt

import numpy as np

from tableferry.llm.arrays import GOLDEN_GAMMA, mix64

# Each code has this many directions per vector, and a vector falls in one cap on average,
# so unrelated vectors rarely collide.
_DIRECTIONS_PER_VECTOR = 100
_MIN_DIRECTIONS = 2**12
_MAX_CODEWORDS = 256
# Vectors with fewer dimensions are zero-padded, which preserves the angles between them.
_MIN_DIMENSIONS = 64
_TRIAL_CODES, _TRIAL_PAIRS = 8, 1000


@dataclass(frozen=True)
class SphericalCapFilters:
    """Locality-sensitive filters built from several independent random product codes.

    A vector passes a filter if its dot product with the filter's direction is at least ``height``.

    Each code applies a random rotation and splits the dimensions into blocks, each with its own random
    codewords. A direction combines one codeword per block, so a few hundred codewords give millions of
    directions. Codes are generated from their seeds on demand, so the payload sent to tasks doesn't grow
    with the data.
    """

    dimensions: int
    n_blocks: int
    n_words: int
    height: float
    seeds: Sequence[int] = ()

    @classmethod
    def design(
        cls, dimensions: int, n_vectors: int, cosine: float, miss_rate: float, seed: int
    ) -> SphericalCapFilters:
        """Build filters for ``n_vectors`` vectors, targeting a false negative rate of ``miss_rate`` at ``cosine``.

        A single code's collision probability is the same for all pairs at that similarity, so it is
        estimated from random pairs and used to choose the number of codes.
        """
        rng = np.random.default_rng(seed)
        n_directions = max(_MIN_DIRECTIONS, n_vectors * _DIRECTIONS_PER_VECTOR)
        n_blocks = ceil(log(n_directions, _MAX_CODEWORDS))
        n_words = ceil(n_directions ** (1 / n_blocks))
        dimensions = ceil(max(dimensions, _MIN_DIMENSIONS) / n_blocks) * n_blocks
        template = cls(
            dimensions, n_blocks, n_words, _cap_height(dimensions, n_words**-n_blocks)
        )

        def make_filters(n_codes: int) -> SphericalCapFilters:
            return replace(template, seeds=rng.integers(2**63, size=n_codes).tolist())

        n_collisions = sum(
            make_filters(1)._count_caught(*_random_pairs(rng, dimensions, cosine))
            for _ in range(_TRIAL_CODES)
        )
        if n_collisions < 20:
            raise ValueError(
                f"A cosine of {cosine} is too low for cap filters to find its pairs."
            )
        return make_filters(
            ceil(
                log(miss_rate)
                / log(1 - n_collisions / (_TRIAL_CODES * _TRIAL_PAIRS + 1))
            )
        )

    def words(self, seed: int) -> np.ndarray:
        """Generate one code's rotated codewords, with shape ``(n_blocks, dimensions, n_words)``."""
        rng = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(rng.normal(size=(self.dimensions, self.dimensions)))
        codewords = _l2_normalise(
            rng.normal(
                size=(self.n_blocks, self.dimensions // self.n_blocks, self.n_words)
            ),
            axis=1,
        )
        return (
            np.array(np.hsplit(rotation, self.n_blocks))
            @ codewords
            / sqrt(self.n_blocks)
        ).astype(np.float32)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter keys, with one entry per filter that a unit vector passes."""
        vectors = vectors.astype(np.float32)
        row_indices, keys = zip(
            *(
                self._list_decode(vectors @ self.words(seed), seed)
                for seed in self.seeds
            )
        )
        return np.concatenate(row_indices), np.concatenate(keys).view(np.int64)

    def _list_decode(
        self, dot_products: np.ndarray, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend partial directions block by block, pruning those that can no longer reach ``height``."""
        max_products = dot_products.max(axis=2)
        slack = max_products.sum(axis=0) - np.float32(self.height)
        row_indices = np.flatnonzero(slack >= 0)
        slack = slack[row_indices]
        keys = np.full(len(row_indices), seed, np.uint64)
        for shortfalls in max_products[:, :, None] - dot_products:
            prefix_indices, codeword_indices = np.nonzero(
                shortfalls[row_indices] <= slack[:, None]
            )
            row_indices = row_indices[prefix_indices]
            slack = slack[prefix_indices] - shortfalls[row_indices, codeword_indices]
            keys = mix64(
                keys[prefix_indices] * GOLDEN_GAMMA + codeword_indices.view(np.uint64)
            )
        return row_indices, keys

    def _count_caught(self, left: np.ndarray, right: np.ndarray) -> int:
        collisions = set(zip(*self.decode(left))) & set(zip(*self.decode(right)))
        return len({row_index for row_index, _ in collisions})


def _l2_normalise(vectors: np.ndarray, axis: int) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=axis, keepdims=True)


def _random_pairs(
    rng: np.random.Generator, dimensions: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = _l2_normalise(rng.normal(size=(2, _TRIAL_PAIRS, dimensions)), axis=2)
    orthogonal = _l2_normalise(
        noise - base * (base * noise).sum(axis=1, keepdims=True), axis=1
    )
    return base, cosine * base + sqrt(1 - cosine**2) * orthogonal


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the dot product threshold whose spherical cap covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
