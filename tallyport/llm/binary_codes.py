"""Learned binary codes for vectors, and Hamming radius calibration for nearest-neighbour search.

Each bit is the sign along one direction of a learned rotation (iterative quantisation: Gong and
Lazebnik, 2011). Sign bits measure angles, so vectors are first mapped onto a sphere by inverse
stereographic projection, which turns Euclidean balls into spherical caps.
"""

from dataclasses import dataclass
from math import ceil, comb

import numpy as np

_SAMPLE_QUERIES = 200
_QUANTILES = (np.arange(50) + 0.5) / 50


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes of ``tables`` substrings, each ``width`` bits wide."""

    centre: np.ndarray
    scale: float
    projection: np.ndarray
    tables: int
    width: int

    @classmethod
    def learn(cls, sample: np.ndarray, tables: int, width: int) -> "Coder":
        centre = np.median(sample, axis=0)
        scale = np.median(np.linalg.norm(sample - centre, axis=1)) or 1.0
        projection = learn_projection(
            _project_to_sphere((sample - centre) / scale), tables * width
        )
        return cls(centre, scale, projection, tables, width)

    @property
    def bits(self) -> int:
        return self.tables * self.width

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code packed into 64-bit words, and its substrings as integers."""
        signs = (
            _project_to_sphere((vectors - self.centre) / self.scale) @ self.projection
            > 0
        )
        words = np.packbits(np.pad(signs, ((0, 0), (0, -self.bits % 64))), axis=1).view(
            np.uint64
        )
        return words, signs.reshape(-1, self.tables, self.width) @ (
            1 << np.arange(self.width)
        )

    def limits(
        self, sample: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rerank and probe radii, indexed by Hamming distance to the ``k``-th nearest code.

        A brute-force search of ``sample`` estimates how true neighbours are distributed around
        that distance. One third of the miss budget (``1 - recall``) goes to the rerank cutoff and
        the rest to the probe cutoff. Probing up to the rerank radius would miss nothing, but a
        much smaller radius already finds nearly every such code through one of its substrings.
        """
        excess = self._excess(sample, k)
        miss_budget = 1 - recall
        kth_distances = np.arange(self.bits + 1)

        def excess_to_distances(offsets: np.ndarray) -> np.ndarray:
            distances = (
                kth_distances[:, None] + np.sqrt(kth_distances + 1)[:, None] * offsets
            )
            return np.clip(np.ceil(distances), 0, self.bits).astype(int)

        rerank_radii = excess_to_distances(
            max(np.quantile(excess, 1 - miss_budget / 3), 1)
        )[:, 0]
        miss_probs = self._chances_unmet()
        probe_radii = [
            (miss_probs[:, distances].mean(axis=1) > miss_budget * 2 / 3).sum()
            for distances in excess_to_distances(np.quantile(excess, _QUANTILES))
        ]
        return rerank_radii, np.minimum(probe_radii, rerank_radii)

    def _excess(self, sample: np.ndarray, k: int) -> np.ndarray:
        """Return the normalised excess Hamming distances of true neighbours.

        Each is ``(distance - d) / sqrt(d + 1)``, for distance ``d`` to the ``k``-th nearest code.
        """
        codes = self.encode(sample)[0]
        k = min(k, len(sample) - 1)
        excesses = [np.zeros(1)]
        centred = sample - self.centre
        squared_norms = np.einsum("nd,nd->n", centred, centred)
        for vector, code in zip(centred[:_SAMPLE_QUERIES], codes):
            true_neighbours = np.argsort(squared_norms - 2 * (centred @ vector))[
                1 : k + 1
            ]
            distances = hamming_distance(codes, code)
            kth_distance = np.partition(distances, k)[k]
            excesses.append(
                (distances[true_neighbours] - kth_distance) / np.sqrt(kth_distance + 1)
            )
        return np.concatenate(excesses)

    def _chances_unmet(self) -> np.ndarray:
        """Return the probability that all substring probes miss, by radius and Hamming distance."""
        flip_prob = np.arange(self.bits + 1) / self.bits
        flips = np.arange(self.width + 1)[:, None]
        binomials = np.array(
            [[comb(self.width, count)] for count in range(self.width + 1)]
        )
        cdf = np.cumsum(
            binomials * flip_prob**flips * (1 - flip_prob) ** (self.width - flips),
            axis=0,
        )
        tail_probs = np.vstack([np.ones_like(flip_prob), np.maximum(1 - cdf, 0)])
        table_radius, remainder = np.divmod(np.arange(self.bits + 1), self.tables)
        num_wide = remainder[:, None] + 1
        return tail_probs[table_radius + 1] ** num_wide * tail_probs[table_radius] ** (
            self.tables - num_wide
        )


def learn_projection(
    centred: np.ndarray, bits: int, iterations: int = 20
) -> np.ndarray:
    """Learn ``bits`` directions by rotating the principal axes to minimise quantisation error.

    A rotation yields at most one bit per dimension, so longer codes use several rotations, each
    fitted from a different random initialisation.
    """
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    reduced = (centred @ axes).astype(np.float32)
    width = axes.shape[1]
    rng, rotations = np.random.default_rng(0), []
    for _ in range(ceil(bits / width)):
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0].astype(np.float32)
        for _ in range(iterations):
            u, _, vt = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
            rotation = u @ vt
        rotations.append(rotation)
    return axes @ np.hstack(rotations)[:, :bits]


def hamming_distance(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between ``codes`` and ``other_codes``."""
    return np.bitwise_count(codes ^ other_codes).sum(axis=1, dtype=np.int32)


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("nd,nd->n", vectors, vectors)[:, None]
    return np.hstack([2 * vectors / (squared_norms + 1), 1 - 2 / (squared_norms + 1)])
