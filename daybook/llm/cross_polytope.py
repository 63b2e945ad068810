"""Multiprobe cross-polytope LSH (Andoni et al., NIPS 2015).

Each hash function rotates a vector with three rounds of random sign flips and a fast Hadamard
transform, then returns the nearest signed axis. A table's bucket key combines several functions.
A vector is stored in its home bucket and also probes the alternatives with the smallest margins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np

ROTATION_ROUNDS = 3
MIN_WIDTH = 16

# Minimum buckets per vector in each table, so that most vectors have no collisions.
BUCKETS_PER_VECTOR = 8

# Number of simulated pairs used to estimate the per-table collision probability.
TRIAL_PAIRS = 2000


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width that vectors are padded to."""
    return max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())


@dataclass(frozen=True)
class Hasher:
    """Hashes vectors of up to ``width`` dimensions into ``tables`` of ``functions`` each."""

    width: int
    functions: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls,
        num_vectors: int,
        width: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> Hasher:
        """Choose enough functions to keep buckets sparse and enough tables to reach ``recall``.

        The target applies to pairs exactly at the threshold. More similar pairs have higher recall.
        """
        num_functions = max(
            2, math.ceil(math.log(BUCKETS_PER_VECTOR * num_vectors, 2 * width))
        )
        single_table = cls(width, num_functions, 1, probes, seed)
        anchors, orthogonal = np.random.default_rng(seed).normal(
            size=(2, TRIAL_PAIRS, width)
        )
        anchors = l2_normalize(anchors)
        orthogonal = l2_normalize(
            orthogonal - anchors * np.vecdot(orthogonal, anchors)[:, None]
        )
        neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        a = single_table.keys(anchors)[:, 0]
        b = single_table.keys(neighbors)[:, 0]
        collision_prob = (
            np.count_nonzero(probes_home_bucket(a, b) | probes_home_bucket(b, a)) + 1
        ) / (TRIAL_PAIRS + 2)
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to keys indexed by (vector, table, probe); probe 0 is the home bucket."""
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probes(padded, table) for table in range(self.tables)], axis=1
        )

    def _probes(self, columns: np.ndarray, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table])
        home_key = rng.integers(2**63)
        key_deltas = []
        costs = []
        for multiplier in rng.integers(2**63, size=self.functions) | 1:
            signs = rng.choice(np.float32([-1, 1]), (ROTATION_ROUNDS, self.width, 1))
            axes, magnitudes = _nearest_axes(
                rotate(columns, signs).T, min(self.probes, self.width)
            )
            home_key = home_key + axes[:, :1] * multiplier
            key_deltas.append((axes[:, 1:] - axes[:, :1]) * multiplier)
            costs.append(magnitudes[:, :1] - magnitudes[:, 1:])
        best_probes = np.argsort(np.hstack(costs), axis=1, kind="stable")[
            :, : self.probes - 1
        ]
        return np.hstack(
            [
                home_key,
                home_key
                + np.take_along_axis(np.hstack(key_deltas), best_probes, axis=1),
            ]
        )


def probes_home_bucket(
    query_keys: np.ndarray, candidate_keys: np.ndarray
) -> np.ndarray:
    """Check if a query probes a candidate's home bucket. The last axis holds one table's keys."""
    hits = (probe == candidate_keys[..., 0] for probe in np.moveaxis(query_keys, -1, 0))
    return reduce(np.logical_or, hits)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.sqrt(np.vecdot(vectors, vectors))[:, None]


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors with a sign flip and an unnormalized Hadamard transform per round."""
    width, num_vectors = columns.shape
    for round_signs in signs:
        columns = np.ascontiguousarray(columns * round_signs)
        for stage in range(width.bit_length() - 1):
            upper, lower = columns.reshape(-1, 2, num_vectors << stage).swapaxes(0, 1)
            difference = upper - lower
            upper += lower
            lower[:] = difference
    return columns


def _nearest_axes(rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` nearest signed axes and its magnitude along each."""
    remaining = np.abs(rotated, order="C")
    row_indices = np.arange(len(rotated))
    axes = np.empty((len(rotated), k), np.int64)
    for rank in range(k):
        axes[:, rank] = remaining.argmax(axis=1)
        remaining[row_indices, axes[:, rank]] = -1
    projections = np.take_along_axis(rotated, axes, axis=1)
    return 2 * axes + (projections < 0), np.abs(projections)
