"""Cross-polytope LSH with multiprobe (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each vector is pseudo-randomly rotated and hashed to its nearest signed axis. The rotation is three
rounds of random sign flips and a fast Hadamard transform, each costing O(d log d).
"""

from __future__ import annotations

import math

import numpy as np

_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column; its length must be a power of two."""
    length, num_columns = columns.shape
    for level in range(length.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, (length >> level + 1) * num_columns)
        columns = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=columns[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=columns[:, 1])
    return columns.reshape(length, num_columns) / math.sqrt(length)


class CrossPolytopeTable:
    """A hash table with ``2 ** num_bits`` buckets for vectors of dimension ``width``.

    The bucket key concatenates the nearest axes from as many rotations as ``num_bits`` requires. The
    last rotation may use fewer axes, so the bucket count can be any power of two.
    """

    def __init__(self, width: int, num_bits: int, seed: tuple[int, ...]) -> None:
        self._length = 1 << max(width - 1, 0).bit_length()
        full_rotations, remaining_bits = divmod(num_bits, self._length.bit_length())
        self._axes = [self._length] * full_rotations + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = (len(self._axes), _ROUNDS, self._length, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def _closeness(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per rotation, each unit vector's inner product with every signed axis."""
        padded = np.zeros((self._length, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        similarities = []
        for num_axes, round_signs in zip(self._axes, self._signs):
            rotated = padded
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            similarities.append(
                np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            )
        return similarities

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(unit_vectors), np.int64)
        for similarity in self._closeness(unit_vectors):
            keys = keys * similarity.shape[1] + similarity.argmax(axis=1)
        return keys

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's top ``num_probes`` buckets by total axis similarity, its own first."""
        keys, scores = np.zeros((len(unit_vectors), 1), np.int64), np.zeros(
            (len(unit_vectors), 1)
        )
        for similarity in self._closeness(unit_vectors):
            ranked_axes = np.argsort(-similarity, axis=1, kind="stable")
            # The i-th best partial key combined with the j-th best axis ranks no better than i * j.
            rank_bounds = np.outer(
                np.arange(keys.shape[1]) + 1, np.arange(ranked_axes.shape[1]) + 1
            )
            i, j = np.nonzero(rank_bounds <= num_probes)
            scores = scores[:, i] + np.take_along_axis(
                similarity, ranked_axes[:, j], axis=1
            )
            keys = keys[:, i] * similarity.shape[1] + ranked_axes[:, j]
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            keys, scores = (
                np.take_along_axis(array, top_indices, axis=1)
                for array in (keys, scores)
            )
        return keys
